"""Numbers for strings and hashes, so that what is known of them can lie in arrays."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, compress, repeat

import numpy as np

#: Strings that are remembered from one call to the next. Frequent ones come early, so the first are kept.
REMEMBERED = 250_000


class Lookup:
    """Numbers strings as they come.

    ``learn`` gets the strings that are new and returns them in the order of their numbers;
    ``forget`` gets the number from which on strings are forgotten.
    """

    def __init__(self, learn: Callable[[list[str]], list[str]], forget: Callable[[int], None]):
        self.places: dict[str, int] = {}
        self.learn, self.forget = learn, forget

    def __call__(self, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all strings in a row, and where each list begins (and the last one ends)."""
        if len(self.places) > REMEMBERED:
            while len(self.places) > REMEMBERED:
                self.places.popitem()
            self.forget(REMEMBERED)
        bounds = np.zeros(len(lists) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)), out=bounds[1:])
        found = np.fromiter(map(self.places.get, chain.from_iterable(lists), repeat(-1)), np.int64, bounds[-1])
        unknown = found < 0
        if unknown.any():
            missing = [*compress(chain.from_iterable(lists), unknown.tolist())]
            new = self.learn([*dict.fromkeys(missing)])
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            found[unknown] = np.fromiter(map(self.places.__getitem__, missing), np.int64, len(missing))
        return found, bounds


class HashTable:
    """Numbers by 64-bit hash, in arrays of a fixed size."""

    def __init__(self, bits: int = 21):
        self.down, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.hashes, self.numbers = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        self.room = (1 << bits) * 6 // 10

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        found, at = np.full(len(hashes), -1, np.int64), (hashes >> self.down).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            there = self.hashes[at[left]]
            same = there == hashes[left]
            found[left[same]] = self.numbers[at[left[same]]]
            left = left[~same & (there != 0)]
            at[left] = (at[left] + 1) & self.last
        return found

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> bool:
        """Add distinct new hashes, or return False if there is no room for them."""
        if len(hashes) > self.room:
            return False
        self.room -= len(hashes)
        at, left = (hashes >> self.down).astype(np.int64), np.arange(len(hashes))
        while len(left):
            free = left[self.hashes[at[left]] == 0]
            self.hashes[at[free]] = hashes[free]
            same = self.hashes[at[left]] == hashes[left]
            self.numbers[at[left[same]]] = numbers[left[same]]
            left = left[~same]
            at[left] = (at[left] + 1) & self.last
        return True


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows between each two bounds."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
