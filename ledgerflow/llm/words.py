"""Words of Arrow text columns as arrays of hashes.

Texts are cut and hashed as whole UTF-8 buffers, so the cost per word is a few array
operations instead of a Python object. A word's hash depends on its bytes alone (A-Z
lower-cased), so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: white space; or everything in ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, inverse: bool) -> np.ndarray:
    base = pow(BASE, -1, 2**64) if inverse else BASE
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """Words of consecutive texts: text i has words first[i] to first[i + 1]."""

    first: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.begin[i] : self.end[i]].tobytes()


def split_words(
    texts: pa.Array, separators: np.ndarray, letters: np.ndarray = LOWER, cuts: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
) -> Words:
    """The words of each text, as runs of bytes that aren't separators. Null has none.

    ``letters`` gives what each byte counts as. ``cuts`` gets all bytes and where texts begin, and
    returns more places where a word begins.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.empty(0, np.int64)
        return Words(np.zeros(len(texts) + 1, np.int64), none.astype(np.uint64), none, none, none.astype(np.uint8))
    data = letters[np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))]
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~separators[data]
    fresh = np.zeros(size + 1, bool)
    fresh[offsets] = True
    if cuts:
        fresh[cuts(data, fresh)] = True
    begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
    room = max(2 * SLICE_BYTES, 1 << size.bit_length())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(room, False)[:size], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * _powers(room, True)[begin])
    return Words(np.searchsorted(begin, offsets), hashes, begin, end, data)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows in batches whose texts together take about a megabyte, or in single rows."""
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if stop > start:
                yield batch.slice(start, stop - start)
