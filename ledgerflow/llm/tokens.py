"""Token ids of whole texts, with tokenizers from the ``tokenizers`` library.

Both kinds of tokenizer used here split a text before they look for tokens. Texts are cut at some
of these places, and each distinct part is encoded once and then looked up by its hash. The ids
equal those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa

from ledgerflow.llm.lookup import HashTable, stretches
from ledgerflow.llm.words import LOWER, SPACES, split_words

#: New parts that are encoded in one go.
TOGETHER = 500
BYTES = np.arange(256)
GRAPHIC = (BYTES > 0x20) & (BYTES < 0x7F)
LETTER = np.isin(BYTES, [*range(65, 91), *range(97, 123)])
#: Always a token apart from a letter before it. Apostrophes aren't, since they begin endings like 's.
PUNCTUATION = np.isin(BYTES, [*b".,;:!?%*#$&|)"])
#: First bytes of characters that aren't white space: ASCII, and Latin and other letters of two bytes.
NO_SPACE = GRAPHIC | (BYTES >= 0xC3) & (BYTES < 0xE0)
NONE = np.zeros(256, bool)
#: The white space of Unicode.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def after_letters(data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Places of punctuation after a letter."""
    return np.flatnonzero(LETTER[data[:-1]] & PUNCTUATION[data[1:]]) + 1


def before_words(data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Places of punctuation after a letter, of spaces before a word, and around single line feeds."""
    places = [after_letters(data, fresh), np.flatnonzero((data[:-1] == 32) & NO_SPACE[data[1:]] & ~fresh[1:-1])]
    lines = np.flatnonzero((data[1:-1] == 10) & GRAPHIC[data[:-2]] & NO_SPACE[data[2:]]) + 1
    return np.concatenate([*places, lines, lines + 1])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's file in the folder, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts without special tokens; strings that look like special tokens are plain text."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        setup = json.loads(content)
        self.drops_space = setup["normalizer"] is not None
        if not self.drops_space and not setup["pre_tokenizer"].get("use_regex"):
            raise ValueError("this tokenizer may join characters across spaces")
        # Plain parts are encoded many at a time, with a token between them that none of them has.
        self.between, plain = (" \0 ", "[^\0]+") if self.drops_space else ("\n", f" ?[^{SPACE}]+")
        self.plain = re.compile(plain).fullmatch
        (self.between_id,) = self.tokenizer.encode(self.between, add_special_tokens=False).ids
        self.known = HashTable()
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last one's end)."""
        if self.drops_space:
            parts = split_words(texts, SPACES, LOWER, after_letters)
        else:
            parts = split_words(texts, NONE, BYTES.astype(np.uint8), before_words)
        found, ids, starts = self.known.find(parts.hashes), self.ids, self.starts
        if len(new := np.flatnonzero(found < 0)):
            hashes, first, which = np.unique(parts.hashes[new], return_index=True, return_inverse=True)
            more, lengths, places = self._encoded([parts.word(i).decode() for i in new[first].tolist()])
            numbers = len(starts) - 1 + places
            found[new] = numbers[which]
            ids, starts = np.concatenate([ids, more]), np.concatenate([starts, starts[-1] + np.cumsum(lengths)])
            if self.known.add(hashes, numbers):
                self.ids, self.starts = ids, starts
        lengths = starts[found + 1] - starts[found]
        return ids[stretches(starts[found], lengths)], np.concatenate([[0], np.cumsum(lengths)])[parts.first]

    def _encoded(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all parts in another order, their numbers in that order, and each part's place in it."""
        is_plain = np.fromiter((self.plain(part) is not None for part in parts), bool, len(parts))
        order = np.argsort(~is_plain, kind="stable")
        plain, odd = [*compress(parts, is_plain)], [*compress(parts, ~is_plain)]
        texts = [self.between.join(plain[i : i + TOGETHER]) for i in range(0, len(plain), TOGETHER)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts + odd, add_special_tokens=False)]
        joined = np.fromiter(chain.from_iterable(chain(x, (self.between_id,)) for x in found[: len(texts)]), np.int32)
        others = found[len(texts) :]
        ids = [joined[joined != self.between_id], np.fromiter(chain.from_iterable(others), np.int32)]
        lengths = [np.diff(np.flatnonzero(joined == self.between_id), prepend=-1) - 1, np.fromiter(map(len, others), np.int64, len(odd))]
        return np.concatenate(ids), np.concatenate(lengths), np.argsort(order)


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it has learned between tasks."""
    return Encoder(content)


def encoded(texts: pa.Array, content: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts with ``end_id`` after each, and their bounds. Null counts as empty."""
    ids, bounds = encoder(content).encode(texts)
    out = np.insert(ids, bounds[1:], end_id)
    return out, bounds + np.arange(len(bounds))


def checksums(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, as little-endian unsigned 32-bit integers."""
    flat = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4").data.cast("B")
    bounds = ids.offsets.to_numpy().astype(np.int64) * 4
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())
