"""Search for benchmark passages in a corpus.

All windows of consecutive words of all benchmark items are sought at once, after Wu and
Manber, with words in the place of characters. A shift table tells from the two words at the
end of a position how far the next possible end is, so most positions are never looked at.
Where the shift is zero, the two words select the windows that end in them, and a comparison
of all words confirms the occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.lookup import stretches
from ledgerflow.llm.storage import written
from ledgerflow.llm.words import NOT_ALPHANUMERIC, Words, mixed, slices, split_words

#: Positions that one lane walks through; all lanes of a batch take their steps together.
LANE = 128


def _pairs(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(3) + last)


class Windows:
    """Windows of one length, as rows of word hashes, with their shift table and buckets."""

    def __init__(self, windows: np.ndarray):
        self.size = windows.shape[1]
        self.block = min(2, self.size)
        ends = self._ends(windows.T, self.size - 1)
        self.order = np.argsort(ends, kind="stable")
        self.windows, self.ends = windows[self.order], ends[self.order]
        bits = min(24, max(12, int(len(windows) * self.size * 16).bit_length()))
        self.down = np.uint64(64 - bits)
        self.shifts = np.full(1 << bits, self.size - self.block + 1, np.uint8)
        for at in range(self.block - 1, self.size):
            np.minimum.at(self.shifts, self._ends(windows.T, at) >> self.down, self.size - 1 - at)

    def _ends(self, words: np.ndarray, at: int | np.ndarray) -> np.ndarray:
        return _pairs(words[at - 1], words[at]) if self.block == 2 else mixed(words[at])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window (as a row of the array given first) of all occurrences."""
        sizes = np.maximum(0, np.diff(words.first) - self.size + 1)
        lanes = -(-sizes // LANE)
        text = np.repeat(np.arange(len(sizes)), lanes)
        nth = stretches(np.zeros_like(lanes), lanes)
        at = words.first[text] + self.size - 1 + nth * LANE
        stop = np.minimum(at + LANE, words.first[text + 1])
        found = []
        while len(at):
            shift = self.shifts[self._ends(words.hashes, at) >> self.down]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return self._confirmed(words.hashes, np.concatenate(found) if found else np.empty(0, np.int64))

    def _confirmed(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = self._ends(hashes, at)
        low, high = np.searchsorted(self.ends, ends), np.searchsorted(self.ends, ends, "right")
        begins, windows = [], []
        while len(at := at[low < high]):
            low, high = low[low < high], high[low < high]
            same = np.ones(len(at), bool)
            for i in range(self.size):
                same &= hashes[at - self.size + 1 + i] == self.windows[low, i]
            begins.append(at[same] - self.size + 1)
            windows.append(self.order[low[same]])
            low = low + 1
        none = [np.empty(0, np.int64)]
        return np.concatenate(begins or none), np.concatenate(windows or none)


class Passages:
    """A bounded set of windows with the items that hold them."""

    def __init__(self, rows: pa.Table):
        lists = rows.column("words").combine_chunks()
        sizes, flat = np.diff(lists.offsets.to_numpy()), lists.values.to_numpy().view(np.uint64)
        self.ids = rows.column("item_id").combine_chunks()
        self.groups = []
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            windows, which = np.unique(flat[lists.offsets.to_numpy()[own][:, None] + np.arange(size)], axis=0, return_inverse=True)
            by_window = np.argsort(which.ravel(), kind="stable")
            self.groups.append((Windows(windows), own[by_window], np.searchsorted(which.ravel()[by_window], np.arange(len(windows) + 1))))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words lie in occurrences; and text and row of the items that occur there."""
        none = np.empty(0, np.int64)
        covered, texts, rows = np.zeros(len(words.hashes) + 1, np.int64), [none], [none]
        for windows, items, bounds in self.groups:
            begin, window = windows.find(words)
            np.add.at(covered, begin, 1)
            np.add.at(covered, begin + windows.size, -1)
            text = np.searchsorted(words.first, begin, "right") - 1
            pairs = np.unique(np.stack([text, window]), axis=1)
            sizes = bounds[pairs[1] + 1] - bounds[pairs[1]]
            texts.append(np.repeat(pairs[0], sizes))
            rows.append(items[stretches(bounds[pairs[1]], sizes)])
        return np.cumsum(covered[:-1]) > 0, np.concatenate(texts), np.concatenate(rows)


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """The distinct windows of each item: ``item_id`` and ``words``, the hashes of ``size`` words.

    An item with fewer words is one window; one without words has none.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC)
            item, lists = [], []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                found = [words.hashes[k : min(k + size, b)].view(np.int64) for k in range(a, max(b - size, a) + (b > a))]
                item += [i] * len(found)
                lists += found
            column = pa.array(lists, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(item, pa.int64())), column], ["item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(windows, f"item_id {kind}, words array<bigint>").distinct()


MADE = ["n_words", "hits", "item_ids"]
SPANS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("after", T.LongType())]))
KEY = ["_key", "_key2"]


def mark_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10, table_rows: int = 200_000) -> DataFrame:
    """Find windows of ``size`` consecutive words of ``benchmark`` items in the documents' texts.

    Words are runs of letters, digits and non-ASCII characters, compared with A-Z lower-cased.
    Returns all columns and ``n_words``, ``hits`` (the ranges of words inside any occurrence, as
    ``first`` and the number after the last) and ``item_ids`` (the items with occurring windows,
    without nulls), which replace columns of these names. A null text has no words; without
    items nothing is hit.

    ``table_rows`` bounds the windows that tasks hold in memory. A larger benchmark is sought part by
    part; searches after the first one write only the hits, which join the documents at the end.
    """
    windows = written(item_windows(benchmark, size), "windows")
    searches = max(1, -(-windows.count() // table_rows))
    parts = (windows.where(F.pmod(F.xxhash64("words"), F.lit(searches)) == i).toArrow() for i in range(searches))
    kind = T.ArrayType(windows.schema["item_id"].dataType)
    rows = documents.drop(*MADE)
    marked = _searched(rows, next(parts), kind)
    more = [written(_searched(rows.select(*_text_key(), "text"), part, kind).where(F.size("hits") > 0).drop("text").dropDuplicates(KEY), "hits") for part in parts]
    return _with_more_hits(marked, reduce(DataFrame.union, more)) if more else marked


def _text_key() -> list[Column]:
    return [F.xxhash64("text").alias(KEY[0]), F.xxhash64(F.lit(1), "text").alias(KEY[1])]


def _with_more_hits(marked: DataFrame, more: DataFrame) -> DataFrame:
    """Add the hits of further searches, which have one row for each of their texts."""

    def joined(spans: Column, span: Column) -> Column:
        last = F.get(spans, F.size(spans) - 1)
        both = F.struct(last["first"].alias("first"), F.greatest(last["after"], span["after"]).alias("after"))
        return F.when(last["after"] >= span["first"], F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(both))).otherwise(F.concat(spans, F.array(span)))

    found = more.groupBy(KEY).agg(*(F.flatten(F.collect_list(name)).alias(f"_{name}") for name in MADE[1:]))
    rows = marked.select(*_text_key(), F.struct("*").alias("_row")).join(found, KEY, "left")
    hits, items = (F.when(F.col(f"_{name}").isNull(), F.col(f"_row.{name}")).otherwise(F.concat(f"_row.{name}", f"_{name}")) for name in MADE[1:])
    spans = F.aggregate(F.array_sort(hits), F.array().cast(SPANS), joined)
    columns = [F.col(f"_row.`{name}`") for name in marked.columns if name not in MADE[1:]]
    return rows.select(*columns, spans.alias("hits"), F.array_sort(F.array_distinct(items)).alias("item_ids"))


def _searched(documents: DataFrame, windows: pa.Table, kind: T.ArrayType) -> DataFrame:
    """All columns and what a search for these windows gives."""
    table = documents.sparkSession.sparkContext.broadcast(windows)
    span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(table.value)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC)
            inside, texts, rows = passages.find(words)
            hits: list[list] = [[] for _ in range(batch.num_rows)]
            items: list[list] = [[] for _ in range(batch.num_rows)]
            for text in np.unique(texts):
                start, end = words.first[text : text + 2]
                edges = np.flatnonzero(np.diff(inside[start:end].astype(np.int8), prepend=0, append=0))
                hits[text] = [{"first": a, "after": b} for a, b in edges.reshape(-1, 2).tolist()]
                items[text] = sorted({*passages.ids.take(pa.array(rows[texts == text])).to_pylist()} - {None})
            columns = [*batch.columns, pa.array(np.diff(words.first)), pa.array(hits, span), pa.array(items, pa.list_(passages.ids.type))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *MADE])

    made = [T.StructField(name, of) for name, of in zip(MADE, (T.LongType(), SPANS, kind), strict=True)]
    return documents.mapInArrow(search, T.StructType([*documents.schema, *made]))
