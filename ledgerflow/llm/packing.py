"""Packing of documents into training sequences of a fixed number of tokens.

Which document lengths share a sequence is decided on the histogram of lengths alone, so the
decision costs the same for any number of documents:

1. patterns of up to three lengths that fill a sequence are enumerated on a coarse grid,
2. non-negative least squares gives how often each pattern must repeat to use up the histogram,
3. the rounded repeats are filled with exact lengths, the last place with the longest that fits,
4. what is left is packed longest first, each sequence filled up with the longest that fits.

The pieces of each length are then numbered across all partitions, and a piece's number gives
its sequence and place by a lookup in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.lookup import stretches
from ledgerflow.llm.storage import written
from ledgerflow.llm.tokens import encoded
from ledgerflow.llm.words import slices

PIECES = "doc_id long, piece int, start long, length long, ids array<int>, block int, nth long"
SLOTS = "length long, first long, after long, sequence long, place long, copies long"
#: Steps of the coarse grid in a sequence, and lengths in a pattern.
GRID, PARTS = 128, 3


def least_squares(columns: np.ndarray, target: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """The non-negative x with the smallest ``|columns @ x - target|``, by the active-set method."""
    x = np.zeros(columns.shape[1])
    active = np.zeros(len(x), bool)
    for _ in range(rounds):
        gain = columns.T @ (target - columns @ x)
        gain[active] = -np.inf
        if gain.max(initial=-np.inf) <= 1e-7 * max(1, np.abs(target).max()):
            break
        active[gain.argmax()] = True
        while active.any():
            trial = np.zeros(len(x))
            trial[active] = np.linalg.lstsq(columns[:, active], target, rcond=None)[0]
            low = active & (trial <= 1e-9)
            if not low.any():
                x = trial
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x = x + step * (trial - x)
            active &= x > 1e-9
            x[~active] = 0
    return x


def patterns(units: int, parts: int, most: int | None = None) -> Iterator[tuple[int, ...]]:
    """All ways to write ``units`` as a sum of up to ``parts`` positive numbers, largest first."""
    for first in range(min(units, most or units), 0, -1):
        if first == units:
            yield (first,)
        elif parts > 1:
            yield from ((first, *rest) for rest in patterns(units - first, parts - 1, first))


class Plan:
    """Which sequence and place the n-th piece of each length gets.

    ``counts[n]`` is the number of pieces with n tokens; ``len(counts) - 1`` tokens fill a sequence.
    A slot says that the pieces of a ``length`` with numbers from ``first`` to ``after`` go into
    the sequences from ``sequence`` on, ``copies`` into each, beginning at ``place``.
    """

    def __init__(self, counts: np.ndarray):
        self.size, self.left = len(counts) - 1, counts.astype(np.int64).copy()
        self.used = np.zeros_like(self.left)
        self.sequences = 0
        self.slots: list[tuple[int, ...]] = []
        self._fit_patterns()
        while self.left.any():
            self._fill(self._fitting(self._longest(self.size)), None)

    def _fit_patterns(self) -> None:
        grid = max(1, -(-self.size // GRID))
        units = self.size // grid
        inner = self.left[:-1]
        known = np.bincount(-(-np.arange(len(inner)) // grid), inner, units + 1)[1 : units + 1]
        ways = [p for p in patterns(units, PARTS) if all(known[u - 1] for u in p)]
        if not ways:
            return
        columns = np.zeros((units, len(ways)))
        for i, way in enumerate(ways):
            np.add.at(columns[:, i], np.array(way) - 1, 1)
        repeats = np.rint(least_squares(columns, known)).astype(np.int64)
        for i in np.flatnonzero(repeats):
            times = int(repeats[i])
            while times > 0:
                chosen, room = Counter(), self.size
                for unit in ways[i][:-1]:
                    fits = self._longest(min(room, unit * grid), chosen)
                    if fits <= (unit - 1) * grid:
                        break
                    chosen[fits] += 1
                    room -= fits
                else:
                    if fits := self._longest(room, chosen):
                        chosen[fits] += 1
                        times -= self._fill(chosen, times)
                        continue
                break

    def _longest(self, room: int, taken: Counter | None = None) -> int:
        """The longest length up to ``room`` of which there is a piece besides those taken; 0 if none."""
        for length in np.flatnonzero(self.left[: room + 1])[::-1]:
            if not taken or self.left[length] > taken[length]:
                return int(length)
        return 0

    def _fitting(self, length: int) -> Counter:
        """This length and, again and again, as many as fit of the longest that fits."""
        chosen, room = Counter({length: 1}), self.size - length
        while room and (fits := self._longest(room, chosen)):
            copies = int(min(room // fits, self.left[fits] - chosen[fits]))
            chosen[fits] += copies
            room -= copies * fits
        return chosen

    def _fill(self, chosen: Counter, times: int | None) -> int:
        """Fill as many sequences with these lengths as there are pieces for, up to ``times``."""
        most = min(int(self.left[length]) // copies for length, copies in chosen.items())
        times, offset = min(most, times or most), 0
        for length, copies in chosen.items():
            first = int(self.used[length])
            self.used[length] += times * copies
            self.slots.append((length, first, int(self.used[length]), self.sequences, offset, copies))
            self.left[length] -= times * copies
            offset += length * copies
        self.sequences += times
        return times


def tokenized_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``size``.

    ``nth`` counts the pieces of one length within a ``block``, which is a task's output.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, bounds = encoded(batch.column("text"), content.value, end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // size)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = stretches(np.zeros_like(pieces), pieces)
            lengths = np.minimum(size, sizes[row] - piece * size)
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = seen[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(lengths, minlength=size + 1)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * size),
                    pa.array(lengths), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                    pa.array(np.full(len(row), block), pa.int32()), pa.array(nth),
                ],
                ["doc_id", "piece", "start", "length", "ids", "block", "nth"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Place all documents, each ended by ``end_id``, in as few sequences of ``size`` tokens as possible.

    ``tokenizer`` is the content of a tokenizer's file. Only documents longer than a sequence are
    cut. A null or empty text is its end alone; repeated rows are packed as often as they occur.
    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length``, ``ids``, ``sequence_id`` and ``offset``, its place in that sequence. No
    documents give no rows.
    """
    pieces = written(tokenized_pieces(documents, tokenizer, size, end_id), "pieces")
    in_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in in_block.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = Plan(counts)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")
    numbered = pieces.join(in_block.select("length", "block", before.alias("before")), ["length", "block"])
    number = F.col("before") + F.col("nth")
    slots = F.broadcast(documents.sparkSession.createDataFrame(plan.slots, SLOTS))  # a few for each length
    placed = numbered.withColumn("number", number).join(slots, "length").where("number >= first AND number < after")
    turn = F.expr("(number - first) DIV copies")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", (F.col("sequence") + turn).alias("sequence_id"),
        (F.col("place") + F.expr("(number - first) % copies") * F.col("length")).alias("offset"),
    )
