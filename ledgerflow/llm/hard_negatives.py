"""Hard negatives for training embeddings: other-label vectors that score nearly as high as a positive.

Scores are exact integers, although matrices are multiplied in single precision. Vectors become
integers, and these their remainders by several small primes. Products of remainders are small
enough to be exact; the Chinese remainder theorem gives the signed score from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.groups import whole_groups
from ledgerflow.llm.storage import written

#: Sums of products stay below this, half of what is exact in single precision, so that rounding to a multiple is exact too.
EXACT = 2**23
#: Components that are multiplied at once; their products of remainders must sum to an exact number.
COLUMNS = 4096
#: Anchors and other vectors that one task compares, about, and anchors whose scores it holds at a time.
ANCHORS, ROWS, HELD = 4096, 16384, 128
#: A vector whose product with itself is larger takes no part: its scores might not fit into a long.
LARGEST = 2.0**62


def primes_for(columns: int, bound: float) -> list[int]:
    """The largest odd primes whose remainders can be multiplied exactly, with a product over twice the bound."""
    found, product = [], 1
    candidate = (2 * int((EXACT / min(columns, COLUMNS)) ** 0.5) - 1) | 1
    while product <= 2 * bound + 1:
        if all(candidate % i for i in range(3, int(candidate**0.5) + 1, 2)):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Exact remainders between -prime / 2 and prime / 2."""
    x = x - np.rint(x / x.dtype.type(prime)) * x.dtype.type(prime)
    half = prime // 2
    return x + ((x < -half).astype(x.dtype) - (x > half)) * x.dtype.type(prime)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers, as 64-bit integers."""
    bound = np.sqrt((left**2).sum(axis=1).max(initial=0) * (right**2).sum(axis=1).max(initial=0)) * 1.001
    primes = primes_for(left.shape[1], bound)
    digits: list[np.ndarray] = []
    for k, prime in enumerate(primes):
        a, b = (centred(np.fmod(x, prime), prime).astype(np.float32) for x in (left, right))
        rest = np.zeros((len(a), len(b)), np.float32)
        for i in range(0, a.shape[1], COLUMNS):
            rest = centred(rest + centred(a[:, i : i + COLUMNS] @ b[:, i : i + COLUMNS].T, prime), prime)
        for earlier, digit in zip(primes[:k], digits, strict=True):
            inverse = pow(earlier, -1, prime)
            rest = centred(centred(rest - digit, prime) * np.float32(inverse - prime * (2 * inverse > prime)), prime)
        digits.append(rest)
    total = np.zeros((len(left), len(right)), np.int64)
    for prime, digit in zip(reversed(primes), reversed(digits), strict=True):
        total = total * prime + digit.astype(np.int64)
    return total


def highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, best first; of equal ones the first."""
    at = np.arange(len(scores))
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return at[np.argsort(-scores[at], kind="stable")][:n]


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, scale: float = 256.0, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels that are not too good.

    Components become ``floor(scale * x)``. The positives of an anchor (a row for which ``anchor`` holds)
    are the ``positives`` other rows of its ``label`` with the highest inner products. Negatives have
    another label and a score from ``low`` to ``high`` percent of the positive's; the ``negatives`` highest
    are returned. Of equal scores the smaller ``vec_id`` comes first. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or a label take no part, and neither do vectors that are null, empty, too large
    for scores in a long, or hold null, NaN or infinite values. Only vectors of equal length are
    compared. Of several rows with one ``vec_id`` the one with the smallest label and vector counts.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.lit(scale) * x.cast("double"), F.lit(2.0)))
    able = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & (size < LARGEST))
    one = able.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = written(one.select("vec_id", F.xxhash64("row.label").alias("label"), "row.embedding"), "vectors")
    anchors = rows.where(anchor)
    groups = [max(1, -(-x.count() // most)) for x, most in ((anchors, ANCHORS), (rows, ROWS))]

    def best_positives(anchor_id: int, ids: np.ndarray, scores: np.ndarray, same: np.ndarray, asked: None) -> Iterator[tuple]:
        own = np.flatnonzero(same & (ids != anchor_id))
        for i in own[highest(scores[own], positives)]:
            yield None, None, ids[i], scores[i]

    def best_negatives(anchor_id: int, ids: np.ndarray, scores: np.ndarray, same: np.ndarray, asked: list[dict]) -> Iterator[tuple]:
        others = np.flatnonzero(~same)
        theirs = scores[others]
        for positive in asked:
            inside = np.flatnonzero((theirs >= -(-low * positive["score"] // 100)) & (theirs <= high * positive["score"] // 100))
            for i in others[inside[highest(theirs[inside], negatives)]]:
                yield positive["id"], positive["score"], ids[i], scores[i]

    found = _compared(rows, anchors.withColumn("asked", F.lit(None).cast("array<struct<id:long,score:long>>")), groups, scale, best_positives)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = found.withColumn("place", place).where(F.col("place") <= positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("asked"))
    chosen = written(anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors")

    found = _compared(rows, chosen, groups, scale, best_negatives)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _compared(rows: DataFrame, anchors: DataFrame, groups: list[int], scale: float, choose: Callable[..., Iterator[tuple]]) -> DataFrame:
    """What ``choose`` picks for each anchor from each group of rows: ``id`` and ``score``.

    Every block of anchors meets every group of rows in a task of its own, so tasks stay small
    whatever the number of rows, and none depends on how labels are spread.
    """
    number, parts = (F.pmod(F.hash("vec_id"), F.lit(n)) for n in groups)
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in groups]
    values = [F.size("embedding").alias("length"), "vec_id", "label", "embedding"]
    asked = anchors.select(number.alias("block"), every[1].alias("part"), F.lit(True).alias("anchor"), *values, "asked")
    others = rows.select(every[0].alias("block"), parts.alias("part"), F.lit(False).alias("anchor"), *values, F.lit(None).cast(anchors.schema["asked"].dataType).alias("asked"))
    task = ["length", "block", "part"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, task):
            ids, labels, is_anchor = (group.column(c).to_numpy() for c in ("vec_id", "label", "anchor"))
            whole = np.floor(scale * group.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64)).reshape(len(ids), -1)
            other, found = ~is_anchor, []
            wanted = np.flatnonzero(is_anchor)
            for held in (wanted[i : i + HELD] for i in range(0, len(wanted) if other.any() else 0, HELD)):
                questions = group.column("asked").take(pa.array(held)).to_pylist()
                for i, scores, question in zip(held, exact_products(whole[held], whole[other]), questions, strict=True):
                    found += [(ids[i], *x) for x in choose(ids[i], ids[other], scores, labels[other] == labels[i], question)]
            columns = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    dealt = asked.unionByName(others).repartition(*task).sortWithinPartitions(*task, "anchor", "vec_id")
    return dealt.mapInArrow(compare, "anchor_id long, positive_id long, positive_score long, id long, score long")
