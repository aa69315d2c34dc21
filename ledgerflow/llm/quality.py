"""Selection of documents that resemble a target set, by importance resampling.

Two generative models of hashed words and word pairs are counted, one of all documents and one
of the target set. A document's log ratio between them is its importance weight. Adding Gumbel
noise and keeping the largest sums draws documents in proportion to their weights, without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.lookup import sums
from ledgerflow.llm.storage import written
from ledgerflow.llm.words import SPACES, Words, mixed, slices, split_words

BINS, FEW = 1000, 10_000


def ngram_buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and of the pair that it ends, and the bounds of texts among the words.

    The first word of a text ends no pair; its pair's bucket is ``buckets``.
    """
    pairs = np.full(len(words.hashes), buckets, np.int64)
    if len(pairs):
        pairs[1:] = mixed(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) % np.uint64(buckets)
        pairs[words.first[:-1][np.diff(words.first) > 0]] = buckets
    return np.stack([(words.hashes % np.uint64(buckets)).astype(np.int64), pairs], axis=1), words.first


def importance_ratios(documents: DataFrame, target: DataFrame, buckets: int, target_texts: int, prior: float) -> np.ndarray:
    """Log ratio of each bucket's frequency in the target set and in all documents.

    At most about ``target_texts`` ids of ``target``, drawn by hash, are looked up. The target's
    model starts from ``prior`` counts at the frequency in all documents; a bucket that is
    expected less often than that in the target set says nothing.
    """
    target = target.select(F.col("doc_id").alias("_id")).where("_id IS NOT NULL").distinct()
    share = min(1.0, target_texts / max(1, target.count()))
    drawn = target.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000).withColumn("wanted", F.lit(True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets + 1), np.int64)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), SPACES)
            found, first = ngram_buckets(words, buckets)
            wanted = np.repeat(batch.column("wanted").is_valid().to_numpy(zero_copy_only=False), np.diff(first))
            counts[0] += np.bincount(found.ravel(), minlength=buckets + 1)
            counts[1] += np.bincount(found[wanted].ravel(), minlength=buckets + 1)
        seen = np.flatnonzero(counts[0, :buckets])
        yield pa.RecordBatch.from_arrays([*map(pa.array, (seen, counts[0, seen], counts[1, seen]))], ["bucket", "n", "target"])

    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"), "left").select("text", "wanted")
    table = (
        texts.mapInArrow(count, "bucket long, n long, target long")
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("target").alias("target")).toArrow()
    )
    seen, n, wanted = (table.column(c).to_numpy() for c in ("bucket", "n", "target"))
    ratios = np.zeros(buckets + 1)
    if wanted.sum():
        expected = n * (wanted.sum() / n.sum())
        ratios[seen] = np.where(expected >= prior, np.log((wanted + prior) / (expected + prior)), 0)
    return ratios


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column without nulls, by counting ever narrower bins."""
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while True:
        inside = rows.where(value.between(low, high))
        width = (high - low) / BINS
        if low + width <= low:
            return high
        number = F.least(F.floor((value - low) / width), F.lit(BINS - 1))
        for number_, n in sorted(inside.groupBy(number.alias("bin")).count().collect(), reverse=True):
            if k <= n:
                break
            k -= n
        own = inside.where(number == number_)
        if n <= FEW:
            return sorted((r[0] for r in own.select(column).collect()), reverse=True)[k - 1]
        low, high = own.agg(F.min(value), F.max(value)).first()


def resample(
    documents: DataFrame, target: DataFrame, share: float,
    buckets: int = 1 << 18, target_texts: int = 20_000, prior: float = 5.0, seed: int = 0,
) -> DataFrame:
    """Draw ``share`` of the documents so that they resemble those whose ``doc_id`` is in ``target``.

    Returns ``doc_id``, ``log_ratio`` (the importance weight), ``draw`` (with noise) and ``kept``
    for each row. The noise depends on ``doc_id`` and ``seed`` alone, so a repeated run draws the
    same documents; rows that tie with the last one drawn are kept as well. A text that is null,
    or without words, has log ratio 0, and so has every text if the target set is empty.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(importance_ratios(documents, target, buckets, target_texts, prior))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = ngram_buckets(split_words(batch.column("text"), SPACES), buckets)
            weights = sums(ratios.value[found].sum(axis=1), first)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights)], ["doc_id", "log_ratio"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_ratio double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    drawn = written(weighed.withColumn("draw", F.col("log_ratio") - F.log(-F.log(uniform))), "weights")
    wanted = round(share * drawn.count())
    last = kth_largest(drawn, "draw", wanted) if wanted else float("inf")
    return drawn.withColumn("kept", F.col("draw") >= last)
