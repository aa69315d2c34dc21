"""Near-duplicate documents, by MinHash signatures and sequential Bayesian verification.

Documents whose signatures agree in a whole band are candidates. Their signatures are compared
batch by batch, and a pair is dropped as soon as the posterior probability that it is similar
enough falls below a chosen miss probability. Pairs that survive are confirmed on their full
sets of shingles.

Only links that can join components matter, so not all pairs of a group are compared. Documents
with equal sets are represented by one of them. Each other document is first compared with the
best hub of its bands, which joins most of a group. Where documents that share a band are still
apart, only those are compared that also have one of their rarest signature values in common, as
similar ones must. Pages of one template agree in frequent values alone, so they are left out.

Tables with a row per document are joined by sorting (hint ``merge``). Their compressed files are so small
that Spark would otherwise send all their rows through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.groups import whole_groups
from ledgerflow.llm.storage import written
from ledgerflow.llm.words import SPACES, mixed, slices, split_words

#: Bands of a signature and values in each: a pair with 85 % in common shares no band once in two million.
BANDS, ROWS = 25, 5
FACTORS, MASKS = (np.random.default_rng(seed).integers(1, 2**63, BANDS * ROWS, np.uint64) for seed in (2, 3))
#: Members that one copy of a hub is compared with.
SHARE = 500
#: Documents in a block; a task holds two blocks.
BLOCK = 1000
#: Likely links of a document that are tried at first. More follow while they lead to other components.
LIKELIEST = 8


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``size`` words, or of all its words if it has fewer."""
    words = split_words(texts, SPACES)
    parts = np.arange(1, 2 * size, 2, dtype=np.uint64)
    runs = np.zeros(max(0, len(words.hashes) - size + 1), np.uint64)
    for i in range(size):
        runs += mixed(words.hashes[i : i + len(runs)] + parts[i])
    runs = mixed(runs)
    for start, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        else:
            yield mixed(mixed(words.hashes[start:end] + parts[: end - start]).sum(keepdims=True, dtype=np.uint64))[: end - start]


def least_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function, mixed."""
    least = np.full(len(FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[i : i + 4096] ^ MASKS[:, None]) * FACTORS[:, None]).min(axis=1), out=least)
    return mixed(least)


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit key of the set (``key``, ``key2``) and its ``signature`` (16 bits a value)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, keys, signed = [], [], []
            for found in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(found))
                keys.append((found.sum(dtype=np.uint64), mixed(found).sum(dtype=np.uint64)))
                signed.append((least_hashes(found) >> np.uint64(48)).astype("<u2").tobytes())
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(signed, pa.binary())],
                ["doc_id", "n_shingles", "key", "key2", "signature"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, key long, key2 long, signature binary")


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest matches among ``compared`` values with which similarity is still possible.

    With fewer, the posterior probability (from a uniform prior) of at least ``similarity`` is
    under ``miss``.
    """
    total = 0.0
    for matches in range(compared + 1):
        total += comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if total >= miss:
            return matches
    return compared


def likely_pairs(pairs: DataFrame, signed: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs ``a``, ``b`` that the signatures don't rule out, with the number of ``matches``."""
    ends = [(n, least_matches(n, similarity, miss)) for n in range(BANDS, BANDS * ROWS + 1, BANDS)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, BANDS * ROWS) for c in ("left", "right"))
            alive, matches, start = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
            for end, least in ends:
                matches[alive] += (left[alive, start:end] == right[alive, start:end]).sum(axis=1)
                alive, start = alive[matches[alive] >= least], end
            found = pa.array(alive)
            yield pa.RecordBatch.from_arrays([batch.column("a").take(found), batch.column("b").take(found), pa.array(matches[alive])], ["a", "b", "matches"])

    signed = signed.select("doc_id", "signature")
    both = (
        pairs.join(signed.toDF("a", "left").hint("merge"), "a").join(signed.toDF("b", "right").hint("merge"), "b").select("a", "b", "left", "right")
    )
    return both.mapInArrow(compare, "a long, b long, matches long")


def confirmed_pairs(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs of ``a`` and its hub ``b`` that have ``percent`` of all their shingles in common.

    A hub's text is copied for every ``SHARE`` documents it is compared with, so a hub of many
    documents is spread over tasks. Each task holds one hub's set at a time.
    """
    parts = F.ceil(F.count("*") / SHARE)
    shared = pairs.groupBy("b").agg(parts.alias("parts")).where("parts > 1")
    dealt = pairs.join(shared, "b", "left").withColumn("part", F.pmod(F.xxhash64("a"), F.coalesce("parts", F.lit(1))))
    members = dealt.join(texts.toDF("a", "text").hint("merge"), "a").select("b", "part", "a", "text")
    hubs = dealt.select("b", "part").distinct().join(texts.toDF("b", "text").hint("merge"), "b").select("b", "part", F.lit(None).cast("long").alias("a"), "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = np.empty(0, np.uint64)
        for batch in slices(batches, "text"):
            found = []
            for a, b, own in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), shingle_sets(batch.column("text"), shingle), strict=True):
                if a is None:
                    hub = own
                    continue
                at = np.minimum(np.searchsorted(hub, own), len(hub) - 1)
                common = int((hub[at] == own).sum())
                if 100 * common >= percent * (len(hub) + len(own) - common):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    rows = members.unionByName(hubs).repartition("b", "part").sortWithinPartitions("b", "part", F.asc_nulls_first("a"))
    return rows.mapInArrow(confirm, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Groups of documents linked by having ``percent`` of their distinct shingles in common.

    Shingles are runs of ``shingle`` words between white space, with A-Z lower-cased; a text with
    fewer words is one shingle. Returns for each row ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` it is linked with over any number of links, or its own) and ``kept``
    (whether that is its own). Texts without words are linked with nothing. Rows with the same
    ``doc_id`` are one document; rows without one are kept and linked with nothing.
    """
    signed = written(signatures(documents, shingle), "signatures")
    able = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = able.groupBy("key", "key2").agg(F.min("doc_id").alias("first"))
    equal = able.select("doc_id", "key", "key2").join(classes, ["key", "key2"]).where("doc_id <> first")
    equal = written(equal.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(), "equal")

    single = able.join(equal.select(F.col("a").alias("doc_id")).hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("signature", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(BANDS)))
    banded = single.select("doc_id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    banded = written(banded.join(shared.select("band", "hub"), "band"), "bands")
    candidates = banded.select("doc_id").distinct()
    texts = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(candidates, "doc_id", "left_semi"), "texts")
    signed_few = written(single.join(candidates, "doc_id", "left_semi").select("doc_id", "signature"), "candidates")

    pairs = banded.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    likely = likely_pairs(pairs, signed_few, percent / 100, miss)
    best = likely.groupBy("a").agg(F.max_by("b", F.struct("matches", -F.col("b"))).alias("b"))
    tried = written(best, "tried")
    links = [written(confirmed_pairs(tried, texts, shingle, percent), "links")]

    joined = connected_components(links[0]).withColumnRenamed("node", "doc_id")
    placed = banded.join(joined.hint("merge"), "doc_id", "left").select("doc_id", "band", "hub", F.coalesce("component", "doc_id").alias("part"))
    links.append(written(_links_across(placed, texts, signed_few, shingle, percent, miss), "links"))

    groups = connected_components(reduce(DataFrame.union, [*links, equal])).withColumnRenamed("node", "doc_id")
    rows = signed.select("doc_id", "n_shingles").join(groups.hint("merge"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def rare_values(documents: DataFrame, shingle: int, rarest: int) -> DataFrame:
    """``doc_id``, ``part`` and each ``value`` of the signature that another document has and that is among the ``rarest``.

    If two signatures differ in fewer than ``rarest`` places, they have one of these values in common:
    both sort all values alike, by how many documents have them.
    """

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(len(FACTORS), dtype=np.uint64)
        for batch in slices(batches, "text"):
            found = np.concatenate([mixed(least_hashes(own) + places) for own in shingle_sets(batch.column("text"), shingle)])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(FACTORS), pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), lists], ["doc_id", "part", "values"])

    single = written(documents.select("doc_id", "part", "text").mapInArrow(values, "doc_id long, part long, values array<long>"), "values")
    rows = single.select("doc_id", "part", F.explode("values").alias("value"))
    frequent = rows.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("doc_id")
    placed = rows.join(frequent, "value").withColumns({"place": F.row_number().over(own.orderBy("n", "value")), "shared": F.count("*").over(own)})
    return placed.where(F.col("place") + BANDS * ROWS - F.col("shared") <= rarest).select("doc_id", "part", "value")


def _links_across(placed: DataFrame, texts: DataFrame, signed: DataFrame, shingle: int, percent: int, miss: float) -> DataFrame:
    """Links that join documents whose components (``part``) are still apart though they share a band.

    Groups are what rare values hold together. The largest part of a group is never compared with
    itself: blocks of the other documents are paired with all blocks.
    """
    apart = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    parts = written(placed.join(apart.select("band"), "band", "left_semi").select("doc_id", "part").distinct(), "apart")
    common = rare_values(parts.join(texts.hint("merge"), "doc_id"), shingle, BANDS * ROWS - least_matches(BANDS * ROWS, percent / 100, miss) + 1)
    shared = common.groupBy("value").agg(F.min("doc_id").alias("hub"), F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    group = connected_components(common.join(shared, "value").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))).toDF("doc_id", "group")
    heads = group.select(F.col("group").alias("doc_id"), "group")
    members = written(parts.join(group.union(heads).distinct().hint("merge"), "doc_id"), "groups")
    sizes = members.groupBy("group", "part").agg(F.count("*").alias("n"))
    main = sizes.groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("inner"), F.sum("n").alias("all"))
    outer, inner = (F.ceil(n / BLOCK).cast("int") for n in (F.col("all") - F.col("inner"), F.col("inner")))
    dealt = members.join(main, "group").withColumns({"outside": F.col("part") != F.col("main"), "outer": outer, "blocks": outer + inner})
    block = F.when(F.col("outside"), F.pmod(F.hash("doc_id"), "outer")).otherwise(F.col("outer") + F.pmod(F.hash("doc_id"), F.col("blocks") - F.col("outer")))
    others = F.sequence(F.lit(0), F.when(F.col("outside"), F.col("blocks")).otherwise(F.col("outer")) - 1)
    dealt = dealt.select("doc_id", "part", "group", "outside", block.alias("block"), F.explode(others).alias("other"))
    task = ["group", "low", "high"]
    dealt = dealt.select("doc_id", "part", "outside", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    bounds = [(n, least_matches(n, percent / 100, miss)) for n in range(BANDS, BANDS * ROWS + 1, BANDS)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, task):
            found = join_parts(rows.combine_chunks().to_batches()[0], shingle, percent, bounds)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    full = dealt.join(signed.hint("merge"), "doc_id").join(texts.hint("merge"), "doc_id").repartition(*task).sortWithinPartitions(*task, "doc_id")
    return full.mapInArrow(join, "a long, b long")


def join_parts(rows: pa.RecordBatch, shingle: int, percent: int, bounds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Confirmed links between these documents that join all parts which any link joins."""
    ids, part = rows.column("doc_id").to_numpy(), rows.column("part").to_numpy().copy()
    signed = np.frombuffer(b"".join(rows.column("signature").to_pylist()), "<u2").reshape(-1, BANDS * ROWS)
    sets = [*shingle_sets(rows.column("text"), shingle)]
    sizes = np.array([*map(len, sets)])
    links = []
    for own in np.flatnonzero(rows.column("outside").to_numpy(zero_copy_only=False)):
        matches, left, start = np.zeros(len(ids), np.int64), np.flatnonzero(part != part[own]), 0
        for end, least in bounds:
            matches[left] += (signed[left, start:end] == signed[own, start:end]).sum(axis=1)
            left, start = left[matches[left] >= least], end
        left, step = left[np.argsort(-matches[left], kind="stable")], LIKELIEST
        while len(left):
            tried, left, step = left[:step], left[step:], 4 * step
            elements = np.concatenate([sets[i] for i in tried])
            at = np.minimum(np.searchsorted(sets[own], elements), sizes[own] - 1)
            common = np.add.reduceat(sets[own][at] == elements, np.cumsum(sizes[tried]) - sizes[tried], dtype=np.int64)
            for i in tried[100 * common >= percent * (sizes[own] + sizes[tried] - common)]:
                if part[i] != part[own]:
                    links.append((int(ids[own]), int(ids[i])))
                    part[part == part[own]] = part[i]
            left = left[part[left] != part[own]]
    return links
