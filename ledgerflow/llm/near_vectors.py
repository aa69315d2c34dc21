"""Near-duplicate embeddings, by Euclidean locality-sensitive hashing.

Each table projects the normalised vectors on a few random directions and cuts the projections
into steps of one width, so near vectors often fall into the same bucket. Vectors of a bucket
are compared exactly. Large buckets are cut into blocks, and each pair of blocks is compared by
itself, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, smallest_reachable
from ledgerflow.llm.groups import whole_groups
from ledgerflow.llm.storage import written

#: At cosine 0.98 two vectors share the bucket of one table with probability 0.26, and at
#: least one of 26 with 0.9996; at right angles they share one with 0.00001.
TABLES, DIRECTIONS, WIDTH = 26, 12, 1.5
BLOCK = 1000


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    rows = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def buckets(rows: np.ndarray, tables: int) -> np.ndarray:
    """The bucket of each vector in each table, as 32-bit numbers."""
    rng = np.random.default_rng(rows.shape[1])
    directions = rng.normal(size=(rows.shape[1], tables * DIRECTIONS))
    steps = np.floor(rows @ directions / WIDTH + rng.random(tables * DIRECTIONS)).astype(np.int64).view(np.uint64)
    factors = rng.integers(1, 2**63, (tables, DIRECTIONS), np.uint64) | np.uint64(1)
    return ((steps.reshape(len(rows), tables, DIRECTIONS) * factors).sum(axis=2, dtype=np.uint64) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def link_bucket(
    table: int, cosine: float, ids: np.ndarray, sizes: np.ndarray, side: np.ndarray | None, rows: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Links within one block, or with ``side`` those between two.

    Returns for each vector how many it is linked with and the smallest id it can reach. A pair
    that an earlier table has brought together counts there alone.
    """
    a, b = np.nonzero(np.triu(rows @ rows.T >= cosine, 1))
    if side is not None:
        a, b = a[crossing := side[a] != side[b]], b[crossing]
    new = np.ones(len(a), bool)
    for earlier in range(table):
        new &= marks[a, earlier] != marks[b, earlier]
    links = np.bincount(a[new], sizes[b[new]], len(ids)) + np.bincount(b[new], sizes[a[new]], len(ids))
    return links.astype(np.int64), ids[smallest_reachable(len(ids), a, b)]


def near_vectors(vectors: DataFrame, cosine: float = 0.98, tables: int = TABLES) -> DataFrame:
    """Vectors with equal ``label`` whose cosine is at least ``cosine``, and the groups they form.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` it can reach by links, its own included) and ``kept`` (whether that is
    its own). Only vectors of equal length are compared. Those without an id or a label, and
    those that are null, empty, zero or hold null, NaN or infinite values, are linked with nothing.
    Equal vectors are compared as one, however many there are; rows with the same ``vec_id`` and
    vector are one.
    """
    values = F.col("embedding")
    able = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(values) > 0)
    able &= F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    kind, key = F.xxhash64("label", F.size(values)), F.xxhash64("label", values)
    usable = rows.where(able).select("vec_id", "embedding", kind.alias("kind"), key.alias("key"), F.xxhash64(F.lit(1), values).alias("key2"))
    same = ["kind", "key", "key2"]
    single = written(
        usable.groupBy(same).agg(F.min("vec_id").alias("first"), F.countDistinct("vec_id").alias("n"), F.any_value("embedding").alias("embedding")), "vectors"
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = np.diff(lists.offsets.to_numpy())
            for length in np.unique(lengths):
                own = pa.array(np.flatnonzero(lengths == length))
                found = buckets(unit_vectors(lists.take(own)), tables)
                marks = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * tables, pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("first").take(own), marks], ["first", "marks"])

    marked = written(single.select("first", "embedding").mapInArrow(place, "first long, marks array<int>"), "marks")
    placed = single.select("first", "kind").join(marked, "first").select("first", "kind", F.posexplode("marks").alias("table", "bucket"))
    bucket = ["kind", "table", "bucket"]
    shared = placed.groupBy(bucket).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = (
        placed.join(shared, bucket).withColumn("block", F.pmod(F.hash("first"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*bucket, "first", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).alias("side"))
    )
    full = dealt.join(single.select("first", "n", "embedding"), "first").join(marked, "first")
    task = [*bucket, "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, task):
            ids, sizes = group.column("first").to_numpy(), group.column("n").to_numpy()
            marks = group.column("marks").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            side = group.column("side").to_numpy() if group.column("low")[0] != group.column("high")[0] else None
            vectors = unit_vectors(group.column("embedding").combine_chunks())
            links, least = link_bucket(group.column("table")[0].as_py(), cosine, ids, sizes, side, vectors, marks)
            found = (links > 0) | (least != ids)
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, least)], ["a", "links", "b"])

    grouped = full.repartition(*task).sortWithinPartitions(*task, "first")
    links = written(grouped.mapInArrow(link, "a long, links long, b long"), "links")
    degrees = links.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b"))
    classes = (
        single.select(*same, "first", "n").join(degrees.withColumnRenamed("a", "first"), "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(*same, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    found = usable.select("vec_id", *same).join(classes, same).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
