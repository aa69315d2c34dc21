"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written

#: Links that one task contracts.
CHUNK = 1_000_000


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to size - 1 with links between a and b, the smallest node each can reach."""
    labels = np.arange(size)
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, before[b])
        np.minimum.at(labels, b, before[a])
        labels = labels[labels]
        if (labels == before).all():
            return labels


def connected_components(links: DataFrame) -> DataFrame:
    """For rows (a, b) of linked nodes: each one that can reach a smaller node, with the smallest it can reach.

    Returns ``node`` and ``component``. Tasks contract ``CHUNK`` links each to one link per node.
    A graph with more links then links all neighbours of a node to the smallest of them, first the
    larger ones and then the smaller ones, and is contracted again, until only stars around their
    smallest node are left. Links of a node to itself and repeated links count for nothing.
    """
    edges = written(links.where("a <> b").select("a", "b"), "edges")
    while (chunks := -(-edges.count() // CHUNK)) > 1:
        edges = written(_contracted(edges, chunks), "edges")
        if _stars(edges):
            return edges.distinct().toDF("node", "component")
        edges = written(_towards_smallest(edges), "edges")
    return written(_contracted(edges, 1), "edges").toDF("node", "component")


def _contracted(edges: DataFrame, chunks: int) -> DataFrame:
    """The links of each chunk as links from its nodes to the smallest node they reach there."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
        if ends:
            a, b = map(np.concatenate, zip(*ends, strict=True))
            nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
            least = smallest_reachable(len(nodes), places[: len(a)], places[len(a) :])
            linked = least != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[least[linked]])], ["a", "b"])

    return (edges.coalesce(1) if chunks == 1 else edges.repartition(chunks)).mapInArrow(contract, "a long, b long")


def _towards_smallest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller node that it is linked to, which is linked to no smaller one."""
    roles = (
        edges.distinct().select("a", F.lit(1).alias("down"), F.lit(0).alias("up"))
        .unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("down"), F.lit(1).alias("up")))
        .groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    )
    return roles.where("down > 1 OR (down > 0 AND up > 0)").isEmpty()
