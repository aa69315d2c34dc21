"""Token ids of a corpus as ORC files for training.

ORC stores the ids in run-length encoded stripes that can be read in parallel. Each stripe has
row indexes and a Bloom filter on the document ids, so a reader that wants a few documents
skips the stripes and row groups without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import encoded
from ledgerflow.llm.words import slices

FILES = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
ORC = {
    "compression": "zstd", "orc.create.index": "true", "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.stripe.size": str(16 << 20),
}


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of all texts to a new folder, each followed by ``end_id``.

    ``tokenizer`` is the content of a tokenizer's file. Files and their rows are in ascending
    order of ``doc_id``, with rows without one first and rows with the same one ordered by text.
    A null or empty text is its end alone. Other columns aren't written.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, bounds = encoded(batch.column("text"), content.value, end_id)
            columns = [
                batch.column("doc_id"), pa.array(np.full(batch.num_rows, part), pa.int32()), pa.array(start + bounds[:-1]),
                pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
            ]
            start += int(bounds[-1])
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, FILES).write.options(**ORC).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    rows = spark.read.schema(FILES).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(before, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of a few documents, from the stripes that may hold them."""
    return spark.read.schema(FILES).orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")
