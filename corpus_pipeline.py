"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
it kept and the folder of tables, and returns a DataFrame; all but the last return the columns of
``documents``. ``run`` applies them to a folder's documents and writes each result as Parquet
before the next step reads it, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import mark_passages
from ledgerflow.llm.language import UNKNOWN, identify_languages, train_languages
from ledgerflow.llm.line_dedup import deduplicate_lines
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.storage import written
from ledgerflow.llm.tokens import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is less likely than not.

    If no document tells its language, none can be learned, and all with letters stay.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify_languages(docs, model)
    return known.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select(*_columns(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    rest = deduplicate_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return rest.select(*_columns(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates: of each group the document with the smallest id stays.

    Rows that repeat an id and its text are dropped, and so are those that repeat a text without an id.
    """
    copies = near_duplicates(docs, shingle=5, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id", "text"]).join(copies, "doc_id", "left_anti").select(*_columns(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    long = benchmark.where(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")) >= 10)  # shorter items would be sought as a whole
    return mark_passages(docs, long).where(F.size("hits") == 0).select(*_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048, end_id=0)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of a folder's documents, after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{name}`" for name in docs.columns]
