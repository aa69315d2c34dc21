"""Jobs that apply the corpus operators to whole tables of a folder.

Each takes a session and a folder with ``documents``, ``pages``, ``embeddings``, ``benchmark``
and ``labels`` as Parquet, and returns one row per document, page, vector or piece. Texts and
token ids are returned as checksums, so that results stay small and can be compared. Files of
tokenizers are read from the folder in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.class_model import score_texts, train_classes
from ledgerflow.llm.decontamination import mark_passages
from ledgerflow.llm.html_text import extract_text
from ledgerflow.llm.language import identify_languages, train_languages
from ledgerflow.llm.line_dedup import deduplicate_lines
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.near_vectors import near_vectors
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import resample
from ledgerflow.llm.quality_rules import RULES, apply_rules, ordered_rules, toxic_rule, toxic_words
from ledgerflow.llm.storage import new_path
from ledgerflow.llm.token_files import read_token_files, write_token_files
from ledgerflow.llm.tokens import checksums, tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is held out of learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def ids_crc32(column: str) -> Column:
    """Checksum of the token ids in a column."""

    def crc32(ids: pa.Array) -> pa.Array:
        return checksums(ids)

    return F.arrow_udf(crc32, "long")(column)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in training sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(table(spark, folder, "embeddings"), cosine=0.98)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document before and after lines that earlier documents hold are dropped."""
    documents = deduplicate_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return documents.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have 85 % of their runs of three words in common."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to resemble those labelled as good and not toxic, as many as their share of the labels."""
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    labels = table(spark, folder, "labels").select("doc_id", good.alias("good"))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.0
    return resample(table(spark, folder, "documents"), labels.where("good"), share)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document as they come back from ORC files."""
    path = new_path(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of those with a known one."""
    documents = table(spark, folder, "documents").withColumn("held_out", in_fold(4, 2))
    model = train_languages(documents.where("NOT held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of ten words of a benchmark item."""
    documents = mark_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["after"] - span["first"])
    return documents.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, by a class model of six sevenths of them."""
    documents = table(spark, folder, "documents").select("doc_id", in_fold(7, 2).alias("held_out"), "text")
    model, counts = train_classes(documents.where("NOT held_out"))
    return score_texts(documents, model, counts).withColumn("train_tokens", F.lit(model.total).cast("long"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetitions of each document, and whether it keeps all quality rules.

    One rule rejects toxic documents by words learned from ``labels``.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    words = [r.word for r in toxic_words(documents, table(spark, folder, "labels")).collect()]
    return apply_rules(documents, ordered_rules(documents, [*RULES, toxic_rule(words)])).drop("text")
