"""Removal of lines that an earlier document already holds.

Line keys seen so far lie in sorted runs, grouped in levels like those of a log-structured
merge tree: every batch of documents adds one run of its new keys to the lowest level, and a
level that is full is merged into one run of the next. A batch therefore reads few runs, and a
key is rewritten only once per level. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import new_path

#: Stripped at both ends of a line before it is compared.
LINE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key", "key2"]


class LineRuns:
    """Keys of all lines seen so far.

    A run is a table of keys in buckets, each one sorted file, so that a batch is merged with it
    without dealing out or sorting the run again. ``fan_out`` is the number of runs at which a level is
    merged into the next one.
    """

    def __init__(self, spark: SparkSession, fan_out: int = 4):
        self.spark, self.fan_out = spark, fan_out
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def read(self, run: str) -> DataFrame:
        """The keys that are new in the run at this path."""
        return self.spark.table(_table(run)).where("NOT known")

    def write(self, keys: DataFrame, name: str) -> str:
        """Write rows with distinct keys as a run; rows that are ``known`` belong to an earlier one. Returns its path."""
        path = new_path(self.spark, name)
        with sorted_buckets(self.spark):
            rows = keys.repartition(self.buckets, *KEY).sortWithinPartitions(*KEY)
            rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(_table(path))
        return path

    def add(self, run: str) -> None:
        """Add a run of new keys, and merge the levels that are full."""
        self.levels[0].append(run)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan_out:
                keys = reduce(DataFrame.union, [self.read(run).select(*KEY, "known") for run in self.levels[level]])
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self.write(keys, f"lines-level{level + 1}"))
                self.levels[level] = []

    def mark(self, keys: DataFrame) -> DataFrame:
        """The keys with ``known``, whether a run holds them. They are merged with one run after another."""
        known = F.lit(False)
        for i, run in enumerate(run for level in self.levels for run in level):
            keys = keys.join(self.read(run).select(*KEY, F.lit(True).alias(f"_run{i}")), KEY, "left")
            known |= F.col(f"_run{i}").isNotNull()
        return keys.select(*KEY, "first", "last", known.alias("known"))


def _table(run: str) -> str:
    return run.rpartition("/")[2].replace("-", "_")


@contextmanager
def sorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Let Spark rely on the order of bucket files, which it looks at only with this setting."""
    setting = "spark.sql.legacy.bucketedTableScan.outputOrdering"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def deduplicate_batch(documents: DataFrame, runs: LineRuns, min_chars: int = 10) -> DataFrame:
    """Drop the batch's lines that ``runs`` or a smaller ``doc_id`` of the batch holds; add its keys to ``runs``.

    Lines end at a line feed. They are compared without white space at both ends and with A-Z
    lower-cased; shorter ones than ``min_chars`` code points always stay, and so do repetitions
    within the one document that keeps a line. Documents of all later batches must have larger
    ids. A null text counts as one empty line and stays null. Rows with the same ``doc_id`` are
    one document; those without one come last. Returns all columns, with the remaining lines as
    ``text``, and ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of these names.
    """
    lines = (
        documents.select(_order().alias("_order"), _row().alias("_row"), F.posexplode(_lines()).alias("position", "line"))
        .select("_order", "_row", "position", _line_key(F.col("line")).alias("line"))
        .where(F.length("line") >= min_chars)
        .select("_order", "_row", "position", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"))
    )
    keys = runs.mark(lines.groupBy(KEY).agg(F.min("_order").alias("first"), F.max("_order").alias("last")))
    run = runs.write(keys, "lines-level0")
    # Read as plain files here: Spark can split the rows of a very frequent line only if both sides are dealt out.
    repeated = documents.sparkSession.read.schema(keys.schema).parquet(run).where("known OR first < last")
    dropped = (
        lines.join(repeated, KEY).where(F.col("known") | (F.col("_order") > F.col("first")))
        .groupBy("_order", "_row").agg(F.collect_set("position").alias("_dropped"))
    )
    runs.add(run)
    return _without(documents, dropped)


def deduplicate_lines(documents: DataFrame, batches: int = 3, fan_out: int = 2, min_chars: int = 10) -> DataFrame:
    """Drop every line that a document with a smaller ``doc_id`` holds, as ``deduplicate_batch`` does.

    The documents pass in ``batches`` ranges of ``doc_id`` with about as many rows each.
    """
    shares = [i / batches for i in range(1, batches)]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else []
    cuts = sorted(set(cuts or []))
    runs = LineRuns(documents.sparkSession, fan_out)
    parts = []
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = documents
        if low is not None:
            batch = batch.where((F.col("doc_id") > low) | F.col("doc_id").isNull())
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        parts.append(deduplicate_batch(batch, runs, min_chars))
    return reduce(DataFrame.union, parts)


def _order() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def _row() -> Column:
    """Tells rows with the same id but other texts apart."""
    return F.xxhash64("text")


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(LINE_SPACE)), UPPER, LOWER)


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the lines at the ``_dropped`` positions."""
    rows = (
        documents.select(_order().alias("_order"), _row().alias("_row"), _lines().alias("_lines"), F.struct("*").alias("_document"))
        .join(dropped, ["_order", "_row"], "left")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n")
    made = {
        "text": F.when(F.col("_dropped").isNull(), F.col("_document.text")).otherwise(kept),
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long"),
    }
    columns = [F.col(f"_document.`{name}`") for name in documents.columns if name not in made]
    return rows.select(*columns, *[value.alias(name) for name, value in made.items()])
