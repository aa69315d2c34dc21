"""Incremental ingestion of arriving export files, exactly once per file.

Exports arrive as files (rows sharing a ``file_name``). A job run takes the
feeds as they are now, keeps only the files not yet applied, and commits them
as one batch. Runs may repeat or stop at any point:

* every batch is written to a hidden staging folder (a name starting with
  ``_``, which Spark readers skip) and then renamed to its final name; on
  HDFS-like file systems the rename is atomic, so a batch is visible entirely
  or not at all;
* what has been applied is read back from the committed batches themselves, so
  there is no second ledger to fall out of step: a run that stopped before its
  rename left nothing visible and the next run simply does the batch again.

:class:`OrderLinesTable` is the canonical order-lines table with its quarantine
(rejected rows carry a ``reason``); :class:`DailyTotalsTable` keeps per-day
totals current by merging each batch's contribution into the previous version, and
:class:`DailySketchesTable` does so with sketches of each product's orders and prices.
A run finds the new files from their channels and names alone, so a run without any reads
no other column. Both tables need a file system with an atomic folder rename,
such as HDFS; plain object stores don't have one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ingest as IG
from ledgerflow.operators.harmonize import text_headers
from ledgerflow.operators import series as SR
from ledgerflow.operators import sketches as SK
from ledgerflow.sources.tables import Feed



# --------------------------------------------------------------------------- file system helpers

class _Fs:
    """Minimal Hadoop FileSystem access through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.root = self._path(root)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._path(self.root, name)

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.child(name))

    def rename(self, src: str, dst: str) -> bool:
        return self.fs.rename(self.child(src), self.child(dst))

    def numbered(self, prefix: str) -> list[int]:
        """Numbers n of the committed entries named ``{prefix}n`` under the root."""
        if not self.fs.exists(self.root):
            return []
        out = []
        for st in self.fs.listStatus(self.root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def staging(self) -> str:
        """The name of a new hidden folder."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.fs.mkdirs(self.child(name))
        return name

    def discard(self, staging: str) -> None:
        """Remove a hidden folder that this run made and doesn't commit."""
        self.fs.delete(self.child(staging), True)


# Channels may use the same file names, so a file is known by both.
FILE = ["source", "file_name"]
FILE_SCHEMA = "source string, file_name string"


def write_new_files(feeds: Sequence[tuple[Feed, DataFrame]], applied: DataFrame, path: str) -> DataFrame:
    """Write and return the channels and names of the files that aren't applied yet."""
    seen = reduce(DataFrame.union, [raw.select(F.lit(feed.source).alias("source"), "file_name") for feed, raw in feeds]).distinct()
    seen.join(applied, FILE, "left_anti").write.parquet(path)
    return applied.sparkSession.read.schema(FILE_SCHEMA).parquet(path)


def new_rows(feed: Feed, raw: DataFrame, new_files: DataFrame) -> DataFrame:
    """The rows of a feed's new files."""
    return raw.join(new_files.where(F.col("source") == feed.source).select("file_name"), "file_name", "left_semi")


# --------------------------------------------------------------------------- canonical lines

@dataclass
class StagedBatch:
    """A batch written to staging but not yet visible."""

    staging: str
    batch_id: int
    files: int


class OrderLinesTable:
    """Canonical order lines (and quarantined rows) committed one batch of files at a time."""

    PREFIX = "batch="

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._fs = _Fs(spark, root)

    def _rows(self) -> DataFrame | None:
        if not self._fs.numbered(self.PREFIX):
            return None
        return self.spark.read.parquet(self.root)

    def applied_files(self) -> DataFrame:
        """Channels and file names of the committed batches, from each batch's small manifest.

        The manifest sits in a ``_files`` folder inside the batch folder, so it is
        committed by the same rename and skipped by readers of the lines; reading
        it costs one row per file, not a scan of the table.
        """
        batches = self._fs.numbered(self.PREFIX)
        if not batches:
            return self.spark.createDataFrame([], FILE_SCHEMA)
        return self.spark.read.parquet(*[f"{self.root}/{self.PREFIX}{b}/_files" for b in batches])

    def lines(self) -> DataFrame:
        """The canonical order lines with their ``file_name``."""
        rows = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], IG.CANONICAL_SCHEMA + ", file_name string")
        return rows.where(F.col("reason").isNull()).select(*IG.CANONICAL_COLUMNS, "file_name")

    def quarantine(self) -> DataFrame:
        rows = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], "source string, file_name string, line_no bigint, reason string, "
                                                  "raw_price string, raw_date string, line string")
        return rows.where(F.col("reason").isNotNull()).select(*IG.REJECT_COLUMNS)

    def stage(self, feeds: Sequence[tuple[Feed, DataFrame]], aliases: Mapping[str, str]) -> StagedBatch | None:
        """Write the rows of not-yet-applied files to a hidden staging folder."""
        staging = self._fs.staging()
        new_files = write_new_files(feeds, self.applied_files(), f"{self.root}/{staging}/_files")
        files = new_files.count()
        if files == 0:
            self._fs.discard(staging)
            return None
        parts = [IG.ledger_rows(IG.feed_rows_from(new_rows(feed, raw, new_files), feed, aliases,
                                                  _headers(feed, raw)).rows) for feed, raw in feeds]
        reduce(DataFrame.unionByName, parts).write.mode("append").parquet(f"{self.root}/{staging}")
        done = self._fs.numbered(self.PREFIX)
        return StagedBatch(staging, (done[-1] + 1) if done else 0, files)

    def commit(self, staged: StagedBatch) -> None:
        """Make a staged batch visible with one rename."""
        if not self._fs.rename(staged.staging, f"{self.PREFIX}{staged.batch_id}"):
            raise RuntimeError(f"could not commit batch {staged.batch_id} under {self.root}")

    def ingest(self, feeds: Sequence[tuple[Feed, DataFrame]], aliases: Mapping[str, str]) -> int:
        """Apply every file not yet applied, as one atomic batch; returns the number of files."""
        staged = self.stage(feeds, aliases)
        if staged is None:
            return 0
        self.commit(staged)
        return staged.files


def _headers(feed: Feed, raw: DataFrame) -> list[str] | None:
    """A raw-line feed's header, read from every file visible so far (new or not)."""
    return text_headers(raw) if feed.raw_text else None


# --------------------------------------------------------------------------- daily summaries

class DailyTotalsTable:
    """Per-day totals kept current by merging each batch of new files into the last version.

    Each version folder holds ``totals`` (one row per day) and ``files`` (every
    file applied so far). A new version sums the previous totals and the batch's own by
    ``date``: days the batch touches grow, new days appear, others stay as they are.
    A subclass keeps another summary by giving its schema and how it is made and merged.
    """

    PREFIX = "version="
    SCHEMA = "date date, daily_orders bigint, daily_revenue double, daily_quantity double"

    def _summary(self, lines: DataFrame) -> DataFrame:
        """The summary of a batch's canonical lines."""
        return SR.daily_totals(lines)

    def _merged(self, summaries: DataFrame) -> DataFrame:
        """One row per key from the rows of the last version and of a batch."""
        return summaries.groupBy("date").agg(*[F.sum(m).alias(m) for m in SR.MEASURES])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._fs = _Fs(spark, root)

    def _latest(self) -> str | None:
        versions = self._fs.numbered(self.PREFIX)
        return f"{self.root}/{self.PREFIX}{versions[-1]}" if versions else None

    def totals(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.parquet(f"{latest}/totals")

    def applied_files(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], FILE_SCHEMA)
        return self.spark.read.parquet(f"{latest}/files")

    def merge(self, feeds: Sequence[tuple[Feed, DataFrame]], aliases: Mapping[str, str]) -> int:
        """Merge the files not yet applied; returns the number of files merged."""
        applied = self.applied_files()
        staging = self._fs.staging()
        new_files = write_new_files(feeds, applied, f"{self.root}/{staging}/batch_files")
        n = new_files.count()
        if n == 0:
            self._fs.discard(staging)
            return 0
        lines = [IG.canonical_lines(IG.feed_rows_from(new_rows(feed, raw, new_files), feed, aliases,
                                                      _headers(feed, raw)).rows) for feed, raw in feeds]
        both = self.totals().unionByName(self._summary(reduce(DataFrame.unionByName, lines)))
        self._merged(both).write.parquet(f"{self.root}/{staging}/totals")
        applied.unionByName(new_files).write.parquet(f"{self.root}/{staging}/files")
        versions = self._fs.numbered(self.PREFIX)
        if not self._fs.rename(staging, f"{self.PREFIX}{(versions[-1] + 1) if versions else 0}"):
            raise RuntimeError(f"could not commit a new version under {self.root}")
        return n


class DailySketchesTable(DailyTotalsTable):
    """Sketches of orders and prices per product and day, kept current in the same way.

    A file that arrives late changes the days of its sales, and the reports over
    :meth:`totals` need no order lines, however long the history is.
    """

    SCHEMA = SK.SKETCH_SCHEMA

    def _summary(self, lines: DataFrame) -> DataFrame:
        return SK.daily_sketches(lines)

    def _merged(self, summaries: DataFrame) -> DataFrame:
        return SK.merged_sketches(summaries, "product", "date")
