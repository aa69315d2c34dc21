"""Structured Streaming over arriving export files.

Each channel's export files arrive in a landing folder as Parquet with their
``file_name``, one by one or several whole exports in a file. Channels with many
small exports should bundle them, because each batch takes a limited number of files. The file
source picks files up oldest first, so batches follow arrival order; the same
narrow projection as batch ingestion makes every row canonical on arrival.

* :func:`start_order_ingest` appends canonical lines (with ``file_name`` and
  ``received_at``) and the quarantine of rejected rows to Parquet file sinks.
  The file sink commits each micro-batch through its own log, and the source
  offsets live in the checkpoint, so a stopped or failed query restarts where
  it left off with nothing lost or written twice.
* :func:`start_daily_totals` and :func:`start_weekly_summary` keep aggregates
  current in checkpointed state. After each micro-batch the complete, small
  result (one row per day or week) is written as a numbered snapshot; a
  replayed batch rewrites its own snapshot, so restarts never double count.
  Daily totals leave out lines more than a week late (reported separately);
  the weekly report keeps every line, so late lines update past weeks.
* :func:`start_sales_once` passes sales on without those that a channel sends again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.operators import ingest as IG
from ledgerflow.operators import reports as RP
from ledgerflow.operators import series as SR
from ledgerflow.sources.tables import Feed

SNAPSHOT_PREFIX = "batch_id="
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# A row per day or week needs few tasks, and each task of each batch opens a state store and reports on it.
SUMMARY_PARTITIONS = 8


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType,
                 max_files_per_trigger: int = 200) -> DataFrame:
    """A stream of the export files dropped into ``landing_dir`` (all columns as text)."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def annotated_stream(stream: DataFrame, feed: Feed, aliases: Mapping[str, str],
                     headers: Sequence[str] | None = None) -> DataFrame:
    """Annotated rows of a feed stream; a raw-line feed needs its ``headers`` given."""
    return IG.feed_rows_from(stream, feed, aliases, headers).rows


def canonical_stream(streams: Sequence[DataFrame]) -> DataFrame:
    """Canonical lines of annotated feed streams, with ``file_name`` and ``received_at``."""
    return reduce(DataFrame.unionByName,
                  [IG.canonical_lines(s, extra=("file_name", "received_at")) for s in streams])


def start_order_ingest(streams: Sequence[DataFrame], lines_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append canonical lines and quarantined rows to two Parquet tables, exactly once.

    Each batch is parsed once and written to a folder of its own in both tables. A batch
    that is repeated after a failure replaces its folders, so one checkpoint covers both.
    :func:`read_ingested` reads the tables while the stream runs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        lines = batch.where(F.col("reason").isNull()).select(*IG.CANONICAL_COLUMNS, "file_name", "received_at")
        rejected = batch.where(F.col("reason").isNotNull()).select(*IG.REJECT_COLUMNS)
        for table, path in ((lines, lines_dir), (rejected, quarantine_dir)):
            _snapshot_writer(path)(table, batch_id)
        batch.unpersist()

    ledger = reduce(DataFrame.unionByName, [IG.ledger_rows(s) for s in streams])
    return _start(ledger.writeStream.outputMode("append").foreachBatch(write), checkpoint_dir, available_now)


def _start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set ``key`` while a query is started; the query keeps the settings that it was started with."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _snapshot_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{SNAPSHOT_PREFIX}{batch_id}")
    return write


def _start_snapshots(result: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    spark = result.sparkSession
    partitions = min(SUMMARY_PARTITIONS, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    with _session_setting(spark, SHUFFLE_PARTITIONS, str(partitions)):
        return _start(result.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_dir)), checkpoint_dir, available_now)


def start_daily_totals(lines: DataFrame, out_dir: str, checkpoint_dir: str, max_delay_days: int = 7,
                       available_now: bool = True) -> StreamingQuery:
    """Daily totals of lines that are not late, as checkpointed state.

    The state holds one row per sale day. A watermark on the sale day is not
    used: a mis-keyed future date would advance it and drop genuine lines, and
    the lateness rule is relative to each file's arrival, which a filter states
    exactly.
    """
    on_time = lines.where(~RP.late_lines(lines, max_delay_days))
    return _start_snapshots(SR.daily_totals(on_time), out_dir, checkpoint_dir, available_now)


def start_weekly_summary(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """The weekly report as checkpointed state; late lines update their past week."""
    weekly = (lines.groupBy(RP.week_start(F.col("event_time")).alias("week_start"))
              .agg(F.count("order_id").cast("bigint").alias("total_orders"),
                   F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
                   F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_quantity"))
              .select("week_start", F.date_add("week_start", 6).alias("week_end"),
                      "total_orders", "total_revenue", "total_quantity"))
    return _start_snapshots(weekly, out_dir, checkpoint_dir, available_now)


def sales_once(lines: DataFrame, remembered: str = "90 days") -> DataFrame:
    """Canonical lines of a stream without those that repeat an earlier line of the same order.

    Lines are kept in state for the time ``remembered``, counted from when they are read, so files
    that come late or out of order lose nothing. A repeat after that time may pass again, and so
    does a line that the channel changed. Lines without an order id all pass and need no state.
    """
    with_id = lines.where(F.col("order_id").isNotNull()).select(*IG.CANONICAL_COLUMNS, F.current_timestamp().alias("read_at"))
    once = with_id.withWatermark("read_at", remembered).dropDuplicatesWithinWatermark(list(IG.CANONICAL_COLUMNS))
    return once.drop("read_at").unionByName(lines.where(F.col("order_id").isNull()).select(*IG.CANONICAL_COLUMNS))


def start_sales_once(lines: DataFrame, out_dir: str, checkpoint_dir: str, remembered: str = "90 days",
                     available_now: bool = True) -> StreamingQuery:
    """Append the lines of :func:`sales_once` to a Parquet table, to be read by :func:`read_ingested`.

    The state holds a row per order line of that time, more than memory can hold. So it is kept in
    RocksDB on the executors' disks, unless the session names another state store.
    """
    once = sales_once(lines, remembered)
    spark = lines.sparkSession
    with _session_setting(spark, STATE_STORE, spark.conf.get(STATE_STORE, None) or ROCKSDB):
        return _start(once.writeStream.outputMode("append").foreachBatch(_snapshot_writer(out_dir)), checkpoint_dir, available_now)


def _whole_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Numbers of the batches under ``out_dir`` that are completely written."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(st.getPath().getName()[len(SNAPSHOT_PREFIX):]) for st in fs.listStatus(root)
                  if st.getPath().getName().startswith(SNAPSHOT_PREFIX)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of a table that :func:`start_order_ingest` writes, without a batch that is being written."""
    return spark.read.parquet(*[f"{table_dir}/{SNAPSHOT_PREFIX}{i}" for i in _whole_batches(spark, table_dir)])


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent complete result written by a snapshot query."""
    return spark.read.parquet(f"{out_dir}/{SNAPSHOT_PREFIX}{_whole_batches(spark, out_dir)[-1]}")
