"""Arriving files: exactly-once batches, merges and restartable streams, on fixture rows."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ingest as IG
from ledgerflow.operators import series as SR
from ledgerflow.plans.incremental import DailyTotalsTable, OrderLinesTable
from ledgerflow.streaming import orders as ST

from .conftest import rows
from .fixtures import ALIASES, EXPECTED_LINES, MARKET, feeds


def _second_file(spark):
    """The store feed again under a later file name (a re-sent export)."""
    fs = feeds(spark)
    store = fs[0][1].withColumn("file_name", F.lit("store/f2.csv")) \
        .withColumn("received_at", F.lit(dt.datetime(2024, 3, 21, 2)))
    return fs, [(fs[0][0], fs[0][1].unionByName(store)), *fs[1:]]


def test_order_lines_table_applies_each_file_once(spark):
    first, second = _second_file(spark)
    table = OrderLinesTable(spark, os.path.join(tempfile.mkdtemp(), "lines"))
    assert table.ingest(first, ALIASES) == 3
    assert table.ingest(first, ALIASES) == 0
    staged = table.stage(second, ALIASES)          # stops before its commit
    assert staged is not None and table.lines().count() == len(EXPECTED_LINES)
    assert table.ingest(second, ALIASES) == 1
    got = sorted(rows(table.lines().drop("file_name")))
    assert got == sorted(EXPECTED_LINES + [r for r in EXPECTED_LINES if r[3] == "store"])
    assert sorted(rows(table.quarantine(), "source", "reason")) == [("manual", "bad_price"), ("market", "bad_date")]


def test_channels_may_use_the_same_file_names(spark):
    store, market = ((feed, df.withColumn("file_name", F.lit("export.csv"))) for feed, df in feeds(spark)[:2])
    table = OrderLinesTable(spark, os.path.join(tempfile.mkdtemp(), "lines"))
    totals = DailyTotalsTable(spark, os.path.join(tempfile.mkdtemp(), "totals"))
    for current in ([store], [store, market], [store, market]):
        table.ingest(current, ALIASES)
        totals.merge(current, ALIASES)
    assert sorted(rows(table.lines().drop("file_name"))) == [r for r in EXPECTED_LINES if r[3] != "manual"]
    assert totals.totals().agg(F.sum("daily_revenue")).first()[0] == sum(r[6] for r in EXPECTED_LINES if r[3] != "manual")


def test_daily_totals_merge_equals_batch_totals(spark):
    first, second = _second_file(spark)
    table = DailyTotalsTable(spark, os.path.join(tempfile.mkdtemp(), "totals"))
    assert table.merge(first, ALIASES) == 3
    assert table.merge(first, ALIASES) == 0
    assert table.merge(second, ALIASES) == 1
    lines = IG.unified_lines([IG.feed_rows_from(df, f, ALIASES) for f, df in second])
    want = sorted(rows(SR.daily_totals(lines)))
    assert sorted(rows(table.totals())) == want


def test_streams_restart_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp()
    fs = feeds(spark)
    landing = {}
    for feed, df in fs:
        path = os.path.join(root, "landing", feed.source)
        df.write.partitionBy("file_name").parquet(path)
        landing[feed.source] = (feed, path, df.schema)

    def streams():
        out = []
        for feed, path, schema in landing.values():
            headers = ["id", "item", "cost", "qty", "timestamp", "user"] if feed == MARKET else None
            out.append(ST.annotated_stream(ST.read_landing(spark, path, schema), feed, ALIASES, headers))
        return out

    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        ST.start_order_ingest(streams(), f"{root}/lines", f"{root}/quarantine", f"{root}/ckpt").awaitTermination()
        ST.start_weekly_summary(ST.canonical_stream(streams()), f"{root}/weekly", f"{root}/ckpt_w") \
            .awaitTermination()
    shutil.copytree(f"{root}/lines/batch_id=0", f"{root}/lines/batch_id=99", ignore=lambda *_: ["_SUCCESS"])  # half-written
    lines = ST.read_ingested(spark, f"{root}/lines")
    assert sorted(rows(lines.select(*IG.CANONICAL_COLUMNS))) == EXPECTED_LINES
    assert sorted(rows(spark.read.parquet(f"{root}/quarantine"), "reason", "line"), key=str)[0][1].startswith("M4,")
    weekly = ST.latest_snapshot(spark, f"{root}/weekly").orderBy("week_start")
    assert rows(weekly, "total_orders", "total_revenue") == [(4, 180.0), (2, 2505.0), (2, 1230.0)]


@pytest.mark.parametrize("start", [ST.start_weekly_summary, ST.start_daily_totals])
def test_summary_streams_keep_their_small_state_in_few_partitions(spark, start):
    root = tempfile.mkdtemp()
    feed, df = feeds(spark)[0]
    df = df.withColumn("received_at", F.lit(dt.datetime(2024, 1, 1)))  # before all sales, so that no line is late
    df.write.parquet(f"{root}/landing")
    lines = ST.canonical_stream([ST.annotated_stream(ST.read_landing(spark, f"{root}/landing", df.schema), feed, ALIASES)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start(lines, f"{root}/out", f"{root}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in os.listdir(f"{root}/ckpt/state/0") if p.isdigit()]) <= 8
    assert not ST.latest_snapshot(spark, f"{root}/out").isEmpty()
