"""Laws that must hold on the test tables (folder from TEST_DATA_DIR)."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import reports as RP
from ledgerflow.operators import series as SR
from ledgerflow.plans import jobs


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.01")


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_union_and_quality_counts_agree(spark, tables):
    lines = jobs.order_lines(spark, tables)
    quality = {r["source"]: r for r in jobs.ingest_quality_report(spark, tables).collect()}
    per_source = dict(lines.groupBy("source").count().collect())
    rejected = dict(jobs.rejected_order_lines(spark, tables).groupBy("source").count().collect())
    for source, q in quality.items():
        assert q["rows_kept"] == per_source.get(source, 0)
        assert q["rows_read"] == q["rows_kept"] + q["rejected_lines"] + q["bad_price"] + q["bad_date"]
        assert rejected.get(source, 0) + per_source.get(source, 0) == q["rows_read"]
    assert set(quality) == {"store", "market", "manual", "kiosk"}


def test_reports_share_one_revenue_total(spark, tables):
    lines = jobs.order_lines(spark, tables).cache()
    total = _total(lines, "revenue")
    for report, col in ((RP.weekly_summary(lines), "total_revenue"), (RP.daily_summary(lines), "total_revenue"),
                        (RP.revenue_per_product(lines), "product_revenue")):
        assert _total(report, col) == pytest.approx(total, rel=1e-9)
    weeks = RP.weekly_summary(lines)
    assert weeks.where(F.dayofweek("week_start") != 2).count() == 0


def test_series_laws(spark, tables):
    totals = jobs.daily_totals(spark, tables)
    series = jobs.daily_series(spark, tables)
    bounds = totals.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    assert series.count() == (bounds["hi"] - bounds["lo"]).days + 1
    filled = _total(jobs.gap_fill_audit(spark, tables), "filled_revenue") or 0.0
    assert _total(series, "daily_revenue") == pytest.approx(_total(totals, "daily_revenue") + filled, rel=1e-9)
    features = jobs.feature_completeness(spark, tables).first()
    assert features["n_columns"] == 32 and features["complete_rows"] == features["total_rows"]


def test_sparse_product_series_fill_gaps(spark, tables):
    lines = jobs.order_lines(spark, tables)
    totals = SR.daily_totals(lines, ["product"])
    audit = SR.gap_fill_audit(totals, ["product"])
    series = SR.daily_series(totals, ["product"])
    assert audit.count() > 0
    carried = audit.where(F.col("filled") == "carried").agg(F.max("day_in_gap")).first()[0]
    assert carried == 2
    assert series.count() == totals.count() + audit.count()


def test_approximate_distinct_counts_within_error(spark, tables):
    lines = jobs.order_lines(spark, tables)
    exact = RP.daily_summary(lines).select("event_time", "total_orders")
    approx = RP.approx_distinct_orders(lines, "event_time")
    both = exact.join(approx, "event_time")
    rel = both.select(F.when(F.col("total_orders") == 0, F.col("approx_orders") == 0).alias("zero_ok"),
                      ((F.col("approx_orders") - F.col("total_orders")) / F.col("total_orders")).alias("e"))
    stats = rel.agg(F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rms"), F.max(F.abs("e")).alias("worst")).first()
    assert stats["rms"] <= 0.05 and stats["worst"] <= 0.2
