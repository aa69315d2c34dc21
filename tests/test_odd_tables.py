"""The jobs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import jobs


@pytest.fixture(scope="module")
def odd(tables_root):
    path = os.path.join(tables_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_ingestion_counts_add_up(spark, odd):
    quality = jobs.ingest_quality_report(spark, odd).collect()
    lines = dict(jobs.order_lines(spark, odd).groupBy("source").count().collect())
    for q in quality:
        assert q["rows_kept"] == lines.get(q["source"], 0)
        assert q["rows_read"] == q["rows_kept"] + q["rejected_lines"] + q["bad_price"] + q["bad_date"]


def test_reports_and_forecast_run_whole(spark, odd):
    lines = jobs.order_lines(spark, odd)
    total = lines.agg(F.sum("revenue")).first()[0]
    weekly = jobs.weekly_summary(spark, odd)
    assert weekly.agg(F.sum("total_revenue")).first()[0] == pytest.approx(total, rel=1e-9)
    assert jobs.product_summary(spark, odd).where(F.col("product").isNull()).count() == 0
    row = jobs.forecast_backtest(spark, odd).first()
    assert row["status"] in ("ok", "too_short_series", "too_few_model_rows")
    products = jobs.product_forecast_backtest(spark, odd)
    assert products.count() == lines.select("product").distinct().count()
