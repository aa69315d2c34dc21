"""The tables that the composite jobs write must equal the jobs of the same names."""

import os

import pytest

from ledgerflow.operators import ingest as IG
from ledgerflow.plans import jobs
from ledgerflow.session import shared_dir

FORECAST = {"series": "daily_series", "features": "time_series_features", "test_predictions": "test_predictions",
            "ma_forecast": "moving_average_forecast", "metrics": "regression_metrics"}
REPORTS = {"order_lines": "unified_order_lines", "daily_totals": "daily_totals", "weekly_summary": "weekly_summary",
           "daily_revenue_change": "daily_revenue_change"}


def _values(df):
    """All rows, with doubles rounded to what the order of summation can't change."""
    def plain(v):
        return float(f"{v:.8g}") + 0.0 if isinstance(v, float) else v
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", ["end_to_end", "forecast_backtest"])
def test_written_tables_equal_their_jobs(spark, tables_root, job):
    tables = os.path.join(tables_root, "sf0.001")
    home = os.path.join(shared_dir(spark).removeprefix("file:"), "ledgerflow", job)
    before = set(os.listdir(home)) if os.path.isdir(home) else set()
    summary = getattr(jobs, job)(spark, tables).collect()
    assert len(summary) == 1
    (run,) = set(os.listdir(home)) - before
    for name, same in (FORECAST | REPORTS if job == "end_to_end" else FORECAST).items():
        written, wanted = spark.read.parquet(os.path.join(home, run, name)), getattr(jobs, same)(spark, tables)
        assert written.columns == wanted.columns
        assert _values(written) == _values(wanted), name
    assert "_series" not in spark.read.parquet(os.path.join(home, run, "model")).columns
    if job == "end_to_end":
        rejected = spark.read.parquet(os.path.join(home, run, "quarantine"))
        assert rejected.columns == list(IG.REJECT_COLUMNS)
        assert _values(rejected.select(*IG.REPORT_COLUMNS)) == _values(jobs.rejected_order_lines(spark, tables))
        lines = rejected.where("reason = 'too_many_fields'").select("file_name", "line_no", "line")
        feed = spark.read.parquet(os.path.join(tables, "market_lines.parquet")).select("file_name", "line_no", "line")
        assert lines.join(feed, ["file_name", "line_no", "line"], "left_anti").isEmpty()
