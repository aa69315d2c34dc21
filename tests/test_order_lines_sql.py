"""The Spark jobs against the DuckDB statement of the same rules, on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from ledgerflow.operators import order_lines_sql as SQL
from ledgerflow.plans import jobs

TABLES = ("store_orders", "market_lines", "manual_orders", "kiosk_orders")


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    yield con
    con.close()


def _same(spark_rows, duck_rows):
    assert len(spark_rows) == len(duck_rows)
    for a, b in zip(spark_rows, duck_rows):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)


@pytest.mark.parametrize("job,sql", [
    ("ingest_store_feed", SQL.STORE_ORDER_LINES_SQL), ("ingest_market_feed", SQL.MARKET_ORDER_LINES_SQL),
    ("ingest_manual_feed", SQL.MANUAL_ORDER_LINES_SQL), ("ingest_kiosk_feed", SQL.KIOSK_ORDER_LINES_SQL),
])
def test_feed_lines_match_sql(spark, tables, duck, job, sql):
    got = sorted(tuple(r) for r in getattr(jobs, job)(spark, tables).collect())
    want = sorted(duck.execute(sql).fetchall(), key=lambda r: tuple("" if v is None else v for v in r))
    got = sorted(got, key=lambda r: tuple("" if v is None else v for v in r))
    _same(got, want)


@pytest.mark.parametrize("job,sql", [
    ("weekly_summary", SQL.WEEKLY_SUMMARY_SQL), ("daily_totals", SQL.DAILY_TOTALS_SQL),
    ("daily_summary", SQL.DAILY_SUMMARY_SQL), ("orders_per_day", SQL.ORDERS_PER_DAY_SQL),
    ("product_summary", SQL.PRODUCT_SUMMARY_SQL), ("revenue_per_product", SQL.REVENUE_PER_PRODUCT_SQL),
    ("quantity_per_product", SQL.QUANTITY_PER_PRODUCT_SQL),
])
def test_reports_match_sql(spark, tables, duck, job, sql):
    got = [tuple(r) for r in getattr(jobs, job)(spark, tables).collect()]
    want = duck.execute(sql).fetchall()
    if job in ("product_summary", "revenue_per_product", "quantity_per_product"):
        got, want = sorted(got, key=lambda r: r[0]), sorted(want, key=lambda r: r[0])
    _same(got, want)
