import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import ingest as IG
from ledgerflow.operators import reports as RP
from ledgerflow.operators import series as SR

from .conftest import rows
from .fixtures import ALIASES, feeds

D = dt.date


def _lines(spark):
    return IG.unified_lines([IG.feed_rows_from(df, feed, ALIASES) for feed, df in feeds(spark)])


def test_daily_reports(spark):
    lines = _lines(spark)
    totals = SR.daily_totals(lines).orderBy("date")
    assert rows(totals) == [(D(2024, 2, 28), 2, 100.0, 6.0), (D(2024, 2, 29), 1, 40.0, 1.0),
                            (D(2024, 3, 3), 1, 40.0, 1.0), (D(2024, 3, 4), 2, 2505.0, 3.0),
                            (D(2024, 3, 15), 2, 1230.0, 7.0)]
    # Order 71 has two lines: counted twice per day as lines, once as a distinct order.
    assert rows(RP.daily_summary(lines), "event_time", "total_orders")[-1] == (D(2024, 2, 28), 1)
    assert rows(RP.orders_per_day(lines))[:2] == [(D(2024, 2, 28), 2), (D(2024, 3, 4), 2)]
    change = rows(RP.daily_revenue_change(totals), "change", "change_%")
    assert change == [(None, None), (-60.0, -150.0), (0.0, 0.0), (2465.0, 98.4), (-1275.0, -103.66)]
    rolling = rows(RP.rolling_7day_average(totals), "rolling_avg_orders", "rolling_avg_revenue")
    assert rolling == [(2.0, 100.0), (1.5, 70.0), (1.33, 60.0), (1.5, 671.25), (1.6, 783.0)]


def test_weekly_and_product_reports(spark):
    lines = _lines(spark)
    assert rows(RP.weekly_summary(lines)) == [
        (D(2024, 2, 26), D(2024, 3, 3), 4, 180.0, 8.0),
        (D(2024, 3, 4), D(2024, 3, 10), 2, 2505.0, 3.0),
        (D(2024, 3, 11), D(2024, 3, 17), 2, 1230.0, 7.0)]
    assert rows(RP.product_summary(lines)) == [("office chair", 3700.0, 3.0, 2), ("desk lamp", 160.0, 4.0, 3),
                                               ("notebook", 55.0, 11.0, 3)]
    assert rows(RP.quantity_per_product(lines)) == [("notebook", 11.0), ("desk lamp", 4.0), ("office chair", 3.0)]
    assert rows(RP.revenue_per_product(lines))[0] == ("office chair", 3700.0)
    approx = dict(rows(RP.approx_distinct_orders(lines, "product")))
    assert approx == {"office chair": 2, "desk lamp": 3, "notebook": 3}


def test_gap_filling_and_spine(spark):
    totals = SR.daily_totals(_lines(spark))
    spine = SR.calendar_spine(totals).orderBy("date")
    assert spine.count() == (D(2024, 3, 15) - D(2024, 2, 28)).days + 1
    series = SR.daily_series(totals).orderBy("date")
    rev = {r["date"]: r["daily_revenue"] for r in series.collect()}
    assert rev[D(2024, 3, 1)] == 40.0 and rev[D(2024, 3, 2)] == 40.0
    assert rev[D(2024, 3, 5)] == 2505.0 and rev[D(2024, 3, 6)] == 2505.0
    assert all(rev[D(2024, 3, d)] == 0.0 for d in range(7, 15))
    assert sum(rev.values()) == 9005.0
    audit = SR.gap_fill_audit(totals)
    total_filled = audit.agg(F.sum("filled_revenue")).first()[0]
    assert total_filled == 9005.0 - 3915.0
    assert rows(audit.where(F.col("date") == D(2024, 3, 7)), "gap_start", "day_in_gap", "filled") == [
        (D(2024, 3, 5), 3, "zero")]
    prof = SR.series_profile(series).first()
    assert (prof["total_days"], prof["days_with_sales"]) == (17, 9)


def test_keyed_series_equal_one_run_per_key(spark):
    lines = _lines(spark)
    keyed = SR.daily_series(SR.daily_totals(lines, ["product"]), ["product"])
    for p in ("desk lamp", "notebook", "office chair"):
        alone = SR.daily_series(SR.daily_totals(lines.where(F.col("product") == p)))
        assert sorted(rows(keyed.where(F.col("product") == p).drop("product"))) == sorted(rows(alone))


def test_late_lines(spark):
    lines = _lines(spark).withColumn("received_at", F.lit(dt.datetime(2024, 3, 20, 2)))
    got = rows(RP.late_order_lines(lines).orderBy("source"))
    assert got == [("manual", D(2024, 3, 20), 1, 5.0, D(2024, 3, 4), 16),
                   ("market", D(2024, 3, 20), 2, 2540.0, D(2024, 2, 29), 20),
                   ("store", D(2024, 3, 20), 3, 140.0, D(2024, 2, 28), 21)]


def test_results_ignore_feed_order_and_partitioning(spark):
    parts = [IG.feed_rows_from(df, feed, ALIASES) for feed, df in feeds(spark)]
    forward = IG.unified_lines(parts)
    shuffled = IG.unified_lines(parts[::-1]).repartition(5)
    for report in (RP.weekly_summary, RP.product_summary, RP.daily_summary, RP.orders_per_day):
        assert rows(report(forward)) == rows(report(shuffled))
    a = SR.daily_series(SR.daily_totals(forward)).orderBy("date")
    b = SR.daily_series(SR.daily_totals(shuffled)).orderBy("date")
    assert rows(a) == rows(b)


def test_orders_sent_again_count_once(spark):
    """Order 1 comes again in a later file, with another price; lines without an id all stay."""
    data = [("1", 5.0, "a", 1, "f1"), ("1", 5.0, "a", 1, "f1"), ("1", 6.0, "a", 2, "f2"), ("1", 6.0, "a", 2, "f2"), ("1", 7.0, "a", 2, "f1"),
            ("1", 9.0, "b", 1, "f1"), (None, 3.0, "a", 1, "f1"), (None, 3.0, "a", 1, "f1")]
    lines = spark.createDataFrame(data, "order_id string, price double, source string, received_at int, file_name string")
    got = RP.latest_order_lines(lines)
    assert got.columns == ["order_id", "price", "source"]
    assert sorted(rows(got), key=str) == [("1", 6.0, "a"), ("1", 9.0, "b"), (None, 3.0, "a"), (None, 3.0, "a")]


def test_weekly_totals_of_products_add_up(spark):
    lines = _lines(spark)
    weekly = {r["week_start"]: r["total_revenue"] for r in RP.weekly_summary(lines).collect()}
    split = RP.weekly_summary(lines, ["product"])
    assert split.columns == ["product", "week_start", "week_end", "total_orders", "total_revenue", "total_quantity"]
    for week, total in weekly.items():
        assert sum(r["total_revenue"] for r in split.collect() if r["week_start"] == week) == total
    days = RP.weekly_summary_of_days(SR.daily_totals(lines))
    assert rows(days) == rows(RP.weekly_summary(lines))


def test_latest_order_lines_reads_the_lines_once(spark):
    row = ("1", "lamp", "store", "a.csv", "2024-01-05")
    columns = "order_id string, product string, source string, file_name string, received_at string"
    lines = spark.createDataFrame([row, row, (None, *row[1:]), (None, *row[1:])], columns)
    got = RP.latest_order_lines(lines)
    assert sorted(r.order_id or "" for r in got.collect()) == ["", "", "1"]
    assert got._jdf.queryExecution().sparkPlan().toString().count("Scan ") == 1
