"""Mergeable sketches of orders and prices against exact results."""

import math
import os
import tempfile
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from ledgerflow.operators import sketches as SK
from ledgerflow.plans import jobs
from ledgerflow.plans.incremental import DailySketchesTable

from .conftest import rows
from .fixtures import ALIASES, feeds

LINES = "order_id string, product string, price double, event_time date"


def monday(day):
    return day - timedelta(days=day.weekday())


def test_days_merge_into_weeks(spark):
    lines = [(str(i % 7), "lamp", float(i), date(2024, 1, 1 + i % 7)) for i in range(1, 21)]
    lines += [("1", "desk", 5.0, date(2024, 1, 2)), (None, "sofa", 9.0, date(2024, 1, 8)), (None, None, 4.0, date(2024, 1, 8))]
    daily = SK.daily_sketches(spark.createDataFrame(lines, LINES))
    assert sorted(rows(SK.weekly_price_levels(daily)), key=str) == sorted([
        ("lamp", date(2024, 1, 1), 7, 2.0, 10.0, 18.0),
        ("desk", date(2024, 1, 1), 1, 5.0, 5.0, 5.0),
        ("sofa", date(2024, 1, 8), 0, 9.0, 9.0, 9.0),
        (None, date(2024, 1, 8), 0, 4.0, 4.0, 4.0),
    ], key=str)
    assert sorted(rows(SK.weekly_distinct_orders(daily))) == [(date(2024, 1, 1), 7), (date(2024, 1, 8), 0)]


def test_without_lines_there_are_no_weeks(spark):
    daily = SK.daily_sketches(spark.createDataFrame([], LINES))
    assert rows(SK.weekly_price_levels(daily)) == [] == rows(SK.weekly_distinct_orders(daily))


def test_table_counts_files_once_and_late_ones_too(spark):
    table = DailySketchesTable(spark, os.path.join(tempfile.mkdtemp(), "sketches"))
    assert rows(SK.weekly_distinct_orders(table.totals())) == []
    current = feeds(spark)
    late = [(feed, raw.withColumn("file_name", F.lit("again.csv"))) for feed, raw in current[:1]]
    for visible, new in ((current[1:], 2), (current, 1), (current, 0), (late, 1)):
        assert table.merge(visible, ALIASES) == new
    assert sorted(rows(SK.weekly_distinct_orders(table.totals()))) == [
        (date(2024, 2, 26), 3), (date(2024, 3, 4), 2), (date(2024, 3, 11), 2)]


def test_weekly_prices_are_near_exact_ones(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    prices, orders = defaultdict(list), defaultdict(set)
    for order, product, price, day in rows(jobs.order_lines(spark, tables), "order_id", "product", "price", "event_time"):
        prices[product, monday(day)].append(price)
        orders[product, monday(day)] |= {order} - {None}
    got = rows(jobs.product_weekly_prices(spark, tables))
    assert {r[:2] for r in got} == set(prices) and len(got) == len(prices)
    for product, week, count, *levels in got:
        paid = sorted(prices[product, week])
        assert abs(count - len(orders[product, week])) <= 0.08 * len(orders[product, week])
        for level, share in zip(levels, SK.PRICE_LEVELS.values(), strict=True):
            low, high = (paid[min(len(paid) - 1, max(0, math.ceil(s * len(paid)) - 1))] for s in (share - 0.03, share + 0.03))
            assert low <= level <= high
