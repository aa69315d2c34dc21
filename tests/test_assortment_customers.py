"""Names, baskets, customers, missing prices and coherent forecasts against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import assortment as AS
from ledgerflow.operators import ingest as IG
from ledgerflow.operators.reconcile import coherent_forecasts
from ledgerflow.plans import jobs

from .conftest import rows


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, tables):
    return jobs.order_lines(spark, tables).collect()


def edits(a, b):
    """Insertions, deletions and replacements that turn one text into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def merged(counts):
    """Best match and merged name of each name, by comparing all pairs."""
    kept = {name: "".join(c for c in name if c.isalpha() or c.isdecimal()) for name in counts}
    best = {}
    for name in counts:
        found = []
        for other in counts:
            a, b = kept[name], kept[other]
            if other != name and a and b and re.sub(r"\D", "", a) == re.sub(r"\D", "", b) and edits(a, b) <= max(len(a), len(b)) // 10:
                if (-counts[other], other) < (-counts[name], name):
                    found.append((-counts[other], other))
        best[name] = min(found)[1] if found else None
    ends = {}
    for name in counts:
        end = name
        while best[end]:
            end = best[end]
        ends[name] = best[name], end
    return ends


def test_merged_product_names(spark, tables, lines):
    counts = Counter(r.product for r in lines if r.product != "nan")
    got = {r.product: r for r in jobs.merged_product_names(spark, tables).collect()}
    assert {name: (r.best_match, r.merged_product) for name, r in got.items()} == merged(counts)
    assert {name: r.lines for name, r in got.items()} == counts and any(r.best_match for r in got.values())


def test_names_with_few_edits_digits_and_chains(spark, tmp_path):
    counts = {
        "web cam": 5, "webcam": 5, "wireless mouse": 9, "wirelessmouze": 3, "wireles mouse": 4, "wirless mouze": 1, "usb hub 10 port": 3, "usb hub 11 port": 9,
        "usb-hub 10 portt": 1, "- -": 2, "!": 9, "ergonomic office chair": 7, "ergonomc ofice chair": 2, "rgonomic office chai": 2, "ergonomic chair office": 1, "Écran plat 27": 1, "cran plat 27 x": 1,
    }
    made = spark.createDataFrame([(name, 1.0) for name, n in counts.items() for _ in range(n)], "product string, revenue double")

    def saved(table, name):
        table.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    got = {r.product: (r.best_match, r.merged_product) for r in AS.merged_product_names(made, saved).collect()}
    assert got == merged(counts)


def test_products_bought_together(spark, tables, lines):
    orders = defaultdict(set)
    for r in lines:
        if r.order_id is not None and r.product != "nan":
            orders[r.source, r.order_id].add(r.product)
    total, need = len(orders), max(5, -(-len(orders) // 10_000))
    single = Counter(p for items in orders.values() for p in items)
    sets = Counter(s for items in orders.values() for n in range(2, len(items) + 1) for s in combinations(sorted(items), n))
    want = {s: n for s, n in sets.items() if n >= need}
    got = {tuple(r.products): r for r in jobs.products_bought_together(spark, tables).collect()}
    assert {s: r.orders for s, r in got.items()} == want
    for s, r in got.items():
        assert r.support == pytest.approx(r.orders / total) and r.lift == pytest.approx(r.support / np.prod([single[p] / total for p in s]))


def test_no_baskets_give_no_sets(spark):
    assert AS.products_bought_together(spark.createDataFrame([], "items array<string>")).count() == 0


def test_customer_retention(spark):
    made = [
        ("store", " a\t", dt.date(2024, 1, 31)), ("store", "a", dt.date(2024, 1, 2)), ("store", "a", dt.date(2024, 3, 1)), ("store", "b", dt.date(2024, 1, 5)),
        ("market", "a", dt.date(2023, 12, 5)), ("market", "a", dt.date(2024, 12, 5)), ("store", "GUEST", dt.date(2024, 1, 5)), ("store", "N/A", dt.date(2024, 1, 5)), ("store", None, dt.date(2024, 1, 5)),
    ]
    from ledgerflow.operators.customers import customer_retention
    got = customer_retention(spark.createDataFrame(made, "source string, customer string, event_time date"))
    assert sorted(rows(got)) == [
        ("market", dt.date(2023, 12, 1), 0, 1, 1, 1.0), ("market", dt.date(2023, 12, 1), 12, 1, 1, 1.0),
        ("store", dt.date(2024, 1, 1), 0, 2, 2, 1.0), ("store", dt.date(2024, 1, 1), 2, 1, 2, 0.5)]


def test_customers_of_the_tables(spark, tables):
    got = jobs.customer_retention(spark, tables)
    store = {r.customer_id.strip() for r in spark.read.parquet(f"{tables}/store_orders.parquet").where("customer_id IS NOT NULL").collect()} - {"GUEST"}
    first = {r.source: r.n for r in got.where("months_later = 0").groupBy("source").agg(F.sum("cohort_size").alias("n")).collect()}
    assert 0.95 * len(store) <= first["store"] <= len(store) and first["market"] > 0


def test_recovered_order_lines(spark, tables, lines):
    prices = defaultdict(Counter)
    for r in lines:
        if r.price > 0:
            prices[r.product, r.event_time][r.price] += 1
    got = jobs.recovered_order_lines(spark, tables).collect()
    ledger = IG.rejected_rows(IG.all_feed_rows(spark, tables)[0].rows)
    assert ledger.count() and len(got) > 20 and any(r.price for r in got)
    for r in got:
        days = [day for product, day in prices if product == r.product and day <= r.event_time]
        best = max(prices[r.product, max(days)].items(), key=lambda x: (x[1], x[0]))[0] if days else None
        assert (r.price_day, r.price, r.revenue) == ((max(days), best, best * r.quantity) if days else (None, None, None))
    unpriced = [f.rows.where("reason = 'bad_price' AND event_time IS NOT NULL AND product <> 'nan'").count() for f in IG.all_feed_rows(spark, tables)]
    assert len(got) == sum(unpriced)


def test_coherent_forecasts_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(1)
    for total in (50.0, -20.0, 400.0):
        base, weight = rng.normal(10, 15, 12), rng.uniform(0.5, 60, 13)
        made = [(False, i, float(b), float(w)) for i, (b, w) in enumerate(zip(base, weight[:12], strict=True))] + [(True, 12, total, float(weight[12]))]
        got = np.array([r.forecast for r in coherent_forecasts(spark.createDataFrame(made, "whole boolean, id int, base double, weight double")).orderBy("id").collect()])
        parts, base = got[:12], np.append(base, total)
        assert got.min() >= 0 and got[12] == pytest.approx(parts.sum())
        # At the optimum no small change of a part helps.
        slope = (parts - base[:12]) / weight[:12] + (got[12] - total) / weight[12]
        assert np.allclose(slope[parts > 0], 0, atol=1e-9) and (slope[parts == 0] > -1e-9).all()


def test_coherent_revenue_forecast(spark, tables, lines):
    got = {r.product: r for r in jobs.coherent_revenue_forecast(spark, tables).collect()}
    assert got.keys() == {None, *(r.product for r in lines)}
    assert {r.date for r in got.values()} == {max(r.event_time for r in lines) + dt.timedelta(days=1)}
    whole = got.pop(None)
    assert whole.forecast == pytest.approx(sum(r.forecast for r in got.values())) and min(r.forecast for r in got.values()) >= 0
