import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ingest as IG
from ledgerflow.operators.harmonize import MissingColumnError, resolve_headers

from .conftest import rows
from .fixtures import ALIASES, ARRIVAL, EXPECTED_LINES, KIOSK, MARKET, STORE, feeds, market_feed


def _annotated(spark):
    return [IG.feed_rows_from(df, feed, ALIASES) for feed, df in feeds(spark)]


def test_three_feeds_give_the_canonical_lines(spark):
    lines = IG.unified_lines(_annotated(spark))
    assert lines.columns == list(IG.CANONICAL_COLUMNS)
    assert sorted(rows(lines)) == EXPECTED_LINES


def test_market_repair_and_quarantine(spark):
    # Made-up export lines: one that even repair cannot fix, one short line.
    extra = ["M5,Chair,1,250,2,03/04/2024 08:15 PM,u1,extra,more", "M6,Pen,15,200,03/04/2024"]
    fr = IG.feed_rows_from(market_feed(spark, extra), MARKET, ALIASES)
    kept = {r["order_id"]: r for r in IG.canonical_lines(fr.rows).collect()}
    assert kept["M1"]["price"] == 1250.0 and kept["M1"]["quantity"] == 2.0
    # A well-formed short line keeps 15 and 200 as two fields.
    assert kept["M6"]["price"] == 15.0 and kept["M6"]["quantity"] == 200.0
    rejected = rows(IG.rejected_rows(fr.rows).orderBy("line_no"), "line_no", "reason", "raw_price", "raw_date")
    assert rejected == [(5, "bad_date", "5", "not a date"), (6, "too_many_fields", None, None)]
    q = IG.quality_counts(fr.rows, "market").first().asDict()
    assert q == {"source": "market", "rows_read": 6, "blank_lines": 2, "rejected_lines": 1, "bad_price": 0,
                 "bad_date": 1, "rows_kept": 4, "default_quantity": 0, "nan_products": 0}


def test_quoted_fields_and_doubled_quotes(spark):
    lines = ['id,item,cost,qty,timestamp,user',
             'Q1,"Cable, Braided ""USB-C""","1,250,000",1,2024/01/02 10:00,u1']
    df = spark.createDataFrame([("m.csv", i + 1, x, ARRIVAL) for i, x in enumerate(lines)],
                               "file_name string, line_no bigint, line string, received_at timestamp")
    r = IG.canonical_lines(IG.feed_rows_from(df, MARKET, ALIASES).rows).first()
    assert r["product"] == 'cable, braided "usb-c"' and r["price"] == 1250000.0


def test_leftmost_header_wins_and_missing_columns(spark):
    m = resolve_headers([" Cost ", "price", "Item", "Date"], ALIASES)
    assert m["price"] == " Cost " and m["order_id"] is None and m["quantity"] is None
    with pytest.raises(MissingColumnError, match="price"):
        resolve_headers(["Item", "Date"], ALIASES)


def test_kiosk_feed_has_no_id_and_one_unit(spark):
    df = spark.createDataFrame(
        [("K1", "Mug", "10.00", "8.00", "2024-05-02 10:00", "T01", "k.csv", ARRIVAL),
         ("K1", None, "$5", "8.00", "2024-05-02 10:00", "T01", "k.csv", ARRIVAL),
         ("K2", "MUG", "10.00", "9.00", None, "T02", "k.csv", ARRIVAL)],
        "Receipt string, Item string, Cost string, Price string, Date string, Till string, "
        "file_name string, received_at timestamp")
    fr = IG.feed_rows_from(df, KIOSK, ALIASES)
    assert fr.mapping["price"] == "Cost"
    assert rows(IG.canonical_lines(fr.rows)) == [(None, "mug", 10.0, "kiosk", 1.0, dt.date(2024, 5, 2), 10.0)]
    assert sorted(rows(IG.rejected_rows(fr.rows), "reason", "raw_price")) == [("bad_date", "10.00"),
                                                                              ("bad_price", "$5")]


def test_missing_values_and_quantities(spark):
    df = spark.createDataFrame(
        [("1", None, "5", "two", "2024-01-02 10:00:00"), ("2", "x", "5", "0", "2024-01-02 10:00:00"),
         ("3", "x", "5", "-1", "2024-01-02 10:00:00"), ("NA", "x", "5", "", "2024-01-02 10:00:00"),
         ("5", "x", "N/A", "1", "2024-01-02 10:00:00")],
        "order_id string, product_name string, unit_price string, quantity string, created_at string")
    df = df.withColumn("file_name", F.lit("s.csv")).withColumn("received_at", F.lit(ARRIVAL))
    fr = IG.feed_rows_from(df, STORE, ALIASES)
    got = rows(IG.canonical_lines(fr.rows).orderBy("quantity"), "order_id", "product", "quantity")
    assert got == [("3", "x", -1.0), ("2", "x", 0.0), ("1", "nan", 1.0), (None, "x", 1.0)]
    assert IG.quality_counts(fr.rows, "store").first()["default_quantity"] == 2


def test_header_only_feed_is_empty_with_canonical_schema(spark):
    df = market_feed(spark).where(F.col("line_no") == 1)
    lines = IG.canonical_lines(IG.feed_rows_from(df, MARKET, ALIASES).rows)
    assert lines.count() == 0 and lines.columns == list(IG.CANONICAL_COLUMNS)


def test_raw_line_file_with_another_header_fails(spark):
    df = market_feed(spark)
    other = spark.createDataFrame([("market/f2.csv", 1, "order,item,cost,qty,timestamp,user", ARRIVAL)], df.schema)
    fr = IG.feed_rows_from(df.unionByName(other), MARKET, ALIASES, ["id", "item", "cost", "qty", "timestamp", "user"])
    with pytest.raises(Exception, match="different header line"):
        IG.canonical_lines(fr.rows).count()


def test_raw_line_feed_without_files_has_no_rows(spark):
    empty = market_feed(spark).where(F.lit(False))
    fr = IG.feed_rows_from(empty, MARKET, ALIASES)
    assert fr.headers == [] and IG.canonical_lines(fr.rows).count() == 0
    assert IG.quality_counts(fr.rows, "market").first()["rows_read"] == 0
