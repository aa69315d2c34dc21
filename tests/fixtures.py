"""Small invented order exports (shapes of three channels) and their expected results.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import Feed

STORE = Feed("store", "store_orders")
MARKET = Feed("market", "market_lines", raw_text=True)
MANUAL = Feed("manual", "manual_orders")
KIOSK = Feed("kiosk", "kiosk_orders")

ALIASES = {
    "order_id": "order_id", "id": "order_id", "order_no": "order_id",
    "product": "product", "product_name": "product", "item": "product",
    "price": "price", "unit_price": "price", "cost": "price",
    "quantity": "quantity", "qty": "quantity", "units": "quantity",
    "created_at": "event_time", "timestamp": "event_time", "date": "event_time",
}

ARRIVAL = dt.datetime(2024, 3, 20, 2, 0)


def store_feed(spark: SparkSession) -> DataFrame:
    rows = [
        ("71", "Desk Lamp", "40", "2", "2024-02-28 09:00:00", "c1"),
        ("71", "Notebook", "5", "4", "2024-02-28 09:00:00", "c1"),
        ("72", " DESK LAMP ", "40", "1", "2024-03-03 18:30:00", "c2"),
    ]
    return spark.createDataFrame(
        [(*r, "store/f1.csv", ARRIVAL) for r in rows],
        "order_id string, product_name string, unit_price string, quantity string, created_at string, "
        "customer_id string, file_name string, received_at timestamp")


def market_feed(spark: SparkSession, extra_lines=()) -> DataFrame:
    lines = [
        "id,item,cost,qty,timestamp,user",
        "M1,Office Chair,1,250,2,03/04/2024 08:15 PM,u1",
        "M2,Notebook,5.00,6,15-03-2024 09:00,u2",
        "M3,Desk Lamp,40,1,2024/02/29 12:00,u1",
        "M4,Notebook,5,1,not a date,u3",
        *extra_lines,
        "",
        "   ",
    ]
    return spark.createDataFrame(
        [("market/f1.csv", i + 1, line, ARRIVAL) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string, received_at timestamp")


def manual_feed(spark: SparkSession) -> DataFrame:
    rows = [
        ("1", "notebook", "5", None, "4 mar 2024"),
        ("2", "desk lamp", None, "1", "4 mar 2024"),
        ("3", "office chair", "1200", "1", "15-03-24"),
    ]
    return spark.createDataFrame(
        [(*r, "manual/f1.csv", ARRIVAL) for r in rows],
        "order_no string, product string, price string, units string, date string, "
        "file_name string, received_at timestamp")


def feeds(spark: SparkSession) -> list[tuple[Feed, DataFrame]]:
    return [(STORE, store_feed(spark)), (MARKET, market_feed(spark)), (MANUAL, manual_feed(spark))]


# The union of the three feeds above, as canonical lines.
EXPECTED_LINES = sorted([
    ("71", "desk lamp", 40.0, "store", 2.0, dt.date(2024, 2, 28), 80.0),
    ("71", "notebook", 5.0, "store", 4.0, dt.date(2024, 2, 28), 20.0),
    ("72", "desk lamp", 40.0, "store", 1.0, dt.date(2024, 3, 3), 40.0),
    ("M1", "office chair", 1250.0, "market", 2.0, dt.date(2024, 3, 4), 2500.0),
    ("M2", "notebook", 5.0, "market", 6.0, dt.date(2024, 3, 15), 30.0),
    ("M3", "desk lamp", 40.0, "market", 1.0, dt.date(2024, 2, 29), 40.0),
    ("1", "notebook", 5.0, "manual", 1.0, dt.date(2024, 3, 4), 5.0),
    ("3", "office chair", 1200.0, "manual", 1.0, dt.date(2024, 3, 15), 1200.0),
])
