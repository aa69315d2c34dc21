"""Reading the order tables: channel feeds, header aliases and the channel registry.

Every table is one Parquet dataset under a tables folder, named after the
table. Feeds are read with an all-text schema: numbers and dates stay exactly as
the channel wrote them until the canonical projection types them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Canonical order-line columns that a header can map to, in output order.
CANONICAL_FIELDS = ("order_id", "product", "price", "quantity", "event_time")
# Columns a feed must supply; order_id and quantity have defaults.
REQUIRED_FIELDS = ("product", "price", "event_time")
# Columns every export carries about its delivery, not about the sale.
DELIVERY_COLUMNS = ("file_name", "received_at", "line_no")


@dataclass(frozen=True)
class Feed:
    """One sales channel: its label, the table holding its export and how to read it."""

    source: str
    table: str
    raw_text: bool = False
    day_first: bool = False


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column but the delivery columns to string (the all-text schema)."""
    return df.select(*[
        F.col(f"`{c}`") if c in DELIVERY_COLUMNS or isinstance(t, StringType)
        else F.col(f"`{c}`").cast("string").alias(c)
        for c, t in ((f.name, f.dataType) for f in df.schema.fields)
    ])


def read_feed(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The raw export of one channel, every data column as text."""
    return as_text(read_table(spark, tables_dir, feed.table))


def load_feeds(spark: SparkSession, tables_dir: str) -> list[Feed]:
    """The channel registry (``feed_sources``): a handful of rows, read on the driver."""
    rows = read_table(spark, tables_dir, "feed_sources").collect()
    return [Feed(r["source"], r["feed_table"], bool(r["raw_text"]), bool(r["day_first"]))
            for r in sorted(rows, key=lambda r: r["source"])]


def load_aliases(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Accepted header names (``column_aliases``): alias -> canonical column.

    A fixed table of a few rows that does not grow with the data, so it is read
    on the driver and drives a ``select``.
    """
    rows = read_table(spark, tables_dir, "column_aliases").collect()
    return {r["alias"].strip().lower(): r["canonical"] for r in rows}
