"""Estimates of sales that ingestion drops for want of a valid price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_prices(lines: DataFrame) -> DataFrame:
    """Each product's most frequent price above 0 on each sale day; the highest of equally frequent ones."""
    times = lines.where("price > 0").groupBy("product", "event_time", "price").agg(F.count(F.lit(1)).alias("n"))
    return times.groupBy("product", "event_time").agg(F.max_by("price", F.struct("n", "price")).alias("price"))


def price_in_force(days: DataFrame, prices: DataFrame) -> DataFrame:
    """The last price of each ``product`` up to and on each ``event_time``, with its day as ``price_day``.

    An as-of join over days: both sides have one row per product and day at most, so no window
    sees more rows than a product has days, however well it sells.
    """
    known = F.when(F.col("price").isNotNull(), F.struct(F.col("event_time").alias("day"), "price"))
    both = days.join(prices, ["product", "event_time"], "full_outer").withColumn("known", known)
    last = F.last("known", ignorenulls=True).over(Window.partitionBy("product").orderBy("event_time"))
    return both.select("product", "event_time", last.alias("last")).select("product", "event_time", F.col("last.day").alias("price_day"), "last.price")


def recovered_lines(lines: DataFrame, unpriced: DataFrame) -> DataFrame:
    """``unpriced`` sales with the price their product last had, its day and the revenue at that price.

    Later sales never change an estimate. Sales of a product without an earlier price keep nulls.
    """
    asked = unpriced.select("product", "event_time").distinct()
    found = asked.join(price_in_force(asked, daily_prices(lines)), ["product", "event_time"])
    return unpriced.drop("price", "revenue").join(found, ["product", "event_time"], "left").select(
        "source", "file_name", "order_id", "product", "quantity", "event_time", "price_day", "price",
        (F.col("quantity") * F.col("price")).alias("revenue"))
