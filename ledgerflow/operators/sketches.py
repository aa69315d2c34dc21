"""Summaries of sales of a fixed size that merge over any days, products and batches of files.

A count of distinct orders or a median can't be added up from one day to the next. Sketches can:
one row per product and day holds a HyperLogLog sketch of its order ids and a KLL sketch of its
prices, and every report merges the rows it needs instead of reading the order lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.reports import week_start

SKETCH_SCHEMA = "product string, date date, orders binary, prices binary"

#: Columns of price levels, and the share of order lines whose price is not above each.
PRICE_LEVELS = {"low_price": 0.1, "median_price": 0.5, "high_price": 0.9}


def daily_sketches(lines: DataFrame) -> DataFrame:
    """The sketches ``orders`` and ``prices`` of canonical lines, per product and sale day."""
    return (lines.groupBy("product", F.col("event_time").alias("date"))
            .agg(F.hll_sketch_agg("order_id").alias("orders"), F.kll_sketch_agg_double("price").alias("prices")))


def merged_sketches(sketches: DataFrame, *keys: str | Column) -> DataFrame:
    """One row of sketches per key, as if made from all the lines behind the merged rows."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("orders").alias("orders"), F.kll_merge_agg_double("prices").alias("prices"))


def weekly_price_levels(sketches: DataFrame) -> DataFrame:
    """Per product and week: about how many orders held it, and its low, median and high price.

    Order counts have a relative standard error of 1.6 %. The share of lines at or below a price
    level is off by about 1.3 % at most; levels are prices that were paid, and exact for few lines.
    """
    weekly = merged_sketches(sketches, "product", week_start(F.col("date")).alias("week_start"))
    levels = [F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in PRICE_LEVELS.items()]
    return weekly.select("product", "week_start", F.hll_sketch_estimate("orders").alias("approx_orders"), *levels)


def weekly_distinct_orders(sketches: DataFrame) -> DataFrame:
    """About how many orders each week had; an order of several products or days counts once."""
    weekly = sketches.groupBy(week_start(F.col("date")).alias("week_start")).agg(F.hll_union_agg("orders").alias("orders"))
    return weekly.select("week_start", F.hll_sketch_estimate("orders").alias("approx_orders"))
