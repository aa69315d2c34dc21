"""Sales reports over canonical order lines: by day, week and product.

Every report is one hash aggregation (partial aggregation before the shuffle,
so a hot product or a busy day is combined map-side) followed by a sort. The
reports that need a window (daily change, rolling averages) aggregate to one row
per day first and only then apply the window, so the window never sees the fact
table. Sorting carries an explicit tie-break so results are deterministic.

Counting conventions, kept on purpose:

* ``no_of_orders`` and ``total_orders`` of the weekly report count order *lines*
  that carry an id (``count(order_id)``): a three-line order counts three times.
* ``total_orders`` of the product and daily summaries counts *distinct* id texts
  across channels: equal texts count once, ``007`` and ``7`` differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import round2


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _id_lines() -> Column:
    return F.count("order_id").cast("bigint")


def orders_per_day(lines: DataFrame) -> DataFrame:
    """Order lines with an id per sale day, busiest day first."""
    return (lines.groupBy("event_time").agg(_id_lines().alias("no_of_orders"))
            .orderBy(F.desc("no_of_orders"), F.asc("event_time")))


def revenue_per_product(lines: DataFrame) -> DataFrame:
    """Total revenue per product, highest first."""
    return (lines.groupBy("product").agg(_sum("revenue").alias("product_revenue"))
            .orderBy(F.desc("product_revenue"), F.asc("product")))


def quantity_per_product(lines: DataFrame) -> DataFrame:
    """Total units per product, highest first (defaulted, zero and negative units count as they are)."""
    return (lines.groupBy("product").agg(_sum("quantity").alias("quantity"))
            .orderBy(F.desc("quantity"), F.asc("product")))


def product_summary(lines: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per product, highest revenue first."""
    return (lines.groupBy("product")
            .agg(_sum("revenue").alias("total_revenue"), _sum("quantity").alias("total_quantity"),
                 F.count_distinct("order_id").cast("bigint").alias("total_orders"))
            .orderBy(F.desc("total_revenue"), F.asc("product")))


def daily_summary(lines: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per sale day, latest day first."""
    return (lines.groupBy("event_time")
            .agg(_sum("revenue").alias("total_revenue"), _sum("quantity").alias("total_quantity"),
                 F.count_distinct("order_id").cast("bigint").alias("total_orders"))
            .orderBy(F.desc("event_time")))


def week_start(day: Column) -> Column:
    """The Monday of a date's Monday-to-Sunday week."""
    return F.date_trunc("week", day).cast("date")


def weekly_summary(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Monday-to-Sunday totals of id-carrying lines, revenue and units; empty weeks are absent."""
    return _weekly(lines, F.col("event_time"), keys, _id_lines(), "revenue", "quantity")


def weekly_summary_of_days(daily_totals: DataFrame) -> DataFrame:
    """The weekly report from daily totals, which are far fewer than the lines."""
    return _weekly(daily_totals, F.col("date"), (), F.sum("daily_orders"), "daily_revenue", "daily_quantity")


def _weekly(rows: DataFrame, day: Column, keys: Sequence[str], orders: Column, revenue: str, quantity: str) -> DataFrame:
    return (rows.groupBy(*keys, week_start(day).alias("week_start"))
            .agg(orders.alias("total_orders"), _sum(revenue).alias("total_revenue"), _sum(quantity).alias("total_quantity"))
            .select(*keys, "week_start", F.date_add("week_start", 6).alias("week_end"),
                    "total_orders", "total_revenue", "total_quantity")
            .orderBy("week_start", *keys))


def daily_revenue_change(daily_totals: DataFrame) -> DataFrame:
    """Revenue per observed day and its change from the previous observed day.

    ``change_%`` is the change as a percentage of the *current* day's revenue,
    rounded to 2 decimals; null on the first day and when the day's revenue is 0.
    """
    w = Window.orderBy("date")
    change = F.col("daily_revenue") - F.lag("daily_revenue").over(w)
    return (daily_totals
            .select("date", F.col("daily_revenue").alias("revenue_per_day"), change.alias("change"))
            .withColumn("change_%", round2(F.try_divide(F.col("change"), F.col("revenue_per_day")) * 100))
            .orderBy("date"))


def rolling_7day_average(daily_totals: DataFrame, days: int = 7) -> DataFrame:
    """Mean line count and revenue over each observed day and up to six observed days before it."""
    w = Window.orderBy("date").rowsBetween(-(days - 1), 0)
    return (daily_totals
            .select("date",
                    round2(F.avg("daily_orders").over(w)).alias("rolling_avg_orders"),
                    round2(F.avg("daily_revenue").over(w)).alias("rolling_avg_revenue"))
            .orderBy("date"))


def approx_distinct_orders(lines: DataFrame, key: str, rsd: float = 0.03) -> DataFrame:
    """HyperLogLog++ estimate of distinct order-id texts per key value.

    One sketch per group is merged across partitions, so the cost is a single
    partial aggregation with no per-id shuffle; ``rsd`` is the target relative
    standard deviation. Groups whose lines carry no id give 0.
    """
    return lines.groupBy(key).agg(F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"))


def latest_order_lines(lines: DataFrame) -> DataFrame:
    """Each sale once: of an order sent again only the lines of its latest file, without repetitions.

    ``lines`` are canonical lines with ``file_name`` and ``received_at``. An order is a source
    and an order id; its latest file is the one received last, then the one with the greatest
    name. Lines without an order id all stay, because nothing tells a repeat from another sale.
    """
    columns = [c for c in lines.columns if c not in ("file_name", "received_at")]
    sent = F.struct("received_at", "file_name")
    # A number of its own makes each line without an order id an order, so one pass serves all lines.
    own = F.when(F.col("order_id").isNull(), F.monotonically_increasing_id())
    latest = F.max(sent).over(Window.partitionBy("source", "order_id", "own"))
    current = lines.withColumn("own", own).withColumn("latest", latest).where(sent == F.col("latest"))
    return current.select(*columns, "own").distinct().select(*columns)


def late_lines(lines: DataFrame, max_delay_days: int = 7) -> Column:
    """True for a line whose sale day is more than ``max_delay_days`` before its file arrived."""
    return F.col("event_time") < F.date_sub(F.to_date("received_at"), max_delay_days)


def late_order_lines(lines: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Late lines per channel and arrival day: count, revenue, oldest sale day and its delay.

    ``lines`` are canonical lines with their file's ``received_at``.
    """
    late = lines.where(late_lines(lines, max_delay_days)).withColumn("received_day", F.to_date("received_at"))
    return (late.groupBy("source", "received_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("late_lines"),
                 _sum("revenue").alias("late_revenue"),
                 F.min("event_time").alias("oldest_event_day"))
            .withColumn("max_delay_days", F.datediff("received_day", "oldest_event_day").cast("int")))
