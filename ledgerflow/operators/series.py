"""Daily series: per-day totals, calendar alignment and gap filling.

The fact table is touched once, by a hash aggregation to one row per key and
day (partial aggregation first, so a product holding a third of all lines is
combined map-side). Everything after that sees one row per day.

Missing days are generated without a join: each observed day looks ahead to
the next observed day (``lead`` over a window partitioned by the keys) and
explodes the days in between. Generating rows keeps the window's partitioning by
key, so the feature windows that follow need no further shuffle.

``keys`` (for example ``["product"]``) makes every operator run one independent
series per key value; the default is a single series over all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("daily_orders", "daily_revenue", "daily_quantity")
FILL_CARRIED, FILL_ZERO = "carried", "zero"


def daily_totals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per observed sale day: id-carrying line count, revenue and units."""
    return (lines.groupBy(*keys, F.col("event_time").alias("date"))
            .agg(F.count("order_id").cast("bigint").alias("daily_orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("daily_revenue"),
                 F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("daily_quantity")))


def _with_gap_days(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each observed day plus the missing days up to the next observed day.

    ``gap_pos`` is 0 for the observed day and 1, 2, ... for the missing days
    after it; ``observed_date`` is the observed day the row was generated from.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    span = F.coalesce(F.datediff(F.lead("date").over(w), F.col("date")), F.lit(1))
    return (totals
            .withColumn("_span", span)
            .withColumn("gap_pos", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
            .drop("_span")
            .withColumnRenamed("date", "observed_date")
            .withColumn("date", F.date_add("observed_date", F.col("gap_pos"))))


def calendar_spine(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per calendar day from the first to the last observed day; missing days are null."""
    g = _with_gap_days(totals, keys)
    observed = F.col("gap_pos") == 0
    return g.select(*keys, "date", *[F.when(observed, F.col(m)).alias(m) for m in MEASURES])


def daily_series(totals: DataFrame, keys: Sequence[str] = (), carry_days: int = 2) -> DataFrame:
    """Gap-filled daily series: the first ``carry_days`` days of a gap repeat the last
    observed values, later gap days are 0. Counts become doubles."""
    g = _with_gap_days(totals, keys)
    return g.select(*keys, "date", *[_filled(F.col(m), carry_days).alias(m) for m in MEASURES])


def _filled(value: Column, carry_days: int) -> Column:
    return F.when(F.col("gap_pos") <= carry_days, value).otherwise(F.lit(0)).cast("double")


def gap_fill_audit(totals: DataFrame, keys: Sequence[str] = (), carry_days: int = 2) -> DataFrame:
    """The days the series invents: gap start, position in the gap, how filled, revenue given."""
    g = _with_gap_days(totals, keys).where(F.col("gap_pos") >= 1)
    return g.select(
        *keys, "date",
        F.date_add("observed_date", 1).alias("gap_start"),
        F.col("gap_pos").cast("int").alias("day_in_gap"),
        F.when(F.col("gap_pos") <= carry_days, F.lit(FILL_CARRIED)).otherwise(F.lit(FILL_ZERO)).alias("filled"),
        _filled(F.col("daily_revenue"), carry_days).alias("filled_revenue"),
    )


def series_profile(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First and last day, number of days, days with revenue above 0 and mean daily revenue."""
    aggs = [F.min("date").alias("first_date"), F.max("date").alias("last_date"),
            F.count(F.lit(1)).cast("bigint").alias("total_days"),
            F.count_if(F.col("daily_revenue") > 0).cast("bigint").alias("days_with_sales"),
            F.avg("daily_revenue").alias("mean_daily_revenue")]
    return series.groupBy(*keys).agg(*aggs) if keys else series.agg(*aggs)
