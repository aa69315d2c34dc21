"""Forecasts of parts and their total that add up.

Forecasts made for each product and for all sales together disagree. The coherent ones are those that
change them least, where a series that varies more may be changed more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import series as SR


def series_with_total(totals: DataFrame, key: str) -> DataFrame:
    """Daily series of each ``key`` and of all together (``whole``, with an empty key), with 0 on days without lines.

    All series run to the last day of any.
    """
    last = totals.agg(F.max("date")).first()[0]
    parts = totals.select(F.lit(False).alias("whole"), key, "date", *SR.MEASURES)
    sums = [F.sum(measure).alias(measure) for measure in SR.MEASURES]
    whole = totals.groupBy("date").agg(*sums).select(F.lit(True).alias("whole"), F.lit("").alias(key), "date", *SR.MEASURES)
    both = parts.unionByName(whole)
    ends = both.select("whole", key).distinct().select("whole", key, F.lit(last).cast("date").alias("date"), *[F.lit(0).cast(both.schema[m].dataType).alias(m) for m in SR.MEASURES])
    complete = both.unionByName(ends).groupBy("whole", key, "date").agg(*sums)
    return SR.daily_series(complete, ["whole", key], carry_days=0)


def coherent_forecasts(forecasts: DataFrame) -> DataFrame:
    """Add ``forecast``: the values from 0 on whose parts sum to the whole and that are nearest to ``base``.

    ``forecasts`` has one row with ``whole`` and one per part, with ``base`` and ``weight`` (above 0); the
    squared changes over the weights have the least sum. The solution takes ``rate * weight`` from each
    part, or all it has, and gives ``rate * weight`` to the whole. Each round finds the rate for the parts
    that would keep something, by one aggregation. The rate only grows, so it is final when their number stays.
    """
    rate, kept = float("-inf"), -1
    while True:
        keeps = ~F.col("whole") & (F.col("base") > F.lit(rate) * F.col("weight"))
        sign = F.when(F.col("whole"), -1.0).when(keeps, 1.0).otherwise(0.0)
        found = forecasts.agg(F.sum(sign * F.col("base")).alias("excess"), F.sum(F.abs(sign) * F.col("weight")).alias("weight"), F.count_if(keeps).alias("kept")).first()
        if found["kept"] == kept or not found["weight"]:
            break
        rate, kept = found["excess"] / found["weight"], found["kept"]
    part = F.when(~F.col("whole"), F.greatest(F.lit(0.0), F.col("base") - F.lit(rate) * F.col("weight")))
    total = forecasts.agg(F.coalesce(F.sum(part), F.lit(0.0))).first()[0]
    return forecasts.withColumn("forecast", F.coalesce(part, F.lit(total)))
