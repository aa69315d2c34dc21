"""Time-series features of a dense daily series (one row per day and key).

All features are window functions over ``partitionBy(*keys).orderBy("date")``;
the frames are ROWS frames, which on a dense series are days. Nothing here sees
the fact table: the input has one row per day, so a partition holds at most the
number of days of one key's history.

Output: the four series columns, then ``day_index`` and the calendar columns,
the eight lags, the nine rolling columns, ``ema_revenue_7``, the two change
columns and ``revenue_trend_7d`` (32 columns for one series). No value is null,
NaN or infinite.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = (1, 2, 3, 7)
ROLLING_WINDOWS = (3, 7, 14)
EMA_SPAN = 7
TREND_DAYS = 7

CALENDAR_COLUMNS = ("day_index", "day_of_week", "day_of_month", "month",
                    "is_weekend", "is_month_start", "is_month_end")
LAG_COLUMNS = tuple(c for k in LAGS for c in (f"lag_revenue_{k}", f"lag_orders_{k}"))
ROLLING_COLUMNS = tuple(c for w in ROLLING_WINDOWS for c in
                        (f"rolling_mean_revenue_{w}", f"rolling_std_revenue_{w}", f"rolling_mean_orders_{w}"))
FEATURE_COLUMNS = ("date", "daily_orders", "daily_revenue", "daily_quantity", *CALENDAR_COLUMNS,
                   *LAG_COLUMNS, *ROLLING_COLUMNS, "ema_revenue_7", "revenue_change_1d",
                   "revenue_pct_change_1d", "revenue_trend_7d")
INT_COLUMNS = frozenset(CALENDAR_COLUMNS)

# Rows per block of the exponential average (see ``ema``); 0.75**-63 stays well
# inside double range, so the in-block weights lose no precision.
EMA_BLOCK_ROWS = 64


def _w(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def zero_non_finite(c: Column) -> Column:
    """The value when finite, else 0 (catches null, NaN and both infinities)."""
    return F.when(F.abs(c) < F.lit(float("inf")), c).otherwise(F.lit(0.0))


def calendar_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Day position from 0 and calendar columns; weekday counts Monday as 0.

    Month start means day 1-5 and month end day 25 or later.
    """
    d = F.col("date")
    return series.select(
        "*",
        (F.row_number().over(_w(keys)) - 1).cast("int").alias("day_index"),
        F.weekday(d).cast("int").alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.month(d).cast("int").alias("month"),
        (F.weekday(d) >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) <= 5).cast("int").alias("is_month_start"),
        (F.dayofmonth(d) >= 25).cast("int").alias("is_month_end"))


def back_filled_lag(c: str, k: int, keys: Sequence[str]) -> Column:
    """``c`` from ``k`` rows earlier; the first ``k`` rows take the series' first value,
    and the whole column is 0 when the series has no more than ``k`` rows."""
    w = _w(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    first = F.first(c).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (F.when(n <= k, F.lit(0.0))
            .when(F.row_number().over(w) > k, F.lag(c, k).over(w))
            .otherwise(first)).cast("double")


def lag_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return series.select("*", *[back_filled_lag(src, k, keys).alias(f"lag_{name}_{k}") for k in LAGS
                                for name, src in (("revenue", "daily_revenue"), ("orders", "daily_orders"))])


def rolling_stats(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Means of revenue and orders and the sample deviation of revenue over each day
    and up to ``w - 1`` days before it; the deviation of a single value is 0."""
    cols = []
    for days in ROLLING_WINDOWS:
        frame = _w(keys).rowsBetween(-(days - 1), 0)
        cols += [F.avg("daily_revenue").over(frame).alias(f"rolling_mean_revenue_{days}"),
                 F.coalesce(F.stddev_samp("daily_revenue").over(frame), F.lit(0.0))
                 .alias(f"rolling_std_revenue_{days}"),
                 F.avg("daily_orders").over(frame).alias(f"rolling_mean_orders_{days}")]
    return series.select("*", *cols)


def ema(series: DataFrame, value: str, out: str, keys: Sequence[str] = (), span: int = EMA_SPAN,
        block_rows: int = EMA_BLOCK_ROWS) -> DataFrame:
    """Exponentially weighted average without bias adjustment, over the whole history.

    ``e[0] = x[0]`` and ``e[t] = (1 - a) e[t-1] + a x[t]`` with ``a = 2 / (span + 1)``.
    Spark SQL has no recursive window, so the recurrence is solved in closed form
    per block of ``block_rows`` days: a running sum inside each block gives the
    block's own contribution, and the first day of a block adds up what the ends
    of the blocks before it carry over. Blocks so old that their weight is below
    the smallest double are left out, so the result equals the recurrence up to
    rounding, at a cost in proportion to the number of days.
    """
    a = 2.0 / (span + 1.0)
    r = 1.0 - a
    carry = r ** block_rows
    w = _w(keys)
    idx = F.row_number().over(w) - 1
    staged = series.select("*", idx.alias("__ema_idx"))
    staged = staged.select("*", F.floor(F.col("__ema_idx") / block_rows).alias("__ema_block"),
                           (F.col("__ema_idx") % block_rows).alias("__ema_pos"))
    # The first value enters with weight 1 instead of a.
    x = F.when(F.col("__ema_idx") == 0, F.col(value) / a).otherwise(F.col(value))
    in_block = Window.partitionBy(*keys, "__ema_block").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    local = F.lit(a) * F.pow(F.lit(r), F.col("__ema_pos")) * F.sum(x * F.pow(F.lit(r), -F.col("__ema_pos"))).over(in_block)
    staged = staged.select("*", local.alias("__ema_local"))
    blocks = ceil(log(5e-324) / log(carry))
    ends = [F.coalesce(F.lag("__ema_local", 1 + j * block_rows).over(w), F.lit(0.0)) * F.lit(carry ** j) for j in range(blocks)]
    staged = staged.select("*", F.when(F.col("__ema_pos") == 0, reduce(Column.__add__, ends)).alias("__ema_carry"))
    carried = F.first("__ema_carry").over(in_block)
    staged = staged.select("*", (F.pow(F.lit(r), F.col("__ema_pos") + 1) * carried + F.col("__ema_local")).alias(out))
    return staged.drop("__ema_idx", "__ema_block", "__ema_pos", "__ema_local", "__ema_carry")


def change_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Day-over-day change of revenue and its percentage of the *previous* day.

    Both are 0 on the first day; the percentage is 0 when the previous day is 0.
    """
    prev = F.lag("daily_revenue", 1).over(_w(keys))
    return series.select(
        "*",
        F.coalesce(F.col("daily_revenue") - prev, F.lit(0.0)).alias("revenue_change_1d"),
        F.coalesce((F.try_divide(F.col("daily_revenue"), prev) - 1) * 100, F.lit(0.0)).alias("revenue_pct_change_1d"))


def rolling_trend(series: DataFrame, keys: Sequence[str] = (), days: int = TREND_DAYS) -> DataFrame:
    """Least-squares slope of revenue over the day and the ``days - 1`` before it.

    With positions 0..days-1 the slope is ``sum((pos - mean_pos) * y) / sum((pos - mean_pos)^2)``,
    written out with ``lag``; 0 while fewer than ``days`` days exist.
    """
    w = _w(keys)
    centre = (days - 1) / 2.0
    denom = sum((p - centre) ** 2 for p in range(days))
    terms = [F.lit(p - centre) * F.lag("daily_revenue", days - 1 - p).over(w)
             for p in range(days) if p != centre]
    slope = sum(terms[1:], terms[0]) / F.lit(denom)
    return series.select("*", F.when(F.row_number().over(w) >= days, slope).otherwise(F.lit(0.0))
                         .alias("revenue_trend_7d"))


def time_series_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The 28 calendar, lag, rolling, smoothing, change and trend features of a daily series."""
    df = calendar_features(series, keys)
    df = lag_features(df, keys)
    df = rolling_stats(df, keys)
    df = ema(df, "daily_revenue", "ema_revenue_7", keys)
    df = change_features(df, keys)
    df = rolling_trend(df, keys)
    cols = [F.col(c) if c == "date" or c in INT_COLUMNS else zero_non_finite(F.col(c)).alias(c)
            for c in FEATURE_COLUMNS]
    return df.select(*keys, *cols)


def feature_completeness(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number of feature columns and of rows with no null in any of them."""
    cols = [c for c in features.columns if c not in keys]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return features.agg(F.lit(len(cols)).cast("int").alias("n_columns"),
                        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                        F.count_if(complete).cast("bigint").alias("complete_rows"))
