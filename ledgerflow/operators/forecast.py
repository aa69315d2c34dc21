"""Revenue forecasting and backtesting on the feature table.

The regression is an unregularised least-squares fit with an intercept on
standardised inputs (training mean, population deviation, 1 for a constant
input). When inputs are linearly dependent - common with few training days or
constant calendar flags - the solution with the smallest coefficient norm is
returned.

How it runs on Spark: the training rows are standardised with window
aggregates over each key's rows, then one ``groupBy(keys)`` sums the centred
cross products (the Gram matrix, 17x17, and X'y). That aggregation is
distributed and combined map-side, so its result has one row per key whatever
the number of rows. Each row is then solved by an eigen-decomposition
pseudo-inverse in ``mapInPandas``: per-row NumPy on a fixed-size matrix, with no
data rows in Python. Predictions join the one-row-per-key model back to the rows.

``keys`` selects one model per key value (for example per product); without
keys a single series is modelled. Internally an unkeyed series carries a
constant key column so that both cases share one plan.

Known property of the default inputs, kept on purpose: ``revenue_change_1d +
lag_revenue_1`` equals the target, so a full-rank fit is exact (target leakage).
``causal=True`` uses only inputs known before the day.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

from ledgerflow.functions.numbers import round2
from ledgerflow.operators.features import zero_non_finite

TARGET = "daily_revenue"
WARMUP_DAYS = 7
MIN_SERIES_DAYS = 20
MIN_MODEL_ROWS = 20
MIN_TEST_ROWS = 5
TEST_SHARE_DIVISOR = 5  # hold out ceil(n / 5) rows, i.e. 20 %

# The model's inputs, in the order the coefficients are reported.
MODEL_INPUTS = (
    "day_index", "day_of_week", "is_weekend", "is_month_start", "is_month_end",
    "lag_revenue_1", "lag_revenue_2", "lag_revenue_3", "lag_revenue_7",
    "lag_orders_1", "lag_orders_3",
    "rolling_mean_revenue_7", "rolling_std_revenue_7", "rolling_mean_orders_7", "ema_revenue_7",
    "revenue_change_1d", "revenue_trend_7d",
)
INT_INPUTS = frozenset({"day_index", "day_of_week", "is_weekend", "is_month_start", "is_month_end"})
# Inputs that include the day's own revenue; the causal model takes them from the day before.
SAME_DAY_INPUTS = ("rolling_mean_revenue_7", "rolling_std_revenue_7", "rolling_mean_orders_7",
                   "ema_revenue_7", "revenue_trend_7d")
CAUSAL_INPUTS = tuple(c for c in MODEL_INPUTS if c != "revenue_change_1d")

STATUS_OK = "ok"
STATUS_SHORT_SERIES = "too_short_series"
STATUS_FEW_ROWS = "too_few_model_rows"
INTERCEPT = "(intercept)"

SERIES_KEY = "_series"
_EPS = float(np.finfo(np.float64).eps)

# The per-key solver runs in Python workers; shipping this module's functions by
# value lets executors run it without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --------------------------------------------------------------------------- keys

def with_series_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The frame and its key columns; an unkeyed series gets a constant key."""
    if keys:
        return df, list(keys)
    return df.withColumn(SERIES_KEY, F.lit(0)), [SERIES_KEY]


def drop_series_key(df: DataFrame) -> DataFrame:
    return df.drop(SERIES_KEY) if SERIES_KEY in df.columns else df


def _w(kcols: Sequence[str]) -> Window:
    return Window.partitionBy(*kcols).orderBy("date")


def _by(df: DataFrame, kcols: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate per key; an unkeyed series always yields exactly one row."""
    if kcols == [SERIES_KEY]:
        return df.agg(*aggs).withColumn(SERIES_KEY, F.lit(0))
    return df.groupBy(*kcols).agg(*aggs)


# --------------------------------------------------------------------------- guard and rows

def status_of(dense_days: Column, modelling_rows: Column) -> Column:
    return (F.when(dense_days < MIN_SERIES_DAYS, F.lit(STATUS_SHORT_SERIES))
            .when(modelling_rows < MIN_MODEL_ROWS, F.lit(STATUS_FEW_ROWS))
            .otherwise(F.lit(STATUS_OK)))


def history_check(series: DataFrame, kcols: Sequence[str]) -> DataFrame:
    """Days in the series, modelling rows after the warm-up and whether a model can be fit."""
    dense = F.count(F.lit(1)).cast("bigint")
    out = _by(series, kcols, dense.alias("dense_days"))
    rows = F.greatest(F.col("dense_days") - WARMUP_DAYS, F.lit(0)).cast("bigint")
    return (out.withColumn("modelling_rows", rows)
            .withColumn("status", status_of(F.col("dense_days"), F.col("modelling_rows")))
            .select(*kcols, "dense_days", "modelling_rows", "status"))


def model_inputs(features: DataFrame, kcols: Sequence[str], causal: bool = False,
                 target: str = TARGET) -> DataFrame:
    """Rows after the warm-up with the model inputs (non-finite values as 0) and the target."""
    inputs = CAUSAL_INPUTS if causal else MODEL_INPUTS
    df = features
    if causal:
        w = _w(kcols)
        for c in SAME_DAY_INPUTS:
            df = df.withColumn(c, F.lag(c, 1).over(w))
    cols = [(F.col(c) if c in INT_INPUTS else zero_non_finite(F.col(c))).alias(c) for c in inputs]
    return df.where(F.col("day_index") >= WARMUP_DAYS).select(*kcols, "date", *cols, target)


def chronological_split(inputs: DataFrame, kcols: Sequence[str]) -> DataFrame:
    """Label modelling rows 'train' or 'test' by date; the last max(5, ceil(n/5)) are test.

    Only keys whose history is long enough to fit are kept.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*kcols))
    n_test = F.greatest(F.lit(MIN_TEST_ROWS), F.ceil(n / TEST_SHARE_DIVISOR))
    rn = F.row_number().over(_w(kcols))
    return (inputs.withColumn("_n", n)
            .where(F.col("_n") >= MIN_MODEL_ROWS)
            .withColumn("split", F.when(rn > F.col("_n") - n_test, F.lit("test")).otherwise(F.lit("train")))
            .drop("_n"))


# --------------------------------------------------------------------------- fitting

def _gram_terms(inputs: Sequence[str]) -> list[tuple[int, int]]:
    p = len(inputs)
    return [(i, j) for i in range(p) for j in range(i, p)]


def fit_linear(split_rows: DataFrame, kcols: Sequence[str], inputs: Sequence[str],
               target: str = TARGET) -> DataFrame:
    """Fit one standardised least-squares model per key on its 'train' rows.

    Returns one row per key: ``n_train``, ``target_mean``, ``target_std`` (sample),
    ``intercept`` and, for every input ``x``, ``mean__x``, ``scale__x`` and ``coef__x``.
    """
    p = len(inputs)
    cols = list(inputs)
    train = split_rows.where(F.col("split") == "train").select(*kcols, target, *cols)
    # The many expressions below are written as SQL text: one JVM call each
    # instead of one per operator keeps building the plan fast.
    over = "OVER (PARTITION BY " + ", ".join(f"`{k}`" for k in kcols) + ")"
    # Per-key training statistics as whole-partition window aggregates (one Window operator).
    staged = train.selectExpr(
        "*", f"count(1) {over} AS _n", f"avg(`{target}`) {over} AS _ym",
        *[f"avg(`{c}`) {over} AS _m{i}" for i, c in enumerate(cols)],
        *[f"var_pop(`{c}`) {over} AS _v{i}" for i, c in enumerate(cols)])
    # A constant input (variance within rounding of 0) is scaled by 1.
    staged = staged.selectExpr(
        *[f"`{k}`" for k in kcols], f"`{target}`", *[f"`{c}`" for c in cols], "_ym",
        *[f"_m{i}" for i in range(p)],
        *[f"CASE WHEN _v{i} <= _n * {_EPS!r} * _v{i} + POW(_n * _m{i} * {_EPS!r}, 2) THEN 1.0D "
          f"ELSE sqrt(_v{i}) END AS _s{i}" for i in range(p)])
    staged = staged.selectExpr(
        *[f"`{k}`" for k in kcols], f"`{target}`", "_ym", *[f"_m{i}" for i in range(p)],
        *[f"_s{i}" for i in range(p)],
        *[f"(`{c}` - _m{i}) / _s{i} AS _z{i}" for i, c in enumerate(cols)],
        f"`{target}` - _ym AS _yc")

    aggs = ["CAST(count(1) AS BIGINT) AS n_train", "first(_ym) AS target_mean",
            f"stddev_samp(`{target}`) AS target_std", "sum(_yc) AS _syc"]
    aggs += [f"first(_m{i}) AS `mean__{c}`" for i, c in enumerate(inputs)]
    aggs += [f"first(_s{i}) AS `scale__{c}`" for i, c in enumerate(inputs)]
    aggs += [f"sum(_z{i}) AS _sz{i}" for i in range(p)]
    aggs += [f"sum(_z{i} * _yc) AS _zy{i}" for i in range(p)]
    aggs += [f"sum(_z{i} * _z{j}) AS _g{i}_{j}" for i, j in _gram_terms(inputs)]
    aggs = [F.expr(a) for a in aggs]
    sums = staged.groupBy(*kcols).agg(*aggs)

    key_fields = [f for f in sums.schema.fields if f.name in kcols]
    out_schema = T.StructType(
        key_fields
        + [T.StructField(n, T.LongType()) for n in ("n_train",)]
        + [T.StructField(n, T.DoubleType()) for n in ("target_mean", "target_std", "intercept")]
        + [T.StructField(f"{kind}__{c}", T.DoubleType()) for kind in ("mean", "scale", "coef") for c in inputs])
    names = list(inputs)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield _solve_batch(b, kcols, names)

    return sums.mapInPandas(solve, out_schema)


def _solve_batch(b: pd.DataFrame, kcols: Sequence[str], inputs: Sequence[str]) -> pd.DataFrame:
    """Minimum-norm least-squares coefficients from centred sums, one model per row."""
    p = len(inputs)
    out = b[list(kcols) + ["n_train", "target_mean", "target_std"]].copy()
    coefs = np.zeros((len(b), p))
    intercepts = np.zeros(len(b))
    for r, rec in enumerate(b.to_dict("records")):
        n = float(rec["n_train"])
        zbar = np.array([rec[f"_sz{i}"] for i in range(p)]) / n
        g = np.empty((p, p))
        for i in range(p):
            for j in range(i, p):
                g[i, j] = g[j, i] = rec[f"_g{i}_{j}"] - n * zbar[i] * zbar[j]
        xty = np.array([rec[f"_zy{i}"] for i in range(p)]) - zbar * rec["_syc"]
        vals, vecs = np.linalg.eigh(g)
        top = max(vals.max(initial=0.0), 0.0)
        keep = vals > top * max(n, p) * _EPS * 10
        inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
        coef = inv @ xty
        coefs[r] = coef
        intercepts[r] = rec["target_mean"] + rec["_syc"] / n - float(zbar @ coef)
    out["intercept"] = intercepts
    for i, c in enumerate(inputs):
        out[f"mean__{c}"] = b[f"mean__{c}"].to_numpy()
        out[f"scale__{c}"] = b[f"scale__{c}"].to_numpy()
        out[f"coef__{c}"] = coefs[:, i]
    return out


def coefficients(model: DataFrame, kcols: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """Long view of a model: one row per input plus '(intercept)'."""
    pairs = ", ".join(f"'{c}', `coef__{c}`" for c in inputs)
    long = model.select(*kcols, "target_std",
                        F.expr(f"stack({len(inputs)}, {pairs}) as (feature, coefficient)"))
    icpt = model.select(*kcols, "target_std", F.lit(INTERCEPT).alias("feature"),
                        F.col("intercept").alias("coefficient"))
    return long.unionByName(icpt)


def standardization(model: DataFrame, kcols: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """Training mean and scale of each input, one row per input."""
    pairs = ", ".join(f"'{c}', `mean__{c}`, `scale__{c}`" for c in inputs)
    return model.select(*kcols, F.expr(f"stack({len(inputs)}, {pairs}) as (feature, mean, scale)"))


def top_features(model: DataFrame, kcols: Sequence[str], inputs: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` inputs with the largest absolute standardised coefficients.

    Coefficients below 1e-6 times the training target's deviation count as 0,
    so solver noise cannot reorder inputs the fit does not use; ties go by name.
    """
    coefs = coefficients(model, kcols, inputs).where(F.col("feature") != INTERCEPT)
    size = F.when(F.abs("coefficient") < F.lit(1e-6) * F.coalesce(F.col("target_std"), F.lit(0.0)), F.lit(0.0)) \
        .otherwise(F.abs("coefficient"))
    rank = F.row_number().over(Window.partitionBy(*kcols).orderBy(size.desc(), F.col("feature").asc()))
    return (coefs.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select(*kcols, "rank", "feature", "coefficient"))


def predict(split_rows: DataFrame, model: DataFrame, kcols: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """Add ``predicted`` to each modelling row from its key's model (not clipped)."""
    joined = split_rows.join(model, on=list(kcols), how="inner")
    terms = " + ".join(f"`coef__{c}` * ((`{c}` - `mean__{c}`) / `scale__{c}`)" for c in inputs)
    return joined.select(*split_rows.columns, F.expr(f"intercept + {terms}").alias("predicted"))


def test_predictions(predicted: DataFrame, kcols: Sequence[str], target: str = TARGET) -> DataFrame:
    """Held-out days: actual, predicted, signed error and its percentage of the actual (2 dp)."""
    err = F.col(target) - F.col("predicted")
    return (predicted.where(F.col("split") == "test")
            .select(*kcols, "date", F.col("day_index").cast("int").alias("day_index"),
                    F.col(target).alias("actual_revenue"), F.col("predicted").alias("predicted_revenue"),
                    err.alias("prediction_error"),
                    round2(F.try_divide(err, F.col(target)) * 100).alias("error_pct")))


def sample_predictions(tests: DataFrame, kcols: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` test days of each key."""
    rn = F.row_number().over(_w(kcols))
    return (tests.withColumn("_rn", rn).where(F.col("_rn") <= n)
            .select(*kcols, "date", "actual_revenue", "predicted_revenue", "error_pct"))


def error_metrics(y: Column, pred: Column) -> list[Column]:
    """MAE, RMSE, R squared, MAPE and skipped zero actuals over a group of rows."""
    e = y - pred
    sse = F.sum(e * e)
    sst = F.var_pop(y) * F.count(y)
    r2 = F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(1 - sse / sst)
    mape = F.when(F.avg(y) > 0, F.avg(F.abs(F.try_divide(e, y))) * 100).otherwise(F.lit(0.0))
    return [F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), r2.alias("r2"),
            F.coalesce(mape, F.lit(0.0)).alias("mape"),
            F.count_if(y == 0).cast("bigint").alias("mape_skipped")]


def regression_metrics(predicted: DataFrame, kcols: Sequence[str], target: str = TARGET) -> DataFrame:
    """One row per key and split with MAE, RMSE, R squared, MAPE and skipped rows."""
    return predicted.groupBy(*kcols, "split").agg(*error_metrics(F.col(target), F.col("predicted")))


def fit_verdict(metrics: DataFrame, kcols: Sequence[str]) -> DataFrame:
    """'poor' for a negative test R squared, 'moderate' below 0.5, else 'good'."""
    r2 = F.col("r2")
    return (metrics.where(F.col("split") == "test")
            .select(*kcols, r2.alias("test_r2"),
                    F.when(r2 < 0, F.lit("poor")).when(r2 < 0.5, F.lit("moderate"))
                    .otherwise(F.lit("good")).alias("verdict")))


def target_profile(inputs: DataFrame, split_rows: DataFrame, kcols: Sequence[str], n_features: int,
                   target: str = TARGET) -> DataFrame:
    """Modelling rows, number of inputs, target range, mean and sample deviation, split sizes."""
    y = F.col(target)
    prof = _by(inputs, kcols, F.count(F.lit(1)).cast("bigint").alias("modelling_rows"),
               F.min(y).alias("target_min"), F.max(y).alias("target_max"),
               F.avg(y).alias("target_mean"), F.stddev_samp(y).alias("target_std"))
    sizes = split_rows.groupBy(*kcols).agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("test_rows"))
    return (prof.join(sizes, on=list(kcols), how="left")
            .select(*kcols, "modelling_rows", F.lit(n_features).cast("int").alias("n_features"),
                    "target_min", "target_max", "target_mean", "target_std",
                    F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                    F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows")))


# --------------------------------------------------------------------------- baseline

def moving_average_forecast(features: DataFrame, kcols: Sequence[str], window: int = 7,
                            target: str = TARGET) -> DataFrame:
    """Predict each day as the mean of the ``window`` days before it; rows after the warm-up."""
    ma = F.avg(target).over(_w(kcols).rowsBetween(-window, -1))
    err = F.col(target) - F.col("ma_forecast")
    return (features.withColumn("ma_forecast", ma)
            .where(F.col("day_index") >= window)
            .select(*kcols, "date", target, "ma_forecast", err.alias("forecast_error"),
                    round2(F.try_divide(err, F.col(target)) * 100).alias("forecast_error_pct")))


def moving_average_metrics(forecast: DataFrame, kcols: Sequence[str]) -> DataFrame:
    """MAE, RMSE and the mean absolute rounded percentage over all backtest rows."""
    e, pct = F.col("forecast_error"), F.col("forecast_error_pct")
    return _by(
        forecast, kcols, F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(pct)).alias("mape"),
        F.count_if(pct.isNull()).cast("bigint").alias("mape_skipped"))


# --------------------------------------------------------------------------- next day

def with_next_day(series: DataFrame, kcols: Sequence[str]) -> DataFrame:
    """The series and, per key, one more row for the day after its last one, with zeros for what isn't known yet."""
    unknown = [F.lit(0.0).alias(c) for c in series.columns if c not in (*kcols, "date")]
    after = series.groupBy(*kcols).agg(F.date_add(F.max("date"), 1).alias("date")).select(*kcols, "date", *unknown)
    return series.unionByName(after)


def next_day_forecast(series: DataFrame, features: DataFrame, kcols: Sequence[str], target: str = TARGET) -> DataFrame:
    """Forecast of each key's first day after its history, by the leak-free model and the moving average.

    ``features`` are those of :func:`with_next_day`. The model is fitted on all days after
    the warm-up; keys whose history is too short for a model have no prediction of it.
    """
    history = history_check(series, kcols)
    is_next = F.lead("date").over(_w(kcols)).isNull()
    mean = F.avg(target).over(_w(kcols).rowsBetween(-WARMUP_DAYS, -1))
    baseline = features.select(*kcols, "date", is_next.alias("_next"), mean.alias("ma_forecast")).where("_next").drop("_next")
    able = history.where(F.col("status") == STATUS_OK).select(*kcols)
    rows = (model_inputs(features, kcols, causal=True, target=target).join(able, list(kcols), "left_semi")
            .withColumn("split", F.when(is_next, F.lit("next")).otherwise(F.lit("train"))))
    predicted = predict(rows.where(F.col("split") == "next"), fit_linear(rows, kcols, CAUSAL_INPUTS, target), kcols, CAUSAL_INPUTS)
    return (baseline.join(history, list(kcols)).join(predicted.select(*kcols, F.col("predicted").alias("predicted_revenue")), list(kcols), "left")
            .select(*kcols, "date", "status", "predicted_revenue", "ma_forecast"))


# --------------------------------------------------------------------------- summary

BACKTEST_COLUMNS = ("dense_days", "status", "train_rows", "test_rows", "test_r2", "test_mae", "test_rmse",
                    "test_mape", "verdict", "ma_mae", "ma_rmse", "ma_mape")


def backtest_summary(history: DataFrame, split_rows: DataFrame, metrics: DataFrame,
                     ma_metrics: DataFrame, kcols: Sequence[str]) -> DataFrame:
    """One row per key: history status, split sizes, test scores, verdict, baseline scores.

    Everything but ``dense_days`` and ``status`` is null when no model could be fit.
    """
    k = list(kcols)
    sizes = split_rows.groupBy(*k).agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("test_rows"))
    test = fit_verdict(metrics, k).join(
        metrics.where(F.col("split") == "test").select(*k, F.col("mae").alias("test_mae"),
                                                       F.col("rmse").alias("test_rmse"),
                                                       F.col("mape").alias("test_mape")), on=k, how="inner")
    ma = ma_metrics.select(*k, F.col("mae").alias("ma_mae"), F.col("rmse").alias("ma_rmse"),
                           F.col("mape").alias("ma_mape"))
    joined = history.join(sizes, on=k, how="left").join(test, on=k, how="left").join(ma, on=k, how="left")
    ok = F.col("status") == STATUS_OK
    return joined.select(*k, "dense_days", "status",
                         *[F.when(ok, F.col(c)).alias(c) for c in BACKTEST_COLUMNS[2:]])
