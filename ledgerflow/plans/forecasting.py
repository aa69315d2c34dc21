"""The forecast chain: daily series -> features -> guard -> split -> fit -> scores.

:func:`run_forecast` wires the operators once for a series (or one series per
key) and returns every intermediate as a DataFrame. With ``persist_dir`` the
daily series, the feature table, the fitted models and the predictions are
written there and read back, which both persists them for users and cuts the
lineage: the fact-sized ingestion behind the series runs once, however many
outputs branch from it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerflow.operators import features as FT
from ledgerflow.operators import forecast as FC


@dataclass
class Forecast:
    """All tables of one forecast run; ``kcols`` are its key columns."""

    kcols: list[str]
    inputs: tuple[str, ...]
    target: str
    series: DataFrame
    features: DataFrame
    history: DataFrame
    model_rows: DataFrame
    split: DataFrame
    model: DataFrame
    predicted: DataFrame
    metrics: DataFrame
    ma_forecast: DataFrame
    ma_metrics: DataFrame

    def public(self, df: DataFrame) -> DataFrame:
        """Drop the internal key of an unkeyed run."""
        return FC.drop_series_key(df)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back (persists it and cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_forecast(series: DataFrame, keys: Sequence[str] = (), causal: bool = False,
                 persist_dir: str | None = None, persist: Sequence[str] = ("series", "features", "model", "predicted"),
                 target: str = FC.TARGET) -> Forecast:
    """Build features, fit the model of ``target`` per key and backtest it with the baseline.

    ``target`` is any numeric series column (daily revenue by default); result
    columns keep their revenue names whatever the target.

    ``persist`` names the tables to write under ``persist_dir``; the others stay
    lazy and cost nothing unless used.
    """
    def saved(df: DataFrame, name: str) -> DataFrame:
        if not persist_dir or name not in persist:
            return df
        return FC.with_series_key(write_table(FC.drop_series_key(df), os.path.join(persist_dir, name)), keys)[0]

    series, kcols = FC.with_series_key(series, keys)
    series = saved(series, "series")
    features = saved(FT.time_series_features(series, kcols), "features")
    inputs = FC.CAUSAL_INPUTS if causal else FC.MODEL_INPUTS
    history = FC.history_check(series, kcols)
    model_rows = FC.model_inputs(features, kcols, causal=causal, target=target)
    split = FC.chronological_split(model_rows, kcols)
    model = saved(FC.fit_linear(split, kcols, inputs, target), "model")
    predicted = saved(FC.predict(split, model, kcols, inputs), "predicted")
    metrics = FC.regression_metrics(predicted, kcols, target)
    ma_forecast = FC.moving_average_forecast(features, kcols, target=target)
    ma_metrics = FC.moving_average_metrics(ma_forecast, kcols)
    return Forecast(kcols, inputs, target, series, features, history, model_rows, split, model, predicted,
                    metrics, ma_forecast, ma_metrics)


def deliver(f: Forecast, out: str) -> DataFrame:
    """Write the scores, the test predictions and the baseline forecast, and return the backtest summary."""
    tables = {"metrics": f.metrics, "test_predictions": FC.test_predictions(f.predicted, f.kcols, f.target),
              "ma_forecast": f.ma_forecast}
    for name, table in tables.items():
        f.public(table).write.mode("overwrite").parquet(os.path.join(out, name))
    return f.public(backtest(f))


def backtest(f: Forecast) -> DataFrame:
    """One summary row per key (see :func:`forecast.backtest_summary`)."""
    return FC.backtest_summary(f.history, f.split, f.metrics, f.ma_metrics, f.kcols)
