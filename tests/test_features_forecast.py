"""Window features and the forecast, checked against plain pandas/NumPy versions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import features as FT
from ledgerflow.operators import forecast as FC
from ledgerflow.plans.forecasting import run_forecast

from .conftest import rows


def _series(spark, revenue, orders=None, start=dt.date(2024, 1, 1), product=None):
    orders = orders or [float(i % 4) for i in range(len(revenue))]
    data = [(start + dt.timedelta(days=i), float(o), float(r), float(o) * 2)
            for i, (r, o) in enumerate(zip(revenue, orders))]
    df = spark.createDataFrame(data, "date date, daily_orders double, daily_revenue double, daily_quantity double")
    return df.withColumn("product", F.lit(product)) if product else df


def _pandas_features(revenue, orders):
    """The features computed directly with pandas, row by row semantics."""
    df = pd.DataFrame({"daily_revenue": revenue, "daily_orders": orders})
    out = {}
    for k in FT.LAGS:
        for name, col in (("revenue", "daily_revenue"), ("orders", "daily_orders")):
            out[f"lag_{name}_{k}"] = df[col].shift(k).bfill().fillna(0)
    for w in FT.ROLLING_WINDOWS:
        out[f"rolling_mean_revenue_{w}"] = df.daily_revenue.rolling(w, min_periods=1).mean()
        out[f"rolling_std_revenue_{w}"] = df.daily_revenue.rolling(w, min_periods=1).std().fillna(0)
        out[f"rolling_mean_orders_{w}"] = df.daily_orders.rolling(w, min_periods=1).mean()
    ema = []
    for x in revenue:
        ema.append(x if not ema else 0.75 * ema[-1] + 0.25 * x)
    out["ema_revenue_7"] = ema
    prev = df.daily_revenue.shift(1)
    out["revenue_change_1d"] = (df.daily_revenue - prev).fillna(0)
    pct = (df.daily_revenue / prev - 1) * 100
    out["revenue_pct_change_1d"] = pct.replace([np.inf, -np.inf], np.nan).fillna(0)
    out["revenue_trend_7d"] = df.daily_revenue.rolling(7).apply(
        lambda x: np.polyfit(range(7), x, 1)[0], raw=True).fillna(0)
    return pd.DataFrame(out)


def test_fixture_feature_values(spark):
    rev = [10, 20, 0, 40, 50, 30, 60, 80]
    feats = FT.time_series_features(_series(spark, rev)).orderBy("date").toPandas()
    assert list(feats.columns) == list(FT.FEATURE_COLUMNS)
    close = pytest.approx
    assert feats.ema_revenue_7.tolist() == close([10, 12.5, 9.375, 17.03125, 25.2734, 26.4551, 34.8413, 46.131],
                                                 abs=1e-4)
    assert feats.revenue_trend_7d.tolist() == close([0, 0, 0, 0, 0, 0, 7.8571, 10.3571], abs=1e-4)
    assert feats.revenue_pct_change_1d.tolist() == close([0, 100, -100, 0, 25, -40, 100, 33.3333], abs=1e-4)
    assert feats.lag_revenue_7.tolist() == [10.0] * 8
    assert feats.rolling_std_revenue_7.round(4).tolist()[:3] == [0, 7.0711, 10]
    assert feats.is_weekend.tolist() == [0, 0, 0, 0, 0, 1, 1, 0]


@pytest.mark.parametrize("n", [3, 9, 200])
def test_features_match_pandas(spark, n):
    rng = np.random.default_rng(n)
    rev = [float(x) for x in np.round(rng.gamma(2.0, 500.0, n), 2)]
    rev[n // 2] = 0.0
    orders = [float(x) for x in rng.integers(0, 9, n)]
    got = FT.time_series_features(_series(spark, rev, orders)).orderBy("date").toPandas()
    want = _pandas_features(rev, orders)
    for c in want.columns:
        np.testing.assert_allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-9, atol=1e-7,
                                   err_msg=c)


def test_ema_is_exact_over_long_histories(spark):
    # Longer than several blocks, with a long run of zeros after large values.
    rev = [1000.0] * 150 + [0.0] * 300 + [5.0] * 80
    got = FT.time_series_features(_series(spark, rev)).orderBy("date").toPandas().ema_revenue_7.to_numpy()
    want = []
    for x in rev:
        want.append(x if not want else 0.75 * want[-1] + 0.25 * x)
    np.testing.assert_allclose(got, np.array(want), rtol=1e-9, atol=0)


def test_features_restart_per_product(spark):
    a = _series(spark, [1.0, 2.0, 3.0, 4.0], product="a")
    b = _series(spark, [10.0, 0.0, 30.0], start=dt.date(2024, 2, 1), product="b")
    keyed = FT.time_series_features(a.unionByName(b), ["product"])
    alone = FT.time_series_features(_series(spark, [10.0, 0.0, 30.0], start=dt.date(2024, 2, 1)))
    assert sorted(rows(keyed.where(F.col("product") == "b").drop("product"))) == sorted(rows(alone))


def _numpy_fit(train, inputs):
    x = train[list(inputs)].to_numpy(float)
    y = train["daily_revenue"].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = (x - mu) / sd
    zc = z - z.mean(0)
    coef = np.linalg.lstsq(zc, y - y.mean(), rcond=None)[0]
    return coef, y.mean() - z.mean(0) @ coef, y.std(ddof=1)


@pytest.mark.parametrize("days,causal", [(90, False), (90, True), (27, False), (33, True)])
def test_fit_matches_least_squares(spark, days, causal):
    rng = np.random.default_rng(days)
    rev = [float(x) for x in np.round(rng.gamma(2.0, 300.0, days), 2)]
    orders = [float(x) for x in rng.integers(1, 9, days)]
    f = run_forecast(_series(spark, rev, orders), causal=causal)
    split = f.split.orderBy("date").toPandas()
    assert (split.split == "test").sum() == max(5, -(-len(split) // 5))
    coef, icpt, ystd = _numpy_fit(split[split.split == "train"], f.inputs)
    model = f.model.first()
    got = np.array([model[f"coef__{c}"] for c in f.inputs])
    np.testing.assert_allclose(got, coef, atol=1e-6 * ystd)
    assert abs(model["intercept"] - icpt) < 1e-6 * ystd


def test_default_model_reproduces_the_leak(spark):
    rng = np.random.default_rng(5)
    rev = [float(x) for x in np.round(rng.gamma(2.0, 300.0, 120), 2)]
    f = run_forecast(_series(spark, rev))
    metrics = {r["split"]: r for r in f.metrics.collect()}
    assert metrics["test"]["r2"] == pytest.approx(1.0, abs=1e-9)
    top = rows(FC.top_features(f.model, f.kcols, f.inputs), "feature")
    assert {t[0] for t in top[:2]} == {"lag_revenue_1", "revenue_change_1d"}
    assert rows(FC.fit_verdict(f.metrics, f.kcols), "verdict") == [("good",)]


def test_history_guards(spark):
    for days, status in ((19, "too_short_series"), (26, "too_few_model_rows"), (27, "ok")):
        f = run_forecast(_series(spark, [float(i % 5 + 1) for i in range(days)]))
        assert rows(f.history, "dense_days", "status") == [(days, status)]
        if status != "ok":
            assert f.model.count() == 0 and f.metrics.count() == 0


def test_metrics_rules(spark):
    df = spark.createDataFrame([("test", 10.0, 12.0), ("test", 20.0, 18.0), ("test", 40.0, 44.0),
                                ("test", 50.0, 50.0), ("c", 5.0, 5.0), ("c", 5.0, 5.0), ("z", 0.0, 1.0),
                                ("z", 0.0, -1.0)], "k string, y double, p double")
    got = {r["k"]: r for r in df.groupBy("k").agg(*FC.error_metrics(F.col("y"), F.col("p"))).collect()}
    t = got["test"]
    assert (t["mae"], round(t["rmse"], 4), round(t["r2"], 3), t["mape"]) == (2.0, 2.4495, 0.976, 10.0)
    assert got["c"]["r2"] == 1.0 and got["z"]["r2"] == 0.0
    assert got["z"]["mape"] == 0.0 and got["z"]["mape_skipped"] == 2


def test_moving_average_baseline(spark):
    rev = [10, 20, 0, 40, 50, 30, 60, 80]
    series, k = FC.with_series_key(_series(spark, rev), [])
    feats = FT.time_series_features(series, k)
    ma = FC.moving_average_forecast(feats, k)
    assert rows(ma, "daily_revenue", "ma_forecast", "forecast_error", "forecast_error_pct") == [
        (80.0, 30.0, 50.0, 62.5)]
    m = FC.moving_average_metrics(ma, k).first()
    assert (m["rows"], m["mae"], m["rmse"], m["mape"], m["mape_skipped"]) == (1, 50.0, 50.0, 62.5, 0)


def test_fit_of_another_target(spark):
    rng = np.random.default_rng(11)
    rev = [float(x) for x in np.round(rng.gamma(2.0, 300.0, 60), 2)]
    orders = [float(x) for x in rng.integers(1, 9, 60)]
    f = run_forecast(_series(spark, rev, orders), target="daily_orders")
    split = f.split.orderBy("date").toPandas()
    train = split[split.split == "train"].rename(columns={"daily_orders": "daily_revenue"})
    coef, icpt, ystd = _numpy_fit(train, f.inputs)
    model = f.model.first()
    np.testing.assert_allclose([model[f"coef__{c}"] for c in f.inputs], coef, atol=1e-6 * ystd)
    tests = FC.test_predictions(f.predicted, f.kcols, f.target).toPandas()
    assert tests.actual_revenue.tolist() == split[split.split == "test"].daily_orders.tolist()


def test_keyed_fit_equals_one_fit_per_key(spark):
    rng = np.random.default_rng(21)
    frames, alone = [], {}
    for product, days in (("a", 45), ("b", 60)):
        rev = [float(x) for x in np.round(rng.gamma(2.0, 200.0, days), 2)]
        orders = [float(x) for x in rng.integers(1, 9, days)]
        frames.append(_series(spark, rev, orders, product=product))
        alone[product] = run_forecast(_series(spark, rev, orders), causal=True).model.first()
    keyed = {r["product"]: r for r in run_forecast(frames[0].unionByName(frames[1]), ["product"],
                                                   causal=True).model.collect()}
    for product, single in alone.items():
        scale = single["target_std"]
        for c in FC.CAUSAL_INPUTS:
            assert abs(keyed[product][f"coef__{c}"] - single[f"coef__{c}"]) < 1e-6 * scale, (product, c)
        assert abs(keyed[product]["intercept"] - single["intercept"]) < 1e-6 * scale


def test_calendar_columns(spark):
    """Thursday 29 February to Tuesday 5 March 2024, and a Saturday the 25th."""
    got = rows(FT.calendar_features(_series(spark, [1.0] * 6, start=dt.date(2024, 2, 29))), *FT.CALENDAR_COLUMNS)
    assert got[0] == (0, 3, 29, 2, 0, 0, 1) and got[1] == (1, 4, 1, 3, 0, 1, 0)
    assert got[2] == (2, 5, 2, 3, 1, 1, 0) and got[5] == (5, 1, 5, 3, 0, 1, 0)
    assert rows(FT.calendar_features(_series(spark, [1.0], start=dt.date(2024, 5, 25))), *FT.CALENDAR_COLUMNS) == [(0, 5, 25, 5, 1, 0, 1)]


def test_long_series_smooths_in_linear_time(spark):
    n = 100_000
    days = spark.range(n).selectExpr("date_add(DATE'1750-01-01', CAST(id AS INT)) date", "CAST(id % 10 AS DOUBLE) daily_revenue")
    last = FT.ema(days, "daily_revenue", "e").orderBy(F.desc("date")).limit(1).first()["e"]
    want = 0.0
    for i in range(n - 400, n):
        want = 0.75 * want + 0.25 * (i % 10)
    assert last == pytest.approx(want, rel=1e-12)


def _forecast_of(spark, n=60, **more):
    rng = np.random.default_rng(8)
    revenue = [float(x) for x in np.round(rng.gamma(3.0, 300.0, n), 2)]
    return revenue, run_forecast(_series(spark, revenue, product=more.get("product")), more.get("keys", ()), causal=more.get("causal", False))


def test_profile_samples_and_standardization(spark):
    revenue, f = _forecast_of(spark)
    y = np.array(revenue[7:])  # 53 modelling rows, of which the last 11 are held out
    profile = FC.target_profile(f.model_rows, f.split, f.kcols, len(f.inputs)).first()
    assert (profile["modelling_rows"], profile["n_features"], profile["train_rows"], profile["test_rows"]) == (53, 17, 42, 11)
    assert (profile["target_min"], profile["target_max"]) == (y.min(), y.max())
    assert (profile["target_mean"], profile["target_std"]) == pytest.approx((y.mean(), y.std(ddof=1)))
    scales = {r["feature"]: (r["mean"], r["scale"]) for r in FC.standardization(f.model, f.kcols, f.inputs).collect()}
    assert scales["day_index"] == pytest.approx((27.5, np.arange(42).std()))
    assert scales["lag_revenue_1"] == pytest.approx((np.mean(revenue[6:48]), np.std(revenue[6:48])))
    tests = FC.test_predictions(f.predicted, f.kcols).orderBy("date").collect()
    assert [r["actual_revenue"] for r in tests] == revenue[49:]
    for r in tests:
        assert r["prediction_error"] == pytest.approx(r["actual_revenue"] - r["predicted_revenue"], abs=1e-9)
        assert r["error_pct"] == pytest.approx(100 * r["prediction_error"] / r["actual_revenue"], abs=0.0051)
    sample = FC.sample_predictions(FC.test_predictions(f.predicted, f.kcols), f.kcols).orderBy("date").collect()
    assert [r["date"] for r in sample] == [r["date"] for r in tests[:10]]


def test_backtest_row_of_one_product(spark):
    from ledgerflow.plans.forecasting import backtest

    revenue, f = _forecast_of(spark, product="lamp", keys=["product"], causal=True)
    row = backtest(f).first()
    x = np.array(revenue)
    errors = np.array([x[i] - x[i - 7 : i].mean() for i in range(7, 60)])
    shares = np.array([round(float(np.rint(e / v * 1e4) / 1e2), 2) for e, v in zip(errors, x[7:], strict=True)])
    tests = FC.test_predictions(f.predicted, f.kcols).toPandas()
    e, y = tests.prediction_error.to_numpy(), tests.actual_revenue.to_numpy()
    r2 = 1 - (e**2).sum() / ((y - y.mean()) ** 2).sum()
    assert (row["product"], row["dense_days"], row["status"], row["train_rows"], row["test_rows"]) == ("lamp", 60, "ok", 42, 11)
    assert (row["test_r2"], row["test_mae"], row["test_rmse"]) == pytest.approx((r2, np.abs(e).mean(), np.sqrt((e**2).mean())))
    assert row["test_mape"] == pytest.approx(np.abs(e / y).mean() * 100)
    assert row["verdict"] == ("poor" if r2 < 0 else "moderate" if r2 < 0.5 else "good")
    assert (row["ma_mae"], row["ma_rmse"], row["ma_mape"]) == pytest.approx((np.abs(errors).mean(), np.sqrt((errors**2).mean()), np.abs(shares).mean()))


def test_short_series_has_a_row_of_baseline_scores(spark):
    f = run_forecast(_series(spark, [1.0, 2.0, 3.0, 4.0, 5.0]))
    assert rows(f.public(f.ma_metrics)) == [(0, None, None, None, 0)]


def test_next_day_forecast_equals_least_squares(spark):
    revenue = [float(x) for x in np.round(np.random.default_rng(9).gamma(3.0, 300.0, 50), 2)]
    series = _series(spark, revenue, product="lamp").unionByName(_series(spark, [5.0, 7.0], product="pen"))
    features = FT.time_series_features(FC.with_next_day(series, ["product"]), ["product"])
    got = {r["product"]: r for r in FC.next_day_forecast(series, features, ["product"]).collect()}
    assert tuple(got["pen"]) == ("pen", dt.date(2024, 1, 3), "too_short_series", None, 6.0)
    table = FC.model_inputs(features, ["product"], causal=True).where("product = 'lamp'").orderBy("date").toPandas()
    x = table[list(FC.CAUSAL_INPUTS)].to_numpy(float)
    x = np.column_stack([(x - x[:-1].mean(axis=0)) / x[:-1].std(axis=0), np.ones(len(x))])
    fit = np.linalg.lstsq(x[:-1], np.array(revenue[7:]), rcond=None)[0]
    assert got["lamp"]["date"] == dt.date(2024, 2, 20)
    assert (got["lamp"]["predicted_revenue"], got["lamp"]["ma_forecast"]) == pytest.approx((x[-1] @ fit, np.mean(revenue[-7:])))
