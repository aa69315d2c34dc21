"""Jobs over a folder of order tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``store_orders``,
``market_lines``, ``manual_orders``, ``kiosk_orders``, ``column_aliases``,
``feed_sources``). Jobs that persist results write them under the shared folder
named by ``spark.checkpoint.dir`` (see :mod:`ledgerflow.session`), in a fresh
folder per run, and return what they wrote, read back.

Every job starts from the raw feeds, so each one is a complete, independent
Spark plan: scans and projections for ingestion, one aggregation to days, and
windows over one row per day and key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import with_sale_date
from ledgerflow.functions.text import normalize_product as normalize_product_text
from ledgerflow.functions.text import repair_thousands as repair_thousands_text
from ledgerflow.operators import assortment as AS
from ledgerflow.operators import features as FT
from ledgerflow.operators import forecast as FC
from ledgerflow.operators import ingest as IG
from ledgerflow.operators import reconcile as RC
from ledgerflow.operators import reports as RP
from ledgerflow.operators import series as SR
from ledgerflow.operators import sketches as SK
from ledgerflow.operators.customers import customer_retention as retention_of_lines
from ledgerflow.operators.harmonize import header_report
from ledgerflow.operators.recovery import recovered_lines
from ledgerflow.plans.forecasting import Forecast, backtest, deliver, run_forecast, write_table
from ledgerflow.session import run_dir
from ledgerflow.sources.tables import Feed, load_aliases, read_feed, read_table

# The four channels with their default export tables.
STORE = Feed("store", "store_orders")
MARKET = Feed("market", "market_lines", raw_text=True)
MANUAL = Feed("manual", "manual_orders")
KIOSK = Feed("kiosk", "kiosk_orders")


# --------------------------------------------------------------------------- ingestion

def _one_feed(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    rows = IG.feed_rows(spark, tables_dir, feed, load_aliases(spark, tables_dir)).rows
    return IG.canonical_lines(rows)


def write_ledger(rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write annotated rows as two tables: canonical ``order_lines`` and the ``quarantine`` of rejected rows.

    The rows are parsed once; they wait on the executors' disks while both tables are written.
    """
    ledger = IG.ledger_rows(rows).persist(StorageLevel.DISK_ONLY)
    lines = write_table(ledger.where(F.col("reason").isNull()).select(*IG.CANONICAL_COLUMNS), os.path.join(out, "order_lines"))
    rejected = write_table(ledger.where(F.col("reason").isNotNull()).select(*IG.REJECT_COLUMNS), os.path.join(out, "quarantine"))
    ledger.unpersist()
    return lines, rejected


def ingest_store_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical order lines of the web store export."""
    return _one_feed(spark, tables_dir, STORE)


def ingest_market_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical order lines of the marketplace's raw CSV lines; overlong ones are written to a quarantine."""
    rows = IG.feed_rows(spark, tables_dir, MARKET, load_aliases(spark, tables_dir)).rows
    lines, _ = write_ledger(rows, run_dir(spark, "ingest_market_feed"))
    return lines


def ingest_manual_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical order lines of the hand-typed weekly sheets."""
    return _one_feed(spark, tables_dir, MANUAL)


def ingest_kiosk_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical order lines of the kiosk till export (no id, one unit per row)."""
    return _one_feed(spark, tables_dir, KIOSK)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All channels' canonical lines (UNION ALL), not persisted."""
    return IG.unified_lines(IG.all_feed_rows(spark, tables_dir))


def write_feed_rows(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The canonical order lines of all feeds and their quarantine, written as two tables."""
    return write_ledger(reduce(DataFrame.unionByName, [f.rows for f in IG.all_feed_rows(spark, tables_dir)]), out)


def unified_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the canonical lines of all channels and the quarantine of rejected rows (one pass)."""
    lines, _ = write_feed_rows(spark, tables_dir, run_dir(spark, "unified_order_lines"))
    return lines


def harmonize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which header of each channel supplies each canonical column."""
    feeds = IG.all_feed_rows(spark, tables_dir)
    return header_report(spark, {f.feed.source: f.headers for f in feeds}, load_aliases(spark, tables_dir))


def repair_thousands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every marketplace line with its thousands-separator commas deleted."""
    lines = read_table(spark, tables_dir, MARKET.table)
    return lines.select("file_name", F.col("line_no").cast("bigint").alias("line_no"),
                        repair_thousands_text(F.col("line")).alias("line"))


def parse_mixed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date text of the feeds and the day it is read as."""
    feeds = IG.all_feed_rows(spark, tables_dir)
    texts = reduce(DataFrame.unionByName, [IG.raw_texts(f.raw, "raw_date") for f in feeds])
    return with_sale_date(texts.select(F.col("raw_date").alias("raw_text")).dropna().distinct(), "raw_text", "event_time")


def normalize_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's distinct raw product texts and their canonical names."""
    feeds = IG.all_feed_rows(spark, tables_dir)
    texts = reduce(DataFrame.unionByName, [IG.raw_texts(f.raw, "raw_product") for f in feeds])
    return texts.withColumn("product", normalize_product_text(F.col("raw_product")))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: rows read, blank and rejected lines, drops for price or date, defaults."""
    feeds = IG.all_feed_rows(spark, tables_dir)
    return reduce(DataFrame.unionByName, [IG.quality_counts(f.rows, f.feed.source) for f in feeds])


def rejected_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine, every feed row ingestion leaves out, and return the reasons."""
    feeds = IG.all_feed_rows(spark, tables_dir)
    rejected = reduce(DataFrame.unionByName, [IG.rejected_rows(f.rows) for f in feeds])
    path = os.path.join(run_dir(spark, "rejected_order_lines"), "quarantine")
    return write_table(rejected, path).select(*IG.REPORT_COLUMNS)


def deduplicated_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale once: re-sent orders in their latest version and without repeated lines."""
    lines = RP.latest_order_lines(order_lines_with_delivery(spark, tables_dir))
    return write_table(lines, os.path.join(run_dir(spark, "deduplicated_order_lines"), "order_lines"))


def recovered_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that ingestion drops for want of a valid price, at the last price of their product."""
    rows = reduce(DataFrame.unionByName, [f.rows for f in IG.all_feed_rows(spark, tables_dir)])
    needed = F.col("reason").isNull() | (F.col("reason") == IG.REJECT_BAD_PRICE)
    ledger = IG.ledger_rows(rows).where(needed & F.col("event_time").isNotNull() & (F.col("product") != AS.UNNAMED))
    ledger = write_table(ledger.select(*IG.CANONICAL_COLUMNS, "file_name", "reason"), os.path.join(run_dir(spark, "recovered_order_lines"), "ledger"))
    return recovered_lines(ledger.where("reason IS NULL"), ledger.where("reason IS NOT NULL"))


# --------------------------------------------------------------------------- reports

def orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.orders_per_day(order_lines(spark, tables_dir))


def revenue_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.revenue_per_product(order_lines(spark, tables_dir))


def quantity_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.quantity_per_product(order_lines(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.product_summary(order_lines(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.daily_summary(order_lines(spark, tables_dir))


def weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly report, written to the shared folder and read back."""
    report = RP.weekly_summary(order_lines(spark, tables_dir))
    return write_table(report, os.path.join(run_dir(spark, "weekly_summary"), "weekly_summary")).orderBy("week_start")


def product_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly report split by product, for assortment reviews."""
    return RP.weekly_summary(order_lines(spark, tables_dir), PRODUCT)


def product_weekly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, median and high price of each product by week, to see discounts and price rises."""
    return SK.weekly_price_levels(SK.daily_sketches(order_lines(spark, tables_dir)))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.daily_totals(order_lines(spark, tables_dir)).orderBy("date")


def daily_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.daily_revenue_change(SR.daily_totals(order_lines(spark, tables_dir)))


def rolling_7day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.rolling_7day_average(SR.daily_totals(order_lines(spark, tables_dir)))


def approx_daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_orders(order_lines(spark, tables_dir), "event_time")


def approx_product_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_orders(order_lines(spark, tables_dir), "product")


def order_lines_with_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical lines of all channels with their ``file_name`` and ``received_at``."""
    return IG.unified_lines(IG.all_feed_rows(spark, tables_dir), extra=("file_name", "received_at"))


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived more than a week after the sale, per channel and arrival day."""
    return RP.late_order_lines(order_lines_with_delivery(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the web store and the marketplace by first month, and how many buy in each later month."""
    aliases = load_aliases(spark, tables_dir)
    lines = [IG.canonical_lines(IG.feed_rows_from(read_feed(spark, tables_dir, feed), feed, aliases, extra={"customer": header}).rows, ("customer",))
             for feed, header in ((STORE, "customer_id"), (MARKET, "user"))]
    return retention_of_lines(IG.union_lines(lines))


def merged_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names with the better-selling name that each one misspells."""
    out = run_dir(spark, "merged_product_names")
    return AS.merged_product_names(order_lines(spark, tables_dir), lambda table, name: write_table(table, os.path.join(out, name)))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products that are often in one order, with their lift."""
    out = os.path.join(run_dir(spark, "products_bought_together"), "baskets")
    return AS.products_bought_together(write_table(AS.baskets(order_lines(spark, tables_dir)), out))


# --------------------------------------------------------------------------- daily series

def _totals(spark: SparkSession, tables_dir: str, keys=()) -> DataFrame:
    return SR.daily_totals(order_lines(spark, tables_dir), keys)


def calendar_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.calendar_spine(_totals(spark, tables_dir)).orderBy("date")


def _series(spark: SparkSession, tables_dir: str, keys=()) -> DataFrame:
    return SR.daily_series(_totals(spark, tables_dir, keys), keys)


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-filled daily series, written to the shared folder and read back."""
    path = os.path.join(run_dir(spark, "daily_series"), "daily_series")
    return write_table(_series(spark, tables_dir), path).orderBy("date")


def gap_fill_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.gap_fill_audit(_totals(spark, tables_dir))


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.series_profile(_series(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.time_series_features(_series(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("date", *FT.CALENDAR_COLUMNS)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("date", *FT.LAG_COLUMNS)


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("date", *FT.ROLLING_COLUMNS)


def ema_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("date", "ema_revenue_7")


def change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("date", "revenue_change_1d", "revenue_pct_change_1d")


def rolling_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("date", "revenue_trend_7d")


def time_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32-column feature table, written to the shared folder and read back."""
    path = os.path.join(run_dir(spark, "time_series_features"), "features")
    return write_table(_features(spark, tables_dir), path).orderBy("date")


def feature_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.feature_completeness(_features(spark, tables_dir))


# --------------------------------------------------------------------------- forecast

FEATURES = ("series", "features")
MODEL = (*FEATURES, "model")
PREDICTIONS = (*MODEL, "predicted")


def _forecast(spark: SparkSession, tables_dir: str, job: str, keys=(), causal: bool = False,
              persist: Sequence[str] = PREDICTIONS) -> Forecast:
    """The forecast chain for one job.

    ``persist`` names the tables that the job's outputs branch from; they are
    written under a fresh run folder, so ingestion runs once. Jobs with a single
    branch name none and stay one lazy plan.
    """
    return run_forecast(_series(spark, tables_dir, keys), keys, causal, run_dir(spark, job) if persist else None, persist)


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "model_inputs", persist=())
    return f.public(f.model_rows).orderBy("date")


def history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "history_check", persist=())
    return f.public(f.history)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "chronological_split", persist=())
    return f.public(f.split.select(*f.kcols, "date", "day_index", "split")).orderBy("date")


def feature_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "feature_standardization", persist=MODEL)
    return f.public(FC.standardization(f.model, f.kcols, f.inputs))


def train_revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the fitted model; the model and its standardisation are persisted."""
    f = _forecast(spark, tables_dir, "train_revenue_model", persist=MODEL)
    return f.public(FC.coefficients(f.model, f.kcols, f.inputs).drop("target_std"))


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out days with predictions; written to the shared folder."""
    f = _forecast(spark, tables_dir, "test_predictions")
    tests = f.public(FC.test_predictions(f.predicted, f.kcols, f.target))
    return write_table(tests, os.path.join(run_dir(spark, "test_predictions"), "test_predictions")).orderBy("date")


def causal_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out days with the predictions of the leak-free model, so its errors can be seen day by day."""
    f = _forecast(spark, tables_dir, "causal_test_predictions", causal=True, persist=MODEL)
    return f.public(FC.test_predictions(f.predicted, f.kcols, f.target)).orderBy("date")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "regression_metrics")
    return f.public(f.metrics)


def causal_revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the leak-free model (inputs known before the day); the model is persisted."""
    f = _forecast(spark, tables_dir, "causal_revenue_model", causal=True)
    return f.public(f.metrics)


def fit_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "fit_verdict")
    return f.public(FC.fit_verdict(f.metrics, f.kcols))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "top_features", persist=MODEL)
    return f.public(FC.top_features(f.model, f.kcols, f.inputs)).orderBy("rank")


def sample_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "sample_predictions")
    return f.public(FC.sample_predictions(FC.test_predictions(f.predicted, f.kcols, f.target), f.kcols)).orderBy("date")


def target_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "target_profile", persist=FEATURES)
    return f.public(FC.target_profile(f.model_rows, f.split, f.kcols, len(f.inputs), f.target))


def moving_average_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline backtest, written to the shared folder and read back."""
    f = _forecast(spark, tables_dir, "moving_average_forecast", persist=())
    path = os.path.join(run_dir(spark, "moving_average_forecast"), "ma_forecast")
    return write_table(f.public(f.ma_forecast), path).orderBy("date")


def moving_average_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "moving_average_metrics", persist=())
    return f.public(f.ma_metrics)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole forecast from the feeds in one row; every table of it is written."""
    out = run_dir(spark, "forecast_backtest")
    return deliver(run_forecast(_series(spark, tables_dir), persist_dir=out), out)


# --------------------------------------------------------------------------- per product

PRODUCT = ["product"]


def product_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-filled daily series per product, written to the shared folder."""
    path = os.path.join(run_dir(spark, "product_daily_series"), "product_daily_series")
    return write_table(_series(spark, tables_dir, PRODUCT), path)


def product_series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.series_profile(_series(spark, tables_dir, PRODUCT), PRODUCT)


def product_time_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of every product's series, written to the shared folder."""
    path = os.path.join(run_dir(spark, "product_time_series_features"), "features")
    return write_table(FT.time_series_features(_series(spark, tables_dir, PRODUCT), PRODUCT), path)


def product_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast(spark, tables_dir, "product_history_check", PRODUCT, persist=()).history


def product_revenue_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test scores of one model per eligible product; the models are persisted."""
    return _forecast(spark, tables_dir, "product_revenue_models", PRODUCT).metrics


def product_moving_average_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast(spark, tables_dir, "product_moving_average_backtest", PRODUCT, persist=()).ma_metrics


def product_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible product's held-out days scored by its own model; written to the shared folder."""
    f = _forecast(spark, tables_dir, "product_test_predictions", PRODUCT)
    path = os.path.join(run_dir(spark, "product_test_predictions"), "test_predictions")
    return write_table(FC.test_predictions(f.predicted, f.kcols, f.target), path)


def product_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _forecast(spark, tables_dir, "product_top_features", PRODUCT, persist=MODEL)
    return FC.top_features(f.model, f.kcols, f.inputs)


def product_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One backtest summary row per product, written to the shared folder."""
    f = _forecast(spark, tables_dir, "product_forecast_backtest", PRODUCT)
    path = os.path.join(run_dir(spark, "product_forecast_backtest"), "backtest")
    return write_table(backtest(f), path)


def product_next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's revenue on the first day after its history, which no backtest covers."""
    out = run_dir(spark, "product_next_day_forecast")
    series = write_table(_series(spark, tables_dir, PRODUCT), os.path.join(out, "series"))
    features = write_table(FT.time_series_features(FC.with_next_day(series, PRODUCT), PRODUCT), os.path.join(out, "features"))
    return FC.next_day_forecast(series, features, PRODUCT)


def coherent_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next day's revenue of all sales and of each product, as forecasts that add up."""
    out, keys = run_dir(spark, "coherent_revenue_forecast"), ["whole", *PRODUCT]

    def saved(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, os.path.join(out, name))

    series = saved(RC.series_with_total(saved(_totals(spark, tables_dir, PRODUCT), "totals"), "product"), "series")
    features = saved(FT.time_series_features(FC.with_next_day(series, keys), keys), "features")
    spread = F.var_pop(FC.TARGET)
    weights = series.groupBy(*keys).agg(F.when(spread > 0, spread).otherwise(1.0).alias("weight"))
    base = F.coalesce("predicted_revenue", "ma_forecast").alias("base")
    forecasts = saved(FC.next_day_forecast(series, features, keys).join(weights, keys).select(*keys, "date", base, "weight"), "base_forecasts")
    return RC.coherent_forecasts(forecasts).select(
        F.when(~F.col("whole"), F.col("product")).alias("product"), "date", F.col("base").alias("base_forecast"), "forecast")


# --------------------------------------------------------------------------- end to end

def end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw exports to every written output; returns the forecast summary row.

    Writes, under one run folder: the canonical order lines and the quarantine of
    rejected rows (one parse of the feeds), the daily change and weekly reports,
    and all tables of the forecast. Everything after the lines is built from
    their daily totals.
    """
    out = run_dir(spark, "end_to_end")
    lines, _ = write_feed_rows(spark, tables_dir, out)
    totals = write_table(SR.daily_totals(lines), os.path.join(out, "daily_totals"))
    write_table(RP.daily_revenue_change(totals), os.path.join(out, "daily_revenue_change"))
    write_table(RP.weekly_summary_of_days(totals), os.path.join(out, "weekly_summary"))
    summary = deliver(run_forecast(SR.daily_series(totals), persist_dir=out), out)
    return write_table(summary, os.path.join(out, "forecast_backtest"))
