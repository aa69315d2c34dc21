"""ledgerflow: order analytics and sales forecasting on Apache Spark.

Raw order exports from several sales channels become one typed table of order
lines; reports aggregate it by day, week and product; a gap-filled daily series
with calendar, lag, rolling, smoothing and trend features feeds a linear revenue
model that is backtested against a moving-average baseline. Every step is a
DataFrame transformation planned by Catalyst; the series, feature and forecast
steps take ``keys`` so one call fits a model per product across the cluster.
"""

__version__ = "0.1.0"
