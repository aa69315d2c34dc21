"""DataFrame operators: ingestion, reports, daily series, features and forecasts."""
