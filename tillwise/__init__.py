"""Retail sales analytics and forecasting on Spark.

The package reads daily store sales and store master feeds, checks them
against a rule catalogue, cleans them into operational tables, builds
daily/weekly/monthly KPI marts, derives forecasting features, fits and
backtests per-store forecasts, and serves access-scoped reads. Every step
is a DataFrame transformation that runs in parallel over all stores.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
