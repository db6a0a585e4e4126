"""feedlens: product analytics for a social app's feed and messenger logs, on Spark.

The package turns the raw event logs into the tables a product team reads every day:
validated logs, per-user daily activity, dimension slices, KPI reports, dashboard
audience metrics, anomaly alerts on 15-minute buckets, A/B test statistics,
resampling-based power studies and backtested trend forecasts.

Every operator is a function from DataFrames to a DataFrame, so it composes with
any Spark job and lets Catalyst plan the whole pipeline.
"""

__version__ = "0.1.0"
