"""Windowed analytics over daily hard-disk S.M.A.R.T. telemetry, built on Spark.

The library reads raw daily disk records (CSV rows or JSON-array messages),
validates and types them, and answers three questions over event-time
tumbling windows of 1, 3 and 23 days:

* temperature count, mean and spread per storage vault (``plans.temperature``),
* the ten vault-days with most disk failures (``plans.failures``),
* the distribution of per-disk power-on hours per vault (``plans.power_on``).

The same DataFrame functions run on tables and on Structured Streaming
sources; results can be published as JSON messages or CSV files.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming", "catalog"]
