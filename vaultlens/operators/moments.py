"""Count, mean and population variance, computed and pooled.

Spark's ``avg`` and ``var_pop`` are mergeable aggregates, so a hot group is
reduced map-side before the shuffle. Stored partial results (n, mean,
variance) pool with the Chan-Golub-LeVeque formula::

    N = sum(n);  mu = sum(n * m) / N;  var = sum(n * (v + (m - mu)^2)) / N
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_aggs(value: str, ts: str = "ts") -> list[Column]:
    """first_ts, n, mean and population variance of ``value``."""
    return [
        F.min(ts).alias("first_ts"),
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
    ]


def with_stddev(df: DataFrame) -> DataFrame:
    """Add ``stddev`` as the square root of ``variance``."""
    return df.withColumn("stddev", F.sqrt("variance"))


def pool_moments(parts: DataFrame, keys: list[str], n: str = "n",
                 mean: str = "mean", variance: str = "variance",
                 first_ts: str | None = "first_ts") -> DataFrame:
    """Pool per-part (n, mean, variance) rows into one row per ``keys``.

    Two aggregation passes: the pooled mean first, then the spread around it
    (stable even when the mean is large next to the spread). Both are
    ordinary grouped aggregates over the parts, never gathering a group into
    one task. A group whose parts count nothing has a null mean and variance.
    """
    w = F.col(n).cast("double")
    first = [F.min(first_ts).alias("_first")] if first_ts else []
    pooled_mean = parts.groupBy(*keys).agg(
        *first, F.sum(n).alias("_n"), F.try_divide(F.sum(w * F.col(mean)), F.sum(w)).alias("_mu"))
    carried = ["_first"] if first_ts else []
    spread = (parts.select(*keys, n, mean, variance).join(pooled_mean, on=keys)
              .groupBy(*keys, *carried, "_n", "_mu")
              .agg(F.try_divide(F.sum(w * (F.col(variance) + (F.col(mean) - F.col("_mu")) ** 2)),
                              F.sum(w)).alias("variance")))
    return spread.select(*keys, *([F.col("_first").alias("first_ts")] if first_ts else []),
                         F.col("_n").alias("n"), F.col("_mu").alias("mean"), "variance")
