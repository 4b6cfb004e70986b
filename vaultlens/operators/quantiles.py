"""Quantiles of per-disk values: approximate, exact mid-rank, and merged sketches.

* :func:`approx_quartiles` uses ``percentile_approx`` (a mergeable
  Greenwald-Khanna summary): bounded memory per group, combined map-side,
  rank error at most ``n / accuracy``.
* :func:`midrank_quantiles` is exact. A distinct value ``v`` with ``k``
  copies, ``c`` of all values being at most ``v``, sits at position
  ``c - k/2``; quantile ``q`` interpolates linearly between the positions
  around ``t = q * n`` and is clamped to the smallest or largest value
  outside them. This is what a t-digest returns on small groups.
* :func:`sketch_quantiles` merges per-group KLL sketches into a coarser
  grouping without revisiting the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000
# KLL sketch size: normalized rank error about 0.2 % at this k.
KLL_K = 2_000
# Value-range buckets per group for the exact mid-rank positions.
MIDRANK_BUCKETS = 128


def approx_quartiles(value: str, accuracy: int = APPROX_ACCURACY,
                     qs: tuple[float, ...] = QUARTILES,
                     names: tuple[str, ...] = QUARTILE_NAMES) -> list[Column]:
    """Aggregate expressions for approximate quantiles of ``value``.

    The three columns share one summary: Spark evaluates identical
    aggregate expressions once.
    """
    arr = F.percentile_approx(F.col(value), list(qs), accuracy)
    return [F.get(arr, i).alias(name) for i, name in enumerate(names)]


def mid_positions(values: DataFrame, keys: list[str], value: str,
                  buckets: int = MIDRANK_BUCKETS, weight: str | None = None) -> DataFrame:
    """One row per group and distinct value: copies ``_k``, mid position ``_pos``, group total ``_n``.

    ``weight`` names a column that says how many copies a row stands for.
    """
    counts = values.groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_k"))
    cut_points = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(value, cut_points, APPROX_ACCURACY).alias("_bounds"),
        F.sum("_k").alias("_n"))
    placed = counts.join(bounds, keys).select(
        *keys, value, "_k", "_n",
        F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_bucket"))
    totals = placed.groupBy(*keys, "_bucket").agg(F.sum("_k").alias("_bk"))
    before = totals.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bk").over(
            Window.partitionBy(*keys).orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    running = F.sum("_k").over(Window.partitionBy(*keys, "_bucket").orderBy(value)
                               .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn("_cum", running)
                  .join(before, [*keys, "_bucket"])
                  .withColumn("_pos", F.col("_before") + F.col("_cum") - F.col("_k") / 2.0))


def midrank_quantiles(values: DataFrame, keys: list[str], value: str,
                      qs: tuple[float, ...] = QUARTILES,
                      names: tuple[str, ...] = QUARTILE_NAMES,
                      buckets: int = MIDRANK_BUCKETS, weight: str | None = None) -> DataFrame:
    """Exact mid-rank quantiles of ``value`` per ``keys`` group.

    Steps, all distributed:

    1. collapse repeats into (group, value, copies) - a partial aggregate;
    2. split each group's values into ``buckets`` ranges at approximate
       quantile cut points, so no single task sorts a whole hot group;
    3. cumulative counts: a running sum inside each (group, range), plus the
       totals of the earlier ranges from a small per-group table;
    4. per group and quantile, the neighbouring positions around ``q * n``
       found with conditional min/max aggregates, then interpolated.

    Returns one row per group with ``keys`` and the quantile columns.
    ``weight`` names a column that says how many copies a row stands for.
    """
    positioned = mid_positions(values, keys, value, buckets, weight)
    aggs = []
    for i, q in enumerate(qs):
        t = F.col("_n") * F.lit(q)
        point = F.struct(F.col("_pos").alias("pos"), F.col(value).alias("v"))
        aggs.append(F.max(F.when(F.col("_pos") <= t, point)).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("_pos") >= t, point)).alias(f"_hi{i}"))
    per_group = positioned.groupBy(*keys, "_n").agg(*aggs)
    out = [F.col(k) for k in keys]
    for i, (q, name) in enumerate(zip(qs, names)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        t = F.col("_n") * F.lit(q)
        inner = F.when(hi["pos"] == lo["pos"], lo["v"]).otherwise(
            lo["v"] + (t - lo["pos"]) * (hi["v"] - lo["v"]) / (hi["pos"] - lo["pos"]))
        out.append(F.when(lo.isNull(), hi["v"]).when(hi.isNull(), lo["v"])
                   .otherwise(inner).alias(name))
    return per_group.select(*out)


def kll_sketch(value: str, k: int = KLL_K) -> Column:
    """Aggregate: a KLL sketch of ``value`` (binary, mergeable)."""
    return F.kll_sketch_agg_double(F.col(value), k)


def sketch_quantiles(sketch: Column, qs: tuple[float, ...] = QUARTILES,
                     names: tuple[str, ...] = QUARTILE_NAMES) -> list[Column]:
    """Quantile columns read from a KLL sketch column."""
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(q)).alias(name)
            for q, name in zip(qs, names)]


def rank_bounds_hold(values: DataFrame, keys: list[str], value: str,
                     summary: DataFrame, qs: tuple[float, ...] = QUARTILES,
                     names: tuple[str, ...] = QUARTILE_NAMES,
                     eps: float = 0.01) -> DataFrame:
    """Check approximate quantiles against their rank bound, per group.

    For each q the reported value must lie between the sorted values at
    ranks ``max(1, floor(q*n - eps*n))`` and ``min(n, ceil(q*n + eps*n))``,
    i.e. at least ``lo`` values are <= it and at most ``hi - 1`` values are
    below it. Returns ``keys`` plus one boolean column per quantile.
    """
    joined = values.join(summary.select(*keys, *names), keys)
    counts = [F.count(F.lit(1)).alias("_n")]
    for name in names:
        counts.append(F.sum(F.when(F.col(value) <= F.col(name), 1).otherwise(0)).alias(f"_le_{name}"))
        counts.append(F.sum(F.when(F.col(value) < F.col(name), 1).otherwise(0)).alias(f"_lt_{name}"))
    c = joined.groupBy(*keys).agg(*counts)
    checks = []
    for q, name in zip(qs, names):
        lo = F.greatest(F.lit(1), F.floor(F.col("_n") * (q - eps)))
        hi = F.least(F.col("_n"), F.ceil(F.col("_n") * (q + eps)))
        checks.append(((F.col(f"_le_{name}") >= lo) & (F.col(f"_lt_{name}") < hi)).alias(name))
    return c.select(*keys, *checks)
