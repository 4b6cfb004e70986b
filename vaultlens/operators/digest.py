"""A digest of a distribution: centroids that are fine at the ends and merge.

Values are placed by their cumulative weight, and the scale
``asin(2q - 1) / pi`` cuts the range of ranks into ``size`` parts, narrow at
both ends and wide in the middle. The values of a part become one centroid, a
mean with a weight. A quantile ``q`` is thus off by at most the weight of the
centroids around it, about ``pi * sqrt(q * (1 - q)) / size`` of all values.
Groups of up to ``2 * size / pi`` distinct values keep every value, so their
quantiles equal the exact mid-rank ones.

Centroids are weighted values themselves: those of several groups merge into a
digest of the union by the same steps, without the original values.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.operators.quantiles import QUARTILE_NAMES, QUARTILES, mid_positions, midrank_quantiles

DIGEST_SIZE = 200


def centroids(values: DataFrame, keys: list[str], value: str, size: int = DIGEST_SIZE, weight: str | None = None) -> DataFrame:
    """At most about ``size`` rows per group: ``keys``, ``mean`` and ``weight``."""
    rank = F.col("_pos") / F.col("_n")
    part = F.floor(size * (F.asin(2 * rank - 1) / pi + 0.5))
    return mid_positions(values, keys, value, weight=weight).groupBy(*keys, part.alias("_part")).agg(
        (F.sum(F.col(value) * F.col("_k")) / F.sum("_k")).alias("mean"), F.sum("_k").alias("weight")).drop("_part")


def merge_centroids(digests: DataFrame, keys: list[str], size: int = DIGEST_SIZE) -> DataFrame:
    """The digests of coarser groups, from the centroids of finer ones."""
    return centroids(digests, keys, "mean", size, "weight")


def digest_quantiles(digests: DataFrame, keys: list[str], qs: tuple[float, ...] = QUARTILES,
                     names: tuple[str, ...] = QUARTILE_NAMES) -> DataFrame:
    """Quantiles of each group's centroids, interpolated between their middles."""
    return midrank_quantiles(digests, keys, "mean", qs, names, weight="weight")
