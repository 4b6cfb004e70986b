"""Digests keep small groups exactly and large ones within a rank bound, merged or not."""

from __future__ import annotations

import bisect
import math
import random

import pytest
from pyspark.sql import functions as F

from vaultlens import catalog
from vaultlens.operators.digest import DIGEST_SIZE, centroids, digest_quantiles, merge_centroids
from vaultlens.operators.quantiles import midrank_quantiles

RANKS = (0.001, 0.01, 0.1, 0.5, 0.9, 0.99, 0.999)
NAMES = tuple(f"q{i}" for i in range(len(RANKS)))


def _off_by(values, q, found):
    """Distance of a quantile from its rank, as a share of all values."""
    low, high = bisect.bisect_left(values, found), bisect.bisect_right(values, found)
    return max(0.0, low - q * len(values), q * len(values) - high) / len(values)


@pytest.mark.parametrize("merged", [False, True])
def test_rank_bound_tightens_towards_the_ends(spark, merged):
    draw = random.Random(1)
    values = sorted([draw.lognormvariate(3, 2) for _ in range(30_000)] + [7.5] * 5_000)
    rows = spark.createDataFrame([("g", i % 9, v) for i, v in enumerate(values)], "g string, part int, v double")
    digest = merge_centroids(centroids(rows, ["g", "part"], "v"), ["g"]) if merged else centroids(rows, ["g"], "v")
    assert digest.count() <= DIGEST_SIZE + 1 and digest.agg(F.sum("weight")).first()[0] == len(values)
    found = digest_quantiles(digest, ["g"], RANKS, NAMES).first()
    for q, name in zip(RANKS, NAMES, strict=True):
        bound = (2 if merged else 1) * math.pi * math.sqrt(q * (1 - q)) / DIGEST_SIZE + 2 / len(values)
        assert _off_by(values, q, found[name]) <= bound, (q, found[name])


def test_small_groups_equal_the_midrank_values(spark):
    draw = random.Random(2)
    rows = spark.createDataFrame([(n, draw.choice([draw.random(), 0.5])) for n in range(1, 121, 7) for _ in range(n)], "g int, v double")
    order = lambda df: [tuple(r) for r in df.orderBy("g").collect()]
    for got, exact in zip(order(digest_quantiles(centroids(rows, ["g"], "v"), ["g"])), order(midrank_quantiles(rows, ["g"], "v")), strict=True):
        assert got == pytest.approx(exact)


def test_power_on_digests_agree_with_exact_summaries(spark, sf001):
    columns = ["window_start", "vault_id", "first_ts", "n", "min_hours", "max_hours"]
    got, exact = catalog.vault_power_on_hours_tdigest_3d(spark, sf001), catalog.vault_power_on_hours_midrank_3d(spark, sf001)
    vaults = got.where("vault_id BETWEEN 1090 AND 1120")
    assert vaults.select(columns).exceptAll(exact.select(columns)).isEmpty() and vaults.count() == exact.count()
    assert got.select("vault_id").distinct().count() > 31
    small = vaults.where("n <= 120").join(exact.select("window_start", "vault_id", *[F.col(p).alias(f"e_{p}") for p in ("p25", "p50", "p75")]), ["window_start", "vault_id"])
    assert small.count() and small.where("abs(p25 - e_p25) + abs(p50 - e_p50) + abs(p75 - e_p75) > 0.001").isEmpty()
