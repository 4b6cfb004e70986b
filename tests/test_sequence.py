"""Chunked positions and running maxima equal their one-task definitions.

Tiny chunk sizes force many chunks, so the carried totals between chunks are
exercised; the expected values come from plain Python over the same rows.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vaultlens.operators.sequence import positions, running_max_before, with_quantile_chunks


def test_positions_across_chunks(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 200), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k long, i long").repartition(7)
    got = {(r.g, r.i): r.position for r in
           positions(df, ["g"], "k", tiebreak=["i"], chunk_span=8).collect()}
    expected = {}
    for g in "abc":
        ordered = sorted((k, i) for gg, k, i in rows if gg == g)
        expected.update({(g, i): n + 1 for n, (_, i) in enumerate(ordered)})
    assert got == expected


def test_positions_without_groups(spark):
    df = spark.range(0, 1000, 3).withColumnRenamed("id", "k").repartition(5)
    got = sorted((r.k, r.position) for r in positions(df, [], "k", chunk_span=16).collect())
    assert got == [(k, n + 1) for n, k in enumerate(range(0, 1000, 3))]


@pytest.mark.parametrize("chunk_rows", [1 << 20, 25])
def test_running_max_before_across_chunks(spark, chunk_rows):
    rnd = random.Random(2)
    rows = [(rnd.randint(0, 50), rnd.randint(0, 2), i, rnd.randint(0, 10_000),
             rnd.random() < 0.3) for i in range(800)]
    df = spark.createDataFrame(rows, "t long, p int, o long, v long, flag boolean").repartition(6)
    got = running_max_before(
        df, {"high": F.col("v"), "high_flag": F.when(F.col("flag"), F.col("v"))},
        ["t", "p", "o"], "t", chunks=9, chunk_rows=chunk_rows).collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    best, best_flag, expected = None, None, {}
    for t, p, o, v, flag in ordered:
        expected[o] = (best, best_flag)
        best = v if best is None else max(best, v)
        if flag:
            best_flag = v if best_flag is None else max(best_flag, v)
    assert {r.o: (r.high, r.high_flag) for r in got} == expected


def test_more_rows_get_more_chunks(spark):
    df = spark.range(0, 20_000, numPartitions=4).withColumn("k", F.col("id") * 3 - 500)
    chunked, chunks = with_quantile_chunks(df, "k", chunks=4, chunk_rows=500)
    sizes = chunked.groupBy("_chunk").agg(F.count("*").alias("n"), F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("_chunk").collect()
    assert chunks == len(sizes) == 40 and max(r.n for r in sizes) < 1500
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))
    assert with_quantile_chunks(df.where("k IS NULL"), "k")[1] == 1
