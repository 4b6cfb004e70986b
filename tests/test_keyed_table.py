"""A table that a stream updates in place: any cuts, repeats and restarts give the same rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from vaultlens.streaming.keyed_table import KeyedTable


def _table(path, buckets=8):
    return KeyedTable(path, "k", {"top": F.max("top"), "total": F.sum("total")}, buckets)


@pytest.mark.parametrize("cuts", [[0, 60], [0, 1, 2, 30, 30, 59, 60]])
def test_cuts_change_nothing(spark, scratch_dir, cuts):
    draw = random.Random(1)
    rows = [(draw.choice("abcdefg"), draw.randint(0, 99), 1) for _ in range(60)]
    table = _table(scratch_dir)
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(rows[start:end], "k string, top int, total long")
        table.upsert(batch, number)
        # Delivered again, by another run that knows only the stored table.
        _table(scratch_dir).upsert(batch, number)
    expected = {k: (max(t for key, t, _ in rows if key == k), sum(key == k for key, _, _ in rows)) for k, _, _ in rows}
    assert {r["k"]: (r["top"], r["total"]) for r in table.read(spark).collect()} == expected


def test_only_touched_buckets_are_written(spark, scratch_dir):
    table = _table(scratch_dir, buckets=32)
    table.upsert(spark.createDataFrame([(str(i), i, 1) for i in range(200)], "k string, top int, total long"), 0)
    written = lambda version: [f for f in os.listdir(f"{scratch_dir}/rows/version={version}") if f.startswith("bucket=")]
    assert len(written(0)) == 32
    for version in (1, 2, 3):
        table.upsert(spark.createDataFrame([("7", version, 1)], "k string, top int, total long"), version)
    assert len(written(3)) == 1 and table.read(spark).count() == 200
    # The bucket's versions that were replaced before the last one are gone.
    assert not written(1) and len(written(0)) == 31 and len(written(2)) == 1


def test_an_unfinished_batch_is_done_again(spark, scratch_dir):
    table = _table(scratch_dir)
    assert table.read(spark) is None
    rows = spark.createDataFrame([("a", 1, 1)], "k string, top int, total long")
    table.upsert(rows, 0)
    # As after a stop between the rows and the index.
    rows.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{scratch_dir}/rows/version=1")
    table.upsert(rows, 1)
    assert [tuple(r) for r in table.read(spark).select("k", "top", "total").collect()] == [("a", 1, 2)]
