"""Batch report jobs write the published CSV layout; published messages parse back."""

from __future__ import annotations

import csv
import glob
import json
import os

import pytest

from vaultlens import catalog
from vaultlens.plans import reports as RJ
from vaultlens.sinks.published import q2_fields


def _read_csv_folder(path: str) -> tuple[list[str], list[list[str]]]:
    header, rows = None, []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="") as fh:
            reader = csv.reader(fh)
            file_header = next(reader, None)
            if file_header is None:
                continue
            header = header or file_header
            rows.extend(reader)
    return header, rows


def test_temperature_report_files(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "q1")
    result = RJ.temperature_report(spark, os.path.join(sf001, "drive_day_rows.parquet"), out)
    for days, name in [(1, "q1_1"), (3, "q1_3"), (23, "q1_all")]:
        header, rows = _read_csv_folder(os.path.join(out, name))
        assert header == ["timestamp", "vault_id", "count", "mean_s194", "stddev_s194"]
        expected = result.where(f"horizon_days = {days}").count()
        assert len(rows) == expected
        assert all(r[0].endswith(".000000") or len(r[0]) == 26 for r in rows)
    assert os.path.isdir(os.path.join(out, "rejects"))


def test_failure_report_wide_padding(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "q2")
    result = RJ.failure_report(spark, os.path.join(sf0001, "drive_day_rows.parquet"), out)
    header, rows = _read_csv_folder(os.path.join(out, "q2_1"))
    assert header == q2_fields()
    windows = result.where("horizon_days = 1").select("window_start").distinct().count()
    assert len(rows) == windows
    ranked = {r.window_start: r.c for r in
              result.where("horizon_days = 1").groupBy("window_start").count()
              .withColumnRenamed("count", "c").collect()}
    for row in rows:
        used = sum(1 for i in range(10) if row[1 + 2 * i] != "0")
        assert row[1 + 2 * used:] == ["0", ""] * (10 - used)
    assert sorted(ranked.values()) == sorted(
        sum(1 for i in range(10) if row[1 + 2 * i] != "0") for row in rows)


@pytest.fixture(scope="module")
def published(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    return catalog.publish_result_topics(spark, data_dir).collect(), data_dir


def test_published_q1_messages(spark, published):
    rows, data_dir = published
    q1 = {}
    for r in rows:
        if r.topic == "q1_3":
            obj = json.loads(r.value)
            assert list(obj) == ["timestamp", "vault_id", "count", "mean_s194", "stddev_s194"]
            q1[(obj["timestamp"], obj["vault_id"])] = obj
    expected = catalog.vault_temperature_3d(spark, data_dir).collect()
    assert len(q1) == len(expected)
    for e in expected:
        got = q1[(e.first_ts.strftime("%Y-%m-%dT%H:%M:%S.%f"), e.vault_id)]
        assert got["count"] == e.n
        assert got["mean_s194"] == pytest.approx(e.mean, rel=1e-6)
        assert got["stddev_s194"] == pytest.approx(e.variance, rel=1e-6, abs=1e-6)


def test_published_topics_and_layouts(published):
    rows, _ = published
    topics = {r.topic for r in rows}
    assert topics == {f"q{q}_{h}" for q in (1, 2, 3) for h in ("1", "3", "all")}
    for r in rows:
        obj = json.loads(r.value)
        if r.topic.startswith("q2_"):
            assert list(obj) == q2_fields()
        if r.topic.startswith("q3_"):
            assert list(obj) == ["ts", "vault_id", "min", "25perc", "50perc", "75perc", "max",
                                 "count"]
            assert isinstance(obj["min"], int) and isinstance(obj["max"], int)
            assert obj["min"] <= obj["25perc"] + 1 and obj["75perc"] <= obj["max"] + 1


def test_publish_writes_topics_and_metric_twins(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "pub")
    messages = RJ.publish_results(spark, os.path.join(sf0001, "drive_day_rows.parquet"), target)
    n = messages.where("topic = 'q1_1'").count()
    results = spark.read.text(os.path.join(target, "topics", "topic=q1_1")).count()
    twins = spark.read.text(os.path.join(target, "topics", "topic=m_q1_1")).collect()
    assert results == n == len(twins)
    first = json.loads(twins[0].value)
    assert list(first) == ["throughput", "latency"]
