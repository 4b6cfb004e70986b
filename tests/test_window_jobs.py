"""Window jobs: state of a chosen size, and batches that close no window."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

from vaultlens.session import shared_dir
from vaultlens.streaming import ingest as IG
from vaultlens.streaming import jobs as JB

# Readings made up for the test.
ROWS = "window_start timestamp, vault_id int, first_ts timestamp, n long, mean double, variance double, stddev double"


def _rows(spark, days):
    starts = [datetime(2023, 4, 1) + timedelta(days=day) for day in days]
    return spark.createDataFrame([(start, 1000, start, 2, 30.0, 1.0, 1.0) for start in starts], ROWS)


def test_state_does_not_follow_the_session(spark):
    base = shared_dir(spark, "window-job")
    day = datetime(2023, 4, 1, 12)
    spark.createDataFrame([(0, 0, day, day, "S", "M", 0, 1000, 1.0, 30.0, None, None, 0, day.date())], IG.EVENT_SCHEMA) \
        .write.parquet(f"{base}/ingest/events")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    JB.start_window_job(spark, "temperature", 1, IG.event_stream(spark, f"{base}/ingest"), f"{base}/run", partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"
    stores = [name for name in os.listdir(f"{base}/run/checkpoints/1d/state/0".removeprefix("file:")) if name.isdigit()]
    assert len(stores) == 3


def test_batches_without_windows_publish_nothing(spark):
    run = shared_dir(spark, "publish")
    for number, days in enumerate([[0, 1], [], [2]]):
        # A start yet to come counts as one second, so throughput is the count of messages.
        JB.publish_batch(_rows(spark, days), number, "temperature", 1, run, time.time() + 3600)
    assert sorted(os.listdir(f"{run}/topics/topic=q1_1".removeprefix("file:"))) == ["batch=0", "batch=2"]
    assert JB.job_results(spark, "temperature", run).count() == 3
    assert sorted(r.throughput for r in JB.published_metrics(spark, run).collect()) == [1.0, 2.0, 3.0]
