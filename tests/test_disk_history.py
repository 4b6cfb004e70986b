"""Stays, ages and churn of disks on small made-up events and the stored tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vaultlens import catalog
from vaultlens.plans.churn import fleet_churn, write_daily_summaries
from vaultlens.plans.disk_history import disk_true_age, disk_vault_history, vault_at

DAY = datetime(2023, 4, 1)
EVENTS = "ts timestamp, serial_number string, failure int, vault_id int, power_on_hours double"


def _events(spark, rows):
    return spark.createDataFrame([(DAY + timedelta(days=d), disk, failure, vault, hours) for d, disk, failure, vault, hours in rows], EVENTS)


def test_hours_go_on_after_resets(spark):
    hours = [500.0, 524.0, 519.0, 10.0, 34.0, 5.0]
    rows = [(d, "A", 0, 1, h) for d, h in enumerate(hours)] + [(1, "A", 0, 2, 3.0), (6, "A", 0, 1, None), (2, "B", 0, 1, 0.0)]
    random.Random(1).shuffle(rows)
    got = disk_true_age(_events(spark, rows)).orderBy("serial_number", "ts").collect()
    assert [(r["true_hours"], r["resets"]) for r in got] == [(500, 0), (524, 0), (519, 0), (529, 1), (553, 1), (558, 2), (0, 0)]


def test_every_event_meets_one_stay(spark):
    draw = random.Random(2)
    events = _events(spark, [(draw.randint(0, 20), draw.choice("ABCDE"), draw.randint(0, 1), draw.randint(1, 3), 1.0) for _ in range(300)])
    history = disk_vault_history(events)
    placed = vault_at(events, history)
    assert placed.count() == 300 and placed.where("sat_in IS NULL").isEmpty()
    assert history.agg(F.sum("events"), F.sum("failures")).first() == events.agg(F.count("*"), F.sum("failure")).first()
    smallest = events.groupBy("serial_number", "ts").agg(F.min("vault_id").alias("least"))
    assert placed.join(smallest, ["serial_number", "ts"]).where("sat_in != least").isEmpty()
    early = _events(spark, [(-5, "A", 0, 1, 1.0), (3, "new", 0, 1, 1.0)])
    assert vault_at(early, history).where("sat_in IS NULL").count() == 2


def _exact(disks_by_day, days):
    """Window number -> set of disks."""
    windows = {}
    for day, disks in disks_by_day.items():
        windows.setdefault((DAY + timedelta(days=day) - datetime(1970, 1, 1)).days // days, set()).update(disks)
    return windows


def _check_churn(got, disks_by_day):
    for r in got:
        windows = _exact(disks_by_day, r["horizon_days"])
        at = (r["window_start"] - datetime(1970, 1, 1)).days // r["horizon_days"]
        now, before = windows[at], windows.get(at - 1, set())
        for name, true in (("disks", now), ("kept", now & before), ("joined", now - before), ("gone", before - now)):
            assert abs(r[name] - len(true)) <= 0.5 + 0.02 * (len(true) * len(now | before)) ** 0.5, (r, name, len(true))
    assert len(got) == sum(len(_exact(disks_by_day, days)) for days in (1, 3, 23))


def test_churn_of_small_and_large_fleets(spark, scratch_dir):
    draw = random.Random(3)
    small = {d: {f"S{draw.randint(0, 40)}" for _ in range(30)} for d in (0, 1, 2, 5, 6, 22)}
    write_daily_summaries(_events(spark, [(d, disk, 0, 1, 1.0) for d, disks in small.items() for disk in disks] * 2), f"{scratch_dir}/small")
    _check_churn(fleet_churn(spark.read.parquet(f"{scratch_dir}/small")).collect(), small)
    # 200,000 disks a day, of which 1,000 are replaced.
    ids = spark.range(400_000).select(F.explode(F.sequence(F.lit(0), F.lit(3))).alias("day"), "id").where("id >= day * 1000 AND id < 200000 + day * 1000")
    events = ids.select((F.lit(DAY) + F.expr("make_dt_interval(day)")).alias("ts"), F.col("id").cast("string").alias("serial_number"))
    write_daily_summaries(events, f"{scratch_dir}/large")
    large = {d: {*range(d * 1000, 200_000 + d * 1000)} for d in range(4)}
    _check_churn(fleet_churn(spark.read.parquet(f"{scratch_dir}/large")).collect(), large)


@pytest.mark.parametrize("horizon", [1, 3, 23])
def test_churn_of_the_stored_fleet(spark, sf001, horizon):
    events = catalog._events(spark, sf001).select(F.to_date("ts").alias("day"), "serial_number").distinct().collect()
    disks = {}
    for r in events:
        disks.setdefault((r["day"] - DAY.date()).days, set()).add(r["serial_number"])
    got = catalog.fleet_churn(spark, sf001)
    assert got.where(F.col("horizon_days") == horizon).count() == len(_exact(disks, horizon))
    _check_churn(got.collect(), disks)
