"""Round trips and laws across jobs: replay then parse, and fleet quantile bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultlens import catalog
from vaultlens.operators.quantiles import rank_bounds_hold
from vaultlens.plans import power_on as P
from vaultlens.sources import telemetry as TM
from vaultlens.sources.drive_rows import drive_events


def test_replayed_messages_parse_back_to_ingested_events(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    replayed = catalog.replay_csv_to_topic(spark, data_dir).select(
        F.lit("disk-telemetry").alias("topic"), F.lit(0).alias("partition"),
        F.col("seq").alias("offset"), F.lit(None).cast("timestamp").alias("msg_ts"),
        F.lit(None).cast("string").alias("key"), "value")
    decoded = TM.decode_messages(replayed)
    cols = ["ts", "serial_number", "model", "failure", "vault_id", "power_on_hours",
            "temperature"]
    parsed = decoded.where(F.col("reason").isNull()).select(*cols)
    events = drive_events(spark, data_dir).select(*cols)
    marker = parsed.where(F.year("ts") == 2060)
    assert marker.count() == 1
    assert parsed.where(F.year("ts") != 2060).exceptAll(events).count() == 0
    assert events.exceptAll(parsed).count() == 0
    rejected = decoded.where(F.col("reason").isNotNull()).groupBy("reason").count()
    quality = {r.status: r.rows for r in catalog.ingest_quality_counts(spark, data_dir).collect()}
    assert {r.reason: r["count"] for r in rejected.collect()} == {
        k: v for k, v in quality.items() if k not in ("accepted", "no_date") and v}


def test_quality_counts_add_up(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    counts = {r.status: r.rows for r in catalog.ingest_quality_counts(spark, data_dir).collect()}
    assert set(counts) == {"accepted", "no_date", "too_short", "bad_timestamp", "bad_number"}
    total = spark.read.parquet(os.path.join(data_dir, "drive_day_rows.parquet")).count()
    assert sum(counts.values()) == total
    assert counts["accepted"] == drive_events(spark, data_dir).count()


def test_fleet_quantiles_within_rank_bound(spark, sf001):
    fleet = catalog.fleet_power_on_quantiles(spark, sf001)
    events = drive_events(spark, sf001)
    for days in (1, 3, 23):
        disks = P.disk_hours(events, days)
        summary = fleet.where(F.col("horizon_days") == days).select(
            "window_start", "n", "min_hours", "p25", "p50", "p75", "max_hours")
        exact = disks.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("n"), F.min("max_hours").alias("min_hours"),
            F.max("max_hours").alias("max_hours"))
        assert summary.select("window_start", "n", "min_hours", "max_hours").exceptAll(
            exact).count() == 0
        checks = rank_bounds_hold(disks, ["window_start"], "max_hours", summary)
        assert checks.where(~(F.col("p25") & F.col("p50") & F.col("p75"))).count() == 0


def test_vault_day_health_agrees_with_temperature(spark, sf001):
    health = catalog.vault_day_health(spark, sf001).where(F.col("vault_id").between(1000, 1020))
    temps = catalog.vault_temperature_1d(spark, sf001)
    joined = health.join(temps, (health.vault_id == temps.vault_id)
                         & (F.to_timestamp(health.day) == temps.window_start))
    assert joined.count() == temps.count()
    assert joined.where((health.temp_n != temps.n)
                        | (F.abs(health.temp_mean - temps.mean) > 1e-9)).count() == 0


def test_csv_text_round_trip(spark, data_root, scratch_dir):
    from vaultlens.functions.records import RAW_COLUMNS, leading_cells
    from vaultlens.sources.drive_rows import read_drive_csv
    from vaultlens.sources.results import csv_line

    data_dir = os.path.join(data_root, "odd")
    stored = spark.read.parquet(os.path.join(data_dir, "drive_day_rows.parquet"))
    cells = [F.col(f"`{c}`") for c in RAW_COLUMNS]
    line = csv_line(F.slice(F.array(*cells), 1, leading_cells(cells)))
    out = os.path.join(scratch_dir, "csv")
    stored.select(line.alias("value")).write.text(out)
    back = read_drive_csv(spark, out)
    # A line ends at the row's first null, so later cells read back as null.
    n = leading_cells(cells)
    expected = stored.select(*[F.when(F.lit(i) < n, c).alias(name)
                               for i, (c, name) in enumerate(zip(cells, RAW_COLUMNS))])
    assert back.count() == stored.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
