"""Failure rankings and failure summaries (the second question).

An entry is one (UTC calendar day, vault) with at least one failure event.
Per window, entries are ranked by failures (descending), day and vault, and
the ten best are kept; failures are never added across days, so a vault can
hold several ranks of one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.windows import day_of, day_start, window_start
from vaultlens.operators.topk import (TOP_K, daily_failures, failure_entries,
                                      top_k_per_window, with_detail)
from vaultlens.session import materialize

RANKING_COLUMNS = ["window_start", "rank", "day", "vault_id", "failures", "detail",
                   "first_ts"]


def failure_events(events: DataFrame) -> DataFrame:
    """Events of failed disks (failure = 1)."""
    return (events.where(F.col("failure") == 1)
            .select("ts", "day", "vault_id", "model", "serial_number"))


def daily_vault_failures(events: DataFrame) -> DataFrame:
    """Every (day, vault) with failures: count, distinct disks, detail, first_ts."""
    return failure_entries(failure_events(events)).select(
        "day", "vault_id", "failures", "disks", "detail", "first_ts")


def failure_ranking(events: DataFrame, days: int, offset_days: int = 0,
                    k: int = TOP_K) -> DataFrame:
    """The k worst vault-days of each ``days``-long window."""
    # Failures are few: stored once, they serve the ranking and the disks' text.
    failures = materialize(failure_events(events))
    entries = daily_failures(failures).withColumn(
        "window_start", window_start(day_start("day"), days, offset_days))
    return with_detail(top_k_per_window(entries, k), failures).select(*RANKING_COLUMNS)


def failure_ranking_horizons(events: DataFrame, horizons=(1, 3, 23),
                             k: int = TOP_K) -> DataFrame:
    """All horizons from one set of stored failures."""
    failures = materialize(failure_events(events))
    windows = F.array(*[F.struct(F.lit(h).alias("horizon_days"),
                                 window_start(day_start("day"), h).alias("window_start"))
                        for h in horizons])
    entries = daily_failures(failures).select("*", F.inline(windows))
    ranked = top_k_per_window(entries, k, window=("horizon_days", "window_start"))
    return with_detail(ranked, failures).select("horizon_days", *RANKING_COLUMNS)


def failed_disk_records(events: DataFrame) -> DataFrame:
    """One row per failed disk: when and where it failed, and its readings.

    fail_ts is the disk's earliest failure; vault and model come from that
    event (smallest vault, then model, on ties). fail_hours and
    fail_temperature are the largest readings the disk reported that day;
    days_seen counts its distinct days. One pass over the events: a
    (disk, day) aggregate, then a per-disk aggregate that picks the day of
    the first failure with ``min_by``.
    """
    first_failure = F.min(F.when(F.col("failure") == 1,
                                 F.struct("ts", "vault_id", "model")))
    per_day = events.groupBy("serial_number", "day").agg(
        F.max("power_on_hours").alias("hours"), F.max("temperature").alias("temp"),
        first_failure.alias("first_failure"))
    per_disk = per_day.groupBy("serial_number").agg(
        F.count(F.lit(1)).alias("days_seen"),
        F.min("first_failure").alias("first"),
        F.min_by(F.struct("hours", "temp"), F.col("first_failure")).alias("readings"))
    return (per_disk.where(F.col("first").isNotNull())
            .select("serial_number", F.col("first.ts").alias("fail_ts"),
                    day_of("first.ts").alias("fail_day"), F.col("first.vault_id").alias("vault_id"),
                    F.col("first.model").alias("model"),
                    F.col("readings.hours").alias("fail_hours"),
                    F.col("readings.temp").alias("fail_temperature"), "days_seen"))


def model_failure_counts(events: DataFrame) -> DataFrame:
    """Per model: distinct disks, events, failure events, failed disks.

    Distinct counts go through a (model, serial) pre-aggregation, so each
    disk contributes one row before the per-model totals.
    """
    per_disk = events.groupBy("model", "serial_number").agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("_failures"))
    return per_disk.groupBy("model").agg(
        F.count(F.lit(1)).alias("disks"),
        F.sum("_events").alias("events"),
        F.sum("_failures").alias("failures"),
        F.count(F.when(F.col("_failures") > 0, 1)).alias("failed_disks"))
