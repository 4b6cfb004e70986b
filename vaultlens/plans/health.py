"""Fleet-wide daily summaries: one health line per (day, vault), and per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Temperature value some sensors report when the reading failed.
GLITCH_TEMPERATURE = 255.0


def vault_day_health(events: DataFrame) -> DataFrame:
    """Per day and vault: events, distinct disks, temperature, failures, hours.

    Distinct disks come from a (day, vault, serial) pre-aggregation, so the
    busiest vault is reduced to one row per disk before the vault totals.
    temp_n and temp_mean use readings that are present and not 0.
    """
    temp_ok = F.col("temperature").isNotNull() & (F.col("temperature") != 0)
    per_disk = events.groupBy("day", "vault_id", "serial_number").agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum(F.when(temp_ok, 1).otherwise(0)).alias("_temp_n"),
        F.sum(F.when(temp_ok, F.col("temperature"))).alias("_temp_sum"),
        F.sum(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("_failures"),
        F.max("power_on_hours").alias("_max_hours"))
    totals = per_disk.groupBy("day", "vault_id").agg(
        F.sum("_events").alias("events"), F.count(F.lit(1)).alias("disks"),
        F.sum("_temp_n").alias("temp_n"), F.sum("_temp_sum").alias("_temp_sum"),
        F.sum("_failures").alias("failures"), F.max("_max_hours").alias("max_hours"))
    return totals.select(
        "day", "vault_id", "events", "disks", "temp_n",
        F.when(F.col("temp_n") > 0, F.col("_temp_sum") / F.col("temp_n")).alias("temp_mean"),
        "failures", "max_hours")


def sensor_glitch_readings(events: DataFrame) -> DataFrame:
    """Per day, vault and model: readings that look like sensor faults.

    Counts readings with a missing, 0 or 255 temperature and with missing
    hours, and the disks whose power-on counter went backwards that day: a
    reading below the largest reading of an earlier day. Each disk is first
    reduced to one row per day (and vault and model), so the per-disk window
    over days is bounded by the number of days, whatever the volume.
    """
    t, h = F.col("temperature"), F.col("power_on_hours")
    per_disk_day = events.groupBy("day", "vault_id", "model", "serial_number").agg(
        F.count(F.lit(1)).alias("_readings"),
        F.count(F.when(t.isNull(), 1)).alias("_temp_missing"),
        F.count(F.when(t == 0, 1)).alias("_temp_zero"),
        F.count(F.when(t == GLITCH_TEMPERATURE, 1)).alias("_temp_glitch"),
        F.count(F.when(h.isNull(), 1)).alias("_hours_missing"),
        F.min(h).alias("_min_hours"), F.max(h).alias("_max_hours"))
    earlier_days = (Window.partitionBy("serial_number").orderBy(F.unix_date("day"))
                    .rangeBetween(Window.unboundedPreceding, -1))
    flagged = per_disk_day.withColumn(
        "_reset", F.col("_min_hours") < F.max("_max_hours").over(earlier_days))
    return flagged.groupBy("day", "vault_id", "model").agg(
        F.count(F.lit(1)).alias("disks"), F.sum("_readings").alias("readings"),
        F.sum("_temp_missing").alias("temp_missing"), F.sum("_temp_zero").alias("temp_zero"),
        F.sum("_temp_glitch").alias("temp_255"), F.sum("_hours_missing").alias("hours_missing"),
        F.count(F.when(F.col("_reset"), 1)).alias("hours_resets"))
