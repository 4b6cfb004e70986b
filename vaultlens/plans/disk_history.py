"""What a disk's readings tell over its whole life: where it sat, and how long it ran.

Both start by reducing a disk's events to one row per event time, so repeated
rows cost one partial aggregation, and then follow each disk through time. A
disk has about one reading a day, so the rows of one disk are few however
large the fleet is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _by_time() -> WindowSpec:
    return Window.partitionBy("serial_number").orderBy("ts")


def _so_far() -> WindowSpec:
    return _by_time().rowsBetween(Window.unboundedPreceding, 0)


def disk_vault_history(events: DataFrame) -> DataFrame:
    """One row per stay of a disk in a vault: ``valid_from`` up to, not including, ``valid_to``.

    A stay is an unbroken run of the disk's event times in one vault (the
    smallest, where events of the same time disagree). The last stay has no end.
    ``events`` and ``failures`` count all events of the disk in that time.
    """
    times = events.groupBy("serial_number", "ts").agg(
        F.min("vault_id").alias("vault_id"), F.count(F.lit(1)).alias("events"), F.count_if(F.col("failure") == 1).alias("failures"))
    moved = F.coalesce(F.col("vault_id") != F.lag("vault_id").over(_by_time()), F.lit(True))
    stays = times.withColumn("moved", moved.cast("int")).withColumn("stay", F.sum("moved").over(_so_far()).cast("int")) \
        .groupBy("serial_number", "stay").agg(
            F.min("vault_id").alias("vault_id"), F.min("ts").alias("valid_from"), F.sum("events").alias("events"), F.sum("failures").alias("failures"))
    left = F.lead("valid_from").over(Window.partitionBy("serial_number").orderBy("stay"))
    return stays.select("serial_number", "stay", "vault_id", "valid_from", left.alias("valid_to"), "events", "failures")


def vault_at(rows: DataFrame, history: DataFrame, ts: str = "ts") -> DataFrame:
    """``rows`` with ``sat_in``: the vault where their disk sat at time ``ts``.

    ``history`` comes from :func:`disk_vault_history`. A time before the disk's
    first stay, and a disk without stays, give null; every row is kept once.
    """
    stays = history.select(F.col("serial_number").alias("_disk"), "valid_from", "valid_to", F.col("vault_id").alias("sat_in"))
    there = (F.col("serial_number") == F.col("_disk")) & (F.col(ts) >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))
    return rows.join(stays, there, "left").drop("_disk", "valid_from", "valid_to")


def disk_true_age(events: DataFrame) -> DataFrame:
    """Each disk's power-on hours, carried on across resets of its counter.

    A disk has one reading per event time, the largest. A reading below half
    of the one before is a reset: from then on the hours before it are added.
    Smaller falls are faulty readings and stay as they are.
    """
    readings = events.where("power_on_hours IS NOT NULL").groupBy("serial_number", "ts").agg(F.max("power_on_hours").alias("reported_hours"))
    before = readings.withColumn("before", F.lag("reported_hours").over(_by_time()))
    reset = F.col("reported_hours") < F.col("before") / 2
    return before.select(
        "serial_number", "ts", "reported_hours", F.count_if(reset).over(_so_far()).alias("resets"),
        (F.col("reported_hours") + F.coalesce(F.sum(F.when(reset, F.col("before"))).over(_so_far()), F.lit(0.0))).alias("true_hours"))
