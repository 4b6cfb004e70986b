"""What sets failing disks apart, and how failure risk grows with age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultlens.functions import records as R
from vaultlens.operators.sequence import running_sums
from vaultlens.session import materialize
from vaultlens.sources.drive_rows import classify_rows

# Every reading of a record follows its five descriptive cells.
ATTRIBUTES = R.RAW_COLUMNS[5:]


def smart_failure_signals(rows: DataFrame) -> DataFrame:
    """Per attribute, how well its value tells failed disks from healthy ones.

    A disk's value is its largest finite reading. ``auc`` is the chance that a
    failed disk has a larger value than a healthy one, ties counting half:
    0.5 says nothing, 1 and 0 separate the two fully. It is null for an
    attribute that failed or healthy disks never report. Disks are counted per
    distinct value first, so pairs are never formed.
    """
    accepted = classify_rows(rows).where(F.col("has_date") & F.col("reason").isNull())
    disks = accepted.groupBy("serial_number").agg(
        F.max(R.parse_whole_number(F.col("failure")) == 1).alias("_failed"),
        *[F.max(R.parse_reading(F.col(name))).alias(name) for name in ATTRIBUTES])
    known = F.col("value").isNotNull()
    values = materialize(
        disks.unpivot(["_failed"], ATTRIBUTES, "attribute", "value").groupBy("attribute", "value")
        .agg(F.count_if(known & F.col("_failed")).alias("failed"),
             F.count_if(known & ~F.col("_failed")).alias("healthy")))
    below = F.col("healthy_upto") - F.col("healthy") / 2
    wins = F.sum(F.col("failed") * below)
    failed, healthy = F.sum("failed"), F.sum("healthy")
    return running_sums(values, "attribute", "value", ["healthy"]).groupBy("attribute").agg(
        failed.alias("failed_disks"), healthy.alias("healthy_disks"),
        F.try_divide(wins, failed.cast("double") * healthy).alias("auc"))


def failure_hazard_by_age(events: DataFrame) -> DataFrame:
    """Cumulative hazard (Nelson-Aalen) and survival over power-on hours.

    A disk is at risk from its smallest to its largest hours, and a failed one
    fails at its largest. Disks without hours, and those whose counter fell
    from one event time to a later one, are left out. One row per age at which
    a disk failed.
    """
    readings = events.groupBy("serial_number", "ts").agg(
        F.min("power_on_hours").alias("low"), F.max("power_on_hours").alias("high"),
        F.max(F.col("failure") == 1).alias("failed"))
    earlier = Window.partitionBy("serial_number").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    disks = (readings.withColumn("fell", F.coalesce(F.col("low") < F.max("high").over(earlier), F.lit(False)))
             .groupBy("serial_number")
             .agg(F.min("low").alias("entry"), F.max("high").alias("exit"),
                  F.max("failed").alias("failed"), F.max("fell").alias("fell"))
             .where(~F.col("fell") & F.col("entry").isNotNull()))
    one, none = F.lit(1), F.lit(0)
    ends = disks.select(F.explode(F.array(
        F.struct(F.col("entry").alias("age_hours"), one.alias("entered"), none.alias("left"), none.alias("failures")),
        F.struct(F.col("exit").alias("age_hours"), none.alias("entered"), one.alias("left"),
                 F.col("failed").cast("int").alias("failures")))).alias("end")).select("end.*")
    ages = materialize(ends.groupBy("age_hours").agg(
        *[F.sum(name).alias(name) for name in ("entered", "left", "failures")]).withColumn("fleet", F.lit(0)))
    # Disks that leave at an age are still at risk at it.
    at_risk = F.col("entered_upto") - F.col("left_upto") + F.col("left")
    steps = materialize(
        running_sums(ages, "fleet", "age_hours", ["entered", "left"]).where("failures > 0")
        .select("fleet", "age_hours", "failures", at_risk.alias("at_risk"),
                (F.col("failures") / at_risk).alias("hazard")))
    hazard = F.col("hazard_upto")
    return running_sums(steps, "fleet", "age_hours", ["hazard"]).select(
        "age_hours", "failures", "at_risk", hazard.alias("cumulative_hazard"), F.exp(-hazard).alias("survival"))
