"""Which running disks are likely to fail soon, learned from readings whose outcome is known.

Every attribute is cut into levels by magnitude. For each level, the share of
disk-days that a failure followed within the horizon, against the share among
all, is the evidence of that level; a disk's score adds up the evidence of its
newest readings. Learning is one count per attribute and level, so only these
counts are shuffled, and the model has a few thousand rows at any fleet size.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.functions import records as R
from vaultlens.functions.windows import day_of
from vaultlens.plans.risk import ATTRIBUTES
from vaultlens.session import materialize
from vaultlens.sources.drive_rows import classify_rows

HORIZON_DAYS = 7
#: Levels per doubling of a reading.
LEVELS = 4
#: A level's share is drawn to the overall one as if this many failing disk-days at the overall share were added.
PRIOR_FAILURES = 7.0


def _level(value: Column) -> Column:
    """Null readings are a level of their own."""
    return F.coalesce(F.signum(value) * F.ceil(LEVELS * F.log2(1 + F.abs(value))), F.lit(-1e9)).cast("int")


def disk_day_levels(rows: DataFrame, until: date) -> DataFrame:
    """Per disk and day up to ``until``: whether it failed that day, and the level of its largest reading of each attribute."""
    accepted = classify_rows(rows).where(F.col("has_date") & F.col("reason").isNull())
    dated = accepted.withColumn("day", day_of(R.parse_event_time(F.col("date")))).where(F.col("day") <= F.lit(until))
    return dated.groupBy("serial_number", "day").agg(
        F.max(R.parse_whole_number(F.col("failure")) == 1).alias("failed"),
        *[_level(F.max(R.parse_reading(F.col(name)))).alias(name) for name in ATTRIBUTES])


def level_evidence(days: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per attribute and level, the evidence for a failure within ``horizon`` days, in millionths of log odds.

    Only disk-days whose outcome is known by ``cutoff`` take part, and none
    after a disk's first failure.
    """
    first = days.where(F.col("failed") & (F.col("day") <= F.lit(cutoff))).groupBy("serial_number").agg(F.min("day").alias("failed_on"))
    known = days.where(F.col("day") <= F.lit(cutoff - timedelta(days=horizon))).join(first, "serial_number", "left") \
        .where("failed_on IS NULL OR day <= failed_on") \
        .withColumn("fails", F.coalesce(F.date_diff("failed_on", "day") <= horizon, F.lit(False)))
    counts = materialize(known.unpivot(["fails"], ATTRIBUTES, "attribute", "level").groupBy("attribute", "level")
                         .agg(F.count_if("fails").alias("fails"), F.count_if(~F.col("fails")).alias("stays")))
    totals = counts.groupBy("attribute").agg(F.sum("fails").alias("all_fail"), F.sum("stays").alias("all_stay"))
    odds = F.col("all_fail") / F.col("all_stay")
    evidence = F.ln((F.col("fails") + PRIOR_FAILURES) / (F.col("stays") + PRIOR_FAILURES / odds)) - F.ln(odds)
    return counts.join(totals, "attribute").where("all_fail > 0 AND all_stay > 0") \
        .select("attribute", "level", F.round(evidence * 1_000_000).cast("long").alias("evidence"))


def disk_failure_forecast(rows: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Score every disk seen by ``cutoff`` that hadn't failed by then; ``failed`` tells whether it did within ``horizon`` days.

    ``score`` is between 0 and 1. Rows after ``cutoff`` never change it. If no
    outcome or no failure is known by then, all disks score 0.5.
    """
    days = materialize(disk_day_levels(rows, cutoff + timedelta(days=horizon)))
    past = F.col("day") <= F.lit(cutoff)
    newest = days.groupBy("serial_number").agg(
        F.max_by(F.struct(*ATTRIBUTES), F.when(past, F.col("day"))).alias("readings"),
        F.coalesce(F.max(F.when(past, F.col("failed"))), F.lit(True)).alias("gone"),
        F.coalesce(F.max(F.when(~past, F.col("failed"))), F.lit(False)).alias("failed")).where("NOT gone")
    readings = newest.select("serial_number", "failed", "readings.*").unpivot(["serial_number", "failed"], ATTRIBUTES, "attribute", "level")
    total = F.coalesce(F.sum("evidence"), F.lit(0)) / 1_000_000
    return readings.join(level_evidence(days, cutoff, horizon), ["attribute", "level"], "left") \
        .groupBy("serial_number", "failed").agg((1 / (1 + F.exp(-total / len(ATTRIBUTES) ** 0.5))).alias("score")) \
        .select("serial_number", "score", "failed")
