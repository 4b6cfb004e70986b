"""Which part of the fleet joined, stayed and left, from daily summaries.

Each day's disks are kept as a theta sketch: a summary of at most half a
megabyte, however many disks report. Sketches can be united, intersected and
subtracted, so windows of any length, and what changed between them, come from
the stored summaries alone; the raw rows may be gone by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.windows import HORIZONS, day_of, day_start, window_start

#: 2**16 hashes per sketch: counts of sets as large as c in a union of u disks are
#: off by about sqrt(c * u) / 256.
SKETCH_BITS = 16


def write_daily_summaries(events: DataFrame, path: str) -> None:
    """One row per day: ``day`` and ``disks``, the sketch of the disks that reported."""
    events.groupBy(day_of("ts").alias("day")).agg(F.theta_sketch_agg("serial_number", SKETCH_BITS).alias("disks")).write.parquet(path)


def fleet_churn(summaries: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per horizon and window: disks in it, and those kept, joined and gone since the window before."""
    windows = summaries.select(
        F.explode(F.array(*[F.struct(F.lit(days).alias("horizon_days"), window_start(day_start("day"), days).alias("window_start")) for days in horizons])).alias("w"),
        "disks").groupBy("w.horizon_days", "w.window_start").agg(F.theta_union_agg("disks", SKETCH_BITS).alias("disks"))
    before = windows.select("horizon_days", F.expr("window_start + make_dt_interval(horizon_days)").alias("window_start"), F.col("disks").alias("earlier"))
    number = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    disks, earlier = F.col("disks"), F.col("earlier")
    # Without a window before, all disks are new.
    joined = F.when(earlier.isNull(), number(disks)).otherwise(number(F.theta_difference(disks, earlier)))
    return windows.join(before, ["horizon_days", "window_start"], "left").select(
        "horizon_days", "window_start", number(disks).alias("disks"), number(F.theta_intersection(disks, earlier)).alias("kept"),
        joined.alias("joined"), number(F.theta_difference(earlier, disks)).alias("gone"))
