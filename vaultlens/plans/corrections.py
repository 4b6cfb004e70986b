"""Published temperature results restated with the readings that came late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.windows import HORIZONS, window_start
from vaultlens.operators.lateness import is_late, with_high_ts
from vaultlens.plans.temperature import TEMPERATURE_VAULTS
from vaultlens.session import materialize


def late_reading_corrections(accepted: DataFrame) -> DataFrame:
    """Windows whose streamed temperature result lacks late readings, corrected.

    ``accepted`` holds the valid telemetry messages. Whether a reading is late
    depends on the horizon. ``published_*`` is what the stream emitted (0 and
    nulls where every reading was late); ``n``, ``mean`` and ``variance`` hold
    all readings.
    """
    narrow = materialize(accepted.select("partition", "offset", "msg_ts", "ts", "vault_id", "temperature"))
    readings = with_high_ts(narrow, {"high_ts": None}).where(
        F.col("vault_id").between(*TEMPERATURE_VAULTS) & (F.col("temperature") != 0))
    placed = readings.select("vault_id", "temperature", F.explode(F.array(*[
        F.struct(F.lit(days).alias("horizon_days"), window_start("ts", days).alias("window_start"),
                 is_late("high_ts", "ts", days).alias("late")) for days in HORIZONS])).alias("w"))
    on_time = F.when(~F.col("w.late"), F.col("temperature"))
    return placed.groupBy("w.horizon_days", "w.window_start", "vault_id").agg(
        F.count_if("w.late").alias("late_n"), F.count(on_time).alias("published_n"),
        F.avg(on_time).alias("published_mean"), F.var_pop(on_time).alias("published_variance"),
        F.count("temperature").alias("n"), F.avg("temperature").alias("mean"),
        F.var_pop("temperature").alias("variance")).where("late_n > 0")
