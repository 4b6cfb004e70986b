"""Temperature statistics per window and vault (the first question).

For vaults in a range (1000-1020 by default) and each event-time tumbling
window: the number of temperature readings, their mean, population variance
and standard deviation, and the earliest event time of the group.

Missing temperatures are handled in one of two ways:

* ``missing="zero"`` (the published behaviour): a missing reading counts as
  0 and zeros are dropped, so a true 0 degC reading is dropped as well;
* ``missing="skip"``: missing readings are skipped and real zeros count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.windows import window_start
from vaultlens.operators.moments import moment_aggs, pool_moments, with_stddev

TEMPERATURE_VAULTS = (1000, 1020)

RESULT_COLUMNS = ["window_start", "vault_id", "first_ts", "n", "mean",
                  "variance", "stddev"]


def temperature_readings(events: DataFrame, vaults: tuple[int, int] | None = TEMPERATURE_VAULTS,
                         missing: str = "zero") -> DataFrame:
    """The readings that take part: vault range and the missing-value rule."""
    if missing == "zero":
        keep = F.col("temperature").isNotNull() & (F.col("temperature") != 0)
    elif missing == "skip":
        keep = F.col("temperature").isNotNull()
    else:
        raise ValueError(f"missing must be 'zero' or 'skip', not {missing!r}")
    if vaults is not None:
        keep = keep & F.col("vault_id").between(*vaults)
    return events.where(keep).select("ts", "vault_id", "temperature")


def vault_temperature(events: DataFrame, days: int, offset_days: int = 0,
                      vaults: tuple[int, int] | None = TEMPERATURE_VAULTS,
                      missing: str = "zero") -> DataFrame:
    """Count, mean, variance and stddev of temperature per window and vault."""
    readings = temperature_readings(events, vaults, missing)
    stats = (readings.groupBy(window_start("ts", days, offset_days).alias("window_start"),
                              "vault_id")
             .agg(*moment_aggs("temperature")))
    return with_stddev(stats).select(*RESULT_COLUMNS)


def model_temperature(events: DataFrame, days: int, offset_days: int = 0) -> DataFrame:
    """Temperature statistics per window and drive model, across all vaults."""
    keep = F.col("temperature").isNotNull() & (F.col("temperature") != 0)
    stats = (events.where(keep)
             .groupBy(window_start("ts", days, offset_days).alias("window_start"), "model")
             .agg(*moment_aggs("temperature")))
    return with_stddev(stats).select("window_start", "model", "first_ts", "n", "mean",
                                     "variance", "stddev")


def vault_temperature_horizons(events: DataFrame, horizons=(1, 3, 23),
                               vaults: tuple[int, int] | None = TEMPERATURE_VAULTS,
                               missing: str = "zero") -> DataFrame:
    """All horizons from one scan: each reading is tagged with its window at
    every horizon, then a single aggregation keyed by horizon."""
    readings = temperature_readings(events, vaults, missing)
    tagged = readings.select(
        "ts", "vault_id", "temperature",
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_days"),
                                     window_start("ts", h).alias("window_start"))
                            for h in horizons])).alias("_w"))
    stats = (tagged.groupBy(F.col("_w.horizon_days").alias("horizon_days"),
                            F.col("_w.window_start").alias("window_start"), "vault_id")
             .agg(*moment_aggs("temperature")))
    return with_stddev(stats).select("horizon_days", *RESULT_COLUMNS)


def roll_up_daily(daily: DataFrame, days: int, keys: tuple[str, ...] = ("vault_id",),
                  offset_days: int = 0) -> DataFrame:
    """Pool stored (n, mean, variance) rows into ``days``-long windows.

    ``daily`` needs ``first_ts`` (or ``window_start``), ``n``, ``mean`` and
    ``variance`` plus ``keys``; the window is taken from ``first_ts``.
    """
    parts = daily.withColumn("window_start", window_start("first_ts", days, offset_days))
    return pool_moments(parts, ["window_start", *keys])


# Variant type names of JSON numbers, and of whole JSON numbers.
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def daily_results(messages: DataFrame, topic: str = "q1_1") -> DataFrame:
    """Stored daily temperature results as ``(run, first_ts, vault_id, n, mean, variance)``.

    Keeps objects on ``topic`` with numeric ``count``, ``mean_s194`` and
    ``stddev_s194`` (which holds a population variance), a whole-number
    ``vault_id`` and a ``yyyy-MM-ddTHH:mm:ss.ffffff`` timestamp. A value
    repeated under the same run counts once.
    """
    from vaultlens.functions.records import parse_event_time

    v = F.try_parse_json(F.col("value"))

    def member(name: str):
        return F.try_variant_get(v, f"$['{name}']", "variant")

    def typed(name: str, pattern: str):
        return F.coalesce(F.schema_of_variant(member(name)).rlike(pattern), F.lit(False))

    valid = (F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
             & typed("count", _NUMERIC_TYPE) & typed("mean_s194", _NUMERIC_TYPE)
             & typed("stddev_s194", _NUMERIC_TYPE) & typed("vault_id", _INTEGER_TYPE)
             & parse_event_time(F.try_variant_get(v, "$.timestamp", "string")).isNotNull())
    unique = (messages.where(F.col("topic") == topic)
              .select("key", "value").dropDuplicates(["key", "value"]))
    return unique.where(valid).select(
        F.col("key").alias("run"),
        parse_event_time(F.try_variant_get(v, "$.timestamp", "string")).alias("first_ts"),
        F.try_variant_get(v, "$.vault_id", "int").alias("vault_id"),
        F.try_variant_get(v, "$.count", "double").alias("n"),
        F.try_variant_get(v, "$.mean_s194", "double").alias("mean"),
        F.try_variant_get(v, "$.stddev_s194", "double").alias("variance"))


def rollup_daily_results(daily: DataFrame, horizons=(3, 23)) -> DataFrame:
    """Pool daily (n, mean, variance) rows into each longer horizon's windows."""
    tagged = daily.select(
        "*", F.explode(F.array(*[F.struct(F.lit(h).alias("h"),
                                          window_start("first_ts", h).alias("ws"))
                                 for h in horizons])).alias("_w"))
    parts = tagged.select("run", F.col("_w.h").cast("int").alias("horizon_days"),
                          F.col("_w.ws").alias("window_start"), "vault_id", "first_ts",
                          "n", "mean", "variance")
    pooled = pool_moments(parts, ["run", "horizon_days", "window_start", "vault_id"])
    return pooled.select("run", "horizon_days", "window_start", "vault_id", "first_ts",
                         F.col("n").cast("long").alias("n"), "mean", "variance")


def daily_temperature_rollup(spark, data_dir: str) -> DataFrame:
    """Stored daily results (topic q1_1) rolled up to 3- and 23-day windows.

    The decoded daily rows (one per stored result) are checkpointed once; the
    pooling reads them twice.
    """
    from vaultlens.session import materialize
    from vaultlens.sources.results import read_result_messages
    daily = materialize(daily_results(read_result_messages(spark, data_dir)))
    return rollup_daily_results(daily)


def rollup_check(messages: DataFrame, days: int = 3, daily_topic: str = "q1_1",
                 stored_topic: str = "q1_3", tolerance: float = 1e-3) -> DataFrame:
    """Compare stored daily results pooled to ``days`` with the stored results
    of that horizon, per run, window and vault.

    A full outer join of two small tables (one row per result): a group only
    on one side shows null counts there. ``agrees`` is true when both sides
    exist, the counts are equal and mean and variance differ by at most
    ``tolerance`` relative to their size (the stored floats are 32-bit).
    """
    keys = ["run", "window_start", "vault_id"]
    pooled = rollup_daily_results(daily_results(messages, daily_topic), (days,)).select(
        *keys, F.col("n").alias("pooled_n"), F.col("mean").alias("pooled_mean"),
        F.col("variance").alias("pooled_variance"))
    stored = daily_results(messages, stored_topic).select(
        "run", window_start("first_ts", days).alias("window_start"), "vault_id",
        F.col("n").cast("long").alias("stored_n"), F.col("mean").alias("stored_mean"),
        F.col("variance").alias("stored_variance"))

    def close(a: str, b: str):
        return F.abs(F.col(a) - F.col(b)) <= F.lit(tolerance) * F.greatest(
            F.abs(F.col(a)), F.abs(F.col(b)))

    agrees = F.coalesce((F.col("pooled_n") == F.col("stored_n"))
                        & close("pooled_mean", "stored_mean")
                        & close("pooled_variance", "stored_variance"), F.lit(False))
    return (pooled.join(stored, keys, "full_outer")
            .select(*keys, "pooled_n", "stored_n", "pooled_mean", "stored_mean",
                    "pooled_variance", "stored_variance", agrees.alias("agrees")))
