"""The three questions as Structured Streaming window queries.

Input is the ingested event stream (:mod:`vaultlens.streaming.ingest`),
whose rows carry the event-time clock as of their arrival. A row is dropped
when that clock already reached the end of its window - exactly the rows a
one-message-at-a-time windowing job would refuse. The rest is ordinary
Spark: a zero-delay watermark on ``ts``, tumbling ``window`` aggregations in
append mode, so each window is emitted once, when event time passes its end,
and never revised. The end-of-stream record survives every filter
(``predicate OR end_of_stream``) so its far-future time closes the last
windows; its own window never closes and is never emitted.

Per window the state is bounded by the keys: vaults for temperature, (day,
vault) entries for failures and one value per disk for power-on hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultlens.functions.windows import day_of
from vaultlens.operators.lateness import is_end_of_stream, is_late
from vaultlens.operators.quantiles import approx_quartiles
from vaultlens.operators.topk import TOP_K, detail_text
from vaultlens.plans.power_on import POWER_ON_VAULTS
from vaultlens.plans.temperature import TEMPERATURE_VAULTS

WATERMARK_DELAY = "0 seconds"


def _windowed(events: DataFrame, days: int, clock: str) -> DataFrame:
    on_time = ~is_late(clock, "ts", days)
    return (events.where(on_time | is_end_of_stream("ts"))
            .withWatermark("ts", WATERMARK_DELAY))


def _window(days: int, col: str | Column = "ts") -> Column:
    return F.window(col, f"{days} days")


def stream_vault_temperature(events: DataFrame, days: int,
                             vaults: tuple[int, int] = TEMPERATURE_VAULTS) -> DataFrame:
    """Temperature count, mean, variance and stddev per window and vault."""
    keep = (F.col("vault_id").between(*vaults)
            & (F.coalesce(F.col("temperature"), F.lit(0.0)) != 0))
    rows = _windowed(events, days, "high_ts").where(keep | is_end_of_stream("ts"))
    stats = rows.groupBy(_window(days).alias("window"), "vault_id").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"),
        F.avg("temperature").alias("mean"), F.var_pop("temperature").alias("variance"))
    return stats.select(F.col("window.start").alias("window_start"), "vault_id", "first_ts",
                        "n", "mean", "variance", F.sqrt("variance").alias("stddev"))


def stream_model_temperature(events: DataFrame, days: int) -> DataFrame:
    """Temperature count, mean, variance and stddev per window and drive model."""
    keep = F.coalesce(F.col("temperature"), F.lit(0.0)) != 0
    rows = _windowed(events, days, "high_ts").where(keep | is_end_of_stream("ts"))
    stats = rows.groupBy(_window(days).alias("window"), "model").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"),
        F.avg("temperature").alias("mean"), F.var_pop("temperature").alias("variance"))
    return stats.select(F.col("window.start").alias("window_start"), "model", "first_ts",
                        "n", "mean", "variance", F.sqrt("variance").alias("stddev"))


def stream_failure_ranking(events: DataFrame, days: int, k: int = TOP_K) -> DataFrame:
    """The k (day, vault) entries with most failures per window.

    Entries are keyed by window, day and vault, so an entry stays open as long
    as its window; the ranking is a second aggregation over the closed
    entries of each window, keeping the best k in a sorted array. Disks are
    sorted and written out for these k only.
    """
    # Only failures may advance event time, so they are picked before the watermark.
    failures = events.where((F.col("failure") == 1) | is_end_of_stream("ts"))
    rows = _windowed(failures, days, "high_failure_ts").withColumn("day", day_of("ts"))
    entries = rows.groupBy(_window(days).alias("window"), "day", "vault_id").agg(
        F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"),
        F.collect_set(F.struct("model", "serial_number")).alias("disks"))
    ranked = entries.groupBy(F.window("window", f"{days} days").alias("w")).agg(
        F.min("first_ts").alias("first_ts"),
        F.slice(F.sort_array(F.collect_list(F.struct(
            (-F.col("failures")).alias("neg"), "day", "vault_id", "failures", "disks"))),
            1, k).alias("top"))
    return ranked.select(F.col("w.start").alias("window_start"), "first_ts",
                         F.posexplode("top").alias("pos", "e")).select(
        "window_start", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.day").alias("day"),
        F.col("e.vault_id").alias("vault_id"), F.col("e.failures").alias("failures"),
        detail_text(F.col("e.failures"), F.sort_array("e.disks")).alias("detail"), "first_ts")


def stream_vault_power_on_hours(events: DataFrame, days: int,
                                vaults: tuple[int, int] = POWER_ON_VAULTS) -> DataFrame:
    """Min, approximate quartiles and max of per-disk largest hours per window and vault.

    Two chained aggregations: one value per (window, vault, disk), then the
    vault summary over the closed disk values.
    """
    rows = (_windowed(events, days, "high_ts")
            .where(F.col("vault_id").between(*vaults) | is_end_of_stream("ts"))
            .withColumn("hours", F.coalesce(F.col("power_on_hours"), F.lit(0.0))))
    disks = rows.groupBy(_window(days).alias("window"), "vault_id", "serial_number").agg(
        F.max("hours").alias("max_hours"), F.min("ts").alias("first_ts"))
    summary = disks.groupBy(F.window("window", f"{days} days").alias("w"), "vault_id").agg(
        F.min("first_ts").alias("first_ts"), F.count(F.lit(1)).alias("n"),
        F.min("max_hours").alias("min_hours"), F.max("max_hours").alias("max_hours"),
        *approx_quartiles("max_hours"))
    return summary.select(F.col("w.start").alias("window_start"), "vault_id", "first_ts", "n",
                          "min_hours", "p25", "p50", "p75", "max_hours")


QUESTIONS = {
    "temperature": stream_vault_temperature,
    "failures": stream_failure_ranking,
    "power_on": stream_vault_power_on_hours,
    "model_temperature": stream_model_temperature,
}


def start_window_query(results: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each emitted window to Parquet under ``out_path``."""
    writer = (results.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
