"""Published temperature results kept right: late readings retract and restate them.

When a window closes, each vault's result is inserted. Every reading that comes
later deletes the result it changes and inserts the corrected one. Replaying
all changes in arrival order therefore always gives the result over all
readings so far.

A window's state is three sums per vault, kept in a table that outlives the
stream's runs. Readings in time are only summed; they all come before the
window's first late one, so an order is needed among late readings alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultlens.functions.windows import HORIZONS, window_start
from vaultlens.operators.lateness import ARRIVAL_ORDER, is_late, window_end
from vaultlens.plans.temperature import TEMPERATURE_VAULTS
from vaultlens.streaming.keyed_table import KeyedTable

_SUMS = ["n", "total", "squares"]
_GROUP = ["horizon_days", "window_start", "vault_id"]


def _table(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/state", "group", {name: F.sum(name) for name in _SUMS}, buckets=8)


def _result(sums: Column) -> list[Column]:
    mean = sums["total"] / sums["n"]
    return [sums["n"].alias("n"), mean.alias("mean"), F.greatest(sums["squares"] / sums["n"] - mean * mean, F.lit(0.0)).alias("variance")]


def _closing(events: DataFrame) -> Column:
    """The message of this batch that closed a window ending at ``window_end``, or null."""
    first = F.col("high_ts").isNull() | (window_start("ts", 1) > window_start("high_ts", 1))
    # Each of these takes the clock into a new day, so there are no more of them than days.
    openers = events.where(first).select(
        F.unix_micros("ts").alias("ts"), F.unix_micros("high_ts").alias("high_ts"), "partition", "offset").orderBy("ts").collect()
    found, end = F.lit(None).cast("struct<partition: int, offset: long>"), F.unix_micros("window_end")
    for row in reversed(openers):
        closes = end <= row["ts"]
        if row["high_ts"] is not None:
            closes &= end > row["high_ts"]
        found = F.when(closes, F.struct(F.lit(row["partition"]).alias("partition"), F.lit(row["offset"]).alias("offset"))).otherwise(found)
    return found


def change_batch(events: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the changes that a micro-batch of clock-stamped events makes (idempotent by batch id)."""
    spark, table = events.sparkSession, _table(out_dir)
    events = events.persist()
    readings = events.where(F.col("vault_id").between(*TEMPERATURE_VAULTS) & (F.col("temperature") != 0)).select(
        *ARRIVAL_ORDER, "vault_id", "temperature", F.explode(F.array(*[F.struct(
            F.lit(days).alias("horizon_days"), window_start("ts", days).alias("window_start"), window_end("ts", days).alias("window_end"),
            is_late("high_ts", "ts", days).alias("late")) for days in HORIZONS])).alias("w")).select(
        *ARRIVAL_ORDER, F.struct("w.horizon_days", "w.window_start", "vault_id").alias("group"), "w.late",
        F.lit(1).cast("long").alias("n"), F.col("temperature").alias("total"), (F.col("temperature") * F.col("temperature")).alias("squares")).persist()
    sums = [F.sum(name).alias(name) for name in _SUMS]
    state = readings.where("NOT late").groupBy("group").agg(*sums)
    stored = table.read(spark, before=batch_id)
    if stored is not None:
        state = state.unionByName(stored.select("group", *_SUMS)).groupBy("group").agg(*sums)
    state = state.withColumn("window_end", F.col("group.window_start") + F.make_dt_interval("group.horizon_days"))
    published = state.withColumn("closing", _closing(events)).where("closing IS NOT NULL").select(
        "group.*", "closing.*", F.lit("insert").alias("op"), *_result(F.struct(*_SUMS)))
    # What late readings of this batch add to the state, up to and without each one.
    upto = Window.partitionBy("group").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    known = state.select("group", F.struct(*_SUMS).alias("known"))
    before = lambda name: F.coalesce(F.col(f"known.{name}"), F.lit(0))
    late = readings.where("late").select("group", "partition", "offset", *_SUMS, F.struct(*[F.sum(n).over(upto).alias(n) for n in _SUMS]).alias("upto")) \
        .join(known, "group", "left").select(
            "group", "partition", "offset",
            F.struct(*[(before(n) + F.col(f"upto.{n}") - F.col(n)).alias(n) for n in _SUMS]).alias("old"),
            F.struct(*[(before(n) + F.col(f"upto.{n}")).alias(n) for n in _SUMS]).alias("new"))
    changes = [F.struct(F.lit("delete").alias("op"), F.col("old").alias("sums")), F.struct(F.lit("insert").alias("op"), F.col("new").alias("sums"))]
    restated = late.select("group", "partition", "offset", F.explode(F.array(*changes)).alias("c")).where("c.sums.n > 0") \
        .select("group.*", "partition", "offset", "c.op", *_result(F.col("c.sums")))
    published.unionByName(restated).write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
    table.upsert(readings.select("group", *_SUMS), batch_id)
    readings.unpersist()
    events.unpersist()


def start_changelog(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish changes from the ingested event stream; a restart goes on where the last run stopped."""
    writer = events.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, number: change_batch(batch, number, out_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def published_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every change so far: the window and vault, the message behind it, and the row it takes back or gives."""
    return spark.read.parquet(f"{out_dir}/changes").select(*_GROUP, "partition", "offset", "op", "n", "mean", "variance")
