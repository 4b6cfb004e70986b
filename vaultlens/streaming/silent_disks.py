"""Disks that stop reporting without having failed, and whether they came back.

Per disk, the stored table keeps its unbroken runs of days with messages, each
with the newest message of the run, and the day it first failed. A silence is
the gap after a run. Messages can only join runs, in any order and cut into
any micro-batches alike, so a late message shortens a silence, splits it in two
or removes it, and a disk needs room for its gaps, never for its messages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultlens.functions.windows import day_of
from vaultlens.operators.lateness import ARRIVAL_ORDER, is_end_of_stream
from vaultlens.sources.telemetry import decode_messages
from vaultlens.streaming.keyed_table import BUCKETS, KeyedTable

_RUNS = ("array<struct<first: date, newest: struct<ts: timestamp, msg_ts: timestamp, partition: int, offset: bigint, "
         "vault_id: int>>>")
_SILENCE = ["serial_number", "silent_from"]


def _last_day(run: Column) -> Column:
    return day_of(run["newest"]["ts"])


def _joined(runs: Column) -> Column:
    """Runs of one disk in any order, those that overlap or adjoin made one."""

    def add(done: Column, run: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["newest"], run["newest"]).alias("newest"))
        return F.when(run["first"] <= F.date_add(_last_day(last), 1), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.sort_array(runs), F.array().cast(_RUNS), add)


def reporting_table(path: str, buckets: int = BUCKETS) -> KeyedTable:
    """The stored table of each disk's runs under ``path``."""
    return KeyedTable(path, "serial_number", {"runs": _joined(F.flatten(F.collect_list("runs"))), "failed_on": F.min("failed_on")}, buckets)


def disk_days(messages: DataFrame) -> DataFrame:
    """The table's columns, one row per disk and day with an accepted message."""
    accepted = decode_messages(messages).where(F.col("reason").isNull() & ~is_end_of_stream("ts"))
    days = accepted.groupBy("serial_number", day_of("ts").alias("first")).agg(
        F.max(F.struct("ts", *ARRIVAL_ORDER, "vault_id")).alias("newest"), F.max(F.col("failure") == 1).alias("failed"))
    return days.select("serial_number", F.array(F.struct("first", "newest")).cast(_RUNS).alias("runs"),
                       F.when(F.col("failed"), F.col("first")).alias("failed_on"))


def silences(disks: DataFrame, last_day: date | None = None) -> DataFrame:
    """One row per silence of a disk that had not failed before it.

    A silence that no message ended lasts up to ``last_day``, by default the
    last day on which any disk reported, and has no ``returned_on``.
    """
    if last_day is None:
        last_day = disks.agg(F.max(F.transform("runs", _last_day)[F.size("runs") - 1])).first()[0]
    after = F.transform("runs", lambda run, i: F.struct(
        F.date_add(_last_day(run), 1).alias("silent_from"), run["newest"]["vault_id"].alias("vault_id"),
        F.get(F.col("runs"), i + 1)["first"].alias("returned_on")))
    found = disks.select("serial_number", "failed_on", F.inline(after)) \
        .where("failed_on IS NULL OR failed_on >= silent_from") \
        .withColumn("ended", F.coalesce("returned_on", F.date_add(F.lit(last_day).cast("date"), 1))).where("silent_from < ended")
    return found.select(*_SILENCE, F.date_diff("ended", "silent_from").cast("long").alias("silent_days"), "vault_id", "returned_on")


def _changes(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """What became of each silence: ``raised``, ``changed`` (the disk is back, or back earlier) or ``withdrawn``."""
    state = F.struct("vault_id", "returned_on")
    new = silences(now).select(*_SILENCE, state.alias("new"))
    old = new.where("false").withColumnRenamed("new", "old") if before is None else silences(before).select(*_SILENCE, state.alias("old"))
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return old.join(new, _SILENCE, "full").where(~F.col("old").eqNullSafe(F.col("new"))) \
        .select(*_SILENCE, change.alias("change"), "new.vault_id", "new.returned_on")


def watch_batch(messages: DataFrame, number: int, path: str, buckets: int = BUCKETS) -> None:
    """Take in one micro-batch and write what it changes under ``path``; again with the same number, it changes nothing."""
    spark, table = messages.sparkSession, reporting_table(f"{path}/disks", buckets)
    table.upsert(disk_days(messages), number)
    now = table.read(spark, number + 1)
    if now is not None:
        _changes(table.read(spark, number), now).write.mode("overwrite").parquet(f"{path}/changes/batch={number}")


def start_silence_watch(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the silences under ``path`` current from a stream of telemetry messages."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, number: watch_batch(batch, number, path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silent_disks(spark: SparkSession, path: str) -> DataFrame:
    """All silences as of the last finished micro-batch."""
    return silences(reporting_table(f"{path}/disks").read(spark))


def silence_changes(spark: SparkSession, path: str) -> DataFrame:
    """The changes that each micro-batch (``batch``) brought; replayed in order, they give the silences."""
    return spark.read.parquet(f"{path}/changes")
