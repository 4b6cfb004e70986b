"""One current row per disk, kept up to date by the telemetry stream.

The newest message of a disk is the one with the latest event time, then the
latest arrival. Every stored value carries the time of its message, so
messages combine by taking the larger pair: in any order and cut into any
micro-batches they give the same row, and a late message can fill in a missing
value but never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultlens.operators.lateness import is_end_of_stream
from vaultlens.sources.telemetry import decode_messages
from vaultlens.streaming.keyed_table import BUCKETS, KeyedTable

_AGE = ["ts", "msg_ts", "partition", "offset"]
_NEWEST = {"place": ["vault_id", "model"], "hours": ["power_on_hours"], "heat": ["temperature"]}


def readings_table(path: str, buckets: int = BUCKETS) -> KeyedTable:
    """The stored table under ``path``."""
    return KeyedTable(path, "serial_number", {name: F.max(name) for name in [*_NEWEST, "failed"]}, buckets)


def latest_columns(messages: DataFrame) -> DataFrame:
    """The table's columns of every accepted message."""
    accepted = decode_messages(messages).where(F.col("reason").isNull() & ~is_end_of_stream("ts"))
    return accepted.select("serial_number", (F.col("failure") == 1).alias("failed"), *[
        F.when(F.col(values[0]).isNotNull(), F.struct(*_AGE, *values)).alias(name) for name, values in _NEWEST.items()])


def start_latest_readings(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                          buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the table under ``path`` current from a stream of telemetry messages."""
    table = readings_table(path, buckets)
    writer = messages.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, number: table.upsert(latest_columns(batch), number))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_readings(spark: SparkSession, path: str) -> DataFrame:
    """Per disk: where it sits, its last useful hours and temperature with their times, and whether it failed."""
    return readings_table(path).read(spark).select(
        "serial_number", F.col("place.ts").alias("last_ts"), "place.vault_id", "place.model",
        "hours.power_on_hours", F.col("hours.ts").alias("hours_ts"), "heat.temperature", F.col("heat.ts").alias("temperature_ts"), "failed")
