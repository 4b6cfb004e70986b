"""The telemetry topic: one JSON array of 39 strings per message.

Offline the topic is a table with the columns a Kafka source produces
(``topic, partition, offset, msg_ts, key, value``); live it is
``readStream.format("kafka")``. Both go through :func:`decode_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultlens.functions import records as R
from vaultlens.functions.json_text import single_json_value

TELEMETRY_TABLE = "telemetry_messages"
TELEMETRY_TOPIC = "disk-telemetry"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

_CELLS = "array<string>"


def read_messages(spark: SparkSession, data_dir: str,
                  table: str = TELEMETRY_TABLE) -> DataFrame:
    """A stored topic table under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     stream: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, value as text.

    Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest").load())
    return raw.select("topic", "partition", "offset",
                      F.col("timestamp").alias("msg_ts"),
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate every message.

    Adds ``reason`` (null when valid) and the seven typed event columns;
    keeps ``partition``, ``offset``, ``msg_ts`` and ``value``.
    """
    cells = F.get(single_json_value(F.col("value"), _CELLS), 0)
    cell = R.array_cell(F.col("cells"))
    reason = R.validation_reason(cell, F.col("cells").isNotNull(),
                                 F.size("cells") >= R.MIN_CELLS)
    decoded = messages.select("partition", "offset", "msg_ts", "value",
                              cells.alias("cells"))
    return decoded.select("partition", "offset", "msg_ts", "value",
                          reason.alias("reason"), *R.typed_fields(cell))


def parsed_events(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed events, keyed by (partition, offset)."""
    return (decode_messages(messages).where(F.col("reason").isNull())
            .select("partition", "offset", *R.EVENT_COLUMNS))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that fail validation, with the raw value and the reason."""
    return (decode_messages(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))
