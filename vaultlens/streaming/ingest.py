"""Continuous ingest of the telemetry topic into a typed, clock-stamped event table.

Each micro-batch of messages is decoded and validated. Rejected messages go
to ``rejects/`` with their raw value and reason; accepted ones go to
``events/`` partitioned by micro-batch and day. Every accepted event is
stamped with two event-time clocks as of its arrival:

* ``high_ts``: the largest event time of any earlier accepted message;
* ``high_failure_ts``: the same over failure records and the end-of-stream
  record only (the failure ranking's clock).

Inside a batch the clocks are chunked running maxima in arrival order; the
maxima of earlier batches are carried in from ``progress/`` (one cumulative
row per batch; only the latest one is read). Downstream window queries drop a row exactly when its clock already
passed its window's end, whatever the micro-batch boundaries were.

A batch's ``events`` are written aside and moved into place as a whole, so
queries that read them meanwhile never see a part of a batch. Its ``progress``
row comes last; a batch whose progress row exists is skipped, and events
already in place stay, so a restart from the checkpoint neither loses nor
duplicates messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vaultlens.functions.windows import day_of
from vaultlens.operators.lateness import is_end_of_stream, with_high_ts
from vaultlens.sources.telemetry import MESSAGE_SCHEMA, decode_messages

EVENT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("failure", T.IntegerType()),
    T.StructField("vault_id", T.IntegerType()),
    T.StructField("power_on_hours", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("high_ts", T.TimestampType()),
    T.StructField("high_failure_ts", T.TimestampType()),
    T.StructField("batch", T.LongType()),
    T.StructField("day", T.DateType()),
])

EVENT_COLUMNS = ["partition", "offset", "ts", "serial_number", "model", "failure",
                 "vault_id", "power_on_hours", "temperature"]


def topic_file_stream(spark: SparkSession, folder: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files (topic columns), oldest file first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def event_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested events as a stream, for the window queries; there may be none yet."""
    path, fs = _fs(spark, f"{out_dir}/events")
    fs.mkdirs(path)
    return spark.readStream.schema(EVENT_SCHEMA).parquet(f"{out_dir}/events")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    path, fs = _fs(spark, f"{out_dir}/progress/batch={batch_id}/_SUCCESS")
    return bool(fs.exists(path))


def latest_progress(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    """Path of the latest committed ``batch=<id>`` progress folder before ``batch_id``.

    Progress rows are cumulative, so only this one folder is read; the
    listing touches folder names only.
    """
    root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(root))
    ids = (int(name.split("=", 1)[1]) for name in names if name.startswith("batch="))
    # From the newest one back; nearly always the first is committed.
    for number in sorted((n for n in ids if n < batch_id), reverse=True):
        path = f"{folder}/batch={number}"
        if fs.exists(_fs(spark, f"{path}/_SUCCESS")[0]):
            return path
    return None


def write_row(spark: SparkSession, path: str, **values: Column) -> None:
    """Write a table of one row to ``path``, as one task and one file."""
    spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in values.items()]).write.mode("overwrite").parquet(path)


def _carried(spark: SparkSession, out_dir: str, batch_id: int) -> dict[str, object]:
    """Clocks and first arrival (microseconds) as of the end of the latest batch before ``batch_id``."""
    path = latest_progress(spark, f"{out_dir}/progress", batch_id)
    if path is None:
        return {}
    row = spark.read.parquet(path).first()
    return {} if row is None else {"high_ts": row["max_ts"],
                                   "high_failure_ts": row["max_failure_ts"],
                                   "first_msg_ts": row["first_msg_ts"]}


def failure_clock(failure: str = "failure", ts: str = "ts"):
    """Messages that move the failure ranking's clock."""
    return (F.col(failure) == 1) | is_end_of_stream(ts)


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Decode, validate, stamp clocks and write one micro-batch (idempotent)."""
    spark = batch.sparkSession
    if _committed(spark, out_dir, batch_id):
        return
    # Reused by rejects, events and progress; recomputed from the source if lost.
    decoded = decode_messages(batch).persist()
    (decoded.where(F.col("reason").isNotNull())
     .select("partition", "offset", "value", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}"))
    accepted = decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", "msg_ts", *EVENT_COLUMNS[2:])
    carried = _carried(spark, out_dir, batch_id)
    batch_max: dict = {}
    stamped = with_high_ts(accepted, {"high_ts": None, "high_failure_ts": failure_clock()},
                           carried, batch_max)
    target, fs = _fs(spark, f"{out_dir}/events/batch={batch_id}")
    if not fs.exists(target):
        aside = f"{out_dir}/_incoming/batch={batch_id}"
        stamped.withColumn("day", day_of("ts")).write.mode("overwrite").partitionBy("day").parquet(aside)
        fs.mkdirs(target.getParent())
        fs.rename(_fs(spark, aside)[0], target)
    # Cumulative clocks as of the end of this batch, written last.
    ends = [batch_max.get(n) for n in ("high_ts", "high_failure_ts")]
    priors = [carried.get(n) for n in ("high_ts", "high_failure_ts")]
    clocks = [max((x for x in (end, prior) if x is not None), default=None)
              for end, prior in zip(ends, priors)]
    arrivals = [r for r in (carried.get("first_msg_ts"), decoded.agg(F.unix_micros(F.min("msg_ts"))).first()[0]) if r is not None]
    ends = zip(("max_ts", "max_failure_ts", "first_msg_ts"), (*clocks, min(arrivals, default=None)))
    write_row(spark, f"{out_dir}/progress/batch={batch_id}", **{name: F.lit(end).cast("long") for name, end in ends})
    decoded.unpersist()


def start_ingest(messages: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a message stream (a Kafka or file topic source)."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted events written so far, in the parse layout."""
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{out_dir}/events").select(*EVENT_COLUMNS)


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected messages written so far."""
    return spark.read.parquet(f"{out_dir}/rejects").select("partition", "offset", "value",
                                                           "reason")
