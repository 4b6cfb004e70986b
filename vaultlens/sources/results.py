"""Result topics: decoding stored result messages and exporting them as CSV.

Every result row is published as one JSON object on a topic such as
``q1_1`` or its metrics twin ``m_q1_1``. The exporter reads each topic in
offset order, skips (and logs) anything that is not a JSON object, and
appends one CSV line per object to a file named after the topic. The
header is the member names of the topic's first written object, in their
JSON order, written once; each line holds the values in header order:
strings unescaped, numbers exactly as written, null as an empty field, and a
field quoted only when it holds a comma, a double quote or a line break.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vaultlens.functions.json_text import raw_number, raw_number_tokens, single_json_value
from vaultlens.streaming.ingest import latest_progress

RESULTS_TABLE = "result_messages"
METRIC_PREFIX = "m_"

log = logging.getLogger(__name__)


def read_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored result topics (``topic, partition, offset, msg_ts, key, value``)."""
    return spark.read.parquet(f"{data_dir}/{RESULTS_TABLE}.parquet")


def is_json_object(value: Column) -> Column:
    """True for a complete JSON object; false for arrays, scalars, null, cut text."""
    return F.get(single_json_value(value, "map<string,string>"), 0).isNotNull()


def json_objects(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, with ``keys`` in JSON order
    (a repeated member name once, at its first place)."""
    return (messages.where(is_json_object(F.col("value")))
            .withColumn("keys", F.array_distinct(F.json_object_keys("value"))))


def csv_field(text: Column) -> Column:
    """One CSV field: quoted, with inner quotes doubled, only when needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(fields: Column) -> Column:
    """Join an ``array<string>`` of field texts (null = empty) into a CSV line."""
    return F.array_join(F.transform(fields, lambda f: csv_field(F.coalesce(f, F.lit("")))), ",")


def topic_headers(objects: DataFrame) -> DataFrame:
    """``(topic, header)``: member names of each topic's first object by offset.

    One row per topic; the aggregate keeps only the earliest message's keys.
    """
    return objects.groupBy("topic").agg(
        F.min_by("keys", F.struct("offset", "partition")).alias("header"))


def object_line(value: Column, header: Column) -> Column:
    """CSV line of a JSON object's values in ``header`` order.

    Strings come unescaped from ``from_json``; numbers keep their original
    text (see :func:`raw_number_tokens`); null and absent members are empty.
    A repeated member name takes its last value, as JSON readers do
    (``from_json`` keeps every entry, so the lookup runs from the end).
    """
    # Bound as one element, the two are made once a message and not once a field.
    parsed = F.array(F.struct(F.map_entries(F.from_json(value, "map<string,string>")).alias("members"),
                              raw_number_tokens(value).alias("numbers")))

    def member(members: Column, k: Column) -> Column:
        return F.try_element_at(F.filter(members, lambda e: e["key"] == k), F.lit(-1))["value"]

    def fields(message: Column) -> Column:
        return F.transform(header, lambda k: F.coalesce(raw_number(message["numbers"], k), member(message["members"], k)))

    return csv_line(F.get(F.transform(parsed, fields), 0))


def export_lines(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, line)``: the CSV line each object becomes.

    Headers come from a per-topic table (one row per topic), broadcast when
    the number of topics is small.
    """
    objects = json_objects(messages)
    headers = topic_headers(objects)
    return (objects.join(headers, ["topic"])
            .select("topic", "partition", "offset",
                    object_line(F.col("value"), F.col("header")).alias("line")))


def export_result_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV lines an export of every stored result topic writes."""
    return export_lines(read_result_messages(spark, data_dir))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def log_skipped(rows: Iterator[Row]) -> None:
    """One log line for each message that is no JSON object."""
    for row in rows:
        log.warning("skipped %s/%d at offset %d, no JSON object: %.200s", row["topic"], row["partition"], row["offset"], row["value"])


def export_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Export one batch of result messages (idempotent by batch id).

    Topics seen for the first time get their header from this batch's first
    object; known topics reuse the stored one. Lines go to ``_lines``, messages
    that are not JSON objects to the log of the task that meets them and to
    ``_skipped``. The batch's progress is written last, so a restart resumes
    after the last finished batch. :func:`write_topic_files` makes the CSV
    files of what is exported so far.
    """
    spark = batch.sparkSession
    done = f"{out_dir}/_progress/batch={batch_id}"
    if _exists(spark, f"{done}/_SUCCESS"):
        return
    is_object = is_json_object(F.col("value"))
    skipped = f"{out_dir}/_skipped/batch={batch_id}"
    batch.where(~is_object).select("topic", "partition", "offset", "value").write.mode("overwrite").parquet(skipped)
    spark.read.schema("topic string, partition int, offset long, value string").parquet(skipped).foreachPartition(log_skipped)
    progress = batch.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_object).alias("written"),
        (F.max("offset") + 1).alias("next_offset"))
    objects = json_objects(batch)
    seen = f"{out_dir}/_headers"
    known = (spark.read.parquet(seen).where(F.col("batch") < batch_id)
             .select("topic", "header") if _exists(spark, seen) else None)
    fresh = topic_headers(objects)
    if known is not None:
        fresh = fresh.join(known.select("topic"), "topic", "left_anti")
    fresh.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
    headers = spark.read.parquet(seen).where(F.col("batch") <= batch_id).select("topic", "header")
    (objects.join(headers, ["topic"])
     .select("topic", "partition", "offset", object_line(F.col("value"), F.col("header")).alias("line"))
     .write.mode("overwrite").parquet(f"{out_dir}/_lines/batch={batch_id}"))
    progress.write.mode("overwrite").parquet(done)


def export_stored_messages(messages: DataFrame, out_dir: str) -> None:
    """Export what a stored topic table holds beyond the progress under ``out_dir``."""
    spark = messages.sparkSession
    last = latest_progress(spark, f"{out_dir}/_progress", 1 << 62)
    if last:
        reached = export_progress(spark, out_dir).select("topic", "partition", "next_offset")
        messages = messages.join(reached, ["topic", "partition"], "left") \
            .where("next_offset IS NULL OR offset >= next_offset").drop("next_offset")
    export_batch(messages, int(last.rsplit("=", 1)[1]) + 1 if last else 0, out_dir)


def write_topic_files(spark: SparkSession, out_dir: str) -> None:
    """Put all lines exported so far into one file per topic, ``<out_dir>/<topic>.csv``.

    The header comes first, then each line by offset. One task writes a
    topic's file, sorted with spilling; the finished file takes the place of
    the one before it at once.
    """
    body = exported_lines(spark, out_dir).withColumn("_kind", F.lit(1))
    head = spark.read.parquet(f"{out_dir}/_headers").select("topic", csv_line(F.col("header")).alias("line"), F.lit(0).alias("_kind"))
    written = f"{out_dir}/_files-{uuid.uuid4().hex[:12]}"
    (body.unionByName(head, allowMissingColumns=True).repartition("topic")
     .sortWithinPartitions("topic", "_kind", "partition", "offset")
     .select(F.col("topic").alias("_topic"), "line").write.partitionBy("_topic").text(written))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(written)
    files = folder.getFileSystem(conf)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for topic in files.listStatus(folder):
        name = topic.getPath().getName()
        if name.startswith("_topic="):
            part, = (f.getPath() for f in files.listStatus(topic.getPath()))
            target = jvm.org.apache.hadoop.fs.Path(out_dir, unquote(name.removeprefix("_topic=")) + ".csv")
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(part), files.makeQualified(target), replace)


def start_export(messages: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True):
    """Export a stream of result messages (Kafka or files); see :func:`export_batch`."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: export_batch(df, bid, out_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def exported_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(topic, partition, offset, line)`` of every message exported so far."""
    return spark.read.parquet(f"{out_dir}/_lines").drop("batch")


def export_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per topic and partition: messages dealt with so far, lines written,
    messages skipped, the next offset, and the header line of the topic's file
    (null if it has no line)."""
    done = spark.read.parquet(f"{out_dir}/_progress").groupBy("topic", "partition").agg(
        F.sum("messages").alias("messages"), F.sum("written").alias("written"),
        F.max("next_offset").alias("next_offset"))
    headers = spark.read.parquet(f"{out_dir}/_headers").select("topic", csv_line(F.col("header")).alias("header"))
    return done.join(headers, "topic", "left").select(
        "topic", "partition", "messages", "written", (F.col("messages") - F.col("written")).alias("skipped"),
        "next_offset", "header")
