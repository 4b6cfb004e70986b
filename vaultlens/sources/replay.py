"""Replay the daily CSV rows onto the telemetry topic as JSON-array messages.

Rows keep their stored order: files by path, rows by position inside each
file (Parquet's ``_metadata.row_index``). Rows whose first ten characters are
not a date (header lines, unpadded dates) are skipped. Every other row
becomes one message whose value is the row's cells up to the first null, as
a JSON array of strings; ``seq`` numbers the messages from 1. An
end-of-stream marker dated far in the future follows as the last message: it
moves event time past every window, so a streaming consumer closes them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultlens.functions import records as R
from vaultlens.functions.json_text import json_string_array
from vaultlens.operators.sequence import positions
from vaultlens.sources.drive_rows import DRIVE_ROWS_TABLE
from vaultlens.sources.telemetry import TELEMETRY_TOPIC

# The record the sender appends after the last day: a date far ahead closes every
# window. It must pass validation, so its readings are numbers; the rest is empty.
END_OF_STREAM_TS = "2060-12-12T00:00:00.000000"
_END_CELLS = {R.POS_TS: END_OF_STREAM_TS, R.POS_SERIAL: "END-OF-STREAM", R.POS_MODEL: "none", R.POS_FAILURE: "0",
              R.POS_VAULT: "1113", R.POS_HOURS: "1.0", R.POS_TEMPERATURE: "20.0"}
END_OF_STREAM_RECORD = [_END_CELLS.get(place, "") for place in range(len(R.RAW_COLUMNS))]


def read_rows_in_stored_order(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows with ``_file`` and ``_row`` giving their stored position."""
    rows = spark.read.parquet(path)
    return rows.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))


def telemetry_messages_from_rows(rows: DataFrame) -> DataFrame:
    """``(seq, value)``: one message per dated row, then the end-of-stream marker.

    ``rows`` carries the 39 raw columns plus ``_file`` and ``_row``. Positions
    are numbered per file and shifted by the earlier files' counts
    (:func:`positions`), so no single task numbers the whole table.
    """
    cells = [F.col(f"`{name}`") for name in R.RAW_COLUMNS]
    n = R.leading_cells(cells)
    kept = rows.where(R.has_date_prefix(F.col("date")))
    values = kept.select("_file", "_row",
                         json_string_array(F.slice(F.array(*cells), 1, n)).alias("value"))
    per_file = positions(values, ["_file"], "_row", name="_pos")
    file_counts = per_file.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    file_offsets = file_counts.select(
        "_file", F.coalesce(F.sum("_rows").over(
            _earlier_files()), F.lit(0)).alias("_before"))
    numbered = per_file.join(file_offsets, ["_file"]).select(
        (F.col("_before") + F.col("_pos")).cast("long").alias("seq"), "value")
    total = file_counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_n"))
    marker = total.select(
        (F.col("_n") + 1).cast("long").alias("seq"),
        json_string_array(F.array(*[F.lit(c) for c in END_OF_STREAM_RECORD])).alias("value"))
    return numbered.unionByName(marker)


def _earlier_files() -> Window:
    # One row per input file: the table of files is small next to the rows.
    return Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)


def replay_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages a replay of the stored CSV rows publishes, in ``seq`` order."""
    rows = read_rows_in_stored_order(spark, f"{data_dir}/{DRIVE_ROWS_TABLE}.parquet")
    return telemetry_messages_from_rows(rows)


def publish_messages(messages: DataFrame, target: str, topic: str = TELEMETRY_TOPIC,
                     kafka_servers: str | None = None) -> None:
    """Publish ``(seq, value)`` messages to a Kafka topic or to a folder.

    With ``kafka_servers`` the rows go to ``topic`` through the Kafka sink
    (needs the connector); Kafka keeps the per-partition order of one
    writer task, so the data is sorted by ``seq`` first. Without it the
    messages are written as Parquet under ``target/topic=<topic>``, sorted by
    ``seq``, which a file-stream reader replays in order.
    """
    ordered = messages.select(F.lit(topic).alias("topic"), "seq", "value").orderBy("seq")
    if kafka_servers:
        (ordered.select("topic", F.col("seq").cast("string").alias("key"), "value")
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save())
        return
    ordered.write.mode("overwrite").partitionBy("topic").parquet(target)
