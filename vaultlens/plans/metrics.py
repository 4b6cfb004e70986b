"""Emission metrics of the result topics: throughput and latency per result.

A run (the message key) starts at the earliest ``msg_ts`` of any of its
messages. For each result message - a JSON object on a topic not starting
with ``m_`` - ``rows_so_far`` is its 1-based position among the run's results
on the same topic by offset, ``elapsed`` the seconds since the run started
(at least 1), ``throughput = rows_so_far / elapsed`` and ``latency`` its
reciprocal. This is what the metric twins ``m_<topic>`` publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.operators.sequence import positions
from vaultlens.session import materialize
from vaultlens.sources.results import METRIC_PREFIX, is_json_object, read_result_messages

METRIC_COLUMNS = ["topic", "partition", "offset", "run", "rows_so_far", "throughput",
                  "latency"]


def result_rows(messages: DataFrame) -> DataFrame:
    """Result messages: objects on topics that are not metric twins."""
    return messages.where(~F.col("topic").startswith(METRIC_PREFIX)
                          & is_json_object(F.col("value")))


def emission_metrics_of(messages: DataFrame) -> DataFrame:
    """Throughput and latency of every result message.

    Run starts are one row per run. Positions are numbered in offset chunks
    per (run, topic) (:func:`positions`), so a run with most of the rows is
    still spread over many tasks. The message keys and the object check are
    checkpointed once, narrow, for the three branches that read them.
    """
    is_result = ~F.col("topic").startswith(METRIC_PREFIX) & is_json_object(F.col("value"))
    keyed = materialize(messages.select("topic", "partition", "offset", "msg_ts",
                                        F.col("key").alias("run"),
                                        is_result.alias("_result")))
    starts = keyed.groupBy("run").agg(F.min("msg_ts").alias("_start"))
    results = keyed.where("_result").select("topic", "partition", "offset", "msg_ts", "run")
    numbered = positions(results, ["run", "topic"], "offset", name="rows_so_far",
                         tiebreak=["partition"])
    elapsed = (F.unix_micros("msg_ts") - F.unix_micros("_start")) / F.lit(1_000_000.0)
    throughput = F.col("rows_so_far") / F.greatest(elapsed, F.lit(1.0))
    return (numbered.join(starts, "run")
            .select("topic", "partition", "offset", "run", "rows_so_far",
                    throughput.alias("throughput"), (F.lit(1.0) / throughput).alias("latency")))


def emission_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emission metrics over the stored result topics."""
    return emission_metrics_of(read_result_messages(spark, data_dir)).select(*METRIC_COLUMNS)
