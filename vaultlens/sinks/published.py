"""Published result layouts, JSON result messages and the metric twins.

Each result row is published with fixed field names, order and 32-bit
number types:

* temperature (``q1_*``): ``timestamp, vault_id, count, mean_s194,
  stddev_s194``; ``stddev_s194`` carries the population variance;
* failure ranking (``q2_*``): ``timestamp`` then ``vault idN`` and
  ``failuresN ([modelA, serialA, ...])`` for ranks 1-10, unused ranks holding
  0 and an empty string;
* power-on hours (``q3_*``): ``ts, vault_id, min, 25perc, 50perc, 75perc,
  max, count`` with min and max truncated to whole numbers.

``timestamp``/``ts`` is the group's earliest event time as
``yyyy-MM-ddTHH:mm:ss.ffffff``. Topics end in ``1``, ``3`` or ``all`` for the
1-, 3- and 23-day horizons; each has a metric twin ``m_<topic>`` carrying the
throughput and latency at the moment a row was published.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.windows import HORIZON_SUFFIX
from vaultlens.operators.sequence import positions
from vaultlens.operators.topk import TOP_K

TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

Q1_FIELDS = ["timestamp", "vault_id", "count", "mean_s194", "stddev_s194"]
Q3_FIELDS = ["ts", "vault_id", "min", "25perc", "50perc", "75perc", "max", "count"]


def q2_fields(k: int = TOP_K) -> list[str]:
    """Published names of the wide failure ranking."""
    names = ["timestamp"]
    for i in range(1, k + 1):
        names += [f"vault id{i}", f"failures{i} ([modelA, serialA, ...])"]
    return names


def ts_text(ts: Column | str) -> Column:
    return F.date_format(ts, TS_TEXT)


def q1_layout(stats: DataFrame) -> list[Column]:
    """Published columns of temperature rows (keeps nothing else)."""
    return [ts_text("first_ts").alias("timestamp"), F.col("vault_id").cast("int").alias("vault_id"),
            F.col("n").cast("int").alias("count"), F.col("mean").cast("float").alias("mean_s194"),
            F.col("variance").cast("float").alias("stddev_s194")]


def q3_layout(summary: DataFrame) -> list[Column]:
    """Published columns of power-on-hours rows."""
    return [ts_text("first_ts").alias("ts"), F.col("vault_id").cast("int").alias("vault_id"),
            F.col("min_hours").cast("int").alias("min"), F.col("p25").cast("float").alias("25perc"),
            F.col("p50").cast("float").alias("50perc"), F.col("p75").cast("float").alias("75perc"),
            F.col("max_hours").cast("int").alias("max"), F.col("n").cast("int").alias("count")]


def q2_wide(ranked: DataFrame, group: tuple[str, ...] = ("window_start",),
            k: int = TOP_K) -> DataFrame:
    """One row per window: group columns, then the published wide columns.

    A window holds at most ``k`` ranked rows, so collecting them is bounded.
    """
    slots = ranked.groupBy(*group).agg(
        F.min("first_ts").alias("_first"),
        F.sort_array(F.collect_list(F.struct("rank", "vault_id", "detail"))).alias("_top"))
    cols = [F.col(g) for g in group] + [ts_text("_first")]
    for i in range(k):
        item = F.get(F.col("_top"), i)
        cols.append(F.coalesce(item["vault_id"], F.lit(0)).cast("int"))
        cols.append(F.coalesce(item["detail"], F.lit("")))
    return slots.select(*cols).toDF(*group, *q2_fields(k))


def topic_of(prefix: str, horizon: Column) -> Column:
    """``q1_1``, ``q1_3`` or ``q1_all`` from a horizon in days."""
    suffix = F.lit(None).cast("string")
    for days, name in HORIZON_SUFFIX.items():
        suffix = F.when(horizon == days, F.lit(name)).otherwise(suffix)
    return F.concat(F.lit(f"{prefix}_"), suffix)


def json_messages(rows: DataFrame, prefix: str, fields: list[str]) -> DataFrame:
    """``(topic, value)``: each row as a compact JSON object in field order."""
    value = F.to_json(F.struct(*[F.col(f"`{f}`") for f in fields]))
    return rows.select(topic_of(prefix, F.col("horizon_days")).alias("topic"),
                       value.alias("value"), *[c for c in ("window_start",) if c in rows.columns])


def metric_twins(messages: DataFrame, started_at: float | None = None) -> DataFrame:
    """``(topic, value)`` metric messages, one per result message.

    ``messages`` holds ``topic`` and an ``order`` column. A batch publishes
    all rows at once: throughput is rows so far on the topic divided by the
    seconds since ``started_at`` (at least 1), latency its reciprocal.
    """
    started_at = time.time() if started_at is None else started_at
    numbered = positions(messages, ["topic"], "order", name="_rows")
    elapsed = F.greatest(F.unix_micros(F.current_timestamp()) / F.lit(1e6)
                         - F.lit(started_at), F.lit(1.0))
    throughput = (F.col("_rows") / elapsed).cast("float")
    value = F.to_json(F.struct(throughput.alias("throughput"),
                               (F.lit(1.0) / throughput).cast("float").alias("latency")))
    return numbered.select(F.concat(F.lit("m_"), F.col("topic")).alias("topic"),
                           value.alias("value"))


def write_messages(messages: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Write ``(topic, value)`` messages to Kafka or to one folder per topic."""
    if kafka_servers:
        (messages.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).save())
        return
    messages.select("topic", "value").write.mode("overwrite").partitionBy("topic").text(target)
