"""Batch report jobs: all three horizons of a question from one read of the rows.

Each job reads the daily CSV rows once, validates them (the temperature job
also writes a ``rejects`` folder with raw cells and reasons), computes the 1-, 3- and
23-day results in one aggregation keyed by horizon, stores them once as
Parquet (``results``), and writes the published CSV files from that table,
one folder per horizon (``q1_1``, ``q1_3``, ``q1_all`` and so on). Rerunning
overwrites. :func:`publish_results` renders every result row of the three
questions as a JSON message on its result topic, with metric twins.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.functions.windows import HORIZON_SUFFIX, HORIZONS
from vaultlens.plans import failures as FL
from vaultlens.plans import power_on as P
from vaultlens.plans import temperature as TP
from vaultlens.session import materialize
from vaultlens.sinks import published as PB
from vaultlens.sources import drive_rows as D

CSV_OPTIONS = {"header": "true", "emptyValue": "", "escape": '"', "nullValue": ""}


def _store(result: DataFrame, out_dir: str | None) -> DataFrame:
    """Write the result once and read it back, so each CSV folder reuses it."""
    if not out_dir:
        return result
    result.write.mode("overwrite").parquet(f"{out_dir}/results")
    return result.sparkSession.read.parquet(f"{out_dir}/results")


def _write_csv(frame: DataFrame, path: str) -> None:
    frame.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def temperature_report(spark: SparkSession, rows_path: str, out_dir: str | None = None,
                       horizons=HORIZONS) -> DataFrame:
    """Temperature statistics at every horizon; optionally the q1_* CSV folders."""
    rows = spark.read.parquet(rows_path)
    if out_dir:
        events = D.ingest_drive_rows(rows, f"{out_dir}/rows")
        D.read_rejects(spark, f"{out_dir}/rows").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    else:
        events = D.accepted_events(rows)
    result = _store(TP.vault_temperature_horizons(events, horizons), out_dir)
    if out_dir:
        for days in horizons:
            part = result.where(F.col("horizon_days") == days)
            _write_csv(part.select(*PB.q1_layout(part)), f"{out_dir}/q1_{HORIZON_SUFFIX[days]}")
    return result


def failure_report(spark: SparkSession, rows_path: str, out_dir: str | None = None,
                   horizons=HORIZONS) -> DataFrame:
    """Failure rankings at every horizon; optionally the wide q2_* CSV folders."""
    events = D.accepted_events(spark.read.parquet(rows_path))
    result = _store(FL.failure_ranking_horizons(events, horizons), out_dir)
    if out_dir:
        wide = PB.q2_wide(result, group=("horizon_days", "window_start"))
        for days in horizons:
            part = wide.where(F.col("horizon_days") == days).drop("horizon_days", "window_start")
            _write_csv(part, f"{out_dir}/q2_{HORIZON_SUFFIX[days]}")
    return result


def power_on_report(spark: SparkSession, rows_path: str, out_dir: str | None = None,
                    horizons=HORIZONS, quantiles: str = "approx") -> DataFrame:
    """Power-on-hours summaries at every horizon; optionally the q3_* CSV folders."""
    events = D.accepted_events(spark.read.parquet(rows_path))
    result = _store(P.vault_power_on_hours_horizons(events, horizons, quantiles=quantiles),
                    out_dir)
    if out_dir:
        for days in horizons:
            part = result.where(F.col("horizon_days") == days)
            _write_csv(part.select(*PB.q3_layout(part)), f"{out_dir}/q3_{HORIZON_SUFFIX[days]}")
    return result


def result_messages(events: DataFrame, horizons=HORIZONS) -> DataFrame:
    """``(topic, value, window_start)`` for every result row of the three questions.

    Temperature and exact mid-rank power-on summaries give one message per
    row; the failure ranking gives one wide message per window.
    """
    q1 = TP.vault_temperature_horizons(events, horizons)
    q1 = q1.select("horizon_days", "window_start", *PB.q1_layout(q1))
    q2 = PB.q2_wide(FL.failure_ranking_horizons(events, horizons),
                    group=("horizon_days", "window_start"))
    q3 = P.vault_power_on_hours_horizons(events, horizons, quantiles="midrank")
    q3 = q3.select("horizon_days", "window_start", *PB.q3_layout(q3))
    return (PB.json_messages(q1, "q1", PB.Q1_FIELDS)
            .unionByName(PB.json_messages(q2, "q2", PB.q2_fields()))
            .unionByName(PB.json_messages(q3, "q3", PB.Q3_FIELDS)))


def publish_results(spark: SparkSession, rows_path: str, target: str | None = None,
                    kafka_servers: str | None = None) -> DataFrame:
    """Result messages of all questions; optionally written with metric twins.

    The messages are stored once, then written to their topics (Kafka or one
    folder per topic under ``target``) followed by the ``m_<topic>`` twins.
    """
    started = time.time()
    # Three questions branch over the same events: type the rows once.
    events = materialize(D.accepted_events(spark.read.parquet(rows_path)))
    messages = result_messages(events)
    if target is None and kafka_servers is None:
        return messages.select("topic", "value")
    staged = f"{target}/_messages" if target else None
    if staged:
        messages.write.mode("overwrite").parquet(staged)
        messages = spark.read.parquet(staged)
    ordered = messages.withColumn("order", F.unix_micros("window_start"))
    twins = PB.metric_twins(ordered, started_at=started)
    PB.write_messages(messages.select("topic", "value").unionByName(twins),
                      f"{target}/topics" if target else "", kafka_servers)
    return messages.select("topic", "value")
