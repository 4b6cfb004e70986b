"""Streaming jobs: one question at the 1-, 3- and 23-day horizons, published.

``run_stream_job`` starts one window query per horizon, each with its own
checkpoint, over the ingested event stream. Every micro-batch of emitted
windows is written (idempotently, by batch id) three ways:

* ``results/horizon_days=<h>/batch=<id>``: the rows in the query's layout;
* ``topics/topic=<q>_<h>/batch=<id>``: one JSON object per published row
  (``q1_*``, ``q2_*`` wide rows, ``q3_*``);
* ``topics/topic=m_<q>_<h>/batch=<id>``: the metric twin of each message -
  throughput (rows published so far on the topic per second since the job
  started, at least 1 s) and latency, its reciprocal.

The running message count per topic is kept in ``progress/`` (one cumulative
row per batch; only the latest one is read).
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultlens.functions.windows import HORIZON_SUFFIX, HORIZONS
from vaultlens.operators.sequence import positions
from vaultlens.sinks import published as PB
from vaultlens.streaming import queries as SQ
from vaultlens.streaming.ingest import latest_progress, write_row

TOPIC_PREFIX = {"temperature": "q1", "failures": "q2", "power_on": "q3"}
# Partitions of a window query's state. Each one is committed to files in every
# micro-batch, however little it holds, and the jobs' queries run side by side.
STATE_PARTITIONS = 8


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def published_rows(question: str, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows of one horizon in the published layout, with their field names."""
    if question == "temperature":
        return rows.select("window_start", *PB.q1_layout(rows)), PB.Q1_FIELDS
    if question == "failures":
        return PB.q2_wide(rows), PB.q2_fields()
    return rows.select("window_start", *PB.q3_layout(rows)), PB.Q3_FIELDS


def publish_batch(rows: DataFrame, batch_id: int, question: str, days: int, run_dir: str,
                  started_at: float) -> None:
    """Write one micro-batch of emitted windows, its messages and metric twins."""
    spark = rows.sparkSession
    topic = f"{TOPIC_PREFIX[question]}_{HORIZON_SUFFIX[days]}"
    done = f"{run_dir}/progress/topic={topic}/batch={batch_id}"
    if _exists(spark, f"{done}/_SUCCESS"):
        return
    # The messages are made from the stored rows, so the windows are computed once.
    results = f"{run_dir}/results/horizon_days={days}/batch={batch_id}"
    rows.write.mode("overwrite").parquet(results)
    rows = spark.read.schema(rows.schema).parquet(results)
    previous = latest_progress(spark, f"{run_dir}/progress/topic={topic}", batch_id)
    if previous and rows.isEmpty():
        return  # No window closed; the topic stays as it is.
    layout, fields = published_rows(question, rows)
    value = F.to_json(F.struct(*[F.col(f"`{f}`") for f in fields]))
    messages = layout.select("window_start", value.alias("value"))
    earlier = int(spark.read.parquet(previous).first()["messages"]) if previous else 0
    ordered = messages.withColumn("_order", F.unix_micros("window_start"))
    numbered = positions(ordered, [], "_order", name="_pos", tiebreak=["value"]).withColumn(
        "_n", F.lit(earlier) + F.col("_pos")).persist()
    elapsed = F.greatest(F.unix_micros(F.current_timestamp()) / F.lit(1e6) - F.lit(started_at),
                         F.lit(1.0))
    throughput = (F.col("_n") / elapsed).cast("float")
    metric = F.to_json(F.struct(throughput.alias("throughput"),
                                (F.lit(1.0) / throughput).cast("float").alias("latency")))
    # Cumulative count of messages published on the topic up to this batch.
    count = earlier + numbered.count()
    numbered.select("value").write.mode("overwrite").text(
        f"{run_dir}/topics/topic={topic}/batch={batch_id}")
    numbered.select(metric.alias("value")).write.mode("overwrite").text(
        f"{run_dir}/topics/topic=m_{topic}/batch={batch_id}")
    write_row(spark, done, messages=F.lit(count).cast("long"))
    numbered.unpersist()


@contextmanager
def _shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Queries started inside keep ``number`` shuffle partitions; the session gets its own back."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, number)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_window_job(spark: SparkSession, question: str, days: int, events: DataFrame, run_dir: str,
                     available_now: bool = True, partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start (or resume) the question's window query for one horizon.

    A query keeps the number of state ``partitions`` that it was first started with.
    """
    # A restarted job keeps its first start, so throughput covers the whole run.
    started = f"{run_dir}/started"
    if not _exists(spark, f"{started}/_SUCCESS"):
        write_row(spark, started, at=F.lit(time.time()))
    started_at = spark.read.parquet(started).first()["at"]
    writer = (SQ.QUESTIONS[question](events, days).writeStream.outputMode("append")
              .option("checkpointLocation", f"{run_dir}/checkpoints/{days}d")
              .foreachBatch(lambda df, bid: publish_batch(df, bid, question, days, run_dir, started_at)))
    with _shuffle_partitions(spark, partitions):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_stream_job(spark: SparkSession, question: str, events: DataFrame, run_dir: str,
                   horizons=HORIZONS) -> None:
    """Run (or resume) the question's window queries for every horizon over what has arrived."""
    for query in [start_window_job(spark, question, days, events, run_dir) for days in horizons]:
        query.awaitTermination()


def job_results(spark: SparkSession, question: str, run_dir: str) -> DataFrame:
    """All emitted rows of a job, keyed by ``horizon_days``."""
    rows = spark.read.parquet(f"{run_dir}/results")
    cols = [c for c in rows.columns if c not in ("horizon_days", "batch")]
    return rows.select(F.col("horizon_days").cast("int").alias("horizon_days"), *cols)


def published_metrics(spark: SparkSession, run_dir: str) -> DataFrame:
    """The metric messages of a job: topic, throughput and latency."""
    text = spark.read.text(f"{run_dir}/topics").where(F.col("topic").startswith("m_"))
    parsed = F.from_json("value", "throughput float, latency float")
    return text.select("topic", parsed["throughput"].alias("throughput"),
                       parsed["latency"].alias("latency"))


JOB_NAMES = {"q1": "temperature", "q2": "failures", "q3": "power_on"}


def run_job(spark: SparkSession, name: str, messages: DataFrame, out_dir: str) -> None:
    """Start the job called ``name`` (``q1``, ``q2`` or ``q3``) on a message stream.

    One cycle: the ingest consumes what the source holds (validation,
    rejects, event clocks) into ``out_dir/ingest``, then the question's window
    queries publish every window that closed into ``out_dir/<name>``. Both
    keep checkpoints under ``out_dir``, so calling this again - after a stop,
    or on a schedule - resumes where the last cycle ended.
    """
    from vaultlens.streaming import ingest as IG

    question = JOB_NAMES[name]
    IG.start_ingest(messages, f"{out_dir}/ingest", f"{out_dir}/checkpoints/ingest").awaitTermination()
    run_stream_job(spark, question, IG.event_stream(spark, f"{out_dir}/ingest"),
                   f"{out_dir}/{name}")


def main(argv: list[str] | None = None) -> None:
    """``python -m vaultlens.streaming.jobs q1 --topic-dir DIR --out DIR``.

    ``--kafka SERVERS`` reads the telemetry topic from Kafka instead of a
    folder of landed Parquet message files; ``--every SECONDS`` repeats the
    cycle until stopped.
    """
    import argparse

    from vaultlens.session import build_session
    from vaultlens.sources.telemetry import TELEMETRY_TOPIC, read_kafka_topic
    from vaultlens.streaming.ingest import topic_file_stream

    parser = argparse.ArgumentParser(prog="vaultlens.streaming.jobs")
    parser.add_argument("name", choices=sorted(JOB_NAMES))
    parser.add_argument("--out", required=True)
    parser.add_argument("--topic-dir")
    parser.add_argument("--kafka")
    parser.add_argument("--topic", default=TELEMETRY_TOPIC)
    parser.add_argument("--every", type=float, default=0.0)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"vaultlens-{args.name}")
    while True:
        if args.kafka:
            messages = read_kafka_topic(spark, args.kafka, args.topic)
        else:
            messages = topic_file_stream(spark, args.topic_dir)
        run_job(spark, args.name, messages, args.out)
        if args.every <= 0:
            break
        time.sleep(args.every)


if __name__ == "__main__":
    main()
