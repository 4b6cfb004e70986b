"""One standing job that answers all questions while telemetry arrives.

The service runs the ingest and, over its events, the window query of each
question at each horizon. Every window's results go to their topic as soon as
it closes, with a metric message for each. A query that fails is started again
from its checkpoint; one that keeps failing ends the service. Everything that
matters is stored under one folder, so a service started there later goes on
where the last one stopped.

:func:`window_closings` tells from the stored results and events which message
closed each window, and how fast results came.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultlens.functions.windows import HORIZON_SUFFIX, HORIZONS, window_start
from vaultlens.streaming import ingest as IG
from vaultlens.streaming import jobs as JB

log = logging.getLogger(__name__)


class ResultsService:
    """``messages`` makes the message stream anew, for each start of the ingest."""

    def __init__(self, spark: SparkSession, messages: Callable[[], DataFrame], out_dir: str, restarts: int = 5):
        ingest = f"{out_dir}/ingest"
        self.starts = {"ingest": lambda: IG.start_ingest(messages(), ingest, f"{out_dir}/checkpoints/ingest", available_now=False)}
        for question, prefix in JB.TOPIC_PREFIX.items():
            for days in HORIZONS:
                self.starts[f"{prefix}_{HORIZON_SUFFIX[days]}"] = lambda q=question, d=days: JB.start_window_job(
                    spark, q, d, IG.event_stream(spark, ingest), f"{out_dir}/{q}", available_now=False)
        self.restarts = dict.fromkeys(self.starts, restarts)
        self.queries: dict[str, StreamingQuery] = {}

    def start(self) -> ResultsService:
        self.queries = {name: start() for name, start in self.starts.items()}
        return self

    def check(self) -> None:
        """Start queries that ended again; raises once one has used up its restarts."""
        for name, query in self.queries.items():
            if query.isActive:
                continue
            if not self.restarts[name]:
                self.stop()
                raise RuntimeError(f"{name} keeps failing") from query.exception()
            self.restarts[name] -= 1
            log.warning("starting %s again after: %s", name, query.exception())
            self.queries[name] = self.starts[name]()

    def run(self, stopped: Callable[[], bool] = lambda: False, every: float = 5.0) -> None:
        """Keep running until ``stopped()``, looking after the queries every few seconds."""
        while not stopped():
            self.check()
            time.sleep(every)
        self.stop()

    def drain(self) -> None:
        """Wait until all that has arrived so far is ingested, and the windows it closes are published."""
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()


def _published(spark: SparkSession, out_dir: str) -> DataFrame:
    """``topic``, ``window_start``, ``window_end``, ``clock`` and how many messages the window gave."""
    found = None
    for question, prefix in JB.TOPIC_PREFIX.items():
        days = F.col("horizon_days").cast("int")
        suffix = F.create_map(*[F.lit(x) for pair in HORIZON_SUFFIX.items() for x in pair])[days]
        # A ranking is one message, however many entries it has.
        messages = F.lit(1).cast("long") if question == "failures" else F.count(F.lit(1))
        part = JB.job_results(spark, question, f"{out_dir}/{question}").groupBy(days.alias("days"), "window_start", suffix.alias("suffix")) \
            .agg(messages.alias("results")).select(
                F.concat(F.lit(f"{prefix}_"), "suffix").alias("topic"), "window_start",
                (F.col("window_start") + F.make_dt_interval("days")).alias("window_end"),
                F.lit("high_failure_ts" if question == "failures" else "high_ts").alias("clock"), "results")
        found = part if found is None else found.union(part)
    return found


def _day_openers(events: DataFrame) -> DataFrame:
    """The messages that took a clock past the end of a day: at most one per clock and day."""
    found = None
    for clock, moves in (("high_ts", F.lit(True)), ("high_failure_ts", IG.failure_clock())):
        first = F.col(clock).isNull() | (window_start("ts", 1) > window_start(clock, 1))
        part = events.where(moves & first).select(F.lit(clock).alias("clock"), F.col("ts").alias("at"), F.struct("partition", "offset", "msg_ts").alias("closed"))
        found = part if found is None else found.union(part)
    return found


def window_closings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per result topic and window: its messages, the message that closed it, and the pace so far.

    ``throughput`` is the topic's results through this window for each second
    between the first message that arrived and the closing one (at least 1),
    ``latency`` its reciprocal.
    """
    published = _published(spark, out_dir)
    events = spark.read.schema(IG.EVENT_SCHEMA).parquet(f"{out_dir}/ingest/events")
    # Windows and openers number a few per day, so each clock's are put in one order.
    both = published.withColumn("at", F.col("window_end")).withColumn("closed", F.lit(None).cast("struct<partition: int, offset: long, msg_ts: timestamp>")) \
        .unionByName(_day_openers(events), allowMissingColumns=True)
    ahead = Window.partitionBy("clock").orderBy("at", F.col("topic").isNull()).rowsBetween(0, Window.unboundedFollowing)
    windows = both.withColumn("closed", F.first("closed", ignorenulls=True).over(ahead)).where("topic IS NOT NULL AND closed IS NOT NULL")
    progress = IG.latest_progress(spark, f"{out_dir}/ingest/progress", 1 << 62)
    begun = spark.read.parquet(progress).first()["first_msg_ts"]
    so_far = F.sum("results").over(Window.partitionBy("topic").orderBy("window_start"))
    seconds = F.greatest((F.unix_micros("closed.msg_ts") - F.lit(begun)) / 1e6, F.lit(1.0))
    return windows.select(
        "topic", "window_start", "results", F.col("closed.partition").alias("closed_partition"), F.col("closed.offset").alias("closed_offset"),
        F.col("closed.msg_ts").alias("closed_at"), so_far.alias("results_so_far"), seconds.alias("seconds")).select(
        "*", (F.col("results_so_far") / F.col("seconds")).alias("throughput"), (F.col("seconds") / F.col("results_so_far")).alias("latency")).drop("seconds")
