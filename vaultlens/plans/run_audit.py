"""Do a finished run's 3- and 23-day results fit its own daily results?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.json_text import single_json_value
from vaultlens.functions.records import parse_event_time
from vaultlens.functions.windows import HORIZON_SUFFIX, window_start
from vaultlens.operators.topk import TOP_K


def _by_days(ts: str, days: str) -> Column:
    """Start of the window of ``days`` days, a column, that holds ``ts``."""
    return F.coalesce(*[F.when(F.col(days) == n, window_start(ts, n)) for n in HORIZON_SUFFIX])


def latest_results(messages: DataFrame) -> DataFrame:
    """The last result sent for each run, question, horizon, window and vault.

    ``figures`` holds what the audit compares: the reading count (q1), each
    listed vault's failures (q2) or the largest hours (q3).
    """
    member = F.get(single_json_value(F.col("value"), "map<string,string>"), 0)
    days = F.coalesce(*[F.when(F.substring_index("topic", "_", -1) == suffix, F.lit(n))
                        for n, suffix in HORIZON_SUFFIX.items()])
    results = messages.select(F.col("key").alias("run"), F.substring_index("topic", "_", 1).alias("question"),
                              days.alias("days"), "offset", member.alias("m")).where("m IS NOT NULL")
    listed = F.transform(F.filter(F.map_entries("m"), lambda e: e["key"].startswith("failures")),
                         lambda e: F.regexp_extract(e["value"], "^[0-9]+", 0).try_cast("bigint"))
    figures = (F.when(F.col("question") == "q2", F.filter(listed, lambda n: n.isNotNull()))
               .when(F.col("question") == "q1", F.array(F.col("m")["count"].try_cast("double").cast("bigint")))
               .otherwise(F.array(F.col("m")["max"].try_cast("double").cast("bigint"))))
    vault = F.when(F.col("question") == "q2", F.lit(0)).otherwise(F.col("m")["vault_id"].try_cast("int"))
    timed = results.select("run", "question", "days", "offset", vault.alias("vault_id"), figures.alias("figures"),
                           parse_event_time(F.coalesce(F.col("m")["timestamp"], F.col("m")["ts"])).alias("ts"))
    return (timed.where("ts IS NOT NULL").withColumn("window_start", _by_days("ts", "days"))
            .groupBy("run", "question", "days", "window_start", "vault_id")
            .agg(F.max_by("figures", "offset").alias("figures")))


def run_result_audit(messages: DataFrame) -> DataFrame:
    """Each 3- and 23-day window's figure from the daily results and as stored.

    Figures: readings (q1), failures of the ten worst entries (q2), largest
    hours (q3). ``status`` is ``missing`` without a stored result, ``orphan``
    without a daily one, else ``agrees`` or ``differs``. A group holds at most
    23 daily results, so its figures fit in one row.
    """
    horizons = F.when(F.col("days") == 1, F.array(F.lit(3), F.lit(23))).otherwise(F.array("days"))
    tagged = (latest_results(messages).withColumn("horizon_days", F.explode(horizons))
              .withColumn("window_start", _by_days("window_start", "horizon_days")))
    daily = F.col("days") == 1
    groups = tagged.groupBy("run", "question", "horizon_days", "window_start", "vault_id").agg(
        F.flatten(F.collect_list(F.when(daily, F.col("figures")))).alias("daily"),
        F.flatten(F.collect_list(F.when(~daily, F.col("figures")))).alias("stored"),
        F.count_if(daily).alias("daily_results"), F.count_if(~daily).alias("stored_results"))

    def figure(name: str) -> Column:
        def total(numbers: Column) -> Column:
            return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, b: a + b)
        value = (F.when(F.col("question") == "q1", total(F.col(name)))
                 .when(F.col("question") == "q2", total(F.slice(F.sort_array(name, asc=False), 1, TOP_K)))
                 .otherwise(F.array_max(name)))
        return F.when(F.col(f"{name}_results") > 0, value)

    status = (F.when(F.col("stored_results") == 0, "missing").when(F.col("daily_results") == 0, "orphan")
              .when(F.col("daily_figure").eqNullSafe(F.col("stored_figure")), "agrees").otherwise("differs"))
    return groups.withColumns({"daily_figure": figure("daily"), "stored_figure": figure("stored")}).select(
        "run", "question", "horizon_days", "window_start", "vault_id", "daily_figure", "stored_figure",
        status.alias("status"))
