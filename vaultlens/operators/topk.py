"""Daily failure entries, their detail text, and the top-k ranking per window.

An entry is one (calendar day, vault) pair: how many failure events it has
(repeats included) and the distinct failed disks as (model, serial) pairs.
Entries are ranked inside a window by failures descending, then day, then
vault, and the first k are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10

DISK = "struct<model:string,serial_number:string>"


def disk_set(model: str = "model", serial: str = "serial_number") -> Column:
    """Distinct (model, serial) pairs, sorted in code-point order."""
    return F.sort_array(F.collect_set(F.struct(F.col(model).alias("model"),
                                               F.col(serial).alias("serial_number"))))


def detail_text(failures: Column, disks: Column) -> Column:
    """``3 ([MA, S1, MB, S2])``: count, then the pairs joined by ", "."""
    pairs = F.transform(disks, lambda d: F.concat_ws(", ", d["model"], d["serial_number"]))
    return F.format_string("%d ([%s])", failures, F.array_join(pairs, ", "))


def failure_entries(failures: DataFrame) -> DataFrame:
    """One row per (day, vault_id) with failures, disks, detail and first_ts.

    ``failures`` holds failure events (ts, day, vault_id, model,
    serial_number). Count and set are partial aggregates, so a busy vault is
    combined map-side before the shuffle.
    """
    entries = failures.groupBy("day", "vault_id").agg(
        F.count(F.lit(1)).alias("failures"),
        disk_set().alias("disk_list"),
        F.min("ts").alias("first_ts"))
    return (entries.withColumn("disks", F.size("disk_list").cast("long"))
            .withColumn("detail", detail_text(F.col("failures"), F.col("disk_list"))))


def rank_order() -> list[Column]:
    return [F.col("failures").desc(), F.col("day").asc(), F.col("vault_id").asc()]


def daily_failures(failures: DataFrame) -> DataFrame:
    """One narrow row per (day, vault_id): its failures and the first one's time."""
    return failures.groupBy("day", "vault_id").agg(
        F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"))


def top_k_per_window(entries: DataFrame, k: int = TOP_K,
                     window: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """Keep the k best entries of each window, numbered from 1.

    Only counts are ranked, so each task cuts its entries to k per window
    before the shuffle. ``first_ts`` becomes the earliest failure of the
    whole window, entries below the cut included.
    """
    best = Window.partitionBy(*window).orderBy(*rank_order())
    ranked = (entries.select(*window, "day", "vault_id", "failures",
                             F.row_number().over(best).alias("rank"))
              .where(F.col("rank") <= k))
    return ranked.join(entries.groupBy(*window).agg(F.min("first_ts").alias("first_ts")),
                       list(window))


def with_detail(ranked: DataFrame, failures: DataFrame) -> DataFrame:
    """Add the failed disks' text to ranked entries; other entries' disks are never gathered."""
    entry = ["day", "vault_id"]
    disks = (failures.join(ranked.select(*entry).distinct(), entry, "left_semi")
             .groupBy(*entry).agg(disk_set().alias("disk_list")))
    return (ranked.join(disks, entry)
            .withColumn("detail", detail_text(F.col("failures"), F.col("disk_list")))
            .drop("disk_list"))
