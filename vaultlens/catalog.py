"""Named jobs over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the stored tables (``drive_day_rows``,
``telemetry_messages``, ``result_messages``) as Parquet. Every job reads the
whole tables and returns a DataFrame. Jobs that also write files take an
output folder in their own modules (``sources.drive_rows``,
``plans.reports``, ``sources.results``, ``streaming``); here they get a fresh
folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.functions.windows import WHOLE_SPAN_DAYS, WHOLE_SPAN_OFFSET_DAYS
from vaultlens.operators import lateness as LT
from vaultlens.plans import churn as CH
from vaultlens.plans import corrections as CR
from vaultlens.plans import disk_history as DH
from vaultlens.plans import failures as FL
from vaultlens.plans import forecast as FC
from vaultlens.plans import health as H
from vaultlens.plans import metrics as MT
from vaultlens.plans import reports as RJ
from vaultlens.plans import power_on as P
from vaultlens.plans import risk as RK
from vaultlens.plans import run_audit as RA
from vaultlens.plans import temperature as TP
from vaultlens.session import materialize, shared_dir, use_utc
from vaultlens.sinks import published as PB
from vaultlens.sources import drive_rows as D
from vaultlens.sources import replay as RP
from vaultlens.sources import results as RS
from vaultlens.sources import telemetry as TM


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return D.drive_events(spark, data_dir)


# --- ingest ---------------------------------------------------------------

def ingest_drive_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed disk events from the CSV rows, written partitioned by day in one
    table with the rejected rows under a fresh shared folder; returns the events."""
    use_utc(spark)
    rows = D.read_drive_rows(spark, data_dir)
    return D.ingest_drive_rows(rows, shared_dir(spark, "drive-events"))


def ingest_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per validation status, all five statuses present (0 allowed).

    One aggregation of conditional counts (combined map-side), unpivoted to
    one row per status; no join.
    """
    use_utc(spark)
    status = D.row_status(D.read_drive_rows(spark, data_dir))
    names = ["accepted", "no_date", "too_short", "bad_timestamp", "bad_number"]
    counts = status.agg(*[F.count(F.when(F.col("status") == n, 1)).alias(n) for n in names])
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {pairs}) AS (status, rows)")).select(
        "status", F.col("rows").cast("long").alias("rows"))


def parse_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted telemetry messages as typed events."""
    use_utc(spark)
    return TM.parsed_events(TM.read_messages(spark, data_dir))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry messages that fail validation, with the reason."""
    use_utc(spark)
    return TM.rejected_messages(TM.read_messages(spark, data_dir))


# --- temperature -------------------------------------------------------------

def vault_temperature_1d(spark, data_dir):
    """Temperature count, mean, population variance and stddev per day and vault 1000-1020."""
    return TP.vault_temperature(_events(spark, data_dir), 1)


def vault_temperature_3d(spark, data_dir):
    """Temperature statistics per epoch-aligned 3-day window and vault 1000-1020."""
    return TP.vault_temperature(_events(spark, data_dir), 3)


def vault_temperature_23d(spark, data_dir):
    """Temperature statistics per epoch-aligned 23-day window and vault 1000-1020."""
    return TP.vault_temperature(_events(spark, data_dir), 23)


def vault_temperature_whole_span(spark, data_dir):
    """Temperature statistics per vault 1000-1020 in 23-day windows shifted by 13 days (2023-04-01..04-23 in one window)."""
    return TP.vault_temperature(_events(spark, data_dir), WHOLE_SPAN_DAYS,
                                WHOLE_SPAN_OFFSET_DAYS)


def vault_temperature_known_1d(spark, data_dir):
    """Daily temperature statistics where a real 0 counts and only missing readings are skipped."""
    return TP.vault_temperature(_events(spark, data_dir), 1, missing="skip")


def vault_temperature_all_vaults_1d(spark, data_dir):
    """Daily temperature statistics for every vault."""
    return TP.vault_temperature(_events(spark, data_dir), 1, vaults=None)


# --- failures -------------------------------------------------------------

def failure_ranking_1d(spark, data_dir):
    """Each day's ten (day, vault) entries with most failures, with the failed disks' models and serials."""
    return FL.failure_ranking(_events(spark, data_dir), 1)


def failure_ranking_3d(spark, data_dir):
    """The ten worst vault-days of each 3-day window."""
    return FL.failure_ranking(_events(spark, data_dir), 3)


def failure_ranking_23d(spark, data_dir):
    """The ten worst vault-days of each 23-day window."""
    return FL.failure_ranking(_events(spark, data_dir), 23)


def failure_ranking_whole_span(spark, data_dir):
    """The ten worst vault-days of the whole span."""
    return FL.failure_ranking(_events(spark, data_dir), WHOLE_SPAN_DAYS,
                              WHOLE_SPAN_OFFSET_DAYS)


def failure_ranking_wide_1d(spark, data_dir):
    """The daily ranking in the published wide layout: one row per window."""
    return PB.q2_wide(FL.failure_ranking(_events(spark, data_dir), 1))


def failure_ranking_wide_3d(spark, data_dir):
    """The 3-day ranking in the published wide layout: one row per window."""
    return PB.q2_wide(FL.failure_ranking(_events(spark, data_dir), 3))


def failure_ranking_wide_23d(spark, data_dir):
    """The 23-day ranking in the published wide layout: one row per window."""
    return PB.q2_wide(FL.failure_ranking(_events(spark, data_dir), 23))


def daily_vault_failures(spark, data_dir):
    """Every (day, vault) with failures: count, distinct failed disks and detail text."""
    return FL.daily_vault_failures(_events(spark, data_dir))


def failed_disk_records(spark, data_dir):
    """Per failed disk: first failure time, vault, model, that day's readings and days seen."""
    return FL.failed_disk_records(_events(spark, data_dir))


def model_failure_counts(spark, data_dir):
    """Per model: disks, events, failure events and failed disks."""
    return FL.model_failure_counts(_events(spark, data_dir))


def vault_day_health(spark, data_dir):
    """Per day and vault: events, disks, temperature count and mean, failures, largest hours."""
    return H.vault_day_health(_events(spark, data_dir))


# --- power-on hours -----------------------------------------------------------

def vault_power_on_hours_1d(spark, data_dir):
    """Per day and vault 1090-1120: disks, exact min and max, approximate quartiles of each disk's largest hours."""
    return P.vault_power_on_hours(_events(spark, data_dir), 1)


def vault_power_on_hours_3d(spark, data_dir):
    """Power-on summaries (disks, exact extent, approximate quartiles) per 3-day window and vault 1090-1120."""
    return P.vault_power_on_hours(_events(spark, data_dir), 3)


def vault_power_on_hours_23d(spark, data_dir):
    """Power-on summaries per 23-day window and vault 1090-1120."""
    return P.vault_power_on_hours(_events(spark, data_dir), 23)


def vault_power_on_hours_whole_span(spark, data_dir):
    """Power-on summaries per vault 1090-1120 in 23-day windows shifted by 13 days (the whole span at once)."""
    return P.vault_power_on_hours(_events(spark, data_dir), WHOLE_SPAN_DAYS,
                                  WHOLE_SPAN_OFFSET_DAYS)


def vault_power_on_hours_known_3d(spark, data_dir):
    """3-day power-on summaries counting only disks with a real reading."""
    return P.vault_power_on_hours(_events(spark, data_dir), 3, missing="skip")


def vault_power_on_hours_midrank_1d(spark, data_dir):
    """Daily power-on summaries with exact interpolated mid-rank quartiles."""
    return P.vault_power_on_hours(_events(spark, data_dir), 1, quantiles="midrank")


def vault_power_on_hours_midrank_3d(spark, data_dir):
    """3-day power-on summaries with exact interpolated mid-rank quartiles."""
    return P.vault_power_on_hours(_events(spark, data_dir), 3, quantiles="midrank")


def vault_power_on_hours_midrank_23d(spark, data_dir):
    """23-day power-on summaries with exact interpolated mid-rank quartiles."""
    return P.vault_power_on_hours(_events(spark, data_dir), 23, quantiles="midrank")


def vault_power_on_hours_tdigest_3d(spark, data_dir):
    """3-day power-on summaries of every vault, with quartiles from mergeable digests."""
    return P.vault_power_on_digests(materialize(P.disk_hours(_events(spark, data_dir), 3, vaults=None)))


def disk_hours_3d(spark, data_dir):
    """Each disk's largest hours, first time and reading count per 3-day window and vault, all vaults."""
    disks = P.disk_hours(_events(spark, data_dir), 3, vaults=None)
    return disks.select("window_start", "vault_id", "serial_number", "first_ts",
                        "readings", "max_hours")


def fleet_power_on_quantiles(spark, data_dir):
    """Per horizon and window: one distribution over vaults 1090-1120 from merged per-vault sketches."""
    return P.fleet_power_on_quantiles(_events(spark, data_dir))



# --- replay, result topics and metrics ------------------------------------

def replay_csv_to_topic(spark, data_dir):
    """Replay messages, published in seq order to a telemetry topic folder
    under a fresh shared folder; returns (seq, value) as published."""
    use_utc(spark)
    target = shared_dir(spark, "telemetry-topic")
    RP.publish_messages(RP.replay_csv_to_topic(spark, data_dir), target)
    return spark.read.parquet(target).select("seq", "value")


def export_result_topics(spark, data_dir):
    """CSV lines of every result topic, also written as one file per topic
    (header first) under a fresh shared folder."""
    use_utc(spark)
    out = shared_dir(spark, "result-csv")
    RS.export_stored_messages(RS.read_result_messages(spark, data_dir), out)
    RS.write_topic_files(spark, out)
    return RS.exported_lines(spark, out)


def emission_metrics(spark, data_dir):
    """Per stored result message: results so far per elapsed second of its run, and the reciprocal."""
    use_utc(spark)
    return MT.emission_metrics(spark, data_dir)


def daily_temperature_rollup(spark, data_dir):
    """Stored daily temperature results pooled into 3- and 23-day windows per run and vault."""
    use_utc(spark)
    return TP.daily_temperature_rollup(spark, data_dir)



# --- batch report jobs and publishing ------------------------------------

def _rows_path(data_dir: str) -> str:
    return f"{data_dir}/{D.DRIVE_ROWS_TABLE}.parquet"


def temperature_report_job(spark, data_dir):
    """Writes q1_1, q1_3 and q1_all under a fresh shared folder; returns all rows."""
    use_utc(spark)
    return RJ.temperature_report(spark, _rows_path(data_dir), shared_dir(spark, "q1-report"))


def failure_report_job(spark, data_dir):
    """Writes q2_1, q2_3 and q2_all under a fresh shared folder; returns all rows."""
    use_utc(spark)
    return RJ.failure_report(spark, _rows_path(data_dir), shared_dir(spark, "q2-report"))


def power_on_report_job(spark, data_dir):
    """Writes q3_1, q3_3 and q3_all under a fresh shared folder; returns all rows."""
    use_utc(spark)
    return RJ.power_on_report(spark, _rows_path(data_dir), shared_dir(spark, "q3-report"))


def publish_result_topics(spark, data_dir):
    """Result messages of every question and horizon, as (topic, value), also
    written with their metric twins to one folder per topic under a fresh
    shared folder."""
    use_utc(spark)
    return RJ.publish_results(spark, _rows_path(data_dir), shared_dir(spark, "result-topics"))



def late_message_report(spark, data_dir):
    """Accepted telemetry messages a 1-day window job drops as late."""
    use_utc(spark)
    decoded = TM.decode_messages(TM.read_messages(spark, data_dir))
    return LT.late_messages(decoded.where(F.col("reason").isNull()), 1)



# --- feed quality and per-model views --------------------------------------

def reject_reason_counts(spark, data_dir):
    """Rejected telemetry messages per arrival hour and reason, to watch a feed."""
    use_utc(spark)
    rejected = TM.decode_messages(TM.read_messages(spark, data_dir)).where(
        F.col("reason").isNotNull())
    return (rejected.groupBy(F.date_trunc("hour", "msg_ts").alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("value").alias("distinct_values")))


def model_temperature_1d(spark, data_dir):
    """Daily temperature count, mean, variance and stddev per drive model.

    The same readings as the vault statistics (present and not 0), keyed by
    the exact model text instead of the vault.
    """
    use_utc(spark)
    return TP.model_temperature(_events(spark, data_dir), 1)


def vault_temperature_rollup_check(spark, data_dir):
    """Stored daily temperature results pooled to 3 days against the stored
    3-day results of the same run: counts, means, variances and agreement."""
    use_utc(spark)
    return TP.rollup_check(RS.read_result_messages(spark, data_dir))



def vault_temperature_rollup_check_23d(spark, data_dir):
    """Stored daily temperature results pooled to 23 days against the stored
    23-day results (q1_all) of the same run, with an agreement flag."""
    use_utc(spark)
    return TP.rollup_check(RS.read_result_messages(spark, data_dir), 23, "q1_1", "q1_all")



def sensor_glitch_readings(spark, data_dir):
    """Per day, vault and model: missing, 0 and 255 temperatures, missing hours,
    and disks whose power-on counter went backwards."""
    return H.sensor_glitch_readings(_events(spark, data_dir))


# --- failure risk, audits and corrections -----------------------------------

def smart_failure_signals(spark, data_dir):
    """Per S.M.A.R.T. attribute: how well its value tells failed disks from healthy ones."""
    use_utc(spark)
    return RK.smart_failure_signals(D.read_drive_rows(spark, data_dir))


def failure_hazard_by_age(spark, data_dir):
    """Cumulative hazard and survival of the fleet over power-on hours."""
    return RK.failure_hazard_by_age(_events(spark, data_dir))


def disk_failure_forecast(spark, data_dir, cutoff=date(2023, 4, 16)):
    """How likely each disk running at the end of ``cutoff`` is to fail within a week."""
    use_utc(spark)
    return FC.disk_failure_forecast(D.read_drive_rows(spark, data_dir), cutoff)


def run_result_audit(spark, data_dir):
    """Finished runs' 3- and 23-day results against their own daily results."""
    use_utc(spark)
    return RA.run_result_audit(TM.read_messages(spark, data_dir, "archived_results"))


def late_reading_corrections(spark, data_dir):
    """Streamed temperature results that late messages would have changed, restated."""
    use_utc(spark)
    decoded = TM.decode_messages(TM.read_messages(spark, data_dir))
    return CR.late_reading_corrections(decoded.where(F.col("reason").isNull()))


# --- disks over time ----------------------------------------------------------

def disk_vault_history(spark, data_dir):
    """Per disk, its stays in vaults with the events and failures of each."""
    return DH.disk_vault_history(_events(spark, data_dir))


def disk_true_age(spark, data_dir):
    """Per disk and reading, its power-on hours carried on across counter resets."""
    return DH.disk_true_age(_events(spark, data_dir))


def fleet_churn(spark, data_dir):
    """Disks that joined, stayed and left per window and horizon, from daily
    summaries written under a fresh shared folder."""
    summaries = shared_dir(spark, "daily-disks")
    CH.write_daily_summaries(_events(spark, data_dir), summaries)
    return CH.fleet_churn(spark.read.parquet(summaries))


# Every named batch query, by name.
QUERIES = {
    name: fn for name, fn in globals().items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == __name__
    and name not in ("use_utc", "shared_dir")
}
