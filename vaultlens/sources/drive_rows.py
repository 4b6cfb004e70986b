"""The daily telemetry CSV files, read by position, and their validation.

Each daily file carries its own header line, so rows equal to the header and
rows whose first ten characters are not a date are skipped silently. Every
other row is validated (see :mod:`vaultlens.functions.records`); valid rows
become typed disk events, the rest go to a rejects table with their raw cells
and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultlens.functions import records as R
from vaultlens.functions.windows import day_of

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True)
                           for name in R.RAW_COLUMNS])

DRIVE_ROWS_TABLE = "drive_day_rows"


# A quoted CSV field, inner quotes doubled.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def read_drive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read daily CSV files by position into the fixed 39-string layout.

    An empty cell reads as ``""`` and a cell past the end of a cut-off line
    as null, as in the stored table. Spark's CSV reader returns null for
    both, so each line is read as text: ``from_csv`` gives the values, and
    the line's field count (commas outside quoted fields, plus one) tells an
    empty cell from a missing one. Header lines are kept like any other row;
    the date-prefix rule drops them wherever they sit. Lines are split at
    line breaks, so quoted fields must not contain them.
    """
    lines = spark.read.text(path)
    parsed = F.from_csv(F.col("value"), RAW_SCHEMA.simpleString(), {"mode": "PERMISSIVE", "escape": '"'})
    fields = F.size(F.split(F.regexp_replace("value", _QUOTED_FIELD, "q"), ","))
    cells = [F.when(F.lit(i) < fields, F.coalesce(parsed[name], F.lit(""))).alias(name)
             for i, name in enumerate(R.RAW_COLUMNS)]
    return lines.where(F.length("value") > 0).select(*cells)


def read_drive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of CSV rows (39 string columns, position order)."""
    return spark.read.parquet(f"{data_dir}/{DRIVE_ROWS_TABLE}.parquet")


def _cells(rows: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in R.RAW_COLUMNS]


def classify_rows(rows: DataFrame) -> DataFrame:
    """Add ``has_date`` and ``reason`` (null when accepted) to raw rows.

    A record is the row's cells up to the first null; it must reach cell 25,
    so only cells 0-25 take part in the length check.
    """
    cells = _cells(rows)
    long_enough = R.leading_cells(cells[:R.MIN_CELLS]) >= R.MIN_CELLS
    reason = R.validation_reason(lambda i: cells[i], F.lit(True), long_enough)
    return (rows.withColumn("has_date", R.has_date_prefix(F.col("date")))
            .withColumn("reason", reason))


def accepted_events(rows: DataFrame) -> DataFrame:
    """Typed disk events from raw rows: every valid record, repeats kept.

    Columns: ts, serial_number, model, failure, vault_id, power_on_hours,
    temperature, day. Empty readings are null.
    """
    cells = _cells(rows)
    long_enough = R.leading_cells(cells[:R.MIN_CELLS]) >= R.MIN_CELLS
    reason = R.validation_reason(lambda i: cells[i], F.lit(True), long_enough)
    # The first 26 cells must be present; stated as plain conjuncts so the
    # Parquet reader gets IsNotNull filters and can skip row groups.
    present = [c.isNotNull() for c in cells[:R.MIN_CELLS]]
    keep = R.has_date_prefix(F.col("date")) & reason.isNull()
    for cond in present:
        keep = cond & keep
    typed = rows.where(keep).select(*R.typed_fields(lambda i: cells[i]))
    return typed.withColumn("day", day_of("ts"))


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows with a date prefix that fail validation: raw cells plus reason."""
    classified = classify_rows(rows)
    return (classified.where(F.col("has_date") & F.col("reason").isNotNull())
            .select(*[F.col(f"`{n}`") for n in R.RAW_COLUMNS], "reason"))


def row_status(rows: DataFrame) -> DataFrame:
    """One status per row: accepted, no_date, or the failing reason."""
    classified = classify_rows(rows)
    status = (F.when(~F.col("has_date"), F.lit("no_date"))
              .otherwise(F.coalesce(F.col("reason"), F.lit("accepted"))))
    return classified.select(status.alias("status"))


EVENTS_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("serial_number", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("failure", T.IntegerType()),
    T.StructField("vault_id", T.IntegerType()), T.StructField("power_on_hours", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("day", T.DateType()),
])


REJECTS_SCHEMA = T.StructType([T.StructField(n, T.StringType())
                               for n in [*R.RAW_COLUMNS, "reason"]])
STORED_SCHEMA = T.StructType([*EVENTS_SCHEMA, T.StructField("rejected_row", REJECTS_SCHEMA),
                              T.StructField("rejected", T.BooleanType())])


def ingest_drive_rows(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write typed events and rejected rows in one pass; returns the events.

    The table is partitioned by ``rejected`` and ``day`` and overwritten, so
    rerunning on the same input leaves it unchanged. Rows are not shuffled by
    day: each task writes the days it holds, and queries prune days through
    the partition folders.
    """
    cells = _cells(rows)
    dated = classify_rows(rows).where("has_date")
    rejected = F.col("reason").isNotNull()
    typed = dated.select(
        *R.typed_fields(lambda i: cells[i]), rejected.alias("rejected"),
        F.when(rejected, F.struct(*[F.col(f"`{n}`") for n in R.RAW_COLUMNS], "reason"))
        .alias("rejected_row"))
    day = F.when(~F.col("rejected"), day_of("ts"))
    (typed.withColumn("day", day).write.mode("overwrite")
     .partitionBy("rejected", "day").parquet(out_dir))
    return read_events(rows.sparkSession, out_dir)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The events of a table written by :func:`ingest_drive_rows`."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.where("NOT rejected").select(*EVENTS_SCHEMA.names)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows of such a table: raw cells plus reason."""
    return (spark.read.schema(STORED_SCHEMA).parquet(path).where("rejected")
            .select("rejected_row.*"))


def drive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of the stored CSV rows under ``data_dir``."""
    return accepted_events(read_drive_rows(spark, data_dir))
