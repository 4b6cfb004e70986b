"""Validation and typing of one raw disk-day record.

A raw record is a list of strings in a fixed position order (the daily CSV
layout). Seven positions are used; everything else is carried untouched.
The checks run in a fixed order and the first one that fails names the
reason; a record with no reason is accepted:

``not_array``      the message is not a JSON array (only for messages),
``too_short``      fewer than 26 cells,
``bad_timestamp``  cell 0 is not ``yyyy-MM-ddTHH:mm:ss.ffffff`` (two-digit
                   fields, six fraction digits, a real date and time),
``bad_number``     cell 3 or 4 is not a whole number (digits, optional minus),
                   or cell 12 or 25 is present but not a finite decimal.

Everything here is a built-in column expression, so validation stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the 39 cells, in position order, as in the daily CSV header.
RAW_COLUMNS = [
    "date", "serial_number", "model", "failure", "vault_id",
    "s1_read_error_rate", "s2_throughput_performance", "s3_spin_up_time",
    "s4_start_stop_count", "s5_reallocated_sector_count", "s7_seek_error_rate",
    "s8_seek_time_performance", "s9_power_on_hours", "s10_spin_retry_count",
    "s12_power_cycle_count", "s173_wear_leveling_count",
    "s174_unexpected_power_loss_count", "s183_sata_downshift_count",
    "s187_reported_uncorrectable_errors", "s188_command_timeout",
    "s189_high_fly_writes", "s190_airflow_temperature_cel",
    "s191_g_sense_error_rate", "s192_power_off_retract_count",
    "s193_load_unload_cycle_count", "s194_temperature_celsius",
    "s195_hardware_ecc_recovered", "s196_reallocated_event_count",
    "s197_current_pending_sector", "s198_offline_uncorrectable",
    "s199_udma_crc_error_count", "s200_multi_zone_error_rate",
    "s220_disk_shift", "s222_loaded_hours", "s223_load_retry_count",
    "s226_load_in_time", "s240_head_flying_hours", "s241_total_lbas_written",
    "s242_total_lbas_read",
]

# Positions of the used cells.
POS_TS, POS_SERIAL, POS_MODEL, POS_FAILURE, POS_VAULT = 0, 1, 2, 3, 4
POS_HOURS, POS_TEMPERATURE = 12, 25
# A record must reach the temperature cell.
MIN_CELLS = POS_TEMPERATURE + 1

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WHOLE_NUMBER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

REASONS = ["not_array", "too_short", "bad_timestamp", "bad_number"]

EVENT_COLUMNS = ["ts", "serial_number", "model", "failure", "vault_id",
                 "power_on_hours", "temperature"]


def _true(cond: Column) -> Column:
    """Null-safe predicate: null counts as false."""
    return F.coalesce(cond, F.lit(False))


def parse_event_time(text: Column) -> Column:
    """Strict UTC parse of ``yyyy-MM-ddTHH:mm:ss.ffffff``; null when invalid."""
    return F.when(_true(text.rlike(TIMESTAMP_TEXT)),
                  F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def has_date_prefix(text: Column) -> Column:
    """True when the first 10 characters are a real ``yyyy-MM-dd`` date."""
    head = F.substring(text, 1, 10)
    return _true(head.rlike(DATE_TEXT)
                 & F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).isNotNull())


def parse_whole_number(text: Column) -> Column:
    """Integer value of a digits-only cell; null when not one (or too large)."""
    return F.when(_true(text.rlike(WHOLE_NUMBER_TEXT)), text.try_cast("int"))


def parse_reading(text: Column) -> Column:
    """Double value of a finite decimal cell; null when empty or invalid."""
    value = text.try_cast("double")
    return F.when(_true(text.rlike(DECIMAL_TEXT)) & ~F.isnan(value)
                  & (F.abs(value) < F.lit(float("inf"))), value)


def _reading_ok(text: Column) -> Column:
    return text.isNull() | (text == "") | parse_reading(text).isNotNull()


def validation_reason(cell: Callable[[int], Column], is_array: Column,
                      long_enough: Column) -> Column:
    """The first failing check's name, or null for a valid record.

    ``cell(i)`` returns the text at position ``i``; ``is_array`` and
    ``long_enough`` describe the container.
    """
    ts_ok = parse_event_time(cell(POS_TS)).isNotNull()
    numbers_ok = (parse_whole_number(cell(POS_FAILURE)).isNotNull()
                  & parse_whole_number(cell(POS_VAULT)).isNotNull()
                  & _reading_ok(cell(POS_HOURS))
                  & _reading_ok(cell(POS_TEMPERATURE)))
    return (F.when(~_true(is_array), F.lit("not_array"))
            .when(~_true(long_enough), F.lit("too_short"))
            .when(~_true(ts_ok), F.lit("bad_timestamp"))
            .when(~_true(numbers_ok), F.lit("bad_number")))


def typed_fields(cell: Callable[[int], Column]) -> list[Column]:
    """The seven typed event columns of a record that passed validation.

    Validation already checked every cell's text, so plain casts suffice:
    Catalyst evaluates the validation in the filter, and the projection does
    not repeat the pattern checks for each accepted row. Values of rejected
    records are meaningless.
    """
    return [
        F.try_to_timestamp(cell(POS_TS), F.lit(TIMESTAMP_FORMAT)).alias("ts"),
        cell(POS_SERIAL).alias("serial_number"),
        cell(POS_MODEL).alias("model"),
        cell(POS_FAILURE).try_cast("int").alias("failure"),
        cell(POS_VAULT).try_cast("int").alias("vault_id"),
        cell(POS_HOURS).try_cast("double").alias("power_on_hours"),
        cell(POS_TEMPERATURE).try_cast("double").alias("temperature"),
    ]


def array_cell(array: Column) -> Callable[[int], Column]:
    """Cell accessor for an ``array<string>`` column (null past the end)."""
    return lambda i: F.get(array, i)


def leading_cells(columns: list[Column]) -> Column:
    """Number of cells before the first null one."""
    first_null = F.least(*[F.when(c.isNull(), F.lit(i))
                           for i, c in enumerate(columns)])
    return F.coalesce(first_null, F.lit(len(columns)))
