"""Event-time tumbling windows.

Windows are aligned to 1970-01-01 00:00 UTC, like ``F.window``. An optional
offset shifts them: 23-day windows shifted by 13 days open on 2023-04-01 and
cover the whole 2023-04-01..04-23 span in one window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three result horizons, in days, and the name each is published under.
HORIZONS = (1, 3, 23)
HORIZON_SUFFIX = {1: "1", 3: "3", 23: "all"}

# Offset that makes one 23-day window start on 2023-04-01.
WHOLE_SPAN_DAYS = 23
WHOLE_SPAN_OFFSET_DAYS = 13

_DAY_MICROS = 86_400_000_000


def window_start(ts: Column | str, days: int, offset_days: int = 0) -> Column:
    """Start of the ``days``-long tumbling window that holds ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    length = days * _DAY_MICROS
    offset = (offset_days % days) * _DAY_MICROS
    micros = F.unix_micros(ts)
    start = micros - F.pmod(micros - F.lit(offset), F.lit(length))
    return F.timestamp_micros(start)


def day_of(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def day_start(day: Column | str) -> Column:
    """Midnight UTC opening a calendar day."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_DAY_MICROS))
