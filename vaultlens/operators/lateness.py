"""Event-time lateness in arrival order.

A message is late for an ``h``-day window job when some earlier message, in
arrival order (``msg_ts``, then partition, then offset), already carried an
event time at or past the end of the message's window: a window is closed as
soon as event time passes its end, and nothing arriving afterwards counts.

``high_ts`` - the largest event time among earlier messages - is computed
exactly with a chunked running maximum (:func:`running_max_before`); a
stream carries the maximum of earlier micro-batches in as one number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.windows import window_start
from vaultlens.operators.sequence import running_max_before
from vaultlens.session import materialize

ARRIVAL_ORDER = ["msg_ts", "partition", "offset"]
_DAY_MICROS = 86_400_000_000

# Event times from this instant on mark the end of the stream: the sender's
# closing record is dated 2060-12-12.
END_OF_STREAM_FROM = "2060-01-01 00:00:00"


def is_end_of_stream(ts: Column | str = "ts") -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(ts >= F.lit(END_OF_STREAM_FROM).cast("timestamp"), F.lit(False))


def window_end(ts: Column | str, days: int, offset_days: int = 0) -> Column:
    return F.timestamp_micros(F.unix_micros(window_start(ts, days, offset_days))
                              + F.lit(days * _DAY_MICROS))


def with_high_ts(events: DataFrame, advancing: dict[str, Column | None],
                 carried: dict[str, object] | None = None,
                 batch_max: dict | None = None) -> DataFrame:
    """Add one ``high`` column per entry of ``advancing``.

    ``advancing[name]`` selects the messages whose event time moves that
    clock (None: every message). ``carried[name]`` is the largest such event
    time of earlier micro-batches, if any, in microseconds since the epoch.
    When ``batch_max`` is a dict, it receives each clock's largest event time
    within ``events`` (microseconds), computed in the same pass as the chunk
    bounds. Clocks travel as numbers, so no time zone touches them.
    """
    carried = carried or {}
    values = {f"_{name}": (F.col("ts") if cond is None else F.when(cond, F.col("ts")))
              for name, cond in advancing.items()}
    keyed = events.withColumn("_arrival", F.unix_micros("msg_ts"))
    also = None
    if batch_max is not None:
        also = {name: F.unix_micros(F.max(values[f"_{name}"])) for name in advancing}
    out = running_max_before(keyed, values, ["_arrival", "partition", "offset"], "_arrival",
                             also=also)
    if batch_max is not None:
        batch_max.update(also)
    for name in advancing:
        prior = carried.get(name)
        high = F.col(f"_{name}")
        if prior is not None:
            high = F.greatest(high, F.timestamp_micros(F.lit(int(prior))))
        out = out.withColumn(name, high)
    return out.drop("_arrival", *[f"_{n}" for n in advancing])


def is_late(high: Column | str, ts: Column | str, days: int, offset_days: int = 0) -> Column:
    """True when the clock ``high`` already reached the end of ``ts``'s window."""
    high = F.col(high) if isinstance(high, str) else high
    return F.coalesce(high >= window_end(ts, days, offset_days), F.lit(False))


def late_messages(accepted: DataFrame, days: int = 1) -> DataFrame:
    """Accepted messages a ``days``-day window job drops, with how late they are.

    ``accepted`` holds ``partition, offset, msg_ts, ts``. Columns:
    partition, offset, ts, window_start, high_ts, lateness_seconds. The four
    narrow columns are checkpointed once, so the decoding of the messages is
    not repeated by the chunk bounds, the chunk maxima and the running maxima.
    """
    keyed = materialize(accepted.select("partition", "offset", "msg_ts", "ts"))
    flagged = with_high_ts(keyed, {"high_ts": None})
    late = flagged.where(is_late("high_ts", "ts", days))
    lateness = (F.unix_micros("high_ts") - F.unix_micros(window_end("ts", days))) / 1_000_000
    return late.select("partition", "offset", "ts",
                       window_start("ts", days).alias("window_start"), "high_ts",
                       F.floor(lateness).cast("long").alias("lateness_seconds"))
