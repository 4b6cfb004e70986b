"""Positions and running maxima along an order, computed without one big task.

A global ``row_number()`` or running aggregate over an unpartitioned window
moves every row into one task. These operators cut the order into chunks,
work inside each chunk in parallel, and carry the totals of earlier chunks in
from a small per-chunk table (one row per chunk, so its size is the row count
divided by the chunk size).

* :func:`positions` numbers rows from 1 within groups, along a numeric order
  key; chunks are fixed ranges of the key.
* :func:`running_max_before` gives, for each row, the largest value among the
  rows strictly earlier in a total order; chunks are quantile ranges of a
  numeric key, so a burst of rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the order key per chunk for positions; a chunk is one window task.
CHUNK_SPAN = 1 << 20
# Quantile chunks for running maxima, and the rows from which there are more.
RUNNING_CHUNKS = 256
CHUNK_ROWS = 1 << 20
# Sampled rows per chunk that place the cuts of a larger number of chunks.
CHUNK_SAMPLE = 100


def positions(df: DataFrame, groups: list[str], order: str, name: str = "position",
              tiebreak: list[str] | None = None, chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``groups`` along ``order``.

    ``order`` is a non-negative integer column (an offset, a row index);
    ``tiebreak`` columns order rows with equal keys. Rows are numbered inside
    ``(groups, order // chunk_span)``, then shifted by the row counts of the
    earlier chunks of the same group.
    """
    tiebreak = tiebreak or []
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_span)))
    keys = [*groups, "_chunk"]
    counts = chunked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1) if groups else Window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                            .alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(order, *tiebreak)
    numbered = chunked.withColumn("_in_chunk", F.row_number().over(inside))
    out = numbered.join(offsets, keys)
    return out.withColumn(name, (F.col("_before") + F.col("_in_chunk")).cast("long")).drop(
        "_chunk", "_before", "_in_chunk")


def _numbers(values: list, kind: str) -> Column:
    """A constant array, passed to the planner as one text however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _chunk_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    cuts = _numbers(bounds, "bigint")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(cuts, at + step - 1) <= key, at + step).otherwise(at))


def with_quantile_chunks(df: DataFrame, key: str, chunks: int = RUNNING_CHUNKS,
                         name: str = "_chunk", also: dict[str, Column] | None = None,
                         chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, int]:
    """Add ``name``: index of the approximate-quantile range of integer ``key``.

    There are ``chunks`` ranges, or more where these would hold over
    ``chunk_rows`` rows each; the cuts of a larger number come from a sample,
    which affects only how even the ranges are. The cuts, one number a range,
    are collected to the driver. Returns the frame and the number of chunks.
    Aggregates in ``also`` are computed in the same pass; their values replace
    the columns in ``also`` (as a dict, updated in place) for the caller.
    """
    extra = also or {}
    row = df.select(_quantiles(key, chunks).alias("_b"), F.count(F.lit(1)).alias("_rows"),
                    *[agg.alias(n) for n, agg in extra.items()]).first()
    if also is not None:
        also.update({n: row[n] for n in extra})
    cuts = row["_b"]
    wanted = -(-row["_rows"] // chunk_rows)
    if wanted > chunks:
        share = min(1.0, CHUNK_SAMPLE * wanted / row["_rows"])
        cuts = df.select(key).sample(share, seed=1).select(_quantiles(key, wanted)).first()[0] or cuts
    bounds = sorted({int(b) for b in cuts or []})
    chunk = _chunk_of(F.col(key), bounds) if bounds else F.lit(0)
    return df.withColumn(name, chunk), len(bounds) + 1


def _quantiles(key: str, parts: int) -> Column:
    """The values that cut ``key`` into ``parts`` (two or more) about equal parts."""
    shares = _numbers([i / parts for i in range(1, parts)], "double")
    return F.percentile_approx(key, shares, max(10_000, 10 * parts))


def running_max_before(df: DataFrame, values: dict[str, Column], order: list[str],
                       chunk_key: str, chunks: int = RUNNING_CHUNKS,
                       also: dict[str, Column] | None = None,
                       chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add, for each ``name -> value``, the max of ``value`` over rows strictly
    earlier in ``order`` (null when there are none; null values are skipped).

    ``order`` is a total order whose first column is the integer
    ``chunk_key``. Chunk bounds are approximate quantiles of ``chunk_key``, so
    chunks are balanced whatever the distribution, and there are more of them
    the more rows there are; rows with equal ``chunk_key`` share a chunk,
    which keeps the order consistent across chunks. The per-chunk table has
    one row per chunk. ``also``, ``chunk_rows``: see :func:`with_quantile_chunks`.
    """
    chunked, n_chunks = with_quantile_chunks(df, chunk_key, chunks, also=also, chunk_rows=chunk_rows)
    names = list(values)
    with_values = chunked.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    per_chunk = with_values.groupBy("_chunk").agg(
        *[F.max(f"_v_{n}").alias(f"_m_{n}") for n in names])
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("_chunk", *[F.max(f"_m_{n}").over(earlier).alias(f"_c_{n}")
                                           for n in names])
    inside = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = with_values.select("*", *[F.max(f"_v_{n}").over(inside).alias(f"_l_{n}")
                                      for n in names])
    out = local.join(carried, ["_chunk"])
    out = out.select("*", *[F.greatest(f"_l_{n}", f"_c_{n}").alias(n) for n in names])
    return out.drop("_chunk", *[f"_{p}_{n}" for p in "vlc" for n in names])


def running_sums(df: DataFrame, group: str, key: str, values: list[str], chunks: int = 64) -> DataFrame:
    """Add ``<value>_upto``: each value's sum over the rows of ``group`` with a
    key at most this row's.

    ``(group, key)`` must be unique. Each group's keys are cut into quantile
    ranges that are summed apart, so no task sorts a whole group. Groups must
    be few, such as a fixed list of columns: the cut points and the totals of
    the ranges, ``chunks`` numbers a group, are broadcast.
    """
    cuts = [i / chunks for i in range(1, chunks)]
    bounds = df.groupBy(group).agg(F.percentile_approx(key, cuts, 10_000).alias("_bounds"))
    above = F.size(F.filter("_bounds", lambda bound: bound <= F.col(key)))
    chunked = (df.join(F.broadcast(bounds), group)
               .withColumn("_chunk", F.coalesce(above, F.lit(0))).drop("_bounds"))
    totals = chunked.groupBy(group, "_chunk").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(group, "_chunk", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0))
                                               .alias(f"_c_{v}") for v in values])
    inside = Window.partitionBy(group, "_chunk").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    summed = chunked.select("*", *[F.sum(v).over(inside).alias(f"_s_{v}") for v in values])
    return summed.join(F.broadcast(carried), [group, "_chunk"]).select(
        *df.columns, *[(F.col(f"_s_{v}") + F.col(f"_c_{v}")).alias(f"{v}_upto") for v in values])
