"""Approximate power-on-hours queries against a brute-force computation.

The accepted events come from the independent DuckDB statement; per-disk
values, groups, exact columns and the quartile rank bounds are then computed
in plain Python and compared with Spark's rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from vaultlens import catalog
from vaultlens.reference_sql import reference_sql

DAY = 86_400_000_000
EPOCH = dt.datetime(1970, 1, 1)


def _window(ts: dt.datetime, days: int, offset_days: int) -> dt.datetime:
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    length, offset = days * DAY, (offset_days % days) * DAY
    return EPOCH + dt.timedelta(microseconds=micros - (micros - offset) % length)


@pytest.fixture(scope="module")
def accepted(data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    frame = duckdb_rows(reference_sql("ingest_drive_csv"), data_dir)
    rows = []
    for r in frame.itertuples(index=False):
        hours = None if r.power_on_hours is None or math.isnan(r.power_on_hours) else r.power_on_hours
        rows.append((r.ts.to_pydatetime(), int(r.vault_id), r.serial_number, hours))
    return data_dir, rows


def _expected(rows, days, offset, missing):
    disks, first = {}, {}
    for ts, vault, serial, hours in rows:
        if not 1090 <= vault <= 1120:
            continue
        if hours is None:
            if missing == "skip":
                continue
            hours = 0.0
        key = (_window(ts, days, offset), vault)
        disks[(key, serial)] = max(disks.get((key, serial), hours), hours)
        first[key] = min(first.get(key, ts), ts)
    groups = defaultdict(list)
    for (key, _), value in disks.items():
        groups[key].append(value)
    return {k: (first[k], sorted(v)) for k, v in groups.items()}


CASES = [
    ("vault_power_on_hours_1d", 1, 0, "zero"),
    ("vault_power_on_hours_3d", 3, 0, "zero"),
    ("vault_power_on_hours_23d", 23, 0, "zero"),
    ("vault_power_on_hours_whole_span", 23, 13, "zero"),
    ("vault_power_on_hours_known_3d", 3, 0, "skip"),
]


@pytest.mark.parametrize("name,days,offset,missing", CASES)
def test_exact_columns_and_rank_bounds(spark, accepted, name, days, offset, missing):
    data_dir, rows = accepted
    expected = _expected(rows, days, offset, missing)
    got = catalog.QUERIES[name](spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        first, values = expected[(r.window_start, r.vault_id)]
        n = len(values)
        assert (r.first_ts, r.n, r.min_hours, r.max_hours) == (first, n, values[0], values[-1])
        for q, p in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = values[max(1, math.floor(q * n - 0.01 * n)) - 1]
            hi = values[min(n, math.ceil(q * n + 0.01 * n)) - 1]
            assert lo <= p <= hi, (name, r.window_start, r.vault_id, q, p, lo, hi)
        assert r.min_hours <= r.p25 <= r.p50 <= r.p75 <= r.max_hours


def test_power_on_report_parts_match_single_horizon_queries(spark, accepted):
    data_dir, rows = accepted
    report = catalog.power_on_report_job(spark, data_dir)
    cols = ["window_start", "vault_id", "first_ts", "n", "min_hours", "max_hours"]
    for days in (1, 3, 23):
        part = report.where(f"horizon_days = {days}").select(*cols)
        single = catalog.QUERIES[f"vault_power_on_hours_{days}d"](spark, data_dir).select(*cols)
        assert part.exceptAll(single).count() == 0 and single.exceptAll(part).count() == 0
