"""Failure signals against all pairs of disks, and running sums against one sorted pass."""

from __future__ import annotations

import math
import random

import pytest

from vaultlens.functions.records import RAW_COLUMNS
from vaultlens.operators.sequence import running_sums
from vaultlens.plans.risk import ATTRIBUTES, smart_failure_signals
from vaultlens.sources.drive_rows import RAW_SCHEMA


def test_running_sums_across_chunks(spark):
    rnd = random.Random(3)
    rows = [(g, float(k), rnd.randint(0, 9)) for g in "ab" for k in rnd.sample(range(1000), 300)]
    got = running_sums(spark.createDataFrame(rows, "g string, k double, n long"), "g", "k", ["n"], chunks=7)
    assert sorted((r.g, r.k, r.n_upto) for r in got.collect()) == sorted(
        (g, k, sum(n for h, j, n in rows if h == g and j <= k)) for g, k, _ in rows)


def test_signals_equal_all_pairs(spark):
    # Made-up disks: ties, empty and non-finite cells, repeated rows, and one attribute nobody reports.
    rnd = random.Random(5)
    rows, disks = [], {}
    for i in range(60):
        failed = rnd.random() < 0.4
        for day in range(1, 4):
            cells = dict.fromkeys(RAW_COLUMNS, "")
            cells |= {"date": f"2023-04-0{day}T00:00:00.000000", "serial_number": f"D{i}", "model": "M",
                      "failure": str(int(failed and day == 2)), "vault_id": "1000",
                      "s1_read_error_rate": rnd.choice(["", "nan", "3", "4.0", "5"]),
                      "s3_spin_up_time": "7", "s242_total_lbas_read": str(rnd.randint(0, 99) + 50 * failed),
                      "s241_total_lbas_written": None}
            rows += [tuple(cells.values())] * rnd.randint(1, 2)
            for name in ATTRIBUTES:
                if cells[name] not in ("", "nan", None):
                    seen = disks.setdefault(name, {}).get(i, (failed, -math.inf))
                    disks[name][i] = (failed, max(seen[1], float(cells[name])))
    got = {r.attribute: r for r in smart_failure_signals(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert set(got) == set(ATTRIBUTES)
    for name, row in got.items():
        bad = [v for failed, v in disks.get(name, {}).values() if failed]
        good = [v for failed, v in disks.get(name, {}).values() if not failed]
        assert (row.failed_disks, row.healthy_disks) == (len(bad), len(good))
        wins = [(b > g) + (b == g) / 2 for b in bad for g in good]
        assert row.auc == (pytest.approx(sum(wins) / len(wins)) if wins else None)
    assert got["s3_spin_up_time"].auc == 0.5
