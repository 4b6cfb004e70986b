"""The failure forecast on made-up disks: one telling attribute among noise, and no later rows."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from vaultlens.functions.records import RAW_COLUMNS
from vaultlens.plans.forecast import disk_failure_forecast
from vaultlens.plans.risk import ATTRIBUTES
from vaultlens.sources.drive_rows import RAW_SCHEMA

CUTOFF = date(2023, 4, 16)


def _fleet(telling, failing=90, healthy=500):
    """Made-up rows: each disk's readings are random but steady; ``telling`` is 0 until a week before a failure."""
    draw = random.Random(6)
    for number in range(failing + healthy):
        fails = draw.randint(2, 23) if number < failing else None
        steady = {name: draw.choice(["", "0", str(draw.randint(1, 10**draw.randint(1, 9)))]) for name in ATTRIBUTES}
        for day in range(1, (fails or 23) + 1):
            near = fails is not None and fails - day <= 7
            cells = dict.fromkeys(RAW_COLUMNS, "") | steady | {
                "date": f"2023-04-{day:02}T00:00:00.000000", "serial_number": f"D{number}", "model": "M",
                "failure": str(int(day == fails)), "vault_id": "1000", telling: "0.5" if near else "0"}
            yield tuple(cells.values())


@pytest.mark.parametrize("telling", [ATTRIBUTES[2], ATTRIBUTES[-1]])
def test_a_telling_attribute_is_found(spark, telling):
    rows = [*_fleet(telling)]
    got = disk_failure_forecast(spark.createDataFrame(rows, RAW_SCHEMA), CUTOFF).collect()
    late = [r.score for r in got if r.failed]
    other = [r.score for r in got if not r.failed]
    gone = {r[1] for r in rows if r[3] == "1" and r[0] < "2023-04-17"}
    assert len(got) == 590 - len(gone) and late and all(0 <= r.score <= 1 for r in got)
    assert sum(a > b for a in late for b in other) >= 0.9 * len(late) * len(other)
    # Without the week that followed, every score is the same.
    past = [r for r in rows if r[0] < "2023-04-17"]
    scores = {r.serial_number: r.score for r in disk_failure_forecast(spark.createDataFrame(past, RAW_SCHEMA), CUTOFF).collect()}
    assert scores == {r.serial_number: r.score for r in got}


def test_without_known_failures_all_score_alike(spark):
    rows = spark.createDataFrame([*_fleet(ATTRIBUTES[0], failing=0, healthy=5)], RAW_SCHEMA)
    assert {(r.score, r.failed) for r in disk_failure_forecast(rows, CUTOFF).collect()} == {(0.5, False)}
    assert disk_failure_forecast(rows, CUTOFF - timedelta(days=60)).isEmpty()
    assert disk_failure_forecast(rows.where("false"), CUTOFF).isEmpty()
