"""Small hand-computed inputs for each question, the parser and the quartile rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import json
import random

import pytest
from pyspark.sql import functions as F

from vaultlens.operators import quantiles as Q
from vaultlens.plans import failures as FL
from vaultlens.plans import power_on as P
from vaultlens.plans import temperature as TP
from vaultlens.sources import telemetry as TM

EVENT_SCHEMA = ("ts timestamp, serial_number string, model string, failure int, vault_id int, "
                "power_on_hours double, temperature double")


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 4, day, hour)


def _events(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    return df.withColumn("day", F.to_date("ts"))


def test_temperature_daily_and_longer_windows(spark):
    rows = [(_ts(1), f"S{i}", "M", 0, 1000, 1.0, t) for i, t in enumerate([20.0, 22.0, 24.0])]
    rows += [(_ts(1), "S9", "M", 0, 1000, 1.0, None), (_ts(1), "S8", "M", 0, 1000, 1.0, 0.0)]
    rows += [(_ts(2), "S1", "M", 0, 1000, 1.0, 30.0), (_ts(2), "S2", "M", 0, 1000, 1.0, 34.0)]
    rows += [(_ts(1), "S5", "M", 0, 1020, 1.0, 30.0)]
    rows += [(_ts(1), "S6", "M", 0, 999, 1.0, 25.0), (_ts(1), "S7", "M", 0, 1021, 1.0, 25.0)]
    events = _events(spark, rows)
    daily = {(r.window_start.day, r.vault_id): r for r in TP.vault_temperature(events, 1).collect()}
    assert set(daily) == {(1, 1000), (2, 1000), (1, 1020)}
    assert (daily[(1, 1000)].n, daily[(1, 1000)].mean) == (3, 22.0)
    assert daily[(1, 1000)].variance == pytest.approx(8 / 3)
    assert (daily[(2, 1000)].n, daily[(2, 1000)].mean, daily[(2, 1000)].variance) == (2, 32.0, 4.0)
    assert daily[(1, 1020)].variance == 0.0
    three = {r.window_start.date(): r for r in TP.vault_temperature(events, 3).collect()
             if r.vault_id == 1000}
    assert set(three) == {dt.date(2023, 3, 30), dt.date(2023, 4, 2)}
    whole = [r for r in TP.vault_temperature(events, 23).collect() if r.vault_id == 1000][0]
    assert (whole.n, whole.mean) == (5, 26.0)
    assert whole.variance == pytest.approx(27.2)
    assert whole.window_start.date() == dt.date(2023, 3, 19)
    assert whole.first_ts == _ts(1)
    known = {(r.window_start.day, r.vault_id): r.n
             for r in TP.vault_temperature(events, 1, missing="skip").collect()}
    assert known[(1, 1000)] == 4


def test_pooled_daily_moments_equal_direct(spark):
    rnd = random.Random(7)
    rows = [(_ts(rnd.randint(1, 23), rnd.randint(0, 23)), f"S{i}", "M", 0,
             rnd.choice([1000, 1005, 1020]), 1.0, float(rnd.randint(1, 60))) for i in range(400)]
    events = _events(spark, rows)
    daily = TP.vault_temperature(events, 1)
    pooled = TP.roll_up_daily(daily, 3).collect()
    direct = {(r.window_start, r.vault_id): r for r in TP.vault_temperature(events, 3).collect()}
    assert len(pooled) == len(direct)
    for r in pooled:
        d = direct[(r.window_start, r.vault_id)]
        assert (r.n, r.first_ts) == (d.n, d.first_ts)
        assert r.mean == pytest.approx(d.mean) and r.variance == pytest.approx(d.variance)


def test_failure_ranking_ties_and_detail(spark):
    rows = [(_ts(2), "S1", "MA", 1, 1, 1.0, 1.0), (_ts(2), "S1", "MA", 1, 1, 1.0, 1.0),
            (_ts(2), "S2", "MB", 1, 1, 1.0, 1.0), (_ts(2), "S3", "MA", 1, 2, 1.0, 1.0),
            (_ts(3), "S4", "MB", 1, 1, 1.0, 1.0), (_ts(3), "S5", "MA", 0, 3, 1.0, 1.0),
            (_ts(3), "S6", "MA", 2, 3, 1.0, 1.0)]
    ranked = FL.failure_ranking(_events(spark, rows), 3).orderBy("rank").collect()
    assert [(r.rank, r.day.day, r.vault_id, r.detail) for r in ranked] == [
        (1, 2, 1, "3 ([MA, S1, MB, S2])"), (2, 2, 2, "1 ([MA, S3])"), (3, 3, 1, "1 ([MB, S4])")]
    assert {r.window_start.date() for r in ranked} == {dt.date(2023, 4, 2)}
    assert {r.first_ts for r in ranked} == {_ts(2)}


def test_failure_ranking_keeps_ten(spark):
    rows = [(_ts(5), f"S{v}-{i}", "M", 1, v, 1.0, 1.0) for v in range(1, 15) for i in range(v)]
    ranked = FL.failure_ranking(_events(spark, rows), 1).orderBy("rank").collect()
    assert [r.vault_id for r in ranked] == list(range(14, 4, -1))


def test_failure_ranking_cuts_counts_before_the_shuffle(spark):
    ranked = FL.failure_ranking(_events(spark, [(_ts(5), "S1", "M", 1, 1, 1.0, 1.0)]), 1)
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().executedPlan().toString()


HOURS = [("A", 100.0), ("A", 124.0), ("B", 500.0), ("B", 7.0), ("C", 300.0), ("D", None)]


@pytest.mark.parametrize("missing,extent,approx,midrank", [
    ("zero", (0.0, 500.0, 4), (0.0, 124.0, 300.0), (62.0, 212.0, 400.0)),
    ("skip", (124.0, 500.0, 3), (124.0, 300.0, 500.0), (168.0, 300.0, 450.0)),
])
def test_power_on_quartiles(spark, missing, extent, approx, midrank):
    rows = [(_ts(2 + i % 2), s, "M", 0, 1090, h, 30.0) for i, (s, h) in enumerate(HOURS)]
    events = _events(spark, rows)
    a = P.vault_power_on_hours(events, 3, missing=missing).first()
    m = P.vault_power_on_hours(events, 3, missing=missing, quantiles="midrank").first()
    assert (a.min_hours, a.max_hours, a.n) == extent
    assert (a.p25, a.p50, a.p75) == approx
    assert (m.p25, m.p50, m.p75) == pytest.approx(midrank)


@pytest.mark.parametrize("values,expected", [
    ([35996], (35996, 35996, 35996)),
    ([20830, 21716], (20830, 21273, 21716)),
    ([39385, 39405, 39409], (39390, 39405, 39408)),
    ([17698, 22730, 25270], (18956, 22730, 24635)),
    ([38436, 38445, 38466, 38467], (38440.5, 38455.5, 38466.5)),
    ([48846, 48863, 48864, 48864], (48854.5, 48863.332, 48864)),
    ([37494, 37497, 37498, 37505, 37514], (37496.25, 37498, 37507.25)),
])
def test_midrank_quantile_vectors(spark, values, expected):
    df = spark.createDataFrame([(1, float(v)) for v in values], "g int, v double")
    got = Q.midrank_quantiles(df, ["g"], "v").first()
    assert (got.p25, got.p50, got.p75) == pytest.approx(expected, abs=0.01)


def _midrank_brute(values, q):
    values = sorted(values)
    n = len(values)
    points, c = [], 0
    for v in sorted(set(values)):
        k = values.count(v)
        c += k
        points.append((c - k / 2, v))
    t = q * n
    if t <= points[0][0]:
        return points[0][1]
    if t >= points[-1][0]:
        return points[-1][1]
    for (p0, v0), (p1, v1) in zip(points, points[1:]):
        if p0 <= t <= p1:
            return v0 if p1 == p0 else v0 + (t - p0) * (v1 - v0) / (p1 - p0)
    raise AssertionError


def test_midrank_matches_brute_force_across_buckets(spark):
    rnd = random.Random(11)
    groups = {g: [float(rnd.choice(range(0, 50 * (g + 1)))) for _ in range(rnd.randint(1, 400))]
              for g in range(12)}
    groups[12] = [5.0] * 300 + [7.0]
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    for buckets in (4, Q.MIDRANK_BUCKETS):
        got = {r.g: r for r in Q.midrank_quantiles(df, ["g"], "v", buckets=buckets).collect()}
        for g, vs in groups.items():
            for q, name in zip(Q.QUARTILES, Q.QUARTILE_NAMES):
                assert getattr(got[g], name) == pytest.approx(_midrank_brute(vs, q)), (g, name)


def test_approx_quartiles_within_rank_bound(spark):
    rnd = random.Random(3)
    rows = [(_ts(rnd.randint(1, 23)), f"S{i}", "M", 0, rnd.choice([1090, 1105, 1120]),
             float(rnd.randint(0, 60000)), 30.0) for i in range(3000)]
    events = _events(spark, rows)
    disks = P.disk_hours(events, 23)
    summary = P.summarise_disks(disks, ["window_start", "vault_id"])
    checks = Q.rank_bounds_hold(disks, ["window_start", "vault_id"], "max_hours", summary)
    assert checks.where(~(F.col("p25") & F.col("p50") & F.col("p75"))).count() == 0


def _message(cells):
    return json.dumps(cells)


def _cells(**over):
    cells = ["2023-04-01T00:00:00.000000", "SER", "MODEL X", "0", "1090"] + [""] * 34
    cells[12], cells[25] = "100.0", "30.0"
    for k, v in over.items():
        cells[int(k[1:])] = v
    return cells


@pytest.mark.parametrize("value,reason", [
    (_message(_cells()), None),
    (_message(_cells()[:26]), None),
    (_message(_cells(c12="", c25="")), None),
    ('{"a": 1}', "not_array"),
    ('["2023-04-01T00:00:00.000000", "S"', "not_array"),
    (_message(_cells()[:25]), "too_short"),
    (_message(_cells()[:13]), "too_short"),
    (_message(_cells(c3="")), "bad_number"),
    (_message(_cells(c4="1.0")), "bad_number"),
    (_message(_cells(c12="abc")), "bad_number"),
    (_message(_cells(c25="nan")), "bad_number"),
    (_message(_cells(c0="date")), "bad_timestamp"),
    (_message(_cells(c0="2023-04-01")), "bad_timestamp"),
    (_message(_cells(c0="2023-4-1T00:00:00.000000")), "bad_timestamp"),
    (_message(_cells(c0="2023-02-30T00:00:00.000000")), "bad_timestamp"),
])
def test_message_validation(spark, value, reason):
    df = spark.createDataFrame([("disk-telemetry", 0, 1, None, None, value)],
                               "topic string, partition int, offset long, msg_ts timestamp, "
                               "key string, value string")
    got = TM.decode_messages(df).first()
    assert got.reason == reason
    if reason is None:
        assert got.vault_id == 1090 and got.failure == 0
        assert got.ts == dt.datetime(2023, 4, 1)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from vaultlens import catalog
    base = catalog.failure_ranking_3d(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = catalog.failure_ranking_3d(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


def test_csv_files_read_by_position(spark, scratch_dir):
    from vaultlens.functions.records import RAW_COLUMNS
    from vaultlens.sources.drive_rows import (accepted_events, ingest_drive_rows, read_drive_csv,
                                              read_rejects, rejected_rows)

    header = ",".join(RAW_COLUMNS)
    full = _cells()
    full[2] = "MODEL  WITH BLANKS "
    short = _cells()[:26]
    lines = [header, ",".join(full), ",".join(short), ",".join(_cells(c3="1.0")),
             header, ",".join(_cells(c0="2023-4-7T00:00:00.000000")),
             ",".join(_cells(c0="2023-04-02T10:11:12.123456"))]
    path = os.path.join(scratch_dir, "day.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_drive_csv(spark, path)
    events = accepted_events(rows).orderBy("ts", "model").collect()
    assert len(events) == 3
    assert events[0].model == "MODEL  WITH BLANKS " or events[1].model == "MODEL  WITH BLANKS "
    assert events[-1].ts == dt.datetime(2023, 4, 2, 10, 11, 12, 123456)
    assert {r.reason for r in rejected_rows(rows).collect()} == {"bad_number"}
    stored = os.path.join(scratch_dir, "stored")
    assert ingest_drive_rows(rows, stored).orderBy("ts", "model").collect() == events
    assert read_rejects(spark, stored).collect() == rejected_rows(rows).collect()
