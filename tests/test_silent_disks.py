"""Silences of made-up disks against plain sets of days, however the messages are cut into batches."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest

from vaultlens.functions.records import RAW_COLUMNS
from vaultlens.sources.telemetry import MESSAGE_SCHEMA
from vaultlens.streaming.silent_disks import silence_changes, silent_disks, watch_batch

START = datetime(2023, 4, 1)


def _message(number, day, disk, vault, failed):
    """A made-up day-record; every attribute reads 1."""
    cells = dict.fromkeys(RAW_COLUMNS, "1") | {
        "date": f"{START + timedelta(days=day):%Y-%m-%dT%H:%M:%S.%f}", "serial_number": disk, "model": "M",
        "failure": str(int(failed)), "vault_id": str(vault)}
    fields = {"topic": "t", "partition": 0, "offset": number, "msg_ts": START + timedelta(minutes=number), "value": json.dumps([*cells.values()])}
    return tuple(fields.get(name) for name in MESSAGE_SCHEMA.names)


def _expected(records):
    last, found = max(day for day, *_ in records), set()
    for disk in {r[1] for r in records}:
        own = {day: vault for day, name, vault, _ in records if name == disk}
        failed = min((day for day, name, _, bad in records if name == disk and bad), default=99)
        for day in own:
            back = min((d for d in own if d > day), default=None)
            length = (last + 1 if back is None else back) - day - 1
            if length > 0 and failed > day:
                at = lambda d: None if d is None else date(2023, 4, 1) + timedelta(days=d)
                found.add((disk, at(day + 1), length, own[day], at(back)))
    return found


@pytest.mark.parametrize("cuts", [[0, 120], [0, 7, 7, 40, 41, 90, 120]])
def test_silences_equal_the_days_without_messages(spark, scratch_dir, cuts):
    draw = random.Random(4)
    records = [(draw.randint(0, 22), draw.choice("ABCDEFGHIJKL"), draw.randint(1000, 1003), draw.random() < 0.04) for _ in range(120)]
    messages = [_message(number, *record) for number, record in enumerate(records)]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(messages[start:end], MESSAGE_SCHEMA)
        for _ in range(2 if number == 2 else 1):  # One batch is delivered twice.
            watch_batch(batch, number, scratch_dir, buckets=4)
    final = {tuple(r) for r in silent_disks(spark, scratch_dir).collect()}
    assert final == _expected(records)
    standing = {}
    for change in silence_changes(spark, scratch_dir).orderBy("batch").collect():
        silence = (change["serial_number"], change["silent_from"])
        assert (silence in standing) == (change["change"] != "raised")
        if change["change"] == "withdrawn":
            del standing[silence]
        else:
            standing[silence] = (change["vault_id"], change["returned_on"])
    assert standing == {(disk, since): (vault, back) for disk, since, _, vault, back in final}
