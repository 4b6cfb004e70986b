"""Result-topic jobs against plain-Python versions of the same rules.

The CSV export is compared with Python's ``json`` and ``csv`` modules over
the stored result topics (numbers kept as written by parsing them as text);
the replay is compared with ``json.dumps`` of each stored row.
"""

from __future__ import annotations

import csv
import io
import json
import os

import pyarrow.parquet as pq
import pytest

from vaultlens.sources.replay import END_OF_STREAM_RECORD, replay_csv_to_topic
from vaultlens.sources.results import (export_result_topics, export_stored_messages, log_skipped,
                                       write_topic_files)
from vaultlens.sources.results import read_result_messages


def _csv_text(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


def _field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    return str(value)


def _expected_lines(path: str) -> dict[tuple, str]:
    rows = pq.read_table(path).to_pylist()
    rows.sort(key=lambda r: (r["topic"], r["offset"], r["partition"]))
    headers, out = {}, {}
    for r in rows:
        try:
            obj = json.loads(r["value"], parse_float=str, parse_int=str)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        header = headers.setdefault(r["topic"], list(obj))
        out[(r["topic"], r["partition"], r["offset"])] = _csv_text(
            [_field(obj.get(k)) for k in header])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_lines_match_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.topic, r.partition, r.offset): r.line
           for r in export_result_topics(spark, data_dir).collect()}
    expected = _expected_lines(os.path.join(data_dir, "result_messages.parquet"))
    assert len(got) == len(expected)
    diff = [(k, got.get(k), v) for k, v in expected.items() if got.get(k) != v]
    assert not diff, diff[:3]


def _files(out: str) -> dict[str, list[str]]:
    return {f.removesuffix(".csv"): open(os.path.join(out, f), newline="").read().splitlines() for f in os.listdir(out) if f.endswith(".csv")}


def test_a_restart_goes_on_after_the_last_line(spark, sf0001, scratch_dir):
    messages = read_result_messages(spark, sf0001)
    middle = messages.where("topic = 'q1_1'").agg({"offset": "avg"}).first()[0]
    expected = _expected_lines(os.path.join(sf0001, "result_messages.parquet"))
    for sitting in (messages.where(f"offset < {middle}"), messages, messages):
        export_stored_messages(sitting, scratch_dir)
        write_topic_files(spark, scratch_dir)
    files = _files(scratch_dir)
    assert files["q1_1"][0] == "timestamp,vault_id,count,mean_s194,stddev_s194"
    assert {t: lines[1:] for t, lines in files.items()} == {t: [v for k, v in sorted(expected.items()) if k[0] == t] for t, _, _ in expected}


def test_each_skipped_message_is_logged(caplog):
    rows = [{"topic": "q1_1", "partition": 0, "offset": n, "value": value} for n, value in enumerate(["[1]", None, ""])]
    log_skipped(iter(rows))
    assert [f"offset {n}" in r.getMessage() for n, r in enumerate(caplog.records)] == [True] * 3


def test_replay_matches_json_dumps(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = [r.value for r in replay_csv_to_topic(spark, data_dir).orderBy("seq").collect()]
    expected = []
    for row in pq.read_table(os.path.join(data_dir, "drive_day_rows.parquet")).to_pylist():
        cells = list(row.values())
        head = (cells[0] or "")[:10]
        try:
            ok = len(head) == 10 and head[4] == "-" and head[7] == "-" and head[:4].isdigit()
            if ok:
                __import__("datetime").date.fromisoformat(head)
        except ValueError:
            ok = False
        if not ok:
            continue
        k = next((i for i, c in enumerate(cells) if c is None), len(cells))
        expected.append(json.dumps(cells[:k]))
    expected.append(json.dumps(END_OF_STREAM_RECORD))
    assert got == expected


def test_streaming_export_resumes_without_loss_or_repeat(spark, data_root, scratch_dir):
    from vaultlens.sources.results import exported_lines, start_export
    from vaultlens.sources.telemetry import MESSAGE_SCHEMA

    data_dir = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(os.path.join(data_dir, "result_messages.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "export")
    ckpt = os.path.join(scratch_dir, "ckpt")
    halves = stored.randomSplit([0.5, 0.5], seed=5)
    ordered = [h.orderBy("offset") for h in halves]
    first = ordered[0].where("offset < 700").unionByName(ordered[1].where("offset < 700"))
    rest = stored.subtract(first)
    first.coalesce(1).write.parquet(os.path.join(landing, "a"))
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    start_export(stream.parquet(landing), out, ckpt).awaitTermination()
    rest.coalesce(1).write.parquet(os.path.join(landing, "b"))
    start_export(stream.parquet(landing), out, ckpt).awaitTermination()
    lines = exported_lines(spark, out)
    expected = _expected_lines(os.path.join(data_dir, "result_messages.parquet"))
    assert {(r.topic, r.partition, r.offset): r.line for r in lines.collect()} == expected
    assert lines.count() == len(expected)


def test_replay_publishes_in_seq_order_with_marker_last(spark, sf0001, scratch_dir):
    from vaultlens.sources.replay import publish_messages

    target = os.path.join(scratch_dir, "telemetry")
    messages = replay_csv_to_topic(spark, sf0001)
    publish_messages(messages, target)
    back = spark.read.parquet(target).orderBy("seq").collect()
    assert [r.seq for r in back] == list(range(1, len(back) + 1))
    assert {r.topic for r in back} == {"disk-telemetry"}
    assert json.loads(back[-1].value) == END_OF_STREAM_RECORD


def test_repeated_members_keep_the_last_value(spark):
    from vaultlens.sources.results import export_lines

    # Made-up result messages for the test.
    rows = [("q9_1", 0, 1, '{"a": 1e-05, "b": "x,y", "c": null}'),
            ("q9_1", 0, 2, '{"a": 2, "a": "z", "b": 1.50}'),
            ("q9_1", 0, 5, '{"b": {"a": 2, "c": [{"a": 3}, "]"]}, "a": 1.0, "c": "{[\\"a\\": 7"}'),
            ("q9_1", 0, 3, '[1, 2]'), ("q9_1", 0, 4, '{"a": 3')]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    got = {r.offset: r.line for r in export_lines(df).collect()}
    expected = {}
    for _, _, off, value in rows:
        try:
            obj = json.loads(value, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if isinstance(obj, dict):
            # Lists and objects are written as JSON, with numbers as numbers.
            obj |= {k: v for k, v in json.loads(value).items() if isinstance(v, (dict, list))}
            expected[off] = _csv_text([_field(obj.get(k)) for k in ("a", "b", "c")])
    assert got == expected
