"""Malformed and extreme input, made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vaultlens.functions import records as R
from vaultlens.functions.json_text import json_string_array, raw_number_tokens, single_json_value
from vaultlens.operators.moments import pool_moments
from vaultlens.sources.drive_rows import read_drive_csv
from vaultlens.sources.results import is_json_object
from vaultlens.streaming.queries import stream_failure_ranking


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("text, valid", [
    ('["a", "b"]', True), ('["a"] tail', False), ('["a"] ["b"]', False), ("['a']", False), ("[NaN]", False), ("null", False), ("", False), ('["a"', False)])
def test_only_one_whole_json_array_counts(spark, text, valid):
    assert _one(spark, text, lambda v: F.get(single_json_value(v, "array<string>"), 0).isNotNull()) is valid


def test_json_text_is_parsed_once(spark):
    found = spark.range(1).select(single_json_value(F.col("id").cast("string"), "array<string>").alias("x"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), ('\t{"a":{"b":2}}', True), ('{"a":1} {"b":2}', False), ("{'a':1}", False), ("[1]", False), ("null", False), ("5", False)])
def test_only_one_whole_json_object_counts(spark, text, valid):
    assert _one(spark, text, is_json_object) is valid


def test_a_number_followed_by_a_line_break_is_no_number(spark):
    assert _one(spark, "1000\n", R.parse_whole_number) is None
    assert _one(spark, "1000", R.parse_whole_number) == 1000


@pytest.mark.parametrize("cell", ["line\n", "line\r", "next\u0085", "separator ", 'quote " and \\'])
def test_cells_are_escaped_as_a_json_writer_does(spark, cell):
    assert _one(spark, cell, lambda v: json_string_array(F.array(v))) == json.dumps([cell])


def test_long_strings_are_tokenised(spark):
    text = json.dumps({"long": "x" * 200_000, "escaped": '"' * 20_000, "n": 1e-05})
    tokens = _one(spark, text, raw_number_tokens)
    assert [t["k"] for t in tokens] == ["long", "escaped", "n"]
    assert tokens[2]["v"] == "1e-05"


def test_a_long_quoted_field_is_read(spark, tmp_path):
    (tmp_path / "day.csv").write_text('2023-04-01,"' + 'a,""' * 30_000 + '",model,0\n')
    row = read_drive_csv(spark, str(tmp_path / "day.csv")).first()
    assert row["model"] == "model" and row["failure"] == "0" and row["vault_id"] is None


def test_pooling_parts_that_count_nothing(spark):
    parts = spark.createDataFrame([("a", 0, 0.0, 0.0), ("b", 2, 3.0, 1.0)], "k string, n long, mean double, variance double")
    rows = {r["k"]: r for r in pool_moments(parts, ["k"], first_ts=None).collect()}
    assert rows["a"]["mean"] is None and rows["b"]["mean"] == 3.0


def test_failures_survive_a_later_healthy_record_in_any_number_of_batches(spark, tmp_path):
    """Three failures of one day, with a healthy disk of a later day arriving between them."""
    day, later, end = dt.datetime(2023, 4, 5), dt.datetime(2023, 4, 7), dt.datetime(2060, 12, 12)
    before = dt.datetime(1970, 1, 1)
    events = [(day, "s1", 1, before), (later, "s2", 0, day), (day, "s3", 1, day), (day, "s4", 1, day), (end, "end", 0, day)]
    schema = "ts timestamp, serial_number string, model string, failure int, vault_id int, high_failure_ts timestamp"
    for number, (ts, serial, failure, clock) in enumerate(events):
        spark.createDataFrame([(ts, serial, "m", failure, 1000, clock)], schema).coalesce(1).write.parquet(f"{tmp_path}/in/batch={number}")
    found = []
    for files in (1, 100):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(f"{tmp_path}/in/batch=*")
        query = stream_failure_ranking(stream, 1).writeStream.format("parquet").option("path", f"{tmp_path}/out{files}") \
            .option("checkpointLocation", f"{tmp_path}/state{files}").trigger(availableNow=True).start()
        query.awaitTermination()
        found.append(sum(r["failures"] for r in spark.read.parquet(f"{tmp_path}/out{files}").collect()))
    assert found == [3, 3]
