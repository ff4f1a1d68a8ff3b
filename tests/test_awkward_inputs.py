"""Long and malformed inputs made up to strain the listing and payload readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerscreen import jobs
from peerscreen.functions.payloads import is_json_object, payload_problem, sanitize_json
from peerscreen.operators.groups import exact_medians
from peerscreen.sources.listing import csv_fields, scan_listing_csv


def test_long_and_stray_quotes_keep_their_text(spark):
    long = "x" * 300_000
    cases = {
        f'"{long}",AB1': [long, "AB1"],
        '"' + '""' * 50_000 + '",AB1': ['"' * 50_000, "AB1"],
        '"Acme" Ltd,AB1': ['"Acme" Ltd', "AB1"],
        '"Beta,AB2': ['"Beta', "AB2"],
    }
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    for row in df.select("line", csv_fields(F.col("line")).alias("fields")).collect():
        assert row.fields[:2] == cases[row.line]


def test_blank_file_without_a_header_is_an_error(spark):
    lines = spark.createDataFrame([("a", 1, ""), ("a", 2, "")], "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="no header line"):
        scan_listing_csv(lines).collect()


def test_text_after_an_object_is_not_valid(spark):
    texts = ['{"a":1}', '{"a":NaN} ', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1}]}', "[1]", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", is_json_object(F.col("t")).alias("ok"), payload_problem(F.col("t")).alias("problem")).orderBy("i").collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False, False]
    assert [r.problem for r in rows][2:] == ["unparseable"] * 3 + ["not_object", "null"]


def test_sanitizing_survives_half_characters_and_deep_nesting(spark):
    texts = ['{"a":"cut \\ud83d"}', '{"a":' + "[" * 100_000 + "]" * 100_000 + "}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.select(sanitize_json("t").alias("s")).count() == 2
    assert [r.s for r in df.select(sanitize_json("t").alias("s")).collect()] == ['{"a": "cut \\ud83d"}', "{}"]


def test_medians_with_frequent_values(spark):
    rows = [("m", None, float(v)) for v in [0] * 90 + list(range(1, 11))] + [("m", "a", 1.0), ("m", "a", 4.0)]
    got = exact_medians(spark.createDataFrame(rows, "metric string, industry string, value double")).collect()
    assert {(r.industry, r["median"]) for r in got} == {(None, 0.0), ("a", 2.5)}


def test_a_kept_store_looks_nothing_up_twice(spark, small, tmp_path):
    first = jobs.upsert_snapshot(spark, small, str(tmp_path)).count()
    assert first > 0
    assert jobs.upsert_snapshot(spark, small, str(tmp_path)).count() == 0
