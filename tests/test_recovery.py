"""Recovered JSON, version comparison and row numbers in cases that once went wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scanlake.functions.jsondoc import with_salvaged_json
from scanlake.functions.versions import parse_constraint, parse_version, range_status
from scanlake.operators.ordering import with_position


@pytest.mark.parametrize(
    ("text", "status", "json"),
    [
        ('{"a":1},{"b":2}]', "unrecoverable", None),
        ("1,2] tail", "unrecoverable", None),
        ('{"a":1,"a":2}', "ok", '{"a":1,"a":2}'),
        ('log {"a":[1,2]} end', "ok", '{"a":[1,2]}'),
        ('{"a":1', "unrecoverable", None),
        ('{"a":tru}', "unrecoverable", None),
        ("[1,2]", "ok", "[1,2]"),
        ("  ", "empty", None),
    ],
)
def test_only_one_whole_json_value_is_recovered(spark, text, status, json):
    row = with_salvaged_json(spark.createDataFrame([(text,)], "body string"), "body").first()
    assert (row.status, row.json) == (status, json)


@pytest.mark.parametrize(
    ("installed", "constraint", "status"),
    [
        ("1.20240101000000000000", ">=1.0", "affected"),
        ("1.20240101000000000000", "<1.20240101000000000001", "affected"),
        ("1.20240101000000000000", "<1.9", None),
        ("v01.002", "=1.2.0", "affected"),
        ("1.x", ">=1.0", "unevaluated"),
    ],
)
def test_version_parts_of_any_length_compare_as_numbers(spark, installed, constraint, status):
    df = spark.createDataFrame([(installed, constraint)], "v string, c string")
    assert df.select(range_status(parse_version("v"), parse_constraint("c")).alias("s")).first().s == status


def test_positions_run_on_over_many_partitions(spark):
    df = spark.range(500).select((F.col("id") % 7).alias("k"), "id")
    rows = with_position(df, [F.col("k"), F.col("id")]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 501))
    assert [(r.k, r.id) for r in rows] == sorted((i % 7, i) for i in range(500))
    assert with_position(df.limit(0), [F.col("id")]).count() == 0
