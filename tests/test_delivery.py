"""Frames that never landed, and files that landed the others."""

import json

import pytest
from conftest import landed_rows, ts
from pyspark.sql import functions as F

from nextblock.functions.json import parse_json, value_digest
from nextblock.sources.landed import load_stream_events


@pytest.mark.parametrize("one, other, equal", [
    ('{"a":1e2}', '{"a":100}', True), ("[1.50,-2E1]", "[1.5,-20]", True), ("[1e20]", "[100000000000000000000]", True),
    ('["1e2"]', '["100"]', False), ('["\\"1.0"]', '["\\"1"]', False), ("[0.5]", "[5]", False), ("[10e0]", "[1]", False),
    ("[0e0]", "[0]", True), ("[1e300]", "[1e300]", True), ("[1e-30]", "[2e-30]", False), ("[15e-6]", "[0.000015]", True),
])
def test_numbers_are_compared_by_value(spark, one, other, equal):
    a, b = spark.range(1).select(*[value_digest(parse_json(F.lit(t))) for t in (one, other)]).first()
    assert (a == b) is equal


def test_each_line_is_parsed_once(spark):
    rows = load_stream_events(landed_rows(spark, ['{"a":1}', "", "{", '{"a":1} 2'], ts("2026-01-01")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert rows.count() == 1
