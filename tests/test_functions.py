"""Scalar expressions: JSON decoding, rounding, blank lines and zone-free times."""

from datetime import datetime

from pyspark.sql import functions as F

from nextblock.functions.json import has_key, is_blank, parse_json, parse_or_wrap, utf8_text, vget_double, vget_long
from nextblock.functions.time import epoch_seconds_to_ntz, iso_text_to_ntz, ntz_to_iso_text


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_integer_rounding_half_away_from_zero(spark):
    v = parse_json(F.lit('[12.5, "12.5", -2.5, "n/a", true, 1e40, null, 11.7, " 7 "]'))
    got = [one(spark, vget_long(v, f"$[{i}]")) for i in range(9)]
    assert got == [13, 13, -3, None, None, None, None, 12, 7]


def test_double_from_number_or_text(spark):
    v = parse_json(F.lit('[90.25, "2.5", "x", null]'))
    assert [one(spark, vget_double(v, f"$[{i}]")) for i in range(4)] == [90.25, 2.5, None, None]


def test_blank_and_bad_utf8(spark):
    # Made-up lines: blank ones, one with an invalid byte inside a string, one broken.
    rows = [(bytearray(b""),), (bytearray(b"  \t"),), (bytearray(b'{"a":"x\xffy"}'),), (bytearray(b"broken"),)]
    df = spark.createDataFrame(rows, "line binary").select(utf8_text("line").alias("t"))
    got = df.select(is_blank("t").alias("b"), parse_json("t").isNotNull().alias("ok"), "t").collect()
    assert [r.b for r in got] == [True, True, False, False]
    assert [r.ok for r in got][2:] == [True, False]
    assert "�" in got[2].t


def test_a_line_is_one_json_value(spark):
    # Made-up lines: whole values, then texts with something behind the first value.
    good = ['{"a":1}', '[1,2]', '"x"', ' 7 ', 'null']
    bad = ['{"a":1}{"b":2}', '{"a":1} x', '1,2', '1],[2', '{"a":1}]', '']
    assert [one(spark, parse_json(F.lit(t)).isNotNull()) for t in good + bad] == [True] * len(good) + [False] * len(bad)
    assert one(spark, F.to_json(parse_json(F.lit('{"a":1}')))) == '{"a":1}'


def test_has_key_sees_json_null(spark):
    cases = ['{"conversions":null}', '["conversions"]', '{"conversions":{},"projected-block-transactions":{}}', '{}']
    got = [one(spark, has_key(parse_json(F.lit(c)), "conversions")) for c in cases]
    assert got == [True, False, True, False]


def test_wrap_non_json(spark):
    assert one(spark, F.to_json(parse_or_wrap(F.lit("oops")))) == '{"raw":"oops"}'


def test_times_ignore_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert one(spark, epoch_seconds_to_ntz(F.lit(1760000000))) == datetime(2025, 10, 9, 8, 53, 20)
    assert one(spark, iso_text_to_ntz(F.lit("2026-02-03T19:36:10.619017+00:00"))) == datetime(2026, 2, 3, 19, 36, 10, 619017)
    assert one(spark, iso_text_to_ntz(F.lit("2026-02-03T20:36:10+01:00"))) == datetime(2026, 2, 3, 19, 36, 10)
    assert one(spark, iso_text_to_ntz(F.lit("2026-02-03"))) == datetime(2026, 2, 3)
    assert one(spark, iso_text_to_ntz(F.lit("nonsense"))) is None
    t = F.lit("2026-03-08 02:30:00.000100").cast("timestamp_ntz")
    assert one(spark, ntz_to_iso_text(t)) == "2026-03-08T02:30:00.000100+00:00"
    assert one(spark, ntz_to_iso_text(F.lit("2026-03-08 02:30:00").cast("timestamp_ntz"))) == "2026-03-08T02:30:00+00:00"
