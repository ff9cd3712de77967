"""Column functions on small hand-built rows, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from landfall.functions.delimited import quoted_field, quoted_fields_reason
from landfall.functions.epoch import epoch_field_check
from landfall.functions.text import decode_utf8, field, file_name, nth_field, number_text, strip_line_end, text_or_null
from landfall.functions.time import day_key, zoned_day_key, zoned_hour_key
from tests import brute_force


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_number_text_matches_jvm_rendering(spark):
    values = [60.0, 1e7, 0.0001, None, float("nan"), float("inf"), float("-inf"), 60.5, 60.500001,
              -0.0, 9999999.0, 0.001, 74.4335354720303]
    got = [r[0] for r in one_col(spark, values, "t double").select(number_text("t")).collect()]
    assert got == ["60.0", "1.0E7", "1.0E-4", None, "NaN", "Infinity", "-Infinity", "60.5", "60.500001",
                   "-0.0", "9999999.0", "0.001", "74.4335354720303"]


def test_text_or_null_writes_null(spark):
    got = one_col(spark, [None, 5], "x bigint").select(text_or_null("x")).collect()
    assert [r[0] for r in got] == ["null", "5"]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Shanghai"])
def test_day_key_ignores_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        ms = [1748822399999, 1748822400000, -1, 1704124800, 1748793599999, 1748793600000, None]
        df = one_col(spark, ms, "ms bigint")
        got = df.select(day_key("ms"), zoned_day_key("ms", "Asia/Shanghai"),
                        zoned_hour_key("ms", "Asia/Shanghai")).collect()
        assert [r[0] for r in got] == ["20250601", "20250602", "19691231", "19700120", "20250601",
                                       "20250601", None]
        assert [r[1] for r in got] == ["20250602", "20250602", "19700101", "19700121", "20250601",
                                       "20250602", None]
        assert got[5][2] == "2025-06-02--00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decode_replaces_invalid_bytes(spark):
    # Made-up payloads for the test, some deliberately invalid UTF-8.
    values = [bytearray(b"a\xffb"), bytearray("中文 é".encode()), bytearray(b""), bytearray(b"x\r\n"),
              bytearray(b"\xe4\xb8\xad\xe6")]
    got = [r[0] for r in one_col(spark, values, "v binary").select(decode_utf8("v")).collect()]
    assert got == [brute_force.decode(bytes(v)) for v in values]
    assert got[0] == "a�b"


def test_file_name_of_a_path(spark):
    paths = ["file:/lines/dt=20250601/part-0.txt", "part-0.txt", "/lines/", "", None, "/" + "deep" * 50_000 + "/é b.log"]
    assert [r[0] for r in one_col(spark, paths, "s string").select(file_name("s")).collect()] == [
        "part-0.txt", "part-0.txt", "", "", None, "é b.log"]


def test_strip_line_end_removes_one(spark):
    values = ["a\r\n", "a\n", "a\r", "a", "a\n\n", "a\r\r\n", "", "l1\nl2\r\n"]
    got = [r[0] for r in one_col(spark, values, "s string").select(strip_line_end("s")).collect()]
    assert got == ["a", "a", "a", "a", "a\n", "a\r", "", "l1\nl2"]


def test_fields_and_nth_token(spark):
    values = ["a b c d e", "a  b", "a b c d   ", " a b c d", "a 'b c' d e", "", "   "]
    df = one_col(spark, values, "s string")
    got = df.select(field("s", 1), nth_field("s", 3), nth_field("s", 0)).collect()
    assert [r[0] for r in got] == ["b", "", "b", "a", "'b", None, ""]
    assert [r[1] for r in got] == [brute_force.nth_token(v, 3) for v in values]
    assert [r[2] for r in got] == [brute_force.nth_token(v, 0) for v in values]


def test_epoch_field_reasons(spark):
    # Made-up lines for the test, with broken time fields.
    lines = ["1748736025590 x", "", "abc x", " 1 x", "9223372036854775807 x",
             "99999999999999999999999999 x", "-62135596800000 x", "-62135596800001 x", "1748736025 x",
             "+5 x", "1-2 x", "0012 x", "123\n"]
    df = one_col(spark, lines, "line string")
    ms, reason = epoch_field_check(field("line", 0), F.col("line"))
    got = df.select(ms, reason).collect()
    expected = [brute_force.time_check(v, 0) for v in lines]
    assert [(r[0], r[1]) for r in got] == expected
    assert expected[1] == (None, "") and expected[4] == (None, "out_of_range")


def test_missing_time_field(spark):
    df = one_col(spark, ["host", "host 1748736025590 INFO x"], "line string")
    ms, reason = epoch_field_check(field("line", 1), F.col("line"))
    assert [tuple(r) for r in df.select(ms, reason).collect()] == [(None, "missing"), (1748736025590, None)]


# Made-up ad lines for the test: well-formed, badly quoted and wrongly sized records.
QUOTED_CASES = [
    "1 'a b' c d e", "1 'it''s' b c d", "1 a b c d", "1 '' b c d", "1 a b", "1 a b c d e",
    "", "'x'y b c d e", "1 'unclosed b c d", "1 'a'' b c d", " a b c d", "1 a b c ''",
    "1 'a b c d", "1 a'b c d e", "1 'a' 'b' 'c' 'd'", "a b c d e ", "1 ''''  c d",
]


def test_quoted_parse_agrees_with_brute_force(spark):
    df = one_col(spark, QUOTED_CASES, "line string")
    cols = [quoted_field(F.col("line"), i) for i in range(5)]
    got = df.select(quoted_fields_reason(F.col("line"), 5), *cols).collect()
    for line, row in zip(QUOTED_CASES, got):
        fields, reason = brute_force.parse_quoted(line)
        assert row[0] == reason, line
        if reason is None:
            assert list(row[1:]) == fields, line


def test_quoted_parse_handles_very_long_fields(spark):
    long_client = "ab''c d " * 20000
    line = f"1 'x{long_client}' c d e"
    df = one_col(spark, [line], "line string")
    row = df.select(quoted_fields_reason(F.col("line"), 5), quoted_field(F.col("line"), 1)).first()
    assert row[0] is None
    assert row[1] == "x" + long_client.replace("''", "'")
    assert math.isclose(len(row[1]), len(long_client) - 20000 + 1)


def test_comma_field_time_partition(spark):
    from landfall.operators.records import with_time_field
    df = one_col(spark, ["sensor_1,60.5,1748822399999", "sensor_1,60.5,", "x,1"], "line string")
    got = [tuple(r) for r in with_time_field(df, 2, sep=",").select("dt", "reason").collect()]
    assert got == [("20250601", None), (None, "not_a_number"), (None, "missing")]


def test_time_records_agree_with_brute_force(spark):
    from landfall.operators.records import time_records
    cases = QUOTED_CASES + ["1 a\u0001 b c d", "1 'a\u0001b' c d e", "1 \u0001 b c d e", "\u0001"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, line string")
    got = {r[0]: list(r[1:]) for r in time_records(df, keep=("i",)).collect()}
    want = {i: brute_force.parse_quoted(v)[0] for i, v in enumerate(cases)}
    assert got == {i: f for i, f in want.items() if f is not None}


def test_processing_time_key_is_today_in_the_zone(spark):
    import datetime
    from landfall.functions.time import processing_time_key
    got = spark.range(1).select(processing_time_key("Asia/Shanghai", "yyyyMMdd")).first()[0]
    now = datetime.datetime.now(datetime.timezone(datetime.timedelta(hours=8)))
    assert got in {now.strftime("%Y%m%d"), (now - datetime.timedelta(minutes=5)).strftime("%Y%m%d")}
