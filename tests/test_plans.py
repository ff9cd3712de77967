"""Physical plans: work stays in the JVM, filters reach the scan, joins and aggregates scale."""

import os

import pytest

from landfall.plans import readings, topics


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("query", [readings.threshold_split, readings.format_lines, readings.event_day_partition,
                                   topics.parse_time_records, topics.first_token_day, topics.nth_token,
                                   topics.decode_payload, readings.late_readings, readings.alarm_episodes])
def test_no_python_in_plan(spark, root, query):
    text = plan(query(spark, root))
    assert "PythonUDF" not in text and "EvalPython" not in text and "PythonRunner" not in text


def test_allow_list_is_a_broadcast_semi_join(spark, root):
    text = plan(readings.allow_list(spark, root))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_filters_and_columns_reach_the_scan(spark, root):
    text = readings.typed_readings(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), IsNotNull(timestamp)]" in text
    lines = plan(readings.format_lines(spark, root))
    assert "ReadSchema: struct<id:string,timestamp:bigint,temperature:double,seq:bigint>" in lines
    days = plan(topics.ingest_day_shanghai(spark, root))
    assert "value" not in days.split("ReadSchema:")[1].split("\n")[0]


def test_latest_per_key_combines_map_side(spark, root):
    text = plan(readings.latest_per_key(spark, root))
    assert "partial_max" in text


def test_top_ads_limits_before_the_shuffle(spark, root):
    text = plan(topics.top_ads_per_day(spark, root))
    assert "WindowGroupLimit" in text


def test_day_filter_prunes_landed_partitions(spark, tmp_path):
    from pyspark.sql import functions as F
    from landfall.streaming import sinks
    root = str(tmp_path / "lines")
    df = spark.createDataFrame([("20250601", "a"), ("20250602", "b")], "dt string, line string")
    sinks.write_batch(df, root, 0, ["dt"], fmt="text")
    landed = sinks.read_landed_lines(spark, root, ["dt"]).where(F.col("dt") == "20250601")
    text = plan(landed)
    assert "PartitionFilters: [isnotnull(dt" in text and "(dt#" in text
    assert [tuple(r) for r in landed.collect()] == [("20250601", "a")]
