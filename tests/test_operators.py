"""Operators on small hand-built frames, with odd rows, and property checks."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.operators import dedup, episodes, lookup, ordered, routing
from landfall.schemas import READING

ODD_TEMPS = [60.5, float("nan"), None, float("-inf"), 60.500001, float("inf"), 61.0, -3.0]


def readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def test_threshold_split_routes_edges(spark):
    rows = [(f"s{i}", 1000 + i, t, i) for i, t in enumerate(ODD_TEMPS)]
    got = {r["seq"]: r["route"] for r in routing.threshold_split(readings(spark, rows), 60.5).collect()}
    assert [got[i] for i in range(len(ODD_TEMPS))] == ["main", "main", "main", "main", "side", "side",
                                                        "side", "main"]


temps = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True), st.sampled_from([60.5, 60.500001]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(temps, min_size=1, max_size=30))
def test_branches_are_disjoint_and_complete(spark, values):
    df = readings(spark, [("s", i, t, i) for i, t in enumerate(values)])
    routed = routing.threshold_split(df, 60.5)
    side = {r["seq"] for r in routing.branch(routed, "side").collect()}
    main = {r["seq"] for r in routing.branch(routed, "main").collect()}
    assert side.isdisjoint(main) and side | main == set(range(len(values)))
    assert side == {i for i, t in enumerate(values) if t is not None and not math.isnan(t) and t > 60.5}


def test_allow_list_exact_and_never_multiplies(spark):
    df = readings(spark, [("a", 1, 1.0, 1), ("a", 1, 1.0, 1), ("A", 2, 2.0, 2), (" a", 3, 3.0, 3),
                          (None, 4, 4.0, 4), ("b", 5, 5.0, 5)])
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("b ",)], "id string")
    kept = lookup.allow_list(df, keys).collect()
    assert sorted(r["seq"] for r in kept) == [1, 1]


def test_first_of_copies_groups_null_keys(spark):
    # Made-up messages for the test: retries with and without keys.
    df = spark.createDataFrame(
        [(None, b"x", "t", 0, 5, 1), (None, b"x", "t", 1, 2, 1), (b"k", b"x", "t", 0, 7, 2), (b"k", b"y", "t", 0, 8, 1)],
        "key binary, value binary, topic string, partition int, offset long, timestamp long")
    kept = dedup.first_of_copies(df, ["key", "value"], ["timestamp", "partition", "offset"],
                                 ["topic", "partition", "offset"]).collect()
    assert sorted((r["partition"], r["offset"]) for r in kept) == [(0, 5), (0, 7), (0, 8)]


def test_first_loads_boundaries(spark):
    rows = [("a", "2025-05-01 10:00:00"), ("a", "2025-06-20 00:00:00"), ("b", "2025-06-10 13:00:00"),
            ("c", "2025-06-10 00:00:00"), (None, "2025-05-01 00:00:00")]
    df = spark.createDataFrame(rows, "id string, added string").withColumn(
        "added_at", F.to_timestamp("added"))
    loads = lookup.first_loads(df, "2025-06-01").withColumn(
        "day", F.date_format(F.timestamp_micros("load_us"), "yyyyMMdd"))
    assert {r["id"]: r["day"] for r in loads.collect()} == {"a": "20250601", "b": "20250611", "c": "20250610"}


running_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
                                  st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(running_rows)
def test_blocked_running_equals_plain_window(spark, rows):
    data = [(k, ts, float(v) if v is not None else None, i) for i, (k, ts, v) in enumerate(rows)]
    df = readings(spark, data)
    for how, inclusive in (("max", True), ("sum", True), ("max", False)):
        blocked = ordered.blocked_running(df, F.col("temperature"), how, "out", order=["timestamp", "seq"],
                                          block=F.floor(F.col("timestamp") / 7), partition=["id"],
                                          inclusive=inclusive)
        frame = (Window.partitionBy("id").orderBy("timestamp", "seq")
                 .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
        agg = F.max if how == "max" else F.sum
        plain = df.withColumn("out", agg("temperature").over(frame))
        got = {r["seq"]: r["out"] for r in blocked.collect()}
        want = {r["seq"]: r["out"] for r in plain.collect()}
        assert got == want, (how, inclusive)


def brute_episodes(rows):
    per = defaultdict(list)
    for k, ts, t, seq in rows:
        if k is not None and ts is not None:
            per[k].append((ts, seq, t))
    out = set()
    for k, items in per.items():
        run = []
        for ts, seq, t in sorted(items) + [(None, None, None)]:
            hot = t is not None and not math.isnan(t) and t > 60.5
            if hot:
                run.append((ts, seq, t))
            elif run:
                out.add((k, run[0][1], run[0][0], run[-1][0], len(run), max(x[2] for x in run)))
                run = []
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30),
                          st.sampled_from([50.0, 60.5, 61.0, 70.0, float("nan"), None, float("inf")])),
                min_size=1, max_size=40))
def test_alarm_episodes_match_brute_force(spark, rows):
    data = [(k, ts, t, i) for i, (k, ts, t) in enumerate(rows)]
    got = {tuple(r) for r in episodes.alarm_episodes(readings(spark, data), block_ms=4).collect()}
    assert got == brute_episodes(data)


ids = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", ""]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ids, min_size=1, max_size=20), st.lists(ids, max_size=8))
def test_allow_list_keeps_a_sub_multiset(spark, reading_ids, key_ids):
    df = readings(spark, [(k, i, 1.0, i) for i, k in enumerate(reading_ids)])
    keys = spark.createDataFrame([(k,) for k in key_ids], "id string")
    kept = sorted(r["seq"] for r in lookup.allow_list(df, keys).collect())
    allowed = {k for k in key_ids if k is not None}
    assert kept == [i for i, k in enumerate(reading_ids) if k in allowed]


def test_route_first_matching_rule_wins(spark):
    df = readings(spark, [("a", 1, 70.0, 0), ("b", 2, 65.0, 1), ("c", 3, None, 2), ("d", 4, 10.0, 3)])
    t = F.col("temperature")
    routed = routing.route(df, [("alarm", t > 68), ("warm", t > 60)], "normal")
    assert {r["seq"]: r["route"] for r in routed.collect()} == {0: "alarm", 1: "warm", 2: "normal", 3: "normal"}
