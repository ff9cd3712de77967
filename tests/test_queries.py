"""Each query over the given tables against its DuckDB oracle or a brute-force version."""

import os
from collections import Counter, defaultdict

import pytest

from landfall.plans import jobs, readings, topics
from tests import brute_force
from tests.compare import  same_rows

FOLDERS = ["sf0.01", "odd"]

LIBRARY_QUERIES = {
    **{n: getattr(readings, n) for n in [
        "threshold_split", "side_output", "format_lines", "event_day_partition", "shanghai_day_partition",
        "typed_readings", "dedup_readings", "latest_per_key", "hot_alarm_counts", "sensor_daily_stats",
        "distinct_sensors_per_day", "alarm_episodes", "late_readings", "lookup_keys", "allow_list",
        "silent_allowed_sensors", "split_matched", "allowed_latest_per_key", "key_first_load",
        "allow_list_refresh", "sensor_gaps", "running_level"]},
    **{n: getattr(topics, n) for n in ["ingest_hour_shanghai", "ingest_day_shanghai", "dedup_ad_retries",
                                        "describe_time_records", "producer_retries"]},
    **{n: getattr(jobs, n) for n in ["route_and_land", "daily_route_counts", "archive_readings",
                                      "stream_latest_per_key", "labelled_console"]},
}
# The streaming form of a query, compared with the oracle of the query it must equal.
STREAM_FORMS = {"allow_list_refresh": jobs.allow_list_refresh_stream,
                "running_level_stream": jobs.running_level_stream}


def root_of(data_dir, folder):
    return os.path.join(data_dir, folder)


def collect(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module", params=FOLDERS)
def topic_root(request, data_dir):
    return root_of(data_dir, request.param)


def ad_rows(root):
    return brute_force.rows(root, "ad_log_messages")


def test_decode_payload(spark, topic_root):
    want = [(r["topic"], r["partition"], r["offset"], brute_force.decode(r["value"])) for r in ad_rows(topic_root)]
    ok, msg = same_rows(collect(topics.decode_payload(spark, topic_root), "*"), want)
    assert ok, msg


def test_nth_token(spark, topic_root):
    want = [(r["topic"], r["partition"], r["offset"], brute_force.nth_token(brute_force.line_of(r["value"]), 3))
            for r in ad_rows(topic_root)]
    ok, msg = same_rows(collect(topics.nth_token(spark, topic_root), "*"), want)
    assert ok, msg


def test_first_token_day_and_quarantine(spark, topic_root):
    days, bad = [], []
    for r in ad_rows(topic_root):
        line = brute_force.line_of(r["value"])
        ms, reason = brute_force.time_check(line, 0)
        key = (r["topic"], r["partition"], r["offset"])
        days.append((*key, None if ms is None else brute_force.day(ms)))
        if reason is not None:
            bad.append((*key, line, reason))
    ok, msg = same_rows(collect(topics.first_token_day(spark, topic_root), "*"), days)
    assert ok, msg
    ok, msg = same_rows(collect(topics.quarantine_bad_lines(spark, topic_root), "*"), bad)
    assert ok, msg


def test_parse_time_records_and_quarantine(spark, topic_root):
    parsed, rejected = [], []
    for r in ad_rows(topic_root):
        line = brute_force.line_of(r["value"])
        fields, reason = brute_force.parse_quoted(line)
        key = (r["topic"], r["partition"], r["offset"])
        if fields is None:
            rejected.append((*key, line, reason))
        else:
            parsed.append((*key, *fields))
    ok, msg = same_rows(collect(topics.parse_time_records(spark, topic_root), "*"), parsed)
    assert ok, msg
    ok, msg = same_rows(collect(topics.parse_quarantine(spark, topic_root), "*"), rejected)
    assert ok, msg


def test_parse_ad_data(spark, topic_root):
    want = [(d["topic"], d["partition"], d["offset"], d["aId"], d["tId"], d["clientId"], d["actionType"],
             d["time"]) for d in brute_force.ad_data(topic_root)]
    ok, msg = same_rows(collect(topics.parse_ad_data(spark, topic_root), "*"), want)
    assert ok, msg


def test_ad_aggregates(spark, topic_root):
    ads = brute_force.ad_data(topic_root)
    per = Counter((brute_force.day(d["time"]), d["aId"], d["actionType"]) for d in ads)
    ok, msg = same_rows(collect(topics.ad_actions_per_day(spark, topic_root), "*"),
                        [(*k, v) for k, v in per.items()])
    assert ok, msg
    per_ad = Counter((brute_force.day(d["time"]), d["aId"]) for d in ads)
    by_day = defaultdict(list)
    for (dt, a), n in per_ad.items():
        by_day[dt].append((-n, a))
    top = [(dt, i + 1, a, -n) for dt, v in by_day.items() for i, (n, a) in enumerate(sorted(v)[:10])]
    ok, msg = same_rows(collect(topics.top_ads_per_day(spark, topic_root), "*"), top)
    assert ok, msg


def test_approx_distinct_clients(spark, topic_root):
    exact = brute_force.distinct_clients(topic_root)
    got = {(r[0], r[1]): r[2] for r in topics.approx_distinct_clients(spark, topic_root).collect()}
    assert set(got) == set(exact)
    assert all(brute_force.approx_ok(exact[k], got[k]) for k in exact)


def test_lateness_and_lag_quantiles(spark, topic_root):
    lags_by_dt, lags_by_day = defaultdict(list), defaultdict(list)
    for r in ad_rows(topic_root):
        ms, _ = brute_force.time_check(brute_force.line_of(r["value"]), 0)
        if ms is None:
            continue
        b = brute_force.broker_ms(r["timestamp"])
        lags_by_dt[brute_force.day(ms)].append(b - ms)
        lags_by_day[brute_force.day(b)].append(b - ms)
    want = [(dt, len(v), sum(1 for x in v if x > 3_600_000), max(v)) for dt, v in lags_by_dt.items()]
    ok, msg = same_rows(collect(topics.ad_lateness_by_day(spark, topic_root), "*"), want)
    assert ok, msg
    got = topics.ingest_lag_quantiles(spark, topic_root).collect()
    assert {r["day"] for r in got} == set(lags_by_day)
    for r in got:
        v = lags_by_day[r["day"]]
        assert r["records"] == len(v)
        for q, c in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert brute_force.rank_ok(v, r[c], q), (r["day"], c)


def _all_timed(root):
    for name, index in (("ad_log_messages", 0), ("app_log_messages", 1)):
        for r in brute_force.rows(root, name):
            line = brute_force.line_of(r["value"])
            yield name, r, line, brute_force.time_check(line, index)


def test_quarantine_summary_and_app_levels(spark, topic_root):
    summary, levels, landed_app = Counter(), Counter(), []
    for name, r, line, (ms, reason) in _all_timed(topic_root):
        if reason is not None:
            summary[(r["topic"], reason)] += 1
        elif name == "app_log_messages":
            parts = line.split(" ")
            levels[(brute_force.day(ms), parts[0], parts[2].upper() if len(parts) > 2 else None)] += 1
            landed_app.append((brute_force.day(ms), line))
    ok, msg = same_rows(collect(topics.quarantine_summary(spark, topic_root), "*"),
                        [(*k, v) for k, v in summary.items()])
    assert ok, msg
    ok, msg = same_rows(collect(topics.app_log_level_counts(spark, topic_root), "*"),
                        [(*k, v) for k, v in levels.items()])
    assert ok, msg
    ok, msg = same_rows(collect(jobs.land_app_log_lines(spark, topic_root), "dt", "line"), landed_app)
    assert ok, msg


def test_landed_topic_lines_and_partitions(spark, topic_root):
    landed, touched = [], Counter()
    for name, r, line, (ms, reason) in _all_timed(topic_root):
        if name == "ad_log_messages" and reason is None:
            landed.append((brute_force.day(ms), line))
            touched[(brute_force.day(brute_force.broker_ms(r["timestamp"])), brute_force.day(ms))] += 1
    ok, msg = same_rows(collect(jobs.land_topic_lines(spark, topic_root), "dt", "line"), landed)
    assert ok, msg
    ok, msg = same_rows(collect(topics.touched_partitions(spark, topic_root), "*"),
                        [(*k, v) for k, v in touched.items()])
    assert ok, msg
    per_day = Counter(dt for dt, _ in landed)
    ok, msg = same_rows(collect(jobs.publish_partitions(spark, topic_root), "dt", "line_count"),
                        list(per_day.items()))
    assert ok, msg


def test_topic_sql_and_csv_export(spark, topic_root):
    parsed = []
    for r in ad_rows(topic_root):
        fields, _ = brute_force.parse_quoted(brute_force.line_of(r["value"]))
        if fields is not None:
            parsed.append(tuple(fields))
    ok, msg = same_rows(collect(jobs.topic_sql(spark, topic_root), "*"), parsed)
    assert ok, msg
    ok, msg = same_rows(collect(jobs.csv_export(spark, topic_root), "line"),
                        [(",".join(f),) for f in parsed])
    assert ok, msg


def _distinct_finite(root):
    seen = {}
    for r in brute_force.rows(root, "sensor_readings"):
        seen[r["seq"]] = r
    return list(seen.values())


def test_approx_temperature_quantiles(spark, topic_root):
    groups = defaultdict(list)
    for r in _distinct_finite(topic_root):
        t = r["temperature"]
        if r["id"] is not None and t is not None and not (t != t) and abs(t) != float("inf"):
            groups[r["id"]].append(t)
    got = readings.approx_temperature_quantiles(spark, topic_root).collect()
    assert {r["id"] for r in got} == set(groups)
    for r in got:
        v = groups[r["id"]]
        assert r["readings"] == len(v)
        assert brute_force.rank_ok(v, r["p50"], 0.5) and brute_force.rank_ok(v, r["p95"], 0.95)


def test_running_level(spark, topic_root):
    start = {}
    for r in brute_force.rows(topic_root, "temperatures"):
        if r["sensor"] is not None and r["temp"] is not None:
            start[r["sensor"]] = max(start.get(r["sensor"], r["temp"]), r["temp"])
    per = defaultdict(list)
    for r in _distinct_finite(topic_root):
        t = r["temperature"]
        if (r["id"] is not None and r["timestamp"] is not None and t is not None and t == t
                and abs(t) != float("inf")):
            per[r["id"]].append((r["timestamp"], r["seq"], t))
    want = []
    for sid, items in per.items():
        level = start.get(sid, 0.0)
        for ts, seq, t in sorted(items):
            level += t
            want.append((sid, seq, level))
    got = collect(readings.running_level(spark, topic_root), "id", "seq", "level")
    ok, msg = same_rows(got, want, rel=1e-9)
    assert ok, msg


def test_labelled_console_labels_every_row(spark, topic_root):
    out = jobs.labelled_console(spark, topic_root, rows=3)
    n = len(brute_force.rows(topic_root, "sensor_readings"))
    assert out.count() == n
    assert out.where("NOT startswith(text, concat(label, '> '))").count() == 0


def test_rolled_files_end_with_suffix(spark, topic_root):
    files = jobs.rolled_files(spark, topic_root).collect()
    placed = sum(1 for r in brute_force.rows(topic_root, "sensor_readings") if r["timestamp"] is not None)
    assert sum(r["lines"] for r in files) == placed
    assert all(r["file"].endswith(".log") for r in files)


def test_sensor_report_delay(spark, topic_root):
    seen = {}
    for r in brute_force.rows(topic_root, "sensor_readings"):
        seen[r["seq"]] = r
    clock, delays = None, defaultdict(list)
    for seq in sorted(seen):
        r = seen[seq]
        if clock is not None and r["id"] is not None and r["timestamp"] is not None:
            delays[r["id"]].append(max(clock - r["timestamp"], 0))
        if r["timestamp"] is not None:
            clock = r["timestamp"] if clock is None else max(clock, r["timestamp"])
    got = readings.sensor_report_delay(spark, topic_root).collect()
    assert {r["id"] for r in got} == set(delays)
    for r in got:
        v = delays[r["id"]]
        assert (r["readings"], r["late_readings"], r["max_ms"]) == (len(v), sum(1 for x in v if x > 0), max(v))
        assert brute_force.rank_ok(v, r["p50_ms"], 0.5) and brute_force.rank_ok(v, r["p95_ms"], 0.95)
