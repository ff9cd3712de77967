"""Stream jobs: batch equals stream, replays, restarts, export refusal, catalogue, database."""

import datetime
import os
import time
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from landfall.plans import jobs, readings
from landfall.schemas import READING, TEMPERATURES
from landfall.sources import catalog
from landfall.sources.tables import readings_stream
from landfall.streaming import sinks
from landfall.streaming.runner import StreamOptions, stop_after_batches

DAY = 86_400_000
T0 = 1748736000000  # 2025-06-01T00:00:00Z


def reading_rows():
    rows = []
    for i in range(60):
        t = [55.0, 61.0, 60.5, float("nan"), None, float("inf")][i % 6]
        ts = T0 + i * 3_600_000 if i % 11 else None
        rows.append((f"sensor_{i % 4}", ts, t, i))
    rows.append(("sensor_1", T0 - 5 * DAY, 70.0, 60))
    rows.append(("sensor_1", T0 - 5 * DAY, 70.0, 60))
    return rows


def stream_input(spark, folder, rows, parts=4):
    """Write ``rows`` as ``parts`` files, one after another in seq order, so the stream reads them in order."""
    df = spark.createDataFrame(rows, READING)
    bounds = sorted({r[3] for r in rows})
    step = max(1, len(bounds) // parts)
    cuts = bounds[::step][1:parts] + [None]
    low = None
    for high in cuts:
        part = df
        if low is not None:
            part = part.where(F.col("seq") >= low)
        if high is not None:
            part = part.where(F.col("seq") < high)
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
        low = high
    return folder


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    rows = reading_rows()
    path = stream_input(spark, f"{scratch}/in", rows)
    batch = jobs.routed_lines(spark.createDataFrame(rows, READING)).where(F.col("timestamp").isNotNull())
    want = sorted_rows(batch.select("route", "nc_date", "line"))

    ck = f"{scratch}/ck"
    first = jobs.route_and_land_job(readings_stream(spark, path, 1), f"{scratch}/main", f"{scratch}/side",
                                    f"{scratch}/q", StreamOptions(ck, available_now=True))
    stop_after_batches(first, 1)
    first.awaitTermination()
    second = jobs.route_and_land_job(readings_stream(spark, path, 1), f"{scratch}/main", f"{scratch}/side",
                                     f"{scratch}/q", StreamOptions(ck, available_now=True))
    jobs.await_all([second])
    got = sorted_rows(jobs.read_routed(spark, f"{scratch}/main", f"{scratch}/side"))
    assert got == want
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() == sum(1 for r in rows if r[1] is None)


def test_replayed_batch_lands_once(spark, scratch):
    df = spark.createDataFrame([("20250601", "a"), ("20250602", "b")], "dt string, line string")
    sinks.write_batch(df, scratch, 0, ["dt"], fmt="text")
    sinks.write_batch(df, scratch, 0, ["dt"], fmt="text")
    sinks.write_batch(df.limit(1), scratch, 1, ["dt"], fmt="text")
    got = sorted_rows(sinks.read_landed_lines(spark, scratch, ["dt"]))
    assert got == [("20250601", "a"), ("20250601", "a"), ("20250602", "b")]


def test_text_lines_keep_inner_line_breaks(spark, scratch):
    rows = [("20250601", line) for line in ("", "#x", "a\nb", "a\rb", "c\r", "d\n")]
    df = spark.createDataFrame(rows, "dt string, line string")
    sinks.write_batch(df, f"{scratch}/plain", 0, ["dt"], fmt="text")
    sinks.write_batch(df, f"{scratch}/suffix", 0, ["dt"], fmt="text", suffix="log")
    assert sorted_rows(sinks.read_landed_lines(spark, f"{scratch}/plain", ["dt"])) == rows
    assert sorted_rows(sinks.read_landed_lines(spark, f"{scratch}/suffix", ["dt"])) == rows


def test_suffix_files_hold_lines_unchanged(spark, scratch):
    lines = ["SensorReading(a,1,2.0)", "x \"quoted\", y", " lead", "trail ", "semi;colon"]
    df = spark.createDataFrame([("20250601", v) for v in lines], "dt string, line string")
    sinks.write_batch(df, scratch, 0, ["dt"], fmt="text", suffix="log")
    files = [f for _, _, fs in os.walk(scratch) for f in fs if f.startswith("part-")]
    assert files and all(f.endswith(".log") for f in files)
    assert sorted(r[1] for r in sinks.read_landed_lines(spark, scratch, ["dt"]).collect()) == sorted(lines)


def test_export_writes_one_file_and_refuses_existing_path(spark, scratch):
    target = f"{scratch}/export"
    df = spark.range(100).select(F.col("id").cast("string").alias("line")).repartition(4)
    sinks.export_single_file(df, target)
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        sinks.export_single_file(df, target)
    assert sorted(os.listdir(target)) == before
    assert spark.read.text(target).count() == 100


def test_export_of_stored_rows_sends_no_row_through_a_shuffle(spark, scratch):
    rows = spark.range(100).select(F.col("id").cast("string").alias("line"))
    rows.repartition(4).write.options(**sinks.SMALL_PARQUET).parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("export", "stored rows")
    try:
        sinks.export_single_file(stored, f"{scratch}/export", stored=True)
        jobs = tracker.getJobIdsForGroup("export")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [tracker.getStageInfo(s).numTasks for j in jobs for s in tracker.getJobInfo(j).stageIds] == [1]
    assert len([f for f in os.listdir(f"{scratch}/export") if f.startswith("part-")]) == 1
    assert spark.read.text(f"{scratch}/export").exceptAll(rows.toDF("value")).count() == 0
    assert spark.read.text(f"{scratch}/export").count() == 100


def test_partitions_are_invisible_until_published(spark, scratch):
    name = f"lines_{uuid.uuid4().hex[:8]}"
    root = f"{scratch}/lines"
    df = spark.createDataFrame([("20250601", "a"), ("20250602", "b")], "dt string, line string")
    sinks.write_batch(df, root, 0, ["dt"], fmt="text")
    catalog.declare_landing_table(spark, name, root)
    assert spark.table(name).count() == 0
    catalog.publish_partitions(spark, name, [{"dt": "20250601"}, {"dt": "20250602"}])
    catalog.publish_partitions(spark, name, [{"dt": "20250601"}])
    got = spark.sql(f"SELECT dt, count(*) AS n FROM {name} GROUP BY dt").collect()
    assert sorted(tuple(r) for r in got) == [("20250601", 1), ("20250602", 1)]
    assert dict(spark.table(name).dtypes)["dt"] == "string"


def test_temperature_schema_declared():
    assert [f.name for f in TEMPERATURES.fields] == ["sensor", "temp"]


def test_spread_files_keep_every_line(spark, scratch):
    df = spark.createDataFrame([("20250601", f"l{i}") for i in range(50)], "dt string, line string")
    # Adaptive execution would merge such a tiny shuffle into one partition; a busy day is not tiny.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_batch(df, scratch, 0, ["dt"], fmt="text", files_per_partition=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [f for _, _, fs in os.walk(scratch) for f in fs if f.startswith("part-") and not f.endswith(".crc")]
    assert len(files) > 1
    assert sorted(r[1] for r in sinks.read_landed_lines(spark, scratch, ["dt"]).collect()) == sorted(
        f"l{i}" for i in range(50))


def test_stream_running_level_equals_batch_on_ordered_input(spark, scratch):
    rows = [(f"s{i % 3}", T0 + i * 1000, float(i % 7) if i % 5 else None, i) for i in range(40)]
    path = stream_input(spark, f"{scratch}/in", rows)
    start = spark.createDataFrame([("s0", 10.0), ("s1", None)], "sensor string, start double")
    ck = f"{scratch}/ck"
    first = jobs.running_level_job(readings_stream(spark, path, 1), start, f"{scratch}/lv", f"{scratch}/out",
                                   StreamOptions(ck, available_now=True))
    stop_after_batches(first, 1)
    first.awaitTermination()
    second = jobs.running_level_job(readings_stream(spark, path, 1), start, f"{scratch}/lv", f"{scratch}/out",
                                    StreamOptions(ck, available_now=True))
    jobs.await_all([second])
    got = {r["seq"]: r["level"] for r in sinks.read_landed(spark, f"{scratch}/out", jobs.LEVEL_OUT).collect()}
    want, level = {}, {"s0": 10.0}
    for sid, ts, t, seq in rows:
        if t is not None:
            level[sid] = level.get(sid, 0.0) + t
            want[seq] = level[sid]
    assert got == want


def test_recover_partitions_registers_all_landed_days(spark, scratch):
    name = f"lines_{uuid.uuid4().hex[:8]}"
    root = f"{scratch}/lines"
    df = spark.createDataFrame([("20250601", "a"), ("20250602", "b")], "dt string, line string")
    sinks.write_batch(df, root, 3, ["dt"], fmt="text")
    catalog.declare_landing_table(spark, name, root)
    catalog.recover_partitions(spark, name)
    assert spark.table(name).count() == 2


def test_topic_landing_stream_equals_batch(spark, scratch):
    from landfall.operators.records import with_line, with_time_field
    from landfall.schemas import TOPIC_RECORD
    from landfall.sources.tables import topic_records_stream
    import datetime
    ts = datetime.datetime(2025, 6, 1, tzinfo=datetime.timezone.utc)
    # Made-up payloads for the test: good lines, a late one, bad time fields, bad bytes.
    payloads = [b"1748736025590 1 2 c 0\r\n", b"1748649600000 1 2 c 1\n", b"", b" 1 2 c 0",
                b"abc 1 2", b"99999999999999999999 x", b"1748736025 1 2 \xff 0", b"1748736025590 'a b' 2 c 0"]
    rows = [(None, p, "ads", 0, i, ts, 1) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    folder = f"{scratch}/in"
    for i in range(0, len(rows), 3):
        df.where((F.col("offset") >= i) & (F.col("offset") < i + 3)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    q = jobs.land_lines_job(topic_records_stream(spark, folder, 1), f"{scratch}/lines", f"{scratch}/q",
                            StreamOptions(f"{scratch}/ck", available_now=True))
    jobs.await_all([q])
    batch = with_time_field(with_line(df), 0).where("reason IS NULL").select("dt", "line")
    assert sorted_rows(sinks.read_landed_lines(spark, f"{scratch}/lines", ["dt"])) == sorted_rows(batch)
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["", "not_a_number", "not_a_number", "out_of_range"]


def test_append_to_table_batch_and_stream(spark, scratch):
    batch_table, stream_table = (f"readings_{uuid.uuid4().hex[:8]}" for _ in range(2))
    for name in (batch_table, stream_table):
        spark.sql(f"CREATE TABLE {name} (id STRING, timestamp BIGINT, temperature DOUBLE, seq BIGINT) "
                  "USING parquet")
    rows = reading_rows()
    sinks.append_to_table(spark.createDataFrame(rows[:5], READING), batch_table)
    sinks.append_to_table(spark.createDataFrame(rows[5:9], READING), batch_table)
    path = stream_input(spark, f"{scratch}/in", rows, parts=2)
    q = sinks.append_to_table(readings_stream(spark, path), stream_table, f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    spark.catalog.refreshTable(stream_table)
    assert spark.table(batch_table).count() == 9
    assert spark.table(stream_table).count() == len(rows)


def test_console_stream_prints_labelled_lines(spark, scratch):
    path = stream_input(spark, f"{scratch}/in", reading_rows(), parts=1)
    routed = jobs.routed_lines(readings_stream(spark, path))
    q = sinks.console_stream(routed, f"{scratch}/ck", "main", rows=2, column="line")
    q.processAllAvailable()
    q.stop()
    assert q.lastProgress["numInputRows"] == len(reading_rows())


def test_fail_mode_stops_before_landing(spark, scratch):
    rows = [("s", T0, 1.0, 0), ("s", None, 2.0, 1)]
    path = stream_input(spark, f"{scratch}/in", rows, parts=1)
    q = jobs.route_and_land_job(readings_stream(spark, path), f"{scratch}/main", f"{scratch}/side",
                                f"{scratch}/q", StreamOptions(f"{scratch}/ck", available_now=True), on_error="fail")
    with pytest.raises(Exception, match="without a usable timestamp"):
        jobs.await_all([q])
    assert not sinks.path_exists(spark, f"{scratch}/main")


def test_console_helpers_label_and_bound_output(spark, capsys):
    df = spark.createDataFrame([(f"l{i}",) for i in range(30)], "line string")
    sinks.console(df, "side", rows=3, column="line")
    printed = capsys.readouterr().out
    assert "side> l0" in printed and "only showing top 3 rows" in printed
    labelled = sinks.labelled(df, "main", "line")
    assert labelled.columns == ["label", "text"] and labelled.where("text = 'main> l29'").count() == 1


def test_landing_job_spreads_a_day_over_writers(spark, scratch):
    rows = [("s", T0 + i, 1.0, i) for i in range(40)]
    path = stream_input(spark, f"{scratch}/in", rows, parts=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        q = jobs.route_and_land_job(readings_stream(spark, path), f"{scratch}/main", f"{scratch}/side",
                                    f"{scratch}/q", StreamOptions(f"{scratch}/ck", available_now=True),
                                    files_per_day=4)
        jobs.await_all([q])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [f for _, _, fs in os.walk(f"{scratch}/main") for f in fs if f.startswith("part-") and not f.endswith(".crc")]
    assert len(files) > 1
    assert jobs.read_routed(spark, f"{scratch}/main", f"{scratch}/side").count() == 40


def test_an_empty_branch_reads_back_as_no_rows(spark, scratch):
    rows = [("s", T0 + i, 1.0, i) for i in range(5)]
    path = stream_input(spark, f"{scratch}/in", rows, parts=1)
    q = jobs.route_and_land_job(readings_stream(spark, path), f"{scratch}/main", f"{scratch}/side",
                                f"{scratch}/q", StreamOptions(f"{scratch}/ck", available_now=True))
    jobs.await_all([q])
    landed = jobs.read_routed(spark, f"{scratch}/main", f"{scratch}/side")
    assert sorted(r["route"] for r in landed.collect()) == ["main"] * 5
    assert sinks.read_landed(spark, f"{scratch}/q", jobs.LEVEL_OUT).count() == 0


def test_table_stored_as_folder_streams_like_one_file(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{root}/sensor_readings.parquet").repartition(3).write.parquet(
        f"{scratch}/sensor_readings.parquet")
    folder, file = (Counter(tuple(r) for r in jobs.route_and_land(spark, r).collect()) for r in (scratch, root))
    assert folder == file and folder


def archive_once(spark, rows, root, checkpoint):
    source = f"{checkpoint}-source"
    spark.createDataFrame(rows, READING).coalesce(1).write.mode("append").parquet(source)
    jobs.archive_job(readings_stream(spark, source), root, f"{checkpoint}-bad",
                     StreamOptions(checkpoint, available_now=True)).awaitTermination()


def test_new_checkpoint_keeps_lines_landed_before(spark, scratch):
    for i, name in enumerate("ab"):
        archive_once(spark, [(name, 1_748_736_000_000, 1.0, i)], f"{scratch}/out", f"{scratch}/ck-{name}")
    lines = [r["line"] for r in sinks.read_landed_lines(spark, f"{scratch}/out").collect()]
    assert sorted(x.partition(",")[0] for x in lines) == ["SensorReading(a", "SensorReading(b"]


def test_order_of_files_does_not_change_results(spark, scratch):
    rows = [(f"s{i % 3}", T0 + (i - 30 * (i % 7 == 0)) * 3_600_000, float(i), i) for i in range(120)]
    for part in (2, 0, 3, 1):
        spark.createDataFrame(rows[30 * part:30 * part + 30], READING).coalesce(1).write.mode("append").parquet(
            f"{scratch}/sensor_readings.parquet")
        time.sleep(0.05)
    keys = [(f"s{i}", datetime.datetime(2025, 6, 1 + i, 12, tzinfo=datetime.timezone.utc)) for i in range(3)]
    spark.createDataFrame(keys, "id string, added_at timestamp").write.parquet(f"{scratch}/filter_id.parquet")
    spark.createDataFrame([("s0", 10.0)], TEMPERATURES).write.parquet(f"{scratch}/temperatures.parquet")
    # Adaptive execution would merge such a small table into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        passed = sorted_rows(jobs.allow_list_refresh_stream(spark, scratch, 1).select("seq"))
        levels = {r.seq: r.level for r in jobs.running_level_stream(spark, scratch, 1).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert passed == sorted_rows(readings.allow_list_refresh(spark, scratch).select("seq")) and passed
    want, level = {}, {"s0": 10.0}
    for name, _, step, seq in sorted(rows, key=lambda r: (r[1], r[3])):
        want[seq] = level[name] = level.get(name, 0.0) + step
    assert levels == want


def test_running_level_counts_a_replay_in_a_later_batch_once(spark, scratch):
    source = f"{scratch}/source"
    levels = spark.createDataFrame([], "sensor string, start double")
    for seqs in ((1, 2), (2, 3)):
        spark.createDataFrame([("a", 1000 * s, float(s), s) for s in seqs], READING).coalesce(1).write.mode(
            "append").parquet(source)
        jobs.running_level_job(readings_stream(spark, source), levels, f"{scratch}/state", f"{scratch}/out",
                               StreamOptions(f"{scratch}/ck", available_now=True)).awaitTermination()
    assert sorted(r["level"] for r in spark.read.parquet(f"{scratch}/out").collect()) == [1.0, 3.0, 6.0]


def test_console_prints_every_row(spark, capsys):
    sinks.console(spark.range(50), rows=None)
    assert capsys.readouterr().out.split() == [str(i) for i in range(50)]


def test_replay_moves_only_what_an_interrupted_landing_left(spark, scratch):
    df = spark.createDataFrame([("20250601", "a"), ("20250602", "b")], "dt string, line string")
    df.write.partitionBy("dt").option("lineSep", sinks.LINE_END).text(f"{scratch}/{sinks.STAGING}/0")
    os.makedirs(f"{scratch}/dt=20250601")
    for name in os.listdir(f"{scratch}/{sinks.STAGING}/0/dt=20250601"):
        os.rename(f"{scratch}/{sinks.STAGING}/0/dt=20250601/{name}", f"{scratch}/dt=20250601/{name}")
    sinks.write_batch(df, scratch, 0, ["dt"], fmt="text")
    assert sorted_rows(sinks.read_landed_lines(spark, scratch, ["dt"])) == [("20250601", "a"), ("20250602", "b")]


def test_readings_without_a_day_are_quarantined(spark, scratch):
    rows = [("a", T0, 1.0, 0), ("b", 2**63 - 1, 1.0, 1), ("c", 253402300800000, 1.0, 2), ("d", None, 1.0, 3)]
    path = stream_input(spark, f"{scratch}/in", rows, parts=1)
    for name, job in (("route", lambda *a: jobs.route_and_land_job(a[0], a[1], f"{scratch}/side", *a[2:])),
                      ("archive", jobs.archive_job)):
        jobs.await_all([job(readings_stream(spark, path), f"{scratch}/{name}", f"{scratch}/{name}-bad",
                            StreamOptions(f"{scratch}/{name}-ck", available_now=True))])
        day = "nc_date" if name == "route" else "dt"
        assert sinks.read_landed_lines(spark, f"{scratch}/{name}", [day]).count() == 1
        assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/{name}-bad").collect()) == ["b", "c", "d"]


def test_running_level_carries_sensors_that_pause(spark, scratch):
    source = f"{scratch}/source"
    levels = spark.createDataFrame([("a", 10.0)], "sensor string, start double")
    for seq, name in enumerate("abbba"):
        spark.createDataFrame([(name, 1000 * seq, 1.0, seq)], READING).coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.05)
    jobs.running_level_job(readings_stream(spark, source, 1), levels, f"{scratch}/state", f"{scratch}/out",
                           StreamOptions(f"{scratch}/ck", available_now=True)).awaitTermination()
    got = {r["seq"]: r["level"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {0: 11.0, 1: 1.0, 2: 2.0, 3: 3.0, 4: 12.0}
    assert len(os.listdir(f"{scratch}/state")) == 2
