"""The landing jobs, parameterized: sources, roots, thresholds and zones are arguments.

Each ``*_job`` function takes a streaming (or batch) DataFrame and returns a running
``StreamingQuery``; the query functions below run a job over the tables under
``root`` into a fresh folder of the shared checkpoint root and read back what landed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall import schemas
from landfall.functions.epoch import placeable
from landfall.functions.text import file_name
from landfall.functions.time import day_key
from landfall.operators import keyed, ordered, routing
from landfall.operators.lookup import bounded_broadcast
from landfall.operators.routing import finite
from landfall.operators.records import (
    RECORD_KEY, delimited_line, reading_line, sensor_reading_text, time_records, with_line,
    with_time_field,
)
from landfall.session import run_folder
from landfall.sources import catalog
from landfall.sources.tables import (FILES_PER_BATCH, read_table, readings_stream, replayed_readings, table_path,
                                     topic_records_stream)
from landfall.streaming import rolls, sinks
from landfall.streaming.refresh import RefreshingKeys
from landfall.streaming.runner import StreamOptions, start

THRESHOLD = 60.5
MAX_BROADCAST_ROWS = 1_000_000


# Job 1: split readings at a threshold and land each branch in its own day tree.

def routed_lines(readings: DataFrame, threshold: float = THRESHOLD, tz: str = "UTC",
                 day: str = "nc_date") -> DataFrame:
    """Readings as ``route, <day>, line``: branch tag, event day and the delimited line."""
    r = routing.threshold_split(readings, threshold)
    return r.select("route", placed_day(tz).alias(day), reading_line().alias("line"),
                    (~placeable("timestamp")).alias("_unplaced"), *schemas.READING.fieldNames())


def placed_day(tz: str = "UTC") -> Column:
    """The day key of a reading, or NULL where its timestamp is missing or out of range."""
    return day_key(F.when(placeable("timestamp"), F.col("timestamp")), tz)


def route_and_land_job(stream: DataFrame, main_root: str, side_root: str, quarantine_root: str,
                       options: StreamOptions, threshold: float = THRESHOLD, tz: str = "UTC",
                       console_rows: int = 0, labels: dict[str, str] | None = None,
                       on_error: str = "quarantine", files_per_day: int | None = None) -> StreamingQuery:
    """Route readings at ``threshold`` and land ``main`` and ``side`` lines under ``nc_date=``.

    One pass of the source feeds every sink: the batch is cached once, each branch is
    written to its own root, readings without a usable timestamp go to the quarantine (or,
    with ``on_error="fail"``, stop the job before anything of the batch is written),
    and with ``console_rows`` a labelled preview of each branch is printed. With
    ``files_per_day`` each day of a batch is written by that many writers (see
    :func:`landfall.streaming.sinks.write_batch`) instead of one file per task and day.
    """
    labels = labels or {"main": "main", "side": "side"}
    routed = routed_lines(stream, threshold, tz)

    def land(branch: str, root: str):
        def sink(batch: DataFrame, batch_id: int) -> None:
            lines = batch.where(~F.col("_unplaced") & (F.col("route") == branch)).select("nc_date", "line")
            sinks.write_batch(lines, root, batch_id, ["nc_date"], fmt="text",
                              files_per_partition=files_per_day)
            if console_rows:
                sinks.console(lines, labels[branch], console_rows, "line")
        return sink

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("_unplaced")).select(*schemas.READING.fieldNames())
        sinks.write_batch(bad, quarantine_root, batch_id)

    steps = [land("main", main_root), land("side", side_root), quarantine]
    if on_error == "fail":
        steps = [fail_on(F.col("_unplaced"), "readings without a usable timestamp"), *steps[:2]]
    return start(routed, sinks.fan_out(*steps), options)


def fail_on(bad: Column, what: str) -> sinks.BatchSink:
    """A batch step that raises when any row matches ``bad``, before later steps write."""
    def check(batch: DataFrame, batch_id: int) -> None:
        if batch.where(bad).limit(1).count():
            raise ValueError(f"batch {batch_id} holds {what}")
    return check


def read_routed(spark: SparkSession, main_root: str, side_root: str) -> DataFrame:
    """Lines landed by job 1, from both trees, as ``route, nc_date, line``."""
    main = sinks.read_landed_lines(spark, main_root, ["nc_date"]).select(F.lit("main").alias("route"), "*")
    side = sinks.read_landed_lines(spark, side_root, ["nc_date"]).select(F.lit("side").alias("route"), "*")
    return main.unionByName(side)


def route_and_land(spark: SparkSession, root: str) -> DataFrame:
    """Job 1 over the readings table: land both branches, then read both trees back."""
    base = run_folder(spark, "route_and_land")
    q = route_and_land_job(readings_stream(spark, table_path(root, "sensor_readings")),
                           f"{base}/main", f"{base}/side", f"{base}/quarantine",
                           StreamOptions(f"{base}/checkpoint", available_now=True), console_rows=5)
    await_all([q])
    return read_routed(spark, f"{base}/main", f"{base}/side")


ROUTED_LINE = T.StructType([T.StructField(c, T.StringType()) for c in ("route", "nc_date", "line")])


def publish_rolls_job(stream: DataFrame, root: str, quarantine_root: str, options: StreamOptions,
                      roll_seconds: int = 300, threshold: float = THRESHOLD, tz: str = "UTC") -> StreamingQuery:
    """Route readings as job 1 does and publish their lines in rolls of ``roll_seconds`` of stream time.

    Every batch is a checkpoint; a roll spans as many as fall into it. See
    :mod:`landfall.streaming.rolls` for what readers see, and when.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        placed = batch.where(~F.col("_unplaced")).select("seq", "timestamp", *ROUTED_LINE.fieldNames())
        rolls.land_in_rolls(placed, root, batch_id, roll_seconds * 1000)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("_unplaced")).select(*schemas.READING.fieldNames())
        sinks.write_batch(bad, quarantine_root, batch_id)

    return start(routed_lines(stream, threshold, tz), sinks.fan_out(land, quarantine), options)


def publish_rolls(spark: SparkSession, root: str, roll_seconds: int = 300,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """What a downstream loader finds: every published roll with its lines for each route and day."""
    base = run_folder(spark, "publish_rolls")
    stream = replayed_readings(spark, root, f"{base}/input", max_files_per_trigger=files_per_batch)
    await_all([publish_rolls_job(stream, f"{base}/rolls", f"{base}/quarantine",
                                 StreamOptions(f"{base}/checkpoint", available_now=True), roll_seconds)])
    rolls.close_last_roll(spark, f"{base}/rolls", roll_seconds * 1000)
    return rolls.published_lines(spark, f"{base}/rolls", ROUTED_LINE).groupBy("roll", "route", "nc_date").agg(
        F.count(F.lit(1)).alias("lines"))


def daily_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landing audit of job 1: lines landed per day partition and branch."""
    return audit_routed(route_and_land(spark, root))


def audit_routed(landed: DataFrame) -> DataFrame:
    """Count landed lines per ``nc_date`` and ``route``."""
    return landed.groupBy("nc_date", "route").agg(F.count(F.lit(1)).alias("lines"))


def labelled_console(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """Both branches of the threshold split in console form ``<branch>> <line>``.

    A bounded preview is printed; the returned frame holds every labelled line.
    """
    r = routed_lines(read_table(spark, root, "sensor_readings"))
    out = r.select(F.col("route").alias("label"),
                   F.concat(F.col("route"), F.lit("> "), F.col("line")).alias("text"))
    sinks.console(out.select("text"), None, rows)
    return out


# Jobs 2 and the application log variant: land raw lines by a time field.

def land_lines_job(stream: DataFrame, root: str, quarantine_root: str, options: StreamOptions,
                   time_field: int = 0, tz: str = "UTC", table: str | None = None,
                   fmt: str = "text", on_error: str = "quarantine",
                   files_per_day: int | None = None) -> StreamingQuery:
    """Land each record's line under ``dt=`` of its time field; quarantine the rest.

    Text files end each line with CRLF, as the topic's own records do, so a lone CR or
    LF inside a line survives. Records that may hold any line break (stack traces) are
    landed with ``fmt="parquet"`` so that each reads back whole. With
    ``table`` (an external table partitioned by ``dt`` over ``root``), the
    partitions each batch writes are published to the catalogue after the write, and lines
    of a day that was compacted go where the catalogue keeps that day.
    With ``on_error="fail"`` a record with an invalid time field stops the job before
    anything of its batch is landed, instead of going to the quarantine.
    """
    lines = with_time_field(with_line(stream), time_field, tz=tz)
    spark = stream.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull()).select("dt", "line")
        days = [r.dt for r in good.select("dt").distinct().collect()] if table else []
        sinks.write_batch(good, root, batch_id, ["dt"], fmt=fmt, files_per_partition=files_per_day,
                          locations=catalog.partition_locations(spark, table, "dt", days) if table else None)
        if table:
            catalog.publish_partitions(spark, table, [{"dt": d} for d in days])

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "line", "reason")
        sinks.write_batch(bad, quarantine_root, batch_id)

    steps = [land, quarantine]
    if on_error == "fail":
        steps = [fail_on(F.col("reason").isNotNull(), "records with an invalid time field"), land]
    return start(lines, sinks.fan_out(*steps), options)


def _land_topic(spark: SparkSession, root: str, name: str, table: str | None,
                time_field: int, fmt: str = "text") -> str:
    stream = topic_records_stream(spark, table_path(root, name))
    base = run_folder(spark, f"land_{name}")
    if table:
        catalog.declare_landing_table(spark, table, f"{base}/lines")
    q = land_lines_job(stream, f"{base}/lines", f"{base}/quarantine",
                       StreamOptions(f"{base}/checkpoint", available_now=True),
                       time_field=time_field, table=table, fmt=fmt)
    await_all([q])
    return base


def land_topic_lines(spark: SparkSession, root: str) -> DataFrame:
    """Job 2: land the ad topic's lines under ``dt=`` of field 0, then read them back.

    Each batch also publishes the partitions it wrote to an external catalogue table.
    """
    base = _land_topic(spark, root, "ad_log_messages", f"ad_lines_{uuid.uuid4().hex[:8]}", 0)
    return sinks.read_landed_lines(spark, f"{base}/lines", ["dt"])


def land_app_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Land application log lines under ``dt=`` of field 1; multi-line records stay whole."""
    base = _land_topic(spark, root, "app_log_messages", None, 1, fmt="parquet")
    return read_whole_records(spark, f"{base}/lines")


def read_whole_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed records read back one per stored record.

    Line-oriented text files would split a multi-line record, so such records are
    landed as Parquet under the same ``dt=`` layout.
    """
    return sinks.read_landed(spark, root, T.StructType([
        T.StructField("line", T.StringType()), T.StructField("dt", T.StringType())]), "parquet").select("dt", "line")


def publish_partitions(spark: SparkSession, root: str, table: str = "ad_lines") -> DataFrame:
    """Land the ad topic under an external catalogue table and count lines per ``dt`` in SQL."""
    name = f"{table}_{uuid.uuid4().hex[:8]}"
    _land_topic(spark, root, "ad_log_messages", name, 0)
    return spark.sql(f"SELECT dt, count(*) AS line_count FROM {name} GROUP BY dt")


# Job 3: the topic as a five-column SQL table.

def topic_sql_job(stream: DataFrame, result_root: str, options: StreamOptions,
                  view: str = "time_records", console_rows: int = 0) -> StreamingQuery:
    """Register the parsed topic as temporary table ``view`` and stream ``SELECT *`` from it.

    The table is append-only: each micro-batch's rows are emitted once (written below
    ``result_root`` per batch) and, with ``console_rows``, previewed on the console.
    """
    spark = stream.sparkSession
    time_records(with_line(stream)).createOrReplaceTempView(view)
    table = spark.sql(f"SELECT * FROM {view}")
    table.printSchema()

    def emit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, result_root, batch_id, options=sinks.SMALL_PARQUET)
        if console_rows:
            sinks.console(batch, None, console_rows)

    return start(table, emit, options)


def topic_sql(spark: SparkSession, root: str) -> DataFrame:
    """Job 3 over the ad topic: the rows ``SELECT * FROM time_records`` emits."""
    base = _run_topic_sql(spark, root)
    return sinks.read_landed(spark, f"{base}/result", T.StructType(
        schemas.TIME_RECORDS.fields + [T.StructField(sinks.BATCH_COLUMN, T.LongType())])) \
        .drop(sinks.BATCH_COLUMN)


def _run_topic_sql(spark: SparkSession, root: str) -> str:
    stream = topic_records_stream(spark, table_path(root, "ad_log_messages"))
    base = run_folder(spark, "topic_sql")
    q = topic_sql_job(stream, f"{base}/result", StreamOptions(f"{base}/checkpoint", available_now=True),
                      console_rows=5)
    await_all([q])
    return base


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export ``time_records`` as comma-joined lines into one file at a new path; read it back."""
    base = _run_topic_sql(spark, root)
    records = sinks.read_landed(spark, f"{base}/result", T.StructType(
        schemas.TIME_RECORDS.fields + [T.StructField(sinks.BATCH_COLUMN, T.LongType())]))
    target = f"{base}/export"
    sinks.export_single_file(records.select(delimited_line(schemas.TIME_RECORDS.fieldNames()).alias("line")),
                             target, stored=True)
    return spark.read.schema("line STRING").option("lineSep", sinks.LINE_END).text(target)


# Job 4: archive typed readings as text records.

def archive_job(stream: DataFrame, root: str, quarantine_root: str, options: StreamOptions,
                tz: str = "UTC", suffix: str = "log") -> StreamingQuery:
    """Archive every reading as ``SensorReading(...)`` under ``dt=`` in files ending ``.suffix``."""
    lines = stream.select(placed_day(tz).alias("dt"), sensor_reading_text().alias("line"),
                          *schemas.READING.fieldNames())

    def land(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.where(placeable("timestamp")).select("dt", "line"),
                          root, batch_id, ["dt"], fmt="text", suffix=suffix)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.where(~placeable("timestamp")).select(*schemas.READING.fieldNames()),
                          quarantine_root, batch_id)

    return start(lines, sinks.fan_out(land, quarantine), options)


def archive_readings(spark: SparkSession, root: str) -> DataFrame:
    """Job 4 over the readings table, read back as ``dt, line``."""
    base = run_folder(spark, "archive_readings")
    q = archive_job(readings_stream(spark, table_path(root, "sensor_readings")), f"{base}/archive",
                    f"{base}/quarantine", StreamOptions(f"{base}/checkpoint", available_now=True))
    await_all([q])
    return sinks.read_landed_lines(spark, f"{base}/archive", ["dt"])


def rolled_files(spark: SparkSession, root: str, roll_seconds: int = 60, suffix: str = "log") -> DataFrame:
    """Files landed by the archive job, one row per file: day, file name and line count.

    The roll interval is the trigger interval, so each micro-batch starts new files;
    here the readings are drained at once, giving one roll per day directory.
    """
    base = run_folder(spark, "rolled_files")
    q = archive_job(readings_stream(spark, table_path(root, "sensor_readings")), f"{base}/archive",
                    f"{base}/quarantine",
                    StreamOptions(f"{base}/checkpoint", roll_seconds=roll_seconds, available_now=True),
                    suffix=suffix)
    await_all([q])
    landed = sinks.read_landed_lines(spark, f"{base}/archive", ["dt"])
    name = file_name(F.input_file_name())
    return (landed.withColumn("file", name).groupBy("dt", "file").agg(F.count(F.lit(1)).alias("lines")))


# Keyed state over the stream.

def latest_state_job(stream: DataFrame, updates_root: str, options: StreamOptions) -> StreamingQuery:
    """Keep the latest reading per sensor as streaming state, landing changed keys each batch.

    The state is a ``max`` over ``(timestamp, seq, temperature)`` per id in update
    mode: one row per key, kept in the checkpoint across restarts. Each batch writes
    the keys it changed; the table of latest values is the newest row per key.
    """
    latest = keyed.latest_per_key(stream)
    opts = StreamOptions(options.checkpoint, options.roll_seconds, options.available_now,
                         options.name, "update")
    return start(latest, lambda b, i: sinks.write_batch(b, updates_root, i), opts)


def read_latest_state(spark: SparkSession, updates_root: str) -> DataFrame:
    """The current latest value per sensor from the landed update batches."""
    schema = T.StructType(schemas.READING.fields + [T.StructField(sinks.BATCH_COLUMN, T.LongType())])
    updates = sinks.read_landed(spark, updates_root, schema)
    return keyed.latest_per_key(updates).select("id", "timestamp", "temperature", "seq")


def stream_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest value per sensor maintained as streaming state over the readings stream."""
    base = run_folder(spark, "stream_latest_per_key")
    q = latest_state_job(readings_stream(spark, table_path(root, "sensor_readings")),
                         f"{base}/updates", StreamOptions(f"{base}/checkpoint", available_now=True))
    await_all([q])
    return read_latest_state(spark, f"{base}/updates")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries to end and raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


# Running level over the stream: start value plus steps, carried across micro-batches.

LEVEL_STATE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("level", T.DoubleType()),
])
LEVEL_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("step", T.DoubleType()),
    T.StructField("level", T.DoubleType()), T.StructField(sinks.BATCH_COLUMN, T.LongType()),
])


def running_level_job(stream: DataFrame, start_levels: DataFrame, state_root: str, out_root: str,
                      options: StreamOptions, block_ms: int = 60_000) -> StreamingQuery:
    """Per sensor, the start level plus the sum of finite readings so far, over a stream.

    ``start_levels`` holds ``sensor, start``. Within a micro-batch, steps are summed in
    (timestamp, seq) order with a blocked running sum. Each batch stores the level of
    every sensor so far under ``state_root`` and starts from what the batch before it
    stored, so a replayed batch recomputes exactly what it wrote before and no batch
    reads older history. Steps of later batches follow arrival order.
    """
    spark = stream.sparkSession
    stored: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        number = sinks.output_batch(spark, batch_id)
        steps = (batch
                 .where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & finite("temperature")))
        before = f"{state_root}/{number - 1}"
        levels = (spark.read.schema(LEVEL_STATE).parquet(before) if sinks.path_exists(spark, before)
                  else spark.createDataFrame([], LEVEL_STATE))
        carried = levels.withColumnRenamed("level", "_carried")
        summed = ordered.blocked_running(steps, F.col("temperature"), "sum", "_steps",
                                         order=["timestamp", "seq"],
                                         block=ordered.event_time_block("timestamp", block_ms),
                                         partition=["id"])
        # One row per sensor on the right: broadcast when bounded, so a hot sensor's
        # steps are not gathered into one join task.
        starts = start_levels.select(F.col("sensor").alias("id"), F.col("start"))
        base = (summed.join(bounded_broadcast(carried, MAX_BROADCAST_ROWS), "id", "left")
                .join(bounded_broadcast(starts, MAX_BROADCAST_ROWS), "id", "left"))
        origin = F.coalesce(F.col("_carried"), F.col("start"), F.lit(0.0))
        rows = base.select("id", "seq", "timestamp", F.col("temperature").alias("step"),
                           (origin + F.col("_steps")).alias("level")).persist()
        try:
            sinks.write_batch(rows, out_root, batch_id)
            reached = rows.groupBy("id").agg(
                F.max_by("level", F.struct("timestamp", "seq")).alias("level"))
            (carried.join(reached, "id", "full").select("id", F.coalesce("level", "_carried").alias("level"))
             .write.mode("overwrite").parquet(f"{state_root}/{number}"))
            stored.append(f"{state_root}/{number}")
            if len(stored) > 2:
                sinks.remove_own(spark, stored.pop(0))
        finally:
            rows.unpersist()

    # Keyed state remembers the positions seen, so a reading replayed in a later batch counts once.
    return start(stream.dropDuplicates(["seq"]), sinks.fan_out(apply), options)


def running_level_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The running level maintained over the readings stream, read back from its output.

    The readings are replayed in event-time order, in which levels are defined.
    """
    base = run_folder(spark, "running_level_stream")
    start_levels = (read_table(spark, root, "temperatures").where(F.col("sensor").isNotNull())
                    .groupBy("sensor").agg(F.max("temp").alias("start")))
    stream = replayed_readings(spark, root, f"{base}/input", ("timestamp", "seq"), files_per_batch)
    q = running_level_job(stream, start_levels,
                          f"{base}/levels", f"{base}/out", StreamOptions(f"{base}/checkpoint", available_now=True))
    await_all([q])
    return sinks.read_landed(spark, f"{base}/out", LEVEL_OUT).drop(sinks.BATCH_COLUMN)


# The allow-list filter alone: readings judged against daily refreshed key snapshots.

def allow_list_refresh_job(stream: DataFrame, load_keys, state_root: str, out_root: str,
                           options: StreamOptions, mode: str = "accumulate") -> StreamingQuery:
    """Keep readings whose id is in the key snapshot in force at their stream clock.

    ``load_keys()`` returns the current key table (``id, added_at``). Keys are loaded
    when the job starts (it fails if they cannot be), reloaded when the stream clock
    enters a new UTC day, and recorded per batch so a replayed batch sees the same keys.
    """
    keys = RefreshingKeys(stream.sparkSession, load_keys, state_root, mode=mode)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(keys.passing(batch, batch_id).select(*schemas.READING.fieldNames()),
                          out_root, batch_id)

    return start(stream, sinks.fan_out(apply), options)


def allow_list_refresh_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The reading stream filtered by the daily refreshed allow-list ``filter_id``, read back."""
    base = run_folder(spark, "allow_list_refresh")
    q = allow_list_refresh_job(replayed_readings(spark, root, f"{base}/input", max_files_per_trigger=files_per_batch),
                               lambda: read_table(spark, root, "filter_id").select("id", "added_at"),
                               f"{base}/keys", f"{base}/out",
                               StreamOptions(f"{base}/checkpoint", available_now=True))
    await_all([q])
    schema = T.StructType(schemas.READING.fields + [T.StructField(sinks.BATCH_COLUMN, T.LongType())])
    return sinks.read_landed(spark, f"{base}/out", schema).select("seq", "id", "timestamp", "temperature")
