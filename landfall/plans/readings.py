"""Queries over the sensor reading stream and its lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.time import day_key, midnight_ms, zoned_day_key
from landfall.operators.routing import finite
from landfall.operators import dedup, episodes, keyed, lookup, ordered, routing
from landfall.operators.records import reading_line
from landfall.sources.tables import read_table, readings

THRESHOLD = 60.5
READING_COLS = ["seq", "id", "timestamp", "temperature"]
# First daily allow-list load of the reading jobs (UTC day); later loads follow every midnight.
FIRST_LOAD_DAY = "2025-06-01"


def _distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    return dedup.drop_replays(readings(spark, root))


def _placed(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())


def threshold_split(spark: SparkSession, root: str) -> DataFrame:
    """Every reading tagged ``side`` (temperature > 60.5, not NaN) or ``main``."""
    return routing.threshold_split(readings(spark, root), THRESHOLD).select(*READING_COLS, "route")


def side_output(spark: SparkSession, root: str) -> DataFrame:
    """The side branch of the threshold split: readings hotter than 60.5."""
    return routing.branch(threshold_split(spark, root), "side").select(*READING_COLS)


def format_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each reading as the unquoted line ``id,temperature,timestamp``."""
    return readings(spark, root).select("seq", reading_line().alias("line"))


def event_day_partition(spark: SparkSession, root: str) -> DataFrame:
    """The UTC event day ``yyyyMMdd`` of every reading with a timestamp."""
    r = readings(spark, root).where(F.col("timestamp").isNotNull())
    return r.select("seq", "timestamp", day_key("timestamp").alias("dt"))


def shanghai_day_partition(spark: SparkSession, root: str) -> DataFrame:
    """The event day ``yyyyMMdd`` of every reading with a timestamp, in Asia/Shanghai."""
    r = readings(spark, root).where(F.col("timestamp").isNotNull())
    return r.select("seq", "timestamp", zoned_day_key("timestamp", "Asia/Shanghai").alias("dt"))


def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that can be placed (non-NULL id and timestamp), with the declared types."""
    return _placed(readings(spark, root)).select(*READING_COLS)


def typed_reading_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Readings quarantined for a NULL id or NULL timestamp."""
    r = readings(spark, root)
    return r.where(F.col("id").isNull() | F.col("timestamp").isNull()).select(*READING_COLS)


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per stream position ``seq``; corrections at other positions are kept."""
    return _distinct_readings(spark, root).select("seq", "id", "timestamp", "temperature")


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, the reading with the greatest timestamp, ties broken by seq."""
    return keyed.latest_per_key(readings(spark, root)).select("id", "timestamp", "temperature", "seq")


def hot_alarm_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day, readings on the side and on the main branch."""
    r = _placed(_distinct_readings(spark, root))
    hot = routing.above_threshold(F.col("temperature"), THRESHOLD)
    return (r.groupBy("id", day_key("timestamp").alias("dt"))
            .agg(F.count(F.when(hot, 1)).alias("side"),
                 F.count(F.when(~F.coalesce(hot, F.lit(False)), 1)).alias("main")))


def sensor_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day: readings, finite readings and min/max/mean of finite temperatures."""
    r = _placed(_distinct_readings(spark, root))
    t = F.when(finite("temperature"), F.col("temperature"))
    return (r.groupBy("id", day_key("timestamp").alias("dt"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count(t).alias("finite"),
                 F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), F.avg(t).alias("avg_temp")))


def distinct_sensors_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sensors reporting on each UTC day.

    Two aggregation steps (day and sensor, then day) instead of a distinct count,
    so each step combines map-side and a busy day is spread over many tasks.
    """
    r = _placed(readings(spark, root)).select(day_key("timestamp").alias("dt"), "id")
    return r.distinct().groupBy("dt").agg(F.count(F.lit(1)).alias("sensors"))


def approx_temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Per sensor, approximate median and 95th percentile of finite temperatures.

    ``percentile_approx`` keeps a mergeable quantile summary per key, so a hot
    sensor is summarised in every task before the shuffle; the returned values are
    readings of the group with rank error at most ``1 / accuracy`` (0.1% by default,
    ten times inside a 1% bound, with summaries a tenth the size of the 0.01% setting).
    """
    r = _distinct_readings(spark, root).where(F.col("id").isNotNull() & finite("temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (r.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def alarm_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive hot readings per sensor in event-time order."""
    return episodes.alarm_episodes(_distinct_readings(spark, root), THRESHOLD)


def late_readings(spark: SparkSession, root: str, block_rows: int = 1_000_000) -> DataFrame:
    """Readings whose UTC day is before the day of the stream clock when they arrive.

    The clock before a reading is the greatest timestamp at smaller positions; it is
    computed as a blocked running max over ``seq`` so the stream-wide order never
    passes through one task.
    """
    r = _distinct_readings(spark, root)
    r = ordered.blocked_running(r, F.col("timestamp"), "max", "_clock", order=["seq"],
                                block=ordered.stream_position_block("seq", block_rows),
                                inclusive=False)
    day = F.floor(F.col("timestamp") / F.lit(86_400_000))
    clock_day = F.floor(F.col("_clock") / F.lit(86_400_000))
    late = r.where(F.col("timestamp").isNotNull() & F.col("_clock").isNotNull() & (day < clock_day))
    return late.select("seq", "id", "timestamp", day_key("timestamp").alias("dt"),
                       day_key("_clock").alias("clock_dt"))


def running_level(spark: SparkSession, root: str, block_ms: int = 60_000) -> DataFrame:
    """Per sensor, a start level plus the sum of steps so far in (timestamp, seq) order.

    The start is the sensor's stored ``temperatures.temp`` (the greatest when a
    sensor is on several rows, 0.0 when it has none or only NULL), and each finite
    reading is one step. The running sum is blocked by event time, so a sensor with
    a large share of the stream is spread over many tasks.
    """
    r = _placed(_distinct_readings(spark, root)).where(finite("temperature"))
    start = (read_table(spark, root, "temperatures").where(F.col("sensor").isNotNull())
             .groupBy("sensor").agg(F.max("temp").alias("start")))
    summed = ordered.blocked_running(r, F.col("temperature"), "sum", "_steps",
                                     order=["timestamp", "seq"],
                                     block=ordered.event_time_block("timestamp", block_ms),
                                     partition=["id"])
    start = lookup.bounded_broadcast(start, 1_000_000)
    joined = summed.join(start, summed["id"] == start["sensor"], "left")
    return joined.select("id", "seq", "timestamp", F.col("temperature").alias("step"),
                         F.coalesce(F.col("start"), F.lit(0.0)).alias("start"),
                         (F.coalesce(F.col("start"), F.lit(0.0)) + F.col("_steps")).alias("level"))


def lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """The allow-list key set: distinct non-NULL ids of ``filter_id``, as stored."""
    return lookup.distinct_keys(read_table(spark, root, "filter_id"), "id")


def allow_list(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose id equals an allow-list key exactly; list duplicates never multiply rows."""
    kept = lookup.allow_list(readings(spark, root), read_table(spark, root, "filter_id"))
    return kept.select(*READING_COLS)


def silent_allowed_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Allow-list keys for which no reading ever arrives."""
    return lookup.unused_keys(read_table(spark, root, "filter_id"), readings(spark, root))


def split_matched(spark: SparkSession, root: str) -> DataFrame:
    """Every reading flagged by whether its sensor already has a ``temperatures`` row."""
    flagged = keyed.split_matched(readings(spark, root), read_table(spark, root, "temperatures"))
    return flagged.select("seq", "id", "matched")


def allowed_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest reading of each allowed sensor: allow-list filter, then latest per key."""
    kept = lookup.allow_list(readings(spark, root), read_table(spark, root, "filter_id"))
    return keyed.latest_per_key(kept).select("id", "timestamp", "temperature", "seq")


def key_first_load(spark: SparkSession, root: str) -> DataFrame:
    """Per allow-list key, the UTC day of the first daily load that holds it."""
    loads = lookup.first_loads(read_table(spark, root, "filter_id"), FIRST_LOAD_DAY)
    return loads.select("id", day_key(F.floor(F.col("load_us") / 1000).cast("bigint")).alias("first_load"))


def refreshed_passing(readings_df: DataFrame, filter_id: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """Readings that pass the daily refreshed allow-list, judged at their stream clock.

    The clock at a reading is the greatest timestamp at positions up to its own
    (a blocked running max over ``seq``); the key set in force is the load taken at
    the UTC midnight starting the clock's day, holding every key added by then.
    """
    clocked = ordered.blocked_running(readings_df, F.col("timestamp"), "max", "_clock",
                                      order=["seq"],
                                      block=ordered.stream_position_block("seq", block_rows),
                                      inclusive=True)
    keys = lookup.keys_loaded_by(filter_id)
    passed = lookup.refreshed_allow_list(clocked, keys, midnight_ms(F.col("_clock")))
    return passed.drop("_clock")


def allow_list_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Readings kept by the allow-list loaded at start and reloaded every UTC midnight."""
    passed = refreshed_passing(readings(spark, root), read_table(spark, root, "filter_id"))
    return passed.select(*READING_COLS)



def sensor_gaps(spark: SparkSession, root: str, min_gap_ms: int = 3_600_000,
                block_ms: int = 60_000) -> DataFrame:
    """Silent periods: consecutive readings of a sensor more than ``min_gap_ms`` apart.

    After replay removal, each reading with a timestamp is paired with the sensor's
    previous reading in (timestamp, seq) order; the previous timestamp is a blocked
    running max, so a sensor holding a large share of the stream is spread over many
    tasks. Output: id, gap_start (previous timestamp), gap_end (this timestamp), gap_ms.
    """
    r = _placed(_distinct_readings(spark, root))
    prev = ordered.blocked_running(r, F.col("timestamp"), "max", "_prev", order=["timestamp", "seq"],
                                   block=ordered.event_time_block("timestamp", block_ms),
                                   partition=["id"], inclusive=False)
    gaps = prev.where(F.col("timestamp") - F.col("_prev") > F.lit(min_gap_ms))
    return gaps.select("id", F.col("_prev").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                       (F.col("timestamp") - F.col("_prev")).alias("gap_ms"))


def sensor_report_delay(spark: SparkSession, root: str, accuracy: int = 1_000,
                        block_rows: int = 1_000_000) -> DataFrame:
    """Per sensor, how far its readings trail the stream clock when they arrive.

    After replay removal, a reading's delay is the stream clock before it (the
    greatest timestamp at smaller positions, a blocked running max over ``seq``)
    minus its own timestamp, or 0 when it is not behind. Output: id, readings (with a
    clock before them), late_readings (delay above 0), approximate p50_ms and p95_ms,
    and the exact max_ms. Sensors whose late data keeps reopening old day partitions
    stand out by their high quantiles.
    """
    r = _distinct_readings(spark, root)
    clocked = ordered.blocked_running(r, F.col("timestamp"), "max", "_clock", order=["seq"],
                                      block=ordered.stream_position_block("seq", block_rows),
                                      inclusive=False)
    timed = _placed(clocked).where(F.col("_clock").isNotNull())
    delay = F.greatest(F.col("_clock") - F.col("timestamp"), F.lit(0))
    q = F.percentile_approx("delay_ms", [0.5, 0.95], accuracy)
    return (timed.withColumn("delay_ms", delay).groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("delay_ms") > 0, 1)).alias("late_readings"),
                 q.alias("_q"), F.max("delay_ms").alias("max_ms"))
            .select("id", "readings", "late_readings", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), "max_ms"))
