"""Queries over the two message topics: decoding, time fields, parsing and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import field, nth_field
from landfall.functions.time import day_key, instant_ms, zoned_day_key, zoned_hour_key
from landfall.operators import dedup
from landfall.operators.records import (
    RECORD_KEY, ad_data, rejected, time_record_rejects, time_records, valid_times, with_line,
    with_text, with_time_field,
)
from landfall.sources import catalog
from landfall.sources.tables import topic_records

AD_TOPIC = "ad_log_messages"
APP_TOPIC = "app_log_messages"
# Position of the epoch-millisecond field in each topic's lines.
TIME_FIELD = {AD_TOPIC: 0, APP_TOPIC: 1}
LATE_AFTER_MS = 3_600_000


def _lines(spark: SparkSession, root: str, name: str = AD_TOPIC) -> DataFrame:
    return with_line(topic_records(spark, root, name))


def _timed(spark: SparkSession, root: str, name: str = AD_TOPIC) -> DataFrame:
    return with_time_field(_lines(spark, root, name), TIME_FIELD[name])


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each ad payload decoded from UTF-8, invalid bytes replaced by U+FFFD."""
    return with_text(topic_records(spark, root, AD_TOPIC)).select(*RECORD_KEY, "text")


def nth_token(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Field ``n`` of each ad line split at single spaces, quotes not honoured."""
    return _lines(spark, root).select(*RECORD_KEY, nth_field(F.col("line"), n).alias("token"))


def first_token_day(spark: SparkSession, root: str) -> DataFrame:
    """The ``dt`` partition of each ad record from field 0 as epoch ms, NULL if invalid."""
    return _timed(spark, root).select(*RECORD_KEY, "dt")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ad records whose time field cannot give a day partition, with the reason."""
    return rejected(_timed(spark, root), "reason", ["line", "reason"], keep=tuple(RECORD_KEY))


def time_records_of(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``time_records`` table over topic records: five string fields per accepted line."""
    return time_records(with_line(records), keep=keep)


def parse_time_records(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted ad line as ``timestamp, record1..record4``, keyed by its record."""
    return time_records_of(topic_records(spark, root, AD_TOPIC), keep=tuple(RECORD_KEY))


def parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Ad lines the five-field parse rejects, with ``''``, ``bad_quote`` or ``field_count``."""
    return time_record_rejects(_lines(spark, root), keep=tuple(RECORD_KEY))


def describe_time_records(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the ``time_records`` table over the ad topic: position, name and type."""
    table = time_records_of(topic_records(spark, root, AD_TOPIC))
    rows = catalog.describe(table)
    return spark.createDataFrame(rows, "position INT, name STRING, type STRING")


def parse_ad_data(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ad records typed as ``aId, tId, clientId, actionType, time``."""
    return ad_data(parse_time_records(spark, root), keep=tuple(RECORD_KEY))


def _ad_days(spark: SparkSession, root: str) -> DataFrame:
    return parse_ad_data(spark, root).withColumn("dt", day_key("time"))


def ad_actions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Ad events per UTC event day, ad and action type."""
    return (_ad_days(spark, root).groupBy("dt", "aId", "actionType")
            .agg(F.count(F.lit(1)).alias("events")))


def top_ads_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` ads with most events per UTC event day, ties to the smaller aId.

    Counts are aggregated first; the ranking filter lets Spark keep only the top
    ``k`` per day in each task before the shuffle (window group limit).
    """
    counts = _ad_days(spark, root).groupBy("dt", "aId").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("dt").orderBy(F.col("events").desc(), F.col("aId").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("dt", F.col("rank").cast("int"), "aId", "events")


def approx_distinct_clients(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct clients per ad and UTC event day.

    A mergeable theta sketch per group (about 1.6% standard error at ``lg_k=12``), which
    is exact while a group has fewer clients than the sketch has entries. The client id is prefixed
    before hashing so that the empty string counts as a client.
    """
    d = _ad_days(spark, root)
    sketch = F.theta_sketch_agg(F.concat(F.lit("c:"), F.col("clientId")), lg_k)
    return (d.groupBy("dt", "aId").agg(F.theta_sketch_estimate(sketch).alias("clients")))


def _valid(spark: SparkSession, root: str, name: str = AD_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    return valid_times(_lines(spark, root, name), TIME_FIELD[name], keep=keep)


def _lags(spark: SparkSession, root: str) -> DataFrame:
    t = _valid(spark, root, keep=("timestamp",))
    return t.withColumn("append_ms", instant_ms("timestamp")) \
        .withColumn("lag_ms", F.col("append_ms") - F.col("event_ms"))


def ad_lateness_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: records, records more than an hour late, and the largest delay."""
    return (_lags(spark, root).groupBy("dt")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("lag_ms") > LATE_AFTER_MS, 1)).alias("late_records"),
                 F.max("lag_ms").alias("max_lag_ms")))


def ingest_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Per UTC append day: approximate 50th, 95th and 99th percentile of ingestion delay."""
    lags = _lags(spark, root).withColumn("day", day_key("append_ms"))
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy("day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("day", "records", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per topic and reason across both log topics."""
    parts = [rejected(_timed(spark, root, name), "reason", ["reason"], keep=("topic",))
             for name in (AD_TOPIC, APP_TOPIC)]
    both = parts[0].unionByName(parts[1])
    return both.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def app_log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed application log lines per event day, host and upper-cased level."""
    t = _valid(spark, root, APP_TOPIC, keep=("line",))
    return (t.groupBy("dt", field(F.col("line"), 0).alias("host"),
                      F.upper(field(F.col("line"), 2)).alias("level"))
            .agg(F.count(F.lit(1)).alias("lines")))


def ingest_hour_shanghai(spark: SparkSession, root: str) -> DataFrame:
    """Each ad record's append hour ``yyyy-MM-dd--HH`` in Asia/Shanghai."""
    r = topic_records(spark, root, AD_TOPIC)
    return r.select(*RECORD_KEY, zoned_hour_key(instant_ms("timestamp"), "Asia/Shanghai").alias("bucket"))


def ingest_day_shanghai(spark: SparkSession, root: str) -> DataFrame:
    """Each ad record's append day ``yyyyMMdd`` in Asia/Shanghai."""
    r = topic_records(spark, root, AD_TOPIC)
    return r.select(*RECORD_KEY, zoned_day_key(instant_ms("timestamp"), "Asia/Shanghai").alias("bucket"))


def touched_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC append day, the event-day partitions that received ad lines."""
    t = _valid(spark, root, keep=("timestamp",))
    return (t.groupBy(day_key(instant_ms("timestamp")).alias("append_day"), "dt")
            .agg(F.count(F.lit(1)).alias("records")))


def dedup_ad_retries(spark: SparkSession, root: str) -> DataFrame:
    """Ad records without producer retries: of equal key and payload bytes, the first appended."""
    r = topic_records(spark, root, AD_TOPIC)
    return dedup.first_of_copies(r, ["key", "value"], ["timestamp", "partition", "offset"],
                                 ["topic", "partition", "offset"])


def producer_retries(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC append day, ad records and how many of them are producer retries.

    A retry is a record whose key and payload bytes equal those of an earlier record
    (smaller timestamp, then partition, then offset). Records and first copies are
    counted per day by two aggregations, so no record-level join is needed.
    """
    r = topic_records(spark, root, AD_TOPIC)
    per_day = r.groupBy(day_key(instant_ms("timestamp")).alias("append_day")).agg(
        F.count(F.lit(1)).alias("records"))
    first = dedup.first_of_copies(r, ["key", "value"], ["timestamp", "partition", "offset"], ["timestamp"])
    kept = first.groupBy(day_key(instant_ms("timestamp")).alias("append_day")).agg(
        F.count(F.lit(1)).alias("_kept"))
    joined = per_day.join(kept, "append_day", "left")
    return joined.select("append_day", "records",
                         (F.col("records") - F.coalesce(F.col("_kept"), F.lit(0))).alias("retries"))
