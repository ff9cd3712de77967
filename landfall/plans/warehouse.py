"""Jobs that keep clean, typed tables by event day up to date from the raw streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall import schemas
from landfall.functions.epoch import placeable
from landfall.functions.time import day_key
from landfall.operators.dedup import first_of_copies
from landfall.operators.records import RECORD_KEY, ad_data, time_records, with_line
from landfall.plans.jobs import await_all
from landfall.plans.recovery import ad_rejects, reading_rejects
from landfall.session import run_folder
from landfall.sources import catalog
from landfall.sources.tables import readings_stream, table_path, topic_records_stream
from landfall.streaming import sinks
from landfall.streaming.merge import merge_days
from landfall.streaming.runner import StreamOptions, start

CURATED = T.StructType([T.StructField("dt", T.StringType()), *schemas.READING.fields])
# ``appended`` and ``message`` (a digest of key and payload) tell later batches which copy came first.
AD_EVENTS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), *schemas.AD_DATA.fields,
    T.StructField("appended", T.TimestampType()), T.StructField("message", T.StringType()),
    T.StructField("dt", T.StringType())])


def last_corrections(rows: DataFrame) -> DataFrame:
    """Per day, sensor and timestamp, the reading with the greatest ``seq``, whatever its temperature."""
    return rows.groupBy("dt", "id", "timestamp").agg(
        F.max_by("temperature", "seq").alias("temperature"), F.max("seq").alias("seq"))


def curate_readings_job(stream: DataFrame, root: str, quarantine_root: str,
                        options: StreamOptions) -> StreamingQuery:
    """Keep the clean readings table at ``root``: replays removed, corrections applied.

    Late readings and late corrections change their own day. Readings that have no id or no
    usable timestamp go to the quarantine.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        placed = batch.where(F.col("id").isNotNull() & placeable("timestamp"))
        merge_days(placed.withColumn("dt", day_key("timestamp")), root, batch_id, last_corrections)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(reading_rejects(batch), quarantine_root, batch_id)

    return start(stream, sinks.fan_out(merge, quarantine), options)


def curate_readings(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings by event day, one per sensor and timestamp, read back after the whole stream."""
    base = run_folder(spark, "curate_readings")
    await_all([curate_readings_job(readings_stream(spark, table_path(root, "sensor_readings")), f"{base}/table",
                                   f"{base}/quarantine", StreamOptions(f"{base}/checkpoint", available_now=True))])
    return sinks.read_landed(spark, f"{base}/table", CURATED).select("dt", "id", "timestamp", "temperature", "seq")


def ad_events(records: DataFrame) -> DataFrame:
    """Ad records that parse and convert, typed as :data:`AD_EVENTS`."""
    message = F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256)), 256)
    keep = (*RECORD_KEY, "appended", "message")
    lines = with_line(records).select(*RECORD_KEY, F.col("timestamp").alias("appended"), message.alias("message"), "line")
    typed = ad_data(time_records(lines, keep=keep), keep=keep).withColumn("dt", day_key("time"))
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AD_EVENTS.fields])


def first_sent(events: DataFrame) -> DataFrame:
    """Of the copies that a producer sent of one message, the one appended first."""
    return first_of_copies(events, ["dt", "message"], ["appended", "partition", "offset", "topic"], events.columns)


def load_ad_events_job(stream: DataFrame, root: str, quarantine_root: str, table: str,
                       options: StreamOptions) -> StreamingQuery:
    """Load ad records into the catalogue table ``table`` over ``root``, by event day, without retries.

    Copies of a message carry the same event time, so a retry always meets its original in
    one day, also when either arrives in a later batch. Records that do not parse or convert
    go to the quarantine.
    """
    spark = stream.sparkSession
    catalog.register_files(spark, table, root, AD_EVENTS, partition_by=("dt",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = merge_days(ad_events(batch), root, batch_id, first_sent)
        catalog.publish_partitions(spark, table, [{"dt": d} for d in days])
        spark.catalog.refreshTable(table)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(ad_rejects(batch), quarantine_root, batch_id)

    return start(stream, sinks.fan_out(merge, quarantine), options)


def load_ad_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed ad events, queried through the catalogue after the whole topic is loaded."""
    base, table = run_folder(spark, "load_ad_events"), f"ad_events_{uuid.uuid4().hex[:8]}"
    await_all([load_ad_events_job(topic_records_stream(spark, table_path(root, "ad_log_messages")), f"{base}/table",
                                  f"{base}/quarantine", table,
                                  StreamOptions(f"{base}/checkpoint", available_now=True))])
    return catalog.scan(spark, table).select("dt", *RECORD_KEY, *schemas.AD_DATA.fieldNames())
