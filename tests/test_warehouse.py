"""Tables kept by day: merges across batches, replays, interrupted merges and the ad warehouse table."""

import os

import pytest
from pyspark.sql import functions as F

from landfall import schemas
from landfall.plans import topics, warehouse
from landfall.sources.tables import readings_stream, topic_records_stream
from landfall.streaming import merge, sinks
from landfall.streaming.runner import StreamOptions
from tests.compare import compare

DAY = 86_400_000


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_curated_readings_match_reference_sql(spark, root):
    ok, msg = compare(warehouse.curate_readings(spark, root), "curate_readings", root)
    assert ok, msg


def test_loaded_events_are_the_parsed_records_without_retries(spark, root):
    got = warehouse.load_ad_events(spark, root)
    key = ["topic", "partition", "offset"]
    want = topics.parse_ad_data(spark, root).join(topics.dedup_ad_retries(spark, root), key, "left_semi")
    cols = [*key, *schemas.AD_DATA.fieldNames()]
    got = got.cache()
    assert got.count() > 0
    assert got.select(cols).exceptAll(want.select(cols)).isEmpty()
    assert want.select(cols).exceptAll(got.select(cols)).isEmpty()
    assert got.where(F.col("dt") != F.date_format(F.timestamp_millis("time"), "yyyyMMdd")).isEmpty()


def run_readings(spark, scratch, rows):
    """Add ``rows`` as one new file and let the job take it as one batch."""
    spark.createDataFrame(rows, schemas.READING).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    warehouse.curate_readings_job(readings_stream(spark, f"{scratch}/in"), f"{scratch}/table", f"{scratch}/bad",
                                  StreamOptions(f"{scratch}/ck", available_now=True)).awaitTermination()
    got = sinks.read_landed(spark, f"{scratch}/table", warehouse.CURATED)
    return sorted((r.dt, r.id, r.timestamp, r.temperature, r.seq) for r in got.collect())


def test_late_corrections_change_only_their_own_day(spark, scratch):
    first = run_readings(spark, scratch, [("a", 0, 1.0, 5), ("a", DAY, 2.0, 6), (None, 0, 1.0, 7)])
    assert first == [("19700101", "a", 0, 1.0, 5), ("19700102", "a", DAY, 2.0, 6)]
    assert [(r.seq, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [(7, "null_id")]
    untouched = sorted(os.listdir(f"{scratch}/table/dt=19700102"))
    # A correction by NULL, a reading older than what is held, and a replay.
    second = run_readings(spark, scratch, [("a", 0, None, 8), ("a", 0, 9.0, 4), ("a", 0, 1.0, 5), ("A", 1, 3.0, 9)])
    assert second == [("19700101", "A", 1, 3.0, 9), ("19700101", "a", 0, None, 8), ("19700102", "a", DAY, 2.0, 6)]
    assert sorted(os.listdir(f"{scratch}/table/dt=19700102")) == untouched


def test_interrupted_merge_loses_no_older_row(spark, scratch, monkeypatch):
    def frame(*rows):
        return spark.createDataFrame(rows, schemas.READING).withColumn("dt", F.lit("19700101"))

    table = f"{scratch}/table"
    merge.merge_days(frame(("a", 0, 1.0, 1)), table, 0, warehouse.last_corrections)
    new = frame(("b", 0, 2.0, 2))
    # The job dies after it has staged the merged day and dropped the old one.
    with monkeypatch.context() as patch:
        real = merge.read_landed

        def dies(session, path, schema):
            if merge.MERGING in path:
                sinks.remove_own(session, f"{table}/dt=19700101")
                raise OSError("lost")
            return real(session, path, schema)

        patch.setattr(merge, "read_landed", dies)
        with pytest.raises(OSError):
            merge.merge_days(new, table, 1, warehouse.last_corrections)
    for _ in range(2):
        merge.merge_days(new, table, 1, warehouse.last_corrections)
        held = sinks.read_landed(spark, table, warehouse.CURATED).collect()
        assert sorted((r.id, r.seq) for r in held) == [("a", 1), ("b", 2)]


def test_retry_in_another_batch_is_dropped_whichever_comes_first(spark, scratch):
    # Made-up payloads for the test.
    def send(*rows):
        df = spark.createDataFrame(rows, "key binary, value binary, offset long, at long").select(
            "key", "value", F.lit("ads").alias("topic"), F.lit(0).alias("partition"), "offset",
            F.timestamp_millis("at").alias("timestamp"))
        for f in schemas.TOPIC_RECORD.fields:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        warehouse.load_ad_events_job(topic_records_stream(spark, f"{scratch}/in"), f"{scratch}/table",
                                     f"{scratch}/bad", "ad_events_test",
                                     StreamOptions(f"{scratch}/ck", available_now=True)).awaitTermination()
        return sorted(r.offset for r in spark.table("ad_events_test").collect())

    try:
        assert send((None, b"5 1 2 c 1", 10, 100), (b"", b"5 1 2 c 1", 11, 100), (b"k", b"bad", 12, 1)) == [10, 11]
        assert send((None, b"5 1 2 c 1", 13, 200), (b"", b"5 1 2 c 1", 9, 50)) == [9, 10]
    finally:
        spark.sql("DROP TABLE IF EXISTS ad_events_test")
