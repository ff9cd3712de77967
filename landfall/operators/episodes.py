"""Alarm episodes: maximal runs of consecutive hot readings per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.ordered import blocked_running, event_time_block
from landfall.operators.routing import above_threshold


def alarm_episodes(readings: DataFrame, threshold: float = 60.5, key: str = "id",
                   ts: str = "timestamp", position: str = "seq", value: str = "temperature",
                   block_ms: int = 60_000) -> DataFrame:
    """One row per maximal run of hot readings of a key, in (timestamp, seq) order.

    A reading is hot when ``value > threshold`` and not NaN. Every hot reading is
    labelled with the last non-hot reading before it (a running max over the
    encoded order position of non-hot readings); readings sharing that label form
    one episode, which is then a plain aggregate. The running max is blocked by
    event time, so a sensor that dominates the stream is spread over many tasks.
    Input should hold one row per reading (replays removed).
    """
    r = readings.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    r = r.withColumn("_hot", F.coalesce(above_threshold(F.col(value), threshold), F.lit(False)))
    # The order position (timestamp, seq) of non-hot readings, as a comparable struct.
    marker = F.when(~F.col("_hot"), F.struct(F.col(ts).alias("t"), F.col(position).alias("s")))
    labelled = blocked_running(r, marker, "max", "_last_cold", order=[ts, position],
                               block=event_time_block(ts, block_ms), partition=[key])
    hot = labelled.where(F.col("_hot"))
    episodes = hot.groupBy(key, "_last_cold").agg(
        F.min(F.struct(F.col(ts).alias("t"), F.col(position).alias("s"))).alias("_start"),
        F.max(F.col(ts)).alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max(F.col(value)).alias("max_temp"))
    return episodes.select(
        F.col(key), F.col("_start.s").alias("start_seq"), F.col("_start.t").alias("start_ts"),
        "end_ts", "readings", "max_temp")
