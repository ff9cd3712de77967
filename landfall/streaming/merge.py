"""Merge micro-batches into a table kept by day, so that replays and late rows leave it right."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.streaming.sinks import output_batch, path_exists, read_landed, remove_own

MERGING = ".merging"


def merge_days(batch: DataFrame, root: str, batch_id: int, reduce: Callable[[DataFrame], DataFrame],
               day: str = "dt") -> list[str]:
    """Merge ``batch`` into the Parquet table at ``root``; returns the days it touched.

    ``reduce`` picks the rows that stay out of old and new ones together. It must give the
    same rows when applied again, so a replayed batch changes nothing. Only the touched days
    are read and replaced. They are first written whole to a hidden folder: if the job dies
    while it replaces them, the replay finds them there, and no row of an older batch is lost.
    One query at a time may merge into a table.
    """
    spark = batch.sparkSession
    days = sorted(r[0] for r in batch.select(day).distinct().collect())
    if not days:
        return days
    staged = f"{root}/{MERGING}/{output_batch(spark, batch_id)}"
    finished = f"{staged}/_SUCCESS"
    resumed = path_exists(spark, finished)
    if not resumed:
        held = read_landed(spark, root, batch.schema).where(F.col(day).isin(days))
        # Rebalancing gives small days one file and cuts a busy day into several.
        (reduce(held.unionByName(batch)).hint("rebalance", F.col(day)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(day).parquet(staged))
    (read_landed(spark, staged, batch.schema).hint("rebalance", F.col(day)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(root))
    if not resumed:
        # The mark goes first: a folder that is only half removed must not pass for a finished one.
        remove_own(spark, finished)
        remove_own(spark, staged)
    return days
