"""Compact landed days: many small files become few large ones, without a reader noticing.

A catalogue table says which folder holds each day. A day is rewritten into a new folder,
and one catalogue change then switches the day to it. So a reader sees either all old files
or all new ones, and a run that stops before the switch has changed nothing. Old folders stay
in place for reads that are still running; removing them later is left to the operator.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources import catalog
from landfall.streaming.sinks import LINE_END

TARGET_BYTES = 128 << 20
MOST_WRITERS = 10_000
COMPACTED = ".compacted"


def landed_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines of a landing table with their day and the path of their file: ``dt, file, line``."""
    return spark.table(table).select("dt", F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def scattered_days(lines: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Days with more files than their text needs: ``dt, files``, the number of files needed.

    That is one for each started ``target_bytes`` of text in UTF-8, line ends included.
    """
    per_file = lines.groupBy("dt", "file").agg(F.sum(F.octet_length("line") + len(LINE_END)).alias("bytes"))
    return (per_file.groupBy("dt").agg(F.count(F.lit(1)).alias("held"), F.ceil(F.sum("bytes") / target_bytes).alias("files"))
            .where("held > files").select("dt", "files"))


def compact_days(spark: SparkSession, table: str, root: str, days: Sequence[str] | None = None,
                 target_bytes: int = TARGET_BYTES) -> list[str]:
    """Rewrite the scattered days of the landing ``table`` over ``root``; returns the days rewritten.

    ``days`` limits the work to some partitions; by default all are looked at. Lines keep
    their day, their content and their number. Compact between batches of the landing job: a
    file that lands while its day is being rewritten would stay in the old folder. Days that
    need nothing are left alone, so a second run changes nothing.
    """
    lines = landed_lines(spark, table)
    if days is not None:
        lines = lines.where(F.col("dt").isin(list(days)))
    chosen = {r["dt"]: r["files"] for r in scattered_days(lines, target_bytes).collect()}
    if not chosen:
        return []
    needed = spark.createDataFrame(list(chosen.items()), "dt string, files bigint")
    # Equal lines from different files may part, so one line repeated endlessly fills no single file.
    part = F.pmod(F.xxhash64("line", "file"), F.col("files"))
    folder = f"{root}/{COMPACTED}/{uuid.uuid4().hex}"
    writers = min(sum(chosen.values()), MOST_WRITERS)
    (lines.where(F.col("dt").isin(list(chosen))).join(F.broadcast(needed), "dt")
     .repartition(writers, F.col("dt"), part).select("dt", "line").write.partitionBy("dt").option("lineSep", LINE_END).text(folder))
    for day in sorted(chosen):
        catalog.move_partition(spark, table, {"dt": day}, f"{folder}/dt={day}")
    return sorted(chosen)
