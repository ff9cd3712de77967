"""Rolls that outlast checkpoints: lines land with every batch and show once their roll is over.

The stream's clock is the greatest event time read so far. Each line belongs to the roll that
the clock is in when the line arrives, so late lines are part of a current roll. Batches
write their lines at once, in pieces of their own. A ledger then takes one entry a batch with
the clock it reached; readers see the rolls that lie wholly before the latest entry. So one
small write publishes every piece of a finished roll together, wherever the batches were cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.ordered import blocked_running, stream_position_block
from landfall.streaming.sinks import BATCH_COLUMN, output_batch, path_exists, read_landed, write_batch

# ``clock`` is carried into the next batch; rolls that start before ``until`` are published.
LEDGER = T.StructType([T.StructField("clock", T.LongType()), T.StructField("until", T.LongType()),
                       T.StructField(BATCH_COLUMN, T.LongType())])
CLOSING = -1


def roll_start(clock, roll_ms: int):
    """The start of the roll that holds ``clock``, in epoch milliseconds."""
    return clock - F.pmod(clock, F.lit(roll_ms))


def _clock_before(spark: SparkSession, ledger: str, number: int) -> int | None:
    """The clock that earlier batches reached: in the entry before, or for a new query in any."""
    entries = read_landed(spark, ledger, LEDGER)
    if path_exists(spark, f"{ledger}/{BATCH_COLUMN}={number - 1}"):
        entries = entries.where(F.col(BATCH_COLUMN) == number - 1)
    return entries.agg(F.max("clock")).first()[0]


def land_in_rolls(batch: DataFrame, root: str, batch_id: int, roll_ms: int) -> None:
    """Land one batch of lines, then enter in the ledger how far the clock has come.

    ``batch`` has ``seq``, the place in the stream, and ``timestamp``, both set; all other
    columns are landed. A batch that is repeated after its entry was made changes nothing;
    one that is repeated before replaces its own lines, which no reader has seen. Batches
    must follow the order of ``seq``, with equal values in one batch.
    """
    spark = batch.sparkSession
    ledger, number = f"{root}/ledger", output_batch(spark, batch_id)
    if path_exists(spark, f"{ledger}/{BATCH_COLUMN}={number}"):
        return
    before = F.lit(_clock_before(spark, ledger, number)).cast("bigint")
    timed = blocked_running(batch, F.col("timestamp"), "max", "clock",
                            ["seq", F.col("timestamp").desc()], stream_position_block())
    lines = timed.withColumn("roll", roll_start(F.greatest("clock", before), roll_ms)).drop("seq", "timestamp", "clock")
    write_batch(lines, f"{root}/lines", batch_id)
    clock = batch.agg(F.greatest(F.max("timestamp"), before).alias("clock"))
    write_batch(clock.select("clock", roll_start(F.col("clock"), roll_ms).alias("until")), ledger, batch_id)


def close_last_roll(spark: SparkSession, root: str, roll_ms: int) -> None:
    """Publish the roll in progress, for a stream that has ended."""
    entries = read_landed(spark, f"{root}/ledger", LEDGER)
    last = entries.agg((F.max("until") + roll_ms).alias("until")).select(
        F.lit(None).cast("bigint").alias("clock"), "until", F.lit(CLOSING).cast("bigint").alias(BATCH_COLUMN)).first()
    (spark.createDataFrame([last], LEDGER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(f"{root}/ledger"))


def published_lines(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The landed lines of all finished rolls: the columns of ``schema``, and ``roll``."""
    until = read_landed(spark, f"{root}/ledger", LEDGER).agg(F.max("until")).first()[0]
    landed = read_landed(spark, f"{root}/lines", T.StructType(
        [*schema.fields, T.StructField("roll", T.LongType()), T.StructField(BATCH_COLUMN, T.LongType())]))
    return landed.where(F.col("roll") < F.lit(until).cast("bigint")).drop(BATCH_COLUMN)
