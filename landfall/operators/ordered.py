"""Running aggregates over an ordered input, split into blocks so no task holds a whole key.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task; a
stream-wide order (``orderBy(seq)`` with no partition) sends the whole table to one
task. Both break when one key holds a third of the data. Here the order is cut into
blocks that follow it (a range of stream positions, or a span of event time per
key). Each block runs its own window; the value carried into a block is the
aggregate of the blocks before it, computed from one summary row per block. The
result equals the plain window for ``max``, ``min`` and ``sum``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, carried: Column, inner: Column) -> Column:
    if how == "max":
        return F.greatest(carried, inner)
    if how == "min":
        return F.least(carried, inner)
    return F.when(carried.isNull() & inner.isNull(), F.lit(None)).otherwise(
        F.coalesce(carried, F.lit(0)) + F.coalesce(inner, F.lit(0)))


def blocked_running(df: DataFrame, value: Column, how: str, out: str,
                    order: Sequence[str], block: Column,
                    partition: Sequence[str] = (), inclusive: bool = True) -> DataFrame:
    """Add ``out``: ``how`` of ``value`` over the rows before each row (and the row itself
    when ``inclusive``) within ``partition``, in ``order``.

    ``block`` must be non-decreasing along ``order`` within a partition, for example
    ``seq div 1000000`` for a stream-wide order by ``seq``, or ``timestamp div 3600000``
    for a per-sensor order by event time. NULL values are ignored, as in SQL.
    """
    agg = _AGGS[how]
    part = list(partition)
    d = df.withColumn("_blk", block).withColumn("_val", value)
    summary = d.groupBy(*part, "_blk").agg(agg("_val").alias("_blk_total"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, "_blk", agg("_blk_total").over(before).alias("_carry"))
    upto = 0 if inclusive else -1
    inner_w = (Window.partitionBy(*part, "_blk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upto))
    d = d.withColumn("_inner", agg("_val").over(inner_w))
    joined = d.join(carry, [*part, "_blk"], "left")
    return joined.withColumn(out, _combine(how, F.col("_carry"), F.col("_inner"))) \
        .drop("_blk", "_val", "_inner", "_carry")


def stream_position_block(position: str = "seq", block_rows: int = 1_000_000) -> Column:
    """Blocks of ``block_rows`` consecutive stream positions."""
    return F.floor(F.col(position) / F.lit(block_rows))


def event_time_block(ts: str = "timestamp", block_ms: int = 3_600_000) -> Column:
    """Blocks of ``block_ms`` of event time (an hour by default)."""
    return F.floor(F.col(ts) / F.lit(block_ms))
