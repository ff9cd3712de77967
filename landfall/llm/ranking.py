"""Gapless positions within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(rows: DataFrame, groups: list[str], order: list[str], cells: int, name: str) -> DataFrame:
    """Add ``name``: each row's place in its group, from 0, in an order given by hashed columns.

    ``order`` names columns of hashes. A group is cut into ``cells`` by the first of them;
    rows are ranked inside their cell and the sizes of the cells before it are added. The
    sizes are broadcast: one row for each group and cell, so both must be few.
    """
    dealt = rows.withColumn("cell of group", F.pmod(F.xxhash64(order[0]), F.lit(cells)))
    keys = [*groups, "cell of group"]
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows of cell"))
    before = sizes.select(*keys, (F.sum("rows of cell").over(Window.partitionBy(*groups).orderBy("cell of group"))
                                  - F.col("rows of cell")).alias("rows before"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (dealt.withColumn("rank in cell", rank).join(F.broadcast(before), keys)
            .withColumn(name, F.col("rows before") + F.col("rank in cell") - 1)
            .drop("cell of group", "rank in cell", "rows before"))
