"""Tables of vectors: which rows can be used, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vectors(table: DataFrame, id_col: str, vector_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``vector`` and the columns ``keep`` of a table, under names that nothing else can have."""
    return table.select(F.col(f"`{id_col}`").cast("bigint").alias("id"),
                        F.col(f"`{vector_col}`").cast("array<double>").alias("vector"), *keep)


def first_vectors(rows: DataFrame, count: int) -> np.ndarray:
    """The ``count`` usable vectors of smallest id; equal ids are taken in order of their values.

    Usable vectors have components, all of them finite numbers, and the most common length.
    """
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where((F.size("vector") > 0) & ~broken).select("id", "vector")
    common = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return np.zeros((0, 0))
    same = usable.where(F.size("vector") == common["width"]).orderBy(F.col("id").asc_nulls_last(), "vector").limit(count)
    return np.array([r["vector"] for r in same.select("vector").collect()])


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the vectors with ``width`` finite components, and their values by row."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    flat = pc.list_flatten(column.filter(fits))
    values = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite], values[finite]
