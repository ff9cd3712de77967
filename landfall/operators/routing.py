"""Route rows into named branches by predicate, the split behind the side output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above_threshold(value: Column, threshold: float) -> Column:
    """Strictly above ``threshold`` and not NaN; NULL is never above."""
    return (value > F.lit(threshold)) & ~F.isnan(value)


def finite(value: Column | str) -> Column:
    """Not NULL, not NaN and not infinite."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def threshold_route(value: Column | str = "temperature", threshold: float = 60.5,
                    above: str = "side", other: str = "main") -> Column:
    """Tag for a strict threshold split: ``above`` when value > threshold, else ``other``.

    NaN compares greater than every number in Spark, and NULL satisfies neither a
    predicate nor its negation, so both are sent to ``other`` explicitly.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.when(above_threshold(value, threshold), F.lit(above)).otherwise(F.lit(other))


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str,
          column: str = "route") -> DataFrame:
    """Tag each row with the first rule whose predicate holds, else ``default``.

    Every row gets exactly one tag, so the branches are disjoint and complete.
    """
    tag = F.lit(default)
    for name, predicate in reversed(list(rules)):
        tag = F.when(F.coalesce(predicate, F.lit(False)), F.lit(name)).otherwise(tag)
    return df.withColumn(column, tag)


def threshold_split(df: DataFrame, threshold: float = 60.5, value: str = "temperature",
                    above: str = "side", other: str = "main", column: str = "route") -> DataFrame:
    """Add the route of a strict threshold split as ``column``."""
    return df.withColumn(column, threshold_route(value, threshold, above, other))


def branch(df: DataFrame, tag: str, column: str = "route") -> DataFrame:
    """The rows of one branch."""
    return df.where(F.col(column) == F.lit(tag))
