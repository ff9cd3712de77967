"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: str | Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; NULL reads as empty."""
    return F.translate(whole(text), UPPER, UPPER.lower())


def whole(text: str | Column) -> Column:
    """The text, or the empty string where it is NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def documents(spark, root: str) -> DataFrame:
    """The table ``documents`` below ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")
