"""Duplicate removal: stream replays and producer retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_replays(df: DataFrame, position: str = "seq") -> DataFrame:
    """One row per stream position; rows sharing a position are identical replays.

    ``dropDuplicates`` aggregates map-side first, so a position replayed many times
    costs one shuffled row per input partition.
    """
    return df.dropDuplicates([position])


def first_of_copies(df: DataFrame, copy_keys: Sequence[str], order: Sequence[str],
                    keep: Sequence[str]) -> DataFrame:
    """Of each group of rows equal in ``copy_keys`` keep the one smallest in ``order``.

    NULLs in ``copy_keys`` group together. The choice is a ``min`` over a struct, an
    aggregate with a map-side partial step, so a group holding a large share of the
    rows is reduced before the shuffle instead of landing whole in one task.
    """
    cols = list(dict.fromkeys([*order, *keep]))
    picked = df.groupBy(*copy_keys).agg(F.min(F.struct(*cols)).alias("_first"))
    return picked.select(*[F.col("_first." + c).alias(c) for c in keep])
