"""Allow-list lookups: key sets, semi-join filters and daily-refreshed key snapshots."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is left to a
    shuffled join, where adaptive execution can still split skewed partitions.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def distinct_keys(table: DataFrame, key: str = "id", alias: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``key``, exactly as stored (no trimming or folding)."""
    return table.where(F.col(key).isNotNull()).select(F.col(key).alias(alias or key)).distinct()


def allow_list(df: DataFrame, keys: DataFrame, key: str = "id", keys_key: str = "id",
               max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals a key of ``keys`` exactly.

    A left semi join: each kept row appears once however often its key is listed,
    and NULL keys never match. The key set is broadcast when its size is bounded,
    which keeps a hot sensor's rows where they are instead of in one task.
    """
    ks = bounded_broadcast(distinct_keys(keys, keys_key, "_key"), max_broadcast_rows)
    return df.join(ks, df[key] == ks["_key"], "left_semi")


def unused_keys(keys: DataFrame, df: DataFrame, key: str = "id", df_key: str = "id") -> DataFrame:
    """Distinct non-NULL keys equal to no value of ``df[df_key]``."""
    seen = df.select(F.col(df_key).alias("_seen")).distinct()
    ks = distinct_keys(keys, key)
    return ks.join(seen, ks[key] == seen["_seen"], "left_anti")


def _ceil_to_midnight_us(us: Column) -> Column:
    rem = F.pmod(us, F.lit(DAY_US))
    return F.when(rem == 0, us).otherwise(us - rem + F.lit(DAY_US))


def first_loads(keys: DataFrame, start_day: str, key: str = "id",
                added: str = "added_at") -> DataFrame:
    """Per key, the epoch microsecond of the first daily load that holds it.

    Loads run at every UTC midnight from ``start_day`` (``yyyy-MM-dd``) on and hold
    every key with a row added at or before that midnight; the set only grows, so
    only a key's earliest row matters.
    """
    start_us = F.lit(_day_start_us(start_day))
    earliest = (keys.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.min(F.unix_micros(F.col(added))).alias("_added_us")))
    return earliest.select(key, F.greatest(start_us, _ceil_to_midnight_us(F.col("_added_us")))
                           .alias("load_us"))


def load_spans(keys: DataFrame, start_day: str, key: str = "id", added: str = "added_at",
               removed: str = "removed_at") -> DataFrame:
    """Per key, the spans ``from_us`` to before ``until_us`` of midnights whose load held it.

    Both ends are midnights; ``until_us`` is NULL for a row that was never removed. Rows that
    were removed before any load saw them give no span, and equal spans are listed once.
    """
    start = F.greatest(F.lit(_day_start_us(start_day)), _ceil_to_midnight_us(F.unix_micros(F.col(added))))
    spans = keys.where(F.col(key).isNotNull()).select(
        key, start.alias("from_us"), _ceil_to_midnight_us(F.unix_micros(F.col(removed))).alias("until_us"))
    return spans.where(F.col("until_us").isNull() | (F.col("from_us") < F.col("until_us"))).distinct()


def _day_start_us(day: str) -> int:
    start = datetime.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=datetime.timezone.utc)
    return int(start.timestamp()) * 1_000_000


def keys_loaded_by(keys: DataFrame, key: str = "id", added: str = "added_at") -> DataFrame:
    """Per key, the earliest ``added_at`` in epoch microseconds: the key is in every
    load taken at or after that instant."""
    return (keys.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(F.unix_micros(F.col(added))).alias("added_us")))


def refreshed_allow_list(df: DataFrame, keys: DataFrame, load_ms: Column, key: str = "id",
                         keys_key: str = "id", max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows whose key was loaded in the snapshot taken at ``load_ms`` (epoch ms).

    ``keys`` is the output of :func:`keys_loaded_by`. A row passes when its key
    equals a key exactly and that key's earliest row was added at or before the
    load instant; a NULL load instant passes nothing.
    """
    ks = bounded_broadcast(keys.select(F.col(keys_key).alias("_key"), "added_us"), max_broadcast_rows)
    cond = (df[key] == ks["_key"]) & (ks["added_us"] <= load_ms * F.lit(1000))
    return df.join(ks, cond, "left_semi")
