"""Resolve not-modified captures of a web archive to the response they refer to.

A revisit record says that a page had not changed since it was last fetched. It takes its
content from the latest earlier full response of the same canonical URL, provided the
validators agree, and its headers from both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.ordered import blocked_running

# Headers that describe the stored content; a not-modified reply never replaces them.
CONTENT_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
# Query parameters that do not select content.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"
BLOCK_SECONDS = 86_400


def canonical_url(url: str | Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and final slash.

    The host is in lower case and the remaining parameters are in alphabetical order.
    """
    url = F.regexp_replace(F.col(url) if isinstance(url, str) else url, r"#.*$|^(?i:https?)://(?i:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(rf"^{TRACKING}(?:=|$)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&")))
                    .otherwise(""))


def lower_keys(headers: str) -> Column:
    """Header names in lower case; of names that differ only in case, the last by name holds."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda m, e: F.map_concat(
        F.map_filter(m, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def same_validators(asked: Column, stored: Column) -> Column:
    """Whether the stored response is the one a revisit means.

    Entity tags decide where both have one (a weak tag equals its strong form), else the
    modification dates; without a common validator the answer is no.
    """
    def tag(h: Column) -> Column:
        return F.regexp_replace(h["etag"], "^W/", "")

    return F.coalesce(tag(asked) == tag(stored), asked["last-modified"] == stored["last-modified"], F.lit(False))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each revisit with the response that holds its content.

    ``records`` has ``record_id, url, fetched_at, status, headers`` (a map); status 304 marks
    revisits and 200 full responses; others are ignored. Returns ``record_id, url,
    fetched_at, outcome, response_id, headers``: the outcome is ``resolved``, ``validators
    differ`` or ``no earlier response``; only resolved revisits have a response and merged
    headers, in which the revisit's values win except for those that describe the content.
    Of responses fetched at the same moment the greatest id counts as latest; a response at
    the very moment of a revisit is not earlier. Records without URL or time stay unresolved.
    Repeated revisits are resolved alike; other columns are not read.

    The search runs in blocks of a day within each URL, so one URL may hold most records.
    """
    known = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "fetched_at", "status", canonical_url("url").alias("site"),
        lower_keys("headers").alias("sent"))
    full = F.col("status") == 200
    # Responses sort after revisits of the same moment, so "before this row" means earlier.
    ordered = known.withColumn("late", full.cast("int"))
    stored = F.when(full & F.col("fetched_at").isNotNull() & F.col("site").isNotNull(), F.struct(
        "fetched_at", "record_id", F.map_entries("sent").alias("entries")))
    asof = blocked_running(ordered, stored, "max", "last", ["fetched_at", "late", "record_id"],
                           F.floor(F.unix_seconds("fetched_at") / BLOCK_SECONDS), ["site"], inclusive=False)
    held = F.map_from_entries("last.entries")
    matched = F.coalesce(F.col("last").isNotNull() & same_validators(F.col("sent"), held), F.lit(False))
    merged = F.map_concat(
        F.map_filter(held, lambda k, _: k.isin(CONTENT_HEADERS) | F.col("sent")[k].isNull()),
        F.map_filter("sent", lambda k, v: ~k.isin(CONTENT_HEADERS) & v.isNotNull()))
    return asof.where(F.col("status") == 304).select(
        "record_id", "url", "fetched_at",
        F.when(matched, "resolved").when(F.col("last").isNull(), "no earlier response")
        .otherwise("validators differ").alias("outcome"),
        F.when(matched, F.col("last.record_id")).alias("response_id"), F.when(matched, merged).alias("headers"))
