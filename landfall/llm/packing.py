"""Pack documents into batches of equal token budget with little padding.

Texts are cut into parts of at most ``max_tokens`` tokens. A dynamic program over the
histogram of part lengths chooses the bucket lengths that leave the least padding; inside
a bucket, batches take as many parts as fit the token budget at the bucket's length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.ranking import with_position
from landfall.llm.text import documents, whole

# One token: a run of letters and digits or a single mark, with the white space before it.
# White space at the end of a text is a token of its own, so the tokens make up the text.
TOKEN = r"\s*(?:[\p{L}\p{N}]+|[^\s\p{L}\p{N}])|\s+$"
MAX_TOKENS = 2048
BATCH_TOKENS = 65_536
BUCKETS = 12
ROWS_PER_CELL = 100_000
LEAST_CELLS = 64


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` lengths that minimise total padding when each item goes to the next one up.

    ``histogram`` counts the items of each length. The last bucket has the greatest length.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    counts = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    items = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    padding = np.concatenate([[0], lengths * items[1:] - tokens[1:]])
    cuts = []
    for _ in range(buckets - 1):
        best, cut = padding.copy(), np.zeros(len(padding), dtype=np.int64)
        for j in range(1, len(padding)):
            total = padding[:j] + lengths[j - 1] * (items[j] - items[:j]) - (tokens[j] - tokens[:j])
            cut[j] = total.argmin()
            best[j] = total[cut[j]]
        padding = best
        cuts.append(cut)
    ends, at = [], len(lengths)
    for cut in reversed([np.zeros(len(padding), dtype=np.int64), *cuts]):
        if at:
            ends.append(int(lengths[at - 1]))
            at = int(cut[at])
    return ends[::-1]


def _parts(text: Column, n: Column, size: int) -> Column:
    """The text as an array of parts of at most ``size`` tokens each."""
    def cut(tokens: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((n - 1) / size).cast("int")), lambda i: F.struct(
            i.alias("part"), F.least(F.lit(size), n - i * size).alias("n_tokens"),
            F.array_join(F.slice(tokens, i * size + 1, F.lit(size)), "").alias("text")))

    whole_text = F.array(F.struct(F.lit(0).alias("part"), n.alias("n_tokens"), text.alias("text")))
    # The one-element array binds the tokens once, however many parts are cut from them.
    long_text = F.flatten(F.transform(F.array(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))), cut))
    return F.when(n > size, long_text).otherwise(whole_text)


def pack(docs: DataFrame, max_tokens: int = MAX_TOKENS, batch_tokens: int = BATCH_TOKENS, buckets: int = BUCKETS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each part of each document, and the batch that holds it.

    Returns ``doc_id, part, n_tokens, padded_tokens, batch, place, text``: parts count from
    0 and make up the text; ``padded_tokens`` is the bucket's length; ``batch`` is unique
    within a bucket and ``place`` is the row in the batch. Every batch but a bucket's last
    is full. NULL, empty and white texts have nothing to train on: one row without bucket,
    batch and place. Repeated rows are packed each on its own; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))
    counted = texts.select("doc_id", "text", F.when(~F.col("text").rlike(r"\S"), 0).otherwise(
        F.regexp_count("text", F.lit(TOKEN))).alias("n"))
    parts = counted.select("doc_id", F.explode(_parts(F.col("text"), F.col("n"), max_tokens)).alias("p")).select(
        "doc_id", "p.*")
    full, rest = F.floor(F.col("n") / max_tokens), F.col("n") % max_tokens
    sizes = counted.groupBy("n").count().select(
        "count", F.explode(F.array(F.struct(F.lit(max_tokens).alias("length"), full.alias("times")),
                                   F.struct(rest.alias("length"), F.lit(1).cast("bigint").alias("times")))).alias("x"))
    histogram = {r["length"]: r["items"] for r in sizes.where("x.length > 0 AND x.times > 0").groupBy("x.length").agg(
        F.sum(F.col("count") * F.col("x.times")).alias("items")).collect()}
    ends = bucket_lengths(histogram, buckets)
    bucket = F.lit(None).cast("int")
    for end in reversed(ends):
        bucket = F.when(F.col("n_tokens") <= end, F.lit(end)).otherwise(bucket)
    cells = max(LEAST_CELLS, -(-sum(histogram.values()) // ROWS_PER_CELL))
    keyed = parts.select("*", F.when(F.col("n_tokens") > 0, bucket).alias("padded_tokens"),
                         F.xxhash64("doc_id", "part").alias("first"), F.xxhash64("n_tokens", "doc_id").alias("second"))
    placed = with_position(keyed.where("padded_tokens IS NOT NULL"), ["padded_tokens"], ["first", "second"],
                           cells, "at")
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens"))).cast("bigint")
    columns = ["doc_id", "part", "n_tokens", "padded_tokens"]
    empty = keyed.where("padded_tokens IS NULL").select(
        *columns, F.lit(None).cast("bigint").alias("batch"), F.lit(None).cast("bigint").alias("place"), "text")
    return placed.select(*columns, F.floor(F.col("at") / room).alias("batch"), (F.col("at") % room).alias("place"),
                         "text").unionByName(empty)


def corpus_batches(spark: SparkSession, root: str) -> DataFrame:
    """The parts of every document, in their batches."""
    return pack(documents(spark, root))
