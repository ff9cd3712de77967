"""A uniform shuffle of rows into shards whose sizes are exact.

The rows are cut into blocks by a hash of their key. How many rows each block sends to
each shard is drawn from the multivariate hypergeometric distribution, which is the
distribution these counts have under a uniformly random permutation of all rows. Each
block then permutes its rows and deals them out by those counts, and each shard permutes
what it received. No step needs a total order or a group larger than a block.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.ranking import with_position
from landfall.llm.text import documents, whole

ROWS_PER_BLOCK = 1_000_000
LEAST_BLOCKS = 64


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` taken without replacement are good, for populations of any size.

    Weights follow from the mode by the ratio of neighbouring probabilities, over a range
    that holds all but a negligible part of the distribution.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    spread = int(12 * (draws * (good / total) * (bad / total)) ** 0.5) + 20
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    up = (good - k[:-1]) * (draws - k[:-1]) / ((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(np.log(up))])
    weights = np.exp(logs - logs.max())
    return int(k[np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), side="right")])


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    rows = sum(block_rows)
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    matrix = []
    for n in block_rows:
        sent, left, others = [], n, sum(room)
        for s in range(shards):
            others -= room[s]
            sent.append(hypergeometric(rng, room[s], others, left))
            left -= sent[-1]
        room = [r - x for r, x in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return (spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
                                  .alias("r")).select("r.*"))


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """All rows with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The order depends on ``key`` and ``seed`` alone, so a lost task repeats it. Rows with a
    NULL or repeated key are dealt like any others. Input columns named ``shard`` or ``slot``
    are replaced. No rows give no rows. What reaches the driver is one count for each block
    (``ROWS_PER_BLOCK`` rows, ``LEAST_BLOCKS`` blocks at least).
    """
    spark = rows.sparkSession
    n = rows.count()
    blocks = max(LEAST_BLOCKS, -(-n // ROWS_PER_BLOCK))
    cells = max(LEAST_BLOCKS // shards + 1, -(-n // (ROWS_PER_BLOCK * shards)))
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    dealt = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).select(
        "row", F.xxhash64(F.lit(seed), f"row.`{key}`").alias("first"),
        F.xxhash64(F.lit(seed + 1), f"row.`{key}`").alias("second"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("second", F.lit(seed + 2)), F.lit(blocks)))
    sizes = {r["block"]: r["count"] for r in dealt.groupBy("block").count().collect()}
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    ends = _small_table(spark, [{"block": b, "ends": np.cumsum(sent).tolist()} for b, sent in enumerate(matrix)],
                        "block: bigint, ends: array<bigint>")
    rank = F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
    sent = (dealt.withColumn("rank", rank).join(F.broadcast(ends), "block")
            .withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("rank"))))
            .select("row", "first", "second", "shard"))
    placed = with_position(sent, ["shard"], ["second", "first"], cells, "slot")
    return placed.select("row.*", "shard", "slot")


def corpus_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it, with the size and checksum of its text."""
    sharded = shuffle_into_shards(documents(spark, root), "doc_id", shards)
    return sharded.select(
        "doc_id", (F.octet_length(whole("text")) + 8).cast("bigint").alias("size"),
        F.crc32(F.encode(whole("text"), "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
