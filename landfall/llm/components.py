"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_A_TASK = 1_000_000


def checkpointed(table: DataFrame, rows_a_task: int = LINKS_A_TASK) -> DataFrame:
    """``table`` written to the checkpoint folder, read by one task for every ``rows_a_task`` rows.

    Many steps over narrow tables would otherwise leave a few small files for each partition
    and step.
    """
    written = table.checkpoint()
    return written.coalesce(1 + written.count() // rows_a_task)


def _least_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and ``root``, the smallest node it can reach, over the links of one task."""
    links = [(b["node"].to_numpy(), b["root"].to_numpy()) for b in batches if len(b)]
    if not links:
        return
    ends = np.concatenate([np.concatenate(side) for side in zip(*links)])
    nodes, at = np.unique(ends, return_inverse=True)
    a, b = at.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[root[below]])], names=["node", "root"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b", links_a_task: int = LINKS_A_TASK) -> DataFrame:
    """For every node that is linked: ``node`` and ``root``, the smallest node it can reach.

    Each task first replaces its own links by one link from each node to the smallest that it
    reaches over them. If there are several tasks, links are then rewired to ever smaller
    neighbours (alternating large and small stars) until every node points at its root; the
    number of rounds grows with the logarithm of the number of nodes. Each round is written
    to the checkpoint folder. Self-links are ignored.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.col(a).cast("bigint").alias("node"), F.col(b).cast("bigint").alias("root")).checkpoint()
    tasks = 1 + edges.count() // links_a_task
    edges = edges.coalesce(tasks).mapInArrow(_least_reachable, "node bigint, root bigint").checkpoint()
    before = None
    while tasks > 1:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
                         .alias("e")).select("e.*").where(F.col("node") != F.col("root")).distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())
