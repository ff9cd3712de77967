"""Approximate nearest neighbours from balanced posting lists.

Every vector is stored in the list of its nearest centroid, and those near a boundary in the
next lists as well. The centroids are few enough for the memory of each task and linked as a
graph, which a search walks from near to nearer ones. A query visits all lists whose
centroid is not much farther than the nearest one: few in a clear cluster, many where
everything is about equally far. Distances are then exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.vectors import first_vectors, matrix, vectors
from landfall.session import checkpoint_root

# The centroids are fitted on about this many vectors; more would not change them much.
SAMPLE = 32_768
# There is a list for so many vectors, up to the greatest number of lists.
LIST_ROWS, MOST_LISTS = 200, 4096
# A vector is stored in up to this many lists whose centroids are at most so much farther than the nearest.
REPLICAS, BOUNDARY = 3, 1.1
# Of the nearest neighbours within the sample, this share must lie in the lists that a query visits.
RECALL, TRIALS, TRIAL_NEIGHBOURS = 0.98, 500, 10
# How far the fitting of centroids puts crowded lists at a disadvantage, and how often it repeats.
BALANCE, ROUNDS = 0.05, 10
# Links of each centroid: to its nearest ones and to some anywhere.
NEAR_LINKS, FAR_LINKS = 12, 4
# Vectors and queries that one task compares at once; longer lists are cut.
CELL_VECTORS, CELL_QUERIES = 20_000, 20_000


@dataclass
class VectorIndex:
    """Centroids, their links, and the posting lists: ``list, id, vector``.

    A search visits the lists whose centroids are at most ``visit`` times as far as the nearest.
    """

    centroids: np.ndarray
    links: np.ndarray
    visit: float
    postings: DataFrame


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and all of ``b``, up to rounding."""
    return np.maximum((a ** 2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b ** 2).sum(axis=1), 0)


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` centroids that take about equal shares of the ``sample``."""
    sample = np.unique(sample, axis=0)
    count = min(count, len(sample))
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    crowd = np.zeros(count)
    for _ in range(ROUNDS):
        nearest = []
        for part in np.array_split(sample, len(sample) // 4096 + 1):
            far = squared_distances(part, centroids)
            nearest.append((far + BALANCE * far.mean() * crowd).argmin(axis=1))
        nearest = np.concatenate(nearest)
        size = np.bincount(nearest, minlength=count)
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(size)
        sums = np.add.reduceat(sample[order], np.concatenate([[0], np.cumsum(size[used])[:-1]]))
        centroids = centroids.copy()
        centroids[used] = sums / size[used, None]
        crowd = size * count / len(sample)
    return centroids


def centroid_graph(centroids: np.ndarray) -> np.ndarray:
    """Which centroids are linked, as a square matrix of zeros and ones."""
    count = len(centroids)
    links = np.zeros((count, count), dtype=np.float32)
    rng = np.random.default_rng(13)
    for i in range(count):
        far = squared_distances(centroids[i:i + 1], centroids)[0]
        links[i, np.argsort(far, kind="stable")[:NEAR_LINKS + 1]] = 1
        links[i, rng.integers(0, count, FAR_LINKS)] = 1
    return np.maximum(links, links.T)


def near_centroids(points: np.ndarray, centroids: np.ndarray, links: np.ndarray, ratio: float) -> np.ndarray:
    """The distance to each centroid within ``ratio`` of the nearest one found, else infinity.

    The search starts at a few centroids and looks at the neighbours of all that are near
    enough, until none of these has a neighbour it has not seen.
    """
    far = np.full((len(points), len(centroids)), np.inf)
    start = np.linspace(0, len(centroids) - 1, min(8, len(centroids))).astype(int)
    far[:, start] = np.sqrt(squared_distances(points, centroids[start]))
    opened = np.zeros(far.shape, dtype=bool)
    while True:
        front = (far <= ratio * far.min(axis=1)[:, None]) & ~opened
        if not front.any():
            break
        opened |= front
        rows = np.flatnonzero(front.any(axis=1))
        row, new = np.nonzero((front[rows].astype(np.float32) @ links > 0) & np.isinf(far[rows]))
        for i in range(0, len(row), 65_536):
            r, c = rows[row[i:i + 65_536]], new[i:i + 65_536]
            far[r, c] = np.sqrt(((points[r] - centroids[c]) ** 2).sum(axis=1))
    return np.where(far <= ratio * far.min(axis=1)[:, None], far, np.inf)


def _boundary_lists(points: np.ndarray, centroids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The distance to the centroid of each list that is to hold a vector, else infinity."""
    far = near_centroids(points, centroids, links, BOUNDARY)
    np.put_along_axis(far, np.argsort(far, axis=1, kind="stable")[:, REPLICAS:], np.inf, axis=1)
    return far


def visit_ratio(sample: np.ndarray, centroids: np.ndarray, links: np.ndarray) -> float:
    """The smallest ratio of distances whose lists hold ``RECALL`` of the neighbours within the ``sample``.

    Neighbours in the whole table are nearer than those in a sample, and so easier to find.
    """
    trials = sample[np.random.default_rng(17).permutation(len(sample))[:TRIALS]]
    needed = []
    for part in np.array_split(trials, len(trials) // 50 + 1):
        near = np.argsort(squared_distances(part, sample), axis=1)[:, 1:TRIAL_NEIGHBOURS + 1]
        far = np.sqrt(squared_distances(part, centroids))
        ratio = far / np.maximum(far.min(axis=1, keepdims=True), 1e-12)
        for own, neighbours in zip(ratio, near):
            held = np.isfinite(_boundary_lists(sample[neighbours], centroids, links))
            needed.append(np.where(held, own, np.inf).min(axis=1))
    found = np.concatenate(needed) if needed else np.ones(0)
    return float(np.quantile(found, RECALL)) + 1e-9 if len(found) else 1.0


def _lists(rows: DataFrame, centroids: np.ndarray, links: np.ndarray, visit: float | None = None,
           copies: int | None = None) -> DataFrame:
    """``list, id, vector`` for every list that is to hold a usable vector, or that it visits.

    Of equal vectors that come together, only the ``copies`` of smallest id are kept: no
    search returns more.
    """
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = _usable(batch["vector"], width)
            ids = batch["id"].to_numpy(zero_copy_only=False)[at]
            if copies and len(ids):
                _, same = np.unique(values, axis=0, return_inverse=True)
                order = np.lexsort((ids, same.ravel()))
                first = np.searchsorted(same.ravel()[order], same.ravel()[order])
                kept = order[np.arange(len(order)) - first < copies]
                ids, values = ids[kept], values[kept]
            for i in range(0, len(ids), 1024):
                some = values[i:i + 1024]
                far = near_centroids(some, centroids, links, visit) if visit else _boundary_lists(some, centroids, links)
                row, chosen = np.nonzero(np.isfinite(far))
                for j in range(0, len(row), 10_000):
                    r = row[j:j + 10_000]
                    flat = pa.array(some[r].ravel())
                    vector = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, width, dtype=np.int32), flat)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(chosen[j:j + 10_000].astype(np.int32)), pa.array(ids[i + r]), vector],
                        names=["list", "id", "vector"])

    return rows.where("id IS NOT NULL").select("id", "vector").mapInArrow(run, "list int, id bigint, vector array<double>")


def _usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows, values = matrix(column, width)
    some = values.any(axis=1)
    return rows[some], values[some]


def build_index(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", copies: int = 11) -> VectorIndex:
    """Index every usable vector of ``table``; searches can then ask for up to ``copies`` neighbours.

    Not usable are rows without id and vectors that are NULL, zero, of another length than
    most, or hold a NULL or a non-finite number. The centroids come from a sample of about
    ``SAMPLE`` vectors, chosen by a hash of the id. The lists are written to the checkpoint folder.
    """
    checkpoint_root(table.sparkSession)
    rows = vectors(table, id_col, vector_col)
    total = rows.count()
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(1, -(-total // SAMPLE)))) == 0)
    sample = first_vectors(chosen.where(F.exists("vector", lambda x: x != 0)), 2 * SAMPLE)
    if not len(sample):
        sample = first_vectors(rows.where(F.exists("vector", lambda x: x != 0)), SAMPLE)
    if not len(sample):
        empty = table.sparkSession.createDataFrame([], "list int, id bigint, vector array<double>")
        return VectorIndex(sample, np.zeros((0, 0), dtype=np.float32), 1.0, empty)
    centroids = balanced_centroids(sample, min(MOST_LISTS, -(-total // LIST_ROWS)))
    links = centroid_graph(centroids)
    return VectorIndex(centroids, links, visit_ratio(np.unique(sample, axis=0), centroids, links),
                       _lists(rows, centroids, links, copies=copies).checkpoint())


def _nearest(count: int, width: int):
    """Compare the vectors of a cell with its queries: ``query, id, score`` of the ``count`` nearest."""
    def run(_: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        ids, queries = held["id"].to_numpy(), asked["id"].to_numpy()
        out = []
        if len(ids) and len(queries):
            known, wanted = (t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (held, asked))
            for i in range(0, len(queries), 256):
                some = wanted[i:i + 256]
                far = squared_distances(some, known)
                last = np.partition(far, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
                # Rounding may misorder near ties, so a little more is kept for the exact comparison.
                slack = 1e-9 * ((some ** 2).sum(axis=1) + (known ** 2).sum(axis=1).max())
                row, at = np.nonzero(far <= (last + slack)[:, None])
                score = np.sqrt(((some[row] - known[at]) ** 2).sum(axis=1))
                order = np.lexsort((ids[at], score, row))
                place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
                best = order[place < count]
                out.append((queries[i + row[best]], ids[at[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, dtype=np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["query", "id", "score"])

    return run


def search(index: VectorIndex, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest indexed vectors of each of the ``queries`` (``id, vector``).

    Returns ``query, rank, id, score``: the Euclidean distance in double precision, nearest
    first, ties by smaller id. Queries with unusable vectors have no rows. Lists and sets of
    queries that are too large for one task are cut, and each piece of a list meets each piece of its queries.
    """
    if not len(index.centroids):
        return queries.sparkSession.createDataFrame([], "query bigint, rank int, id bigint, score double")
    asked = _lists(queries, index.centroids, index.links, index.visit).checkpoint()

    def pieces(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    # At most one row for each centroid.
    cuts = F.broadcast(pieces(index.postings, CELL_VECTORS, "held").join(pieces(asked, CELL_QUERIES, "asked"), "list"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(cuts, "list").select(
            "list", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "vector")

    keys = ["list", "held", "asked"]
    found = (dealt(index.postings, "held", "asked").groupBy(*keys)
             .cogroup(dealt(asked, "asked", "held").select(*keys, "id", "vector").groupBy(*keys))
             .applyInArrow(_nearest(count, index.centroids.shape[1]), "query bigint, id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    return (found.groupBy("query", "id").agg(F.min("score").alias("score"))
            .select("query", rank.alias("rank"), "id", "score").where(F.col("rank") <= count))


def neighbours(table: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """For each of the ``queries``, which are rows of ``table``, its ``count`` nearest other rows.

    Returns ``query_id, rank, vec_id, score``. Equal query vectors are searched once. Ids
    should be unique; a row that repeats an id counts as the same vector.
    """
    index = build_index(table, id_col, vector_col, count + 1)
    asked = vectors(queries, id_col, vector_col).where("id IS NOT NULL").distinct()
    keyed = asked.withColumn("vector key", F.sha2(F.array_join("vector", ","), 256)).checkpoint()
    one = keyed.groupBy("vector key").agg(F.min_by(F.struct("id", "vector"), "id").alias("q"))
    found = search(index, one.select("q.id", "q.vector"), count + 1)
    lists = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    answers = one.select("vector key", F.col("q.id").alias("query")).join(lists, "query")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, count)
    return (keyed.select(F.col("id").alias("query_id"), "vector key").join(answers, "vector key")
            .select("query_id", F.posexplode(others).alias("place", "f"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("f.id").alias("vec_id"), "f.score"))


def corpus_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one in the table ``embeddings`` below ``root``."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return neighbours(table, table.where("vec_id % 100 = 0"))
