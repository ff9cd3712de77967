"""Compress vectors to a few bytes: one codebook index for each part of a vector.

The codebooks are trained on all vectors. The nearest codebook entry is found by equal-average
search: entries are sorted by the sum of their components, and a part is compared with entries
outward from its own sum. The squared distance is at least the squared gap between the sums,
divided by the number of components, so the search ends where that bound exceeds the best
distance. Vectors are scaled to integers, so every result is exact and repeatable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.vectors import first_vectors, matrix, vectors
from landfall.operators.lookup import bounded_broadcast
from landfall.session import checkpoint_root

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Components from here on are refused: their squared distances could exceed exact numbers.
LARGEST = 4096.0
# Parts that are searched together, and entries by which their search widens at a time.
BLOCK, STEP = 256, 32
MOST_LABELS = 1_000_000


def _integers(values: np.ndarray) -> np.ndarray:
    return np.floor(values * SCALE)


def _usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows, values = matrix(column, width)
    small = (np.abs(values) < LARGEST).all(axis=1)
    return rows[small], _integers(values[small])


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the index of the nearest row of ``book`` and the squared distance.

    Both hold whole numbers; of equally near entries the lowest index counts.
    """
    width = book.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    entries, sums = book[order], book[order].sum(axis=1)
    norms = (entries ** 2).sum(axis=1)
    own = parts.sum(axis=1)
    index = np.full(len(parts), len(book))
    best = np.full(len(parts), np.inf)
    by_sum = np.argsort(own, kind="stable")
    for rows in (by_sum[i:i + BLOCK] for i in range(0, len(parts), BLOCK)):
        some, middle = parts[rows], own[rows]
        square = (some ** 2).sum(axis=1)
        least, found = best[rows], index[rows]

        def compare(a: int, b: int) -> None:
            far = square[:, None] - 2 * (some @ entries[a:b].T) + norms[a:b]
            near = far.min(axis=1)
            at = np.where(far == near[:, None], order[a:b], len(book)).min(axis=1)
            better = (near < least) | ((near == least) & (at < found))
            least[better], found[better] = near[better], at[better]

        low = high = min(int(np.searchsorted(sums, middle[len(rows) // 2])), len(book) - 1)
        while True:
            down = low > 0 and ((middle - sums[low - 1]) ** 2 <= least * width).any()
            up = high < len(book) and ((sums[high] - middle) ** 2 <= least * width).any()
            if not down and not up:
                break
            a, b = max(0, low - STEP * down), min(len(book), high + STEP * up)
            compare(a, b)
            low, high = a, b
        best[rows], index[rows] = least, found
    return index, best


def _split(values: np.ndarray, books: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    width = books.shape[2]
    for p in range(len(books)):
        yield p, values[:, p * width:(p + 1) * width]


def _next_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the floor of the mean of the parts nearest to it; unused entries stay."""
    width = books.shape[0] * books.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            _, values = _usable(batch["vector"], width)
            for p, part in _split(values, books):
                index, _ = nearest_entries(part, books[p])
                np.add.at(totals[p], index, np.column_stack([part, np.ones(len(part))]).astype(np.int64))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], names=["at", "total"])

    summed = (rows.select("vector").mapInArrow(add_up, "at bigint, total bigint")
              .groupBy("at").agg(F.sum("total").alias("total")).toArrow())
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
    totals.ravel()[summed["at"].to_numpy()] = summed["total"].to_numpy()
    count = totals[:, :, -1:]
    return np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books).astype(np.float64)


def train_codebooks(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[part, entry, component]`` in scaled whole numbers, trained on every vector of ``table``.

    They start as the parts of the ``entries`` usable vectors of smallest id (see :func:`encode`)
    and move ``rounds`` times. Without usable vectors there are no entries.
    """
    rows = vectors(table, id_col, vector_col)
    start = first_vectors(rows.where((F.size("vector") % parts == 0)
                                     & ~F.exists("vector", lambda x: F.abs(x) >= LARGEST)), entries)
    books = np.stack(np.split(_integers(start), parts, axis=1))
    for _ in range(rounds if len(start) else 0):
        books = _next_books(rows, books)
    return books


def encode(table: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, the columns ``keep``, ``code`` (an index for each part) and ``error`` of each usable vector.

    ``error`` is the squared distance between a vector and its code, in scaled whole numbers.
    Left out are vectors that are NULL, not as long as most of those that can be cut, or hold a NULL, a
    non-finite number or one of 4,096 and more. Repeated rows are encoded each on its own; no
    other columns are read.
    """
    rows = vectors(table, id_col, vector_col, keep)
    kept = ["id", *keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    width = books.shape[0] * books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = _usable(batch["vector"], width) if width else (np.zeros(0, dtype=np.int64), None)
            if not len(at):
                continue
            codes, errors = zip(*(nearest_entries(part, books[p]) for p, part in _split(values, books)))
            flat = pa.array(np.stack(codes, axis=1).ravel().astype(np.int32))
            code = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(books), dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).take(pa.array(at)).columns, code, pa.array(sum(errors).astype(np.int64))],
                names=[*kept, "code", "error"])

    return rows.select(*kept, "vector").mapInArrow(run, f"{schema}, code array<int>, error bigint")


def decode(code: list[int], books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[i] for book, i in zip(books, code)]) / SCALE


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, as decimal numbers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def label_errors(table: DataFrame) -> DataFrame:
    """The code of each labelled vector of ``table`` (``vec_id, embedding, label``), to see which labels suffer.

    Returns ``vec_id, code`` (two hex digits a part), ``error``, ``label_error`` (the errors of
    all vectors with the same label, NULL being one label) and ``codebooks_sha256``.
    """
    checkpoint_root(table.sparkSession)
    books = train_codebooks(table)
    coded = encode(table, books, keep=("label",)).checkpoint()
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(bounded_broadcast(totals, MOST_LABELS), F.col("label").eqNullSafe(F.col("same")))
    digits = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return joined.select(F.col("id").alias("vec_id"), digits.alias("code"), "error", "label_error",
                         F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def corpus_codes(spark: SparkSession, root: str) -> DataFrame:
    """The compressed form of every vector in the table ``embeddings`` below ``root``."""
    return label_errors(spark.read.parquet(f"{root}/embeddings.parquet"))
