"""Vector compression and search against brute force, on small invented vectors with odd rows among them."""

import hashlib

import numpy as np
import pytest

from landfall.llm import vector_codes, vector_search

WIDTH = 8
SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, score int"
UNUSABLE = [None, [], [1.0], [None] * WIDTH, [float("nan")] + [0.5] * (WIDTH - 1), [float("inf")] * WIDTH]


def table(spark, values, first=0):
    """Vectors with labels, some NULL, and columns named like those that operators add."""
    return spark.createDataFrame([(first + i, v, None if i % 5 == 0 else i % 3, "x", 7) for i, v in enumerate(values)], SCHEMA)


def points(count, seed=5):
    rng = np.random.default_rng(seed)
    made = rng.normal(size=(count, WIDTH)).astype(np.float32)
    made[count // 2:count // 2 + 30] = made[3]  # copies
    return made.tolist()


def plain_codes(values, entries, rounds, parts=4):
    whole = np.floor(np.array(values, dtype=np.float64) * 1024).astype(np.int64)
    cut = np.stack(np.split(whole, parts, axis=1))
    books = cut[:, :entries].copy()
    for turn in range(rounds + 1):
        far = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=-1)
        index, error = far.argmin(axis=-1), far.min(axis=-1).sum(axis=0)
        for p, e in np.ndindex(*books.shape[:2]):
            if turn < rounds and (index[p] == e).any():
                books[p, e] = cut[p][index[p] == e].sum(axis=0) // (index[p] == e).sum()
    return index.T.tolist(), error.tolist(), books


def test_codes_equal_exhaustive_search(spark):
    values = points(300)
    rows = table(spark, values + UNUSABLE)
    books = vector_codes.train_codebooks(rows, entries=40, rounds=3)
    codes, errors, wanted = plain_codes(values, 40, 3)
    assert (books == wanted).all()
    got = {r.id: (r.code, r.error) for r in vector_codes.encode(rows, books).collect()}
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    restored = np.floor(np.array(values[7], dtype=np.float64) * 1024) / 1024 - vector_codes.decode(got[7][0], books)
    assert (restored ** 2).sum() * 1024 ** 2 == pytest.approx(got[7][1])


def test_nearest_entries_take_the_lowest_of_equal_ones():
    book = np.array([[5.0, 0.0], [0.0, 5.0], [5.0, 0.0], [-90.0, 90.0]])
    index, far = vector_codes.nearest_entries(np.array([[5.0, 0.0], [3.0, 3.0], [-80.0, 80.0]]), book)
    assert index.tolist() == [0, 0, 3] and far.tolist() == [0.0, 13.0, 200.0]


def test_label_errors_sum_over_labels_with_nulls_together(spark):
    rows = vector_codes.label_errors(table(spark, points(60) + UNUSABLE)).collect()
    labels = {i: None if i % 5 == 0 else i % 3 for i in range(60)}
    sums = {}
    for r in rows:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert len(rows) == 60 and all(r.label_error == sums[labels[r.vec_id]] and len(r.code) == 8 for r in rows)


@pytest.mark.parametrize("values", [[], UNUSABLE])
def test_tables_without_usable_vectors(spark, values):
    assert vector_codes.label_errors(table(spark, values)).collect() == []
    assert vector_search.neighbours(table(spark, values), table(spark, values)).collect() == []
    assert vector_codes.codebooks_digest(vector_codes.train_codebooks(table(spark, values))) == hashlib.sha256().hexdigest()


def plain_neighbours(values, ids, query, count):
    far = np.sqrt(((np.array(values, dtype=np.float64) - np.array(values[ids.index(query)], dtype=np.float64)) ** 2).sum(axis=1))
    order = sorted((float(d), i) for d, i in zip(far, ids) if i != query)
    return order[:count]


def test_neighbours_are_nearly_all_found_with_exact_scores(spark):
    values = points(1500)
    rows = table(spark, values + [[0.0] * WIDTH, *UNUSABLE])
    queries = rows.where("vec_id % 50 = 0 OR vec_id = 760")
    got = {}
    for r in vector_search.neighbours(rows, queries).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    assert sorted(got) == sorted([*range(0, 1500, 50), 760])
    found = 0
    for query, answer in got.items():
        wanted = plain_neighbours(values, list(range(1500)), query, 10)
        assert len(answer) == 10 and answer == sorted(answer)
        found += len({i for _, i in wanted} & {i for _, i in answer})
    assert found >= 0.9 * 10 * len(got)
    # Of the copies, those of smallest id come first, without the query itself.
    assert [i for _, i in got[760]] == [3, *range(750, 759)] and {s for s, _ in got[760]} == {0.0}


def test_few_candidates_are_all_returned(spark):
    rows = table(spark, points(4))
    assert vector_search.neighbours(rows, rows.where("vec_id = 0")).count() == 3


def test_long_lists_are_cut_without_losing_neighbours(spark, monkeypatch):
    rows = table(spark, points(300))
    whole = vector_search.neighbours(rows, rows).collect()
    monkeypatch.setattr(vector_search, "CELL_VECTORS", 20)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", 30)
    assert sorted(vector_search.neighbours(rows, rows).collect()) == sorted(whole)


def test_graph_search_finds_the_nearest_centroids():
    centroids = np.array(points(400, 2)[:150], dtype=np.float64)
    asked = np.array(points(200, 3)[:90], dtype=np.float64)
    far = vector_search.near_centroids(asked, centroids, vector_search.centroid_graph(centroids), 1.1)
    exact = vector_search.squared_distances(asked, centroids).argmin(axis=1)
    assert (far.argmin(axis=1) == exact).mean() > 0.95
