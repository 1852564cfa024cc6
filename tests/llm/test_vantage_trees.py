"""Nearest neighbours by vantage-point trees against all inner products; the vectors are made up for the tests."""

import random

import pytest

from ledgerline.llm import vantage_trees
from ledgerline.llm.vantage_trees import nearest_neighbours, usable_vector

NAN, INF = float("nan"), float("inf")


def frame(spark, vectors):
    rows = spark.createDataFrame(list(vectors), "id long, embedding array<float>, vector string")
    return rows.select("id", usable_vector("embedding").alias("vector"))


def plain_neighbours(vectors, k):
    found = {}
    for q in vectors:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            found[q] = [i for _, i in scores[:k]]
    return found


def invented(rng, count):
    vectors = {i: [rng.randrange(-999, 999) / 64 * (1 + i % 3) for _ in range(8)] for i in range(count)}
    return vectors | {i: vectors[7] for i in range(1000, 1100)} | {1200: [3.0, -1.0], 1240: vectors[20]}


@pytest.mark.parametrize("small", [False, True])
def test_whole_bound_finds_exactly_the_nearest(spark, monkeypatch, small):
    if small:  # several regions with several shards each, and blocks of queries
        monkeypatch.setattr(vantage_trees, "ROWS_IN_SHARD", 20)
        monkeypatch.setattr(vantage_trees, "SAMPLE_ROWS", 256)
        monkeypatch.setattr(vantage_trees, "QUERIES_IN_TASK", 9)
    monkeypatch.setattr(vantage_trees, "ROWS_IN_LEAF", 4)
    vectors = invented(random.Random(2), 400)
    odd = [(2000, None, "x"), (2020, [0.0] * 8, "x"), (2040, [1.0, None], None), (2060, [NAN], ""), (2080, [INF, 1.0], ""), (2100, [], "")]
    rows = frame(spark, [(i, v, None) for i, v in vectors.items()] + [(20, vectors[20], "again")] + odd)
    got = nearest_neighbours(rows, rows.filter("id % 20 = 0"), 9, kept_bound=1.0).collect()
    expected = plain_neighbours(vectors, 9)
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == {(q, n, i) for q, ids in expected.items() for n, i in enumerate(ids, 1)}
    assert len(got) == 9 * len(expected)
    assert all(r.score == sum(a * b for a, b in zip(vectors[r.query_id], vectors[r.vec_id])) for r in got)


def test_relaxed_bound_keeps_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "ROWS_IN_SHARD", 500)
    monkeypatch.setattr(vantage_trees, "ROWS_IN_LEAF", 32)
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 1) for _ in range(64)] for i in range(2000)}
    rows = frame(spark, [(i, v, None) for i, v in vectors.items()])
    got = nearest_neighbours(rows, rows.filter("id % 20 = 0"), 20)
    pairs, expected = {(r.query_id, r.vec_id) for r in got.collect()}, plain_neighbours(vectors, 20)
    assert len(pairs) == 2000
    assert sum((q, i) in pairs for q, ids in expected.items() for i in ids) >= 0.9 * 2000


def test_few_or_no_vectors(spark):
    rows = frame(spark, [(20, [1.0], None), (21, [2.0], None), (20, [1.0], None)])
    assert [tuple(r) for r in nearest_neighbours(rows, rows.filter("id = 20"), 5).collect()] == [(20, 1, 21, 2.0)]
    assert nearest_neighbours(rows.limit(0), rows, 5).count() == 0
    assert nearest_neighbours(rows, rows.limit(0), 5).count() == 0
