"""Exact top-k search against all inner products."""

import math
import random

import pytest

from ledgerline.llm import inner_products
from ledgerline.llm.inner_products import integer_vector, top_inner_products

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("blocks", [(1024, 16_384), (7, 60)])
def test_matches_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(inner_products, "QUERIES_IN_BLOCK", blocks[0])
    monkeypatch.setattr(inner_products, "QUERIES_AT_ONCE", 5)
    monkeypatch.setattr(inner_products, "VECTORS_IN_BLOCK", blocks[1])
    monkeypatch.setattr(inner_products, "CHUNK", 16)
    rng = random.Random(9)
    vectors = {i: [rng.gauss(0, 1) * (1 + i % 5) for _ in range(12)] for i in range(300)}
    vectors |= {i: vectors[5] for i in range(400, 460)} | {500: [0.0] * 12, 501: [1.0, 2.0], 502: []}
    rows = [(i, v) for i, v in vectors.items()] + [(600, None), (601, [1.0, None]), (602, [NAN]), (603, [INF, 1.0])]
    frame = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", integer_vector("embedding").alias("vector"))
    got = top_inner_products(frame, frame.filter("id % 20 = 0"), 9).collect()

    whole = {i: [int(64 * x // 1) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:9], 1)}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_huge_components_are_multiplied_exactly(spark):
    vectors = {20: [1e9, 1.0, 0.0], 21: [1e7 + 1, -3.0, 1 / 64], 22: [1e7 + 1, -3.0, 0.0], 23: [-1e9, 0.5, 2.0], 24: [1e9, 1.0, 0.0],
               25: [0.0, 3.0, 1.0], 40: [1.0, 2.0, 3.0], 26: [1e300, 0.0, 0.0], 60: [1e-3, 1.0, 1e9]}
    frame = spark.createDataFrame(list(vectors.items()), "id long, embedding array<double>").select("id", integer_vector("embedding").alias("vector"))
    got = top_inner_products(frame, frame.filter("id % 20 = 0"), 5).collect()
    low, high = -2 ** 63, 2 ** 63 - 1
    whole = {i: [max(low, min(high, math.floor(64 * x))) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in (20, 40, 60):
        scores = sorted((-max(low, min(high, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert set(map(tuple, got)) == expected


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(20, [1]), (21, [2]), (20, [1])], "id long, vector array<int>")
    assert [tuple(r) for r in top_inner_products(frame, frame.filter("id = 20"), 5).collect()] == [(20, 1, 21, 2)]
    assert top_inner_products(frame.limit(0), frame, 5).count() == 0
    assert top_inner_products(frame, frame.limit(0), 5).count() == 0
