"""The factorisation machine on texts made up for the tests."""

import random

import numpy as np
import pytest

from ledgerline.llm.quality import FactorisationMachine, features, fit_quality_model, keep_good_documents, quality_score

SCHEMA = "doc_id long, text string, n_chars long, quality string"


def made_up(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        good = rng.random() < 0.7
        if not good:
            words = [w + "###" for w in words] if i % 2 else [w for w in words[:20] for _ in range(8)]
        text = " ".join(words)
        rows.append((seed * 10_000 + i, text, len(text), int(good)))
    return rows


def test_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 8)))
    positions, values = np.array([1, 4, 7, 8]), np.array([0.5, -1.0, 2.0, 0.1])
    margin = 0.3 + model.weights[positions] @ values + sum(
        model.factors[positions[i]] @ model.factors[positions[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert model.score(positions, values) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy_and_filter(spark):
    known, unseen = made_up(1, 600), made_up(2, 300)
    odd = [(1, None, None, None), (2, "", 0, None), (3, "word " * 200_000, None, None)]
    documents = spark.createDataFrame([(*r[:3], "other") for r in known + unseen + odd], SCHEMA)
    labels = spark.createDataFrame([(r[0], r[3]) for r in known] + [(1, None), (999_999, 1)], "doc_id long, quality int")
    model = fit_quality_model(documents, labels)
    scores = {r.doc_id: r.score for r in documents.select("doc_id", quality_score(model).alias("score")).collect()}
    assert len(scores) == len(known + unseen + odd) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[r[0]] >= 0.3) == r[3] for r in unseen]) > 0.97
    kept = keep_good_documents(documents, model)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}


def test_without_labels_all_score_alike(spark):
    documents = spark.createDataFrame([(1, "a b", 3, None)], SCHEMA)
    model = fit_quality_model(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert documents.select(quality_score(model)).first()[0] == pytest.approx(0.5, abs=0.05)
    assert fit_quality_model(documents.limit(0), documents.limit(0).select("doc_id", "quality")).bias == 0


def test_features_of_odd_texts():
    for text in (b"", b"\n\n", b"x" * 100_000, "é\x00".encode()):
        positions, values = features(text, [None, float("nan"), -1.0])
        assert np.isfinite(values).all() and len(positions) == len(values)
