"""MinHash likeness and near duplicates against exact Jaccard similarities of texts made up for the tests."""

import random

import pytest

from ledgerline.llm.minhash import likeness_column, near_duplicate_groups, near_duplicate_links, signature_column


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 0.0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    out = {1: None, 2: "", 3: " \n", 4: "three little words", 5: "Three little WORDS", 6: "word " * 30_000}
    for group in range(12):
        words = [str(rng.randrange(10_000)) for _ in range(rng.randrange(40, 400))]
        for copy in range(6):
            out[100 + 10 * group + copy] = " ".join(words)
            words[rng.randrange(len(words))] = "edited"
    return out


def test_likeness_estimates_similarity(spark, texts):
    ids = sorted(texts)
    rows = [(texts[a], texts[b], similarity(texts[a], texts[b])) for a, b in zip(ids, ids[1:])]
    frame = spark.createDataFrame(rows, "a string, b string, expected double")
    got = frame.select("a", "b", "expected", likeness_column(signature_column("a"), signature_column("b")).alias("likeness")).collect()
    for r in got:
        wordless = not (r.a or "").split() and not (r.b or "").split()
        assert r.likeness == 1 if wordless else abs(r.likeness - r.expected) < 0.2


def test_links_are_complete(spark, texts):
    rows = [(i, t, "x") for i, t in texts.items()] + [(900, texts[100], "copy"), (100, texts[100], "repeat")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, signature string")
    links, members = near_duplicate_links(documents)
    got = {(r.left, r.right): r.similarity for r in links.collect()}
    assert members.count() == len(rows)
    ids = {text: i for i, text in sorted(texts.items(), reverse=True) if text is not None}.values()
    expected = {(a, b): similarity(texts[a], texts[b]) for a in ids for b in ids if a < b}
    assert got == pytest.approx({pair: s for pair, s in expected.items() if s >= 0.8})
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(documents).collect()}
    assert groups[900] == groups[100] == 100 and groups[5] == 4 and groups[2] == 1
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_groups_are_those_of_all_links(spark):
    """Chains of edits, whose ends are no longer alike, and texts that share half their words with a group."""
    rng, texts = random.Random(5), {}
    for chain in range(6):
        words = [str(rng.randrange(10_000)) for _ in range(120)]
        for step in range(25):
            texts[len(texts) * 7 % 1009] = " ".join(words)
            if step % 5 == 4:
                texts[len(texts) * 7 % 1009] = " ".join(words[:90] + [str(rng.randrange(10_000)) for _ in range(30)])
            at = rng.randrange(120)
            words[at:at + 3] = [str(rng.randrange(10_000)) for _ in words[at:at + 3]]
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and group[a] != group[b] and similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == group and len(set(group.values())) > 6
