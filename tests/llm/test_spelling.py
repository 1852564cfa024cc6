"""Spelling variants against a comparison of all words; every word here is made up for the tests."""

import collections
import random
import re

import pytest

from ledgerline.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(words, min_length, min_count, dominance):
    n = {w: c for w, c in collections.Counter(w for w in words if w and len(w) >= min_length).items() if c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: best[w] if best[w] and n[best[w]] >= dominance * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n), n


def words_with_chains():
    rng = random.Random(3)
    words = ["garden"] * 80 + ["gardens"] * 16 + ["gardenss"] * 3 + ["gardexss"] + ["étérnel"] * 7 + ["éternel"] * 2
    words += ["\U0001F600house", "\U0001F601house", "house", None, "", "aaaaaa", "aaaaaaa", "aaaaa"]
    for _ in range(500):
        words.append("".join(rng.choice("abÿ") for _ in range(rng.randrange(3, 7))))
    return words


@pytest.mark.parametrize("symbols", [2, 6])
def test_variants_match_comparison_of_all_words(spark, symbols):
    words = words_with_chains()
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    expected, _ = plain_variants(words, 3, 1, 3)
    got = spelling_variants(frame, 3, 1, 3, symbols)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected
    assert ("gardexss", "gardenss", "garden", 1, 1, 3) in expected


def test_each_pair_is_met_once_in_each_direction(spark):
    words = sorted({w for w in words_with_chains() if w})
    pairs = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert len(pairs) == len(set(pairs))
    assert {(p.word, p.near) for p in pairs} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_runs_and_empty_tables(spark):
    text = "Café-NOIR İÉté x1yy\n×a"
    rows = [(1, text, "a"), (2, None, "b"), (3, "", "c"), (1, text, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, word string")
    runs = letter_runs(documents)
    assert runs.columns == ["doc_id", "word"]
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert sorted(map(tuple, runs.collect())) == sorted((1, w) for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) * 2)
    assert sorted(r.word for r in letter_runs(documents, min_length=4).collect()) == ["café"] * 2 + ["noir"] * 2
    assert spelling_variants(documents.limit(0)).count() == 0
