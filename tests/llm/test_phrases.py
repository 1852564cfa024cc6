"""Phrase automata and collocations against plain counting; every text here is made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from ledgerline.llm import phrases
from ledgerline.llm.phrases import Automaton, collocations, count_phrases, unite

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(texts, most):
    """Occurrences of every phrase, by language."""
    counts = collections.defaultdict(collections.Counter)
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, most + 1) if i + k <= len(words))
    return counts


def plain_collocations(texts, most, least, shown):
    out = []
    for lang, f in plain_counts(texts, most).items():
        n, kept = sum(c for p, c in f.items() if len(p) == 1), []
        covered = collections.Counter()
        for p, a in f.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (covered[p] >= least and 100 * covered[p] >= 50 * a):
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:shown], 1)]
    return sorted(out)


def invented_texts():
    rng = random.Random(8)
    words = ["new", "york", "Éa", "éa", "the", "of", "a\x01", "a", "x y", "\U0001F600", "￿"]
    ends = [" ", " ", " ", "\t ", ". ", ", ", "\n", "\x0b", "!?", " . "]
    texts = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(90)))) for _ in range(60)]
    return texts + [("en", None), ("fr", ""), ("en", "  \n"), ("en", "THE new YORK times " * 300), ("xx", "once")]


def test_automata_hold_count_and_unite_phrases():
    texts = [t for _, t in invented_texts() if t]
    shards = []
    for text in texts:
        tokens = text.encode().translate(phrases._PLAIN).replace(b".", b" . ").split()
        shards += [count_phrases(tokens[i:i + 7 + 3], 7, 4) for i in range(0, len(tokens), 7)]
    whole = unite([Automaton.build(s).phrases(4) for s in shards])
    automaton = Automaton.build(whole)
    expected = plain_counts([("en", t) for t in texts], 4)["en"]
    got = automaton.phrases(4)
    words = got.words.to_pylist()
    found = {tuple(words[s - 1].decode() for s in column if s): int(c) for column, c in zip(got.symbols.T, got.counts)}
    assert found.pop(()) == sum(c for p, c in expected.items() if len(p) == 1)
    assert found == expected and len(got.counts) == len(expected) + 1
    assert len(automaton.weight) < len(expected)  # states are shared
    asked = [*expected, ("york", "york", "york", "york"), ("unknown",), (), ("a", "unknown", "a")]
    counts = automaton.compose([[w.encode() for w in p] for p in asked])
    assert counts.tolist()[:-2] == [*expected.values(), expected[asked[-4]], 0] and counts[-1] == 0


def test_words_that_sort_right_before_the_full_stop_count():
    found = count_phrases([b"a", b"-", b"b", b".", b"-"], 5, 2)
    words = found.words.to_pylist()
    counts = {tuple(words[s - 1] for s in column if s): int(c) for column, c in zip(found.symbols.T, found.counts)}
    assert counts == {(): 4, (b"a",): 1, (b"-",): 2, (b"b",): 1, (b"a", b"-"): 1, (b"-", b"b"): 1}


def test_wide_rows_sort_like_packed_ones():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 3, 200) for _ in range(3)]
    order, starts = phrases._runs_of_equal_rows(columns)
    wide_order, wide_starts = phrases._runs_of_equal_rows([c << 40 for c in columns])
    assert all((c[order] == c[wide_order]).all() for c in columns) and (starts == wide_starts).all()


@pytest.mark.parametrize("most, least, shown, small", [(3, 10, 2000, False), (3, 2, 5, True), (2, 3, 50, True), (4, 2, 900, True)])
def test_collocations_match_plain_counting(spark, monkeypatch, most, least, shown, small):
    if small:
        for name, value in (("TEXT_AT_ONCE", 900), ("TOKENS_AT_ONCE", 50), ("TEXT_IN_RANGE", 700), ("PENDING_PHRASES", 100)):
            monkeypatch.setattr(phrases, name, value)
    texts = invented_texts()
    documents = spark.createDataFrame([(i, t, l, i) for i, (l, t) in enumerate(texts)], "doc_id long, text string, lang string, n int")
    got = collocations(documents, most, least, shown)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts, most, least, shown)


def test_empty_tables_and_texts(spark):
    documents = spark.createDataFrame([], "text string, lang string")
    assert collocations(documents).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0
