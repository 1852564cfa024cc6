"""Secrets and linked credential parts; every credential here is made up for the tests."""

import random
import re

from ledgerline.llm.credentials import find_secrets, mask_secrets, pattern_spans

FAR = " filler" * 60


def plain_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, ("assign", "access", "hex")[kind], end) for start, kind, end in sorted(found)]


def test_patterns_match_plain_expressions():
    rng = random.Random(6)
    parts = ["token", "PassWord", "api_key", "apikey", "ſecret", "=", ":", " ", '"', "'", "abc123", "f0" * 12, "AKIA", "ABCD" * 4, "9", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 20)))
        assert pattern_spans(text) == plain_spans(text), text


def test_weak_parts_count_only_beside_their_complement(spark):
    texts = {
        1: "user=maria then pwd=x1y2z3", 2: "user=maria alone", 3: "pwd=x1y2z3" + FAR + "user=maria", 4: None, 5: "",
        6: "login: bob" + " x" * 90 + " token=abcdef99 ", 7: "see https://db.example.org:5432 with pass=geheim1", 8: "https://example.org/page",
        9: "pwd=aaaa " * 3000 + "host=db.example", 10: "user: a b, user=joe",
    }
    rows = [(i, t, "kept", len(t or "")) for i, t in texts.items()] + [(1, texts[1], "kept", 26)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    found = find_secrets(documents).collect()
    assert len(found) == len(rows)
    linked = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.linked] for r in found}
    assert linked[1] == ["user=maria", "pwd=x1y2z3"] and linked[6] == ["login: bob"]
    assert linked[7] == ["https://db.example.org:5432", "pass=geheim1"]
    assert all(linked[i] == [] for i in (2, 3, 4, 5, 8, 10))
    reached = [s for r in found if r.doc_id == 9 for s in r.linked]
    end = texts[9].index("host=")
    assert [s.start for s in reached] == [i * 9 for i in range(3000) if end - i * 9 <= 200] + [end]

    masked = mask_secrets(documents)
    assert masked.schema == documents.schema and masked.count() == len(rows)
    after = {r.doc_id: r for r in masked.collect()}
    assert after[1].text == "[secret] then [secret]" and after[1].n_chars == 22
    assert after[7].text == "see https://db.example.org:5432 with [secret]"
    assert after[2].text == texts[2] and after[4].text is None and after[2].spans == "kept"
    assert find_secrets(documents.limit(0)).count() == 0 and mask_secrets(documents.limit(0)).count() == 0
