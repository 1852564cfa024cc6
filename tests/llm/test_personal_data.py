"""Personal data found by plain regular expressions and by the random field; all of it is made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.personal_data import KINDS, SkipChainField, find_personal_data, fit_field, pattern_spans, personal_spans


def plain_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and plain_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["a@b.c", "@", ".", "1", "22", "255", "256", "+1", " ", "-", "x", "é", "4111111111111111", "(", "٣", "a.b@", "\n", "%", "00"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "@" * 1_000_000, "a@" * 500_000, "+" * 500_000 + "1 " * 500_000):
        assert len(personal_spans(text, SkipChainField.fit([], []))[1]) == 0


def test_repeats_in_other_forms_are_added(spark):
    text = ("call +49 30 1234567 or, from abroad, 0049 30 1234567. " + "filler " * 300
            + "ana.lopez1@mail.example.com wrote; ana.lopez1 again. Order 4711 0815 99 and 0049 30 7654321 stay.")
    rows = [(1, text, "x"), (2, None, None), (3, "", "y"), (4, "order 12345678 only", None), (1, text, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, base string")
    field = fit_field(documents)
    got = documents.select("doc_id", "text", find_personal_data("text", field).alias("s")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = [(s.kind, r.text[s.start:s.end]) for s in r.s.added]
        assert words == ([("phone", "0049 30 1234567"), ("email", "ana.lopez1")] if r.doc_id == 1 else [])
        assert [(s.start, KINDS.index(s.kind), s.end) for s in r.s.base] == plain_spans(r.text or "")
    empty = documents.limit(0)
    assert empty.select(find_personal_data("text", fit_field(empty))).count() == 0


def test_repeats_are_added_however_rare_their_kind_is():
    text = "call +49 30 1234567 or, from abroad, 0049 30 1234567."
    cards = SkipChainField.fit([("number13", 3, 1_000_000), ("number11", 2, 1_000_000)], [(3, 0, 1_000_000), (0, 3, 1_000_000)])
    for field in (cards, SkipChainField.fit([], [])):
        for repeats in (1, 3, 50):
            found, added = personal_spans(text + " Or 0049 30 1234567." * (repeats - 1), field)
            assert [kind for _, kind, _ in found] == [3]
            assert [kind for _, kind, _ in added] == [3] * repeats


def test_field_is_fitted_on_all_documents(spark):
    documents = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "ring +49 30 1234567 now").otherwise("host 192.168.100.20 up").alias("text"))
    field, plain = fit_field(documents), SkipChainField.fit([("number11", 4, 10_000), ("number11", 2, 20_000)], [])
    assert np.allclose(field.unary["number11"], plain.unary["number11"], rtol=0, atol=1e-12)


def test_addresses_repeat_only_part_by_part():
    text = "host 192.168.1.1 is down; order 19216811 and lot 19.21.6811 are not it, 192-168-1-1 and 192 168 01 001 are."
    found, added = personal_spans(text, SkipChainField.fit([], []))
    assert [text[start:end] for start, _, end in found] == ["192.168.1.1"]
    assert [(KINDS[kind], text[start:end]) for start, kind, end in added] == [("ip", "192-168-1-1"), ("ip", "192 168 01 001")]
