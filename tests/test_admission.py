"""Ordered admission against hand-worked cases and a plain sequential loop."""

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import change, frame, image
from ledgerline.operators import stock


def _articles(spark, rows):
    return frame(spark, "articles", rows)


def test_stock_ledger_counts_every_change_as_accepted(spark):
    arts = [("A", "X", Decimal("1.0"), 7, 1)]
    log = [change(1, "insert", new=image(8, "A")), change(2, "delete", old=image(3, "A")),
           change(3, "insert", new=image(None, "A")), change(4, "insert", new=image(1, "A"))]
    out = stock.stock_ledger(_articles(spark, arts), frame(spark, "line_changes", log), chunks=3)
    assert [(r.seq, r.delta, r.stock_after) for r in out.orderBy("seq").collect()] == [
        (1, -8, -1), (2, 3, 2), (3, None, None), (4, -1, None)]


ops = st.sampled_from(["insert", "update", "delete"])
quantities = st.one_of(st.none(), st.integers(-3, 12))
codes = st.sampled_from(["A", "B", "C", None])


@st.composite
def logs(draw):
    n = draw(st.integers(1, 40))
    seqs = draw(st.lists(st.integers(1, 200), min_size=n, max_size=n, unique=True))
    out = []
    for seq in seqs:
        op = draw(ops)
        old = None if op == "insert" else image(draw(quantities), draw(codes), discount=draw(st.sampled_from([None, 5, 70])))
        new = None if op == "delete" else image(draw(quantities), draw(codes), discount=draw(st.sampled_from([None, 5, 70])))
        out.append(change(seq, op, old=old, new=new))
    # Redeliveries: rows sharing a seq are exact copies, delivered in any position.
    copies = draw(st.lists(st.sampled_from(out), max_size=3))
    return draw(st.permutations(out + copies))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=logs())
def test_running_total_does_not_depend_on_chunking(spark, log):
    arts = [(code, "X", Decimal("1.0"), 50, 1) for code in "ABC"]
    results = []
    for chunks in (1, 4, 64):
        out = stock.stock_ledger(_articles(spark, arts), frame(spark, "line_changes", log), chunks=chunks)
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1] == results[2]


moves = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 30)), st.one_of(st.none(), st.integers(-9, 9), st.integers(-9, 9))),
                 max_size=25)
