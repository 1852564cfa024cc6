"""Invoices issued again, against a plain loop; every row is made up for the tests."""

import datetime as dt
from decimal import Decimal

from helpers import brute_force_admission, change, image, tables
from ledgerline.operators.numbering import number_rows
from ledgerline.operators.recurring import issue_again
from pyspark.sql import functions as F

DAY, OTHER = dt.date(1999, 12, 5), dt.date(1999, 11, 30)
INVOICES = [
    (10, DAY, 1, 16, 0), (10, DAY, 1, 16, 0), (10, DAY, 1, None, None), (9, DAY, 2, 7, 5), (8, OTHER, 1, 7, 0), (7, DAY, 99, 7, 0),
    (6, DAY, None, 7, 0), (5, DAY, 1, 8, 0), (4, DAY, 1, 7, 51), (3, DAY, 2, 0, 50), (2, None, 1, 7, 0), (11, DAY, 1, 7, 0),
]
LINES = [
    (10, 2, 4, "A", Decimal("1.5"), 0), (10, 1, 3, "A", Decimal("1.5"), 0), (10, 1, 3, "A", Decimal("1.5"), 0), (10, 1, None, "B", None, 0),
    (9, 7, 5, "A", Decimal("2.0"), 60), (9, 8, 2, "Q", Decimal("2.0"), 0), (3, 1, 1, "A", Decimal("2.0"), 0), (8, 1, 1, "A", None, None),
    (50, 1, 1, "A", None, None), (4, 1, 1, "A", None, None),
]


def test_invoices_of_a_month_are_issued_again(spark, tmp_path):
    articles = [("A", "X", Decimal("1.0"), 9, 1), ("B", "Y", Decimal("1.0"), 5, 1)]
    t = tables(spark, invoices=INVOICES, invoice_lines=LINES, articles=articles,
               customers=[(1, "UNO", None, None, None), (2, "DOS", None, None, None)])
    as_of = dt.date(2000, 2, 1)
    out = str(tmp_path / "run")
    got = issue_again(t.invoices, t.invoice_lines, t.customers, t.articles, out, 1999, 12, as_of).collect()

    def nulls_last(row):
        return [(v is None, v or 0) for v in row]

    issued = sorted({i for i in INVOICES if i[1] == DAY and i[2] in (1, 2) and i[3] in (0, 7, 16, None) and (i[4] or 0) <= 50
                     and any(line[0] == i[0] for line in LINES)}, key=nulls_last)
    copied = [(51 + n, n2, i, line) for n, i in enumerate(issued)
              for n2, line in enumerate(sorted({x for x in LINES if x[0] == i[0]}, key=nulls_last), 1)]
    log = [change(n, "insert", new=line[2:]) for n, (_, _, _, line) in enumerate(copied)]
    verdicts = brute_force_admission(articles, log)
    expected = [(number, as_of, i[2], i[0], place, line[3], line[2], v[3], v[4]) for (number, place, i, line), v in zip(copied, verdicts)]
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[4])) == expected
    assert {None, -20002, -20003, -2290} == {r.error_code for r in got}

    written = {name: spark.read.parquet(f"{out}/{name}") for name in ("invoices", "invoice_lines", "rejected_lines", "article_stock")}
    assert [tuple(r) for r in written["invoices"].orderBy("invoice_id").collect()] == [(51 + n, as_of, *i[2:]) for n, i in enumerate(issued)]
    assert written["invoice_lines"].count() + written["rejected_lines"].count() == len(expected)
    last = {v[2]: v[4] for v in verdicts if v[2] in "AB"}
    assert {r.article_id: r.stock for r in written["article_stock"].collect()} == last


def test_today_is_the_default_date(spark, tmp_path):
    t = tables(spark, invoices=INVOICES[:1], invoice_lines=LINES[:1], articles=[("A", "X", None, 9, 1)], customers=[(1, "UNO", None, None, None)])
    before = dt.datetime.now(dt.timezone.utc).date()
    rows = issue_again(t.invoices, t.invoice_lines, t.customers, t.articles, str(tmp_path / "run"), 1999, 12).collect()
    assert [r.invoice_date for r in rows][0] in (before, dt.datetime.now(dt.timezone.utc).date())


def test_numbers_have_no_gaps(spark, tmp_path):
    rows = spark.range(500).select((F.col("id") * 7919 % 500 % 90).alias("a"), "id")
    got = number_rows(rows, [F.col("a").desc(), F.col("id")], str(tmp_path / "numbered")).collect()
    assert [r.number for r in sorted(got, key=lambda r: (-r.a, r.id))] == list(range(1, 501))
    assert number_rows(rows.limit(0), [F.col("a")], str(tmp_path / "none")).count() == 0
