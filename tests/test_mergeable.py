"""Counts from stored bitmaps, and references broken or mended by change logs, against SQL over whole tables."""

import datetime as dt

import pytest

from helpers import change, frame, image, rows_of, sql_rows, tables
from ledgerline.operators import references
from ledgerline.plans import buyers
from ledgerline.sources.tables import Tables

DAY = dt.date(1999, 5, 3)


@pytest.mark.parametrize("build, sql", [
    (buyers.buyers_by_province_quarter, buyers.BUYERS_BY_PROVINCE_QUARTER_SQL),
    (references.reference_faults_after_changes, references.REFERENCE_FAULTS_AFTER_CHANGES_SQL),
])
def test_results_match_sql(spark, duck, tables_dirs, tmp_path, build, sql):
    for n, tables_dir in enumerate(tables_dirs):
        got = rows_of(build(Tables(spark, tables_dir), str(tmp_path / str(n))))
        assert got == sql_rows(duck(tables_dir), sql) and got, tables_dir


def test_bitmaps_of_two_periods_merge(spark, tmp_path):
    """Ids below zero and far apart keep bits of their own; a buyer of both periods counts once."""
    ids = [-40_000, -1, 0, 1, 32_768, 32_769, 10**12]
    lines = [(i, 1, 1, "A", None, None) for i in range(len(ids))]
    invoices = [(i, DAY if i % 2 else dt.date(1999, 8, 1), ids[i], None, None) for i in range(len(ids))]
    numbers = spark.createDataFrame([("A", 1)], "article_id string, number long")
    t = tables(spark, invoice_lines=lines)
    old, new = (buyers.buyer_bitmaps(t.replace(invoices=frame(spark, "invoices", part)), numbers)
                for part in (invoices[:5], [(i, d, ids[0] if i == 5 else c, *rest) for i, d, c, *rest in invoices[5:]]))
    got = {(r.level, r.quarter_start): (r.customers, r.invoices, r.articles) for r in buyers.count_buyers(old.unionByName(new)).collect()}
    assert got[("all", None)] == (6, 7, 1)
    assert got[("quarter", dt.date(1999, 4, 1))] == (3, 3, 1) and got[("quarter", dt.date(1999, 7, 1))] == (4, 4, 1)
    assert buyers.buyers_by_province_quarter(tables(spark), str(tmp_path / "none")).count() == 0


def test_orphans_from_both_sides(spark, tmp_path):
    t = tables(
        spark, customers=[(1, "ANA", None, None, None)], articles=[("A", "X", None, 1, 1)],
        invoices=[(1, DAY, 1, 0, 0), (2, DAY, 9, 0, 0), (2, DAY, 9, 0, 0), (3, DAY, None, 0, 0)],
        invoice_lines=[(1, 1, 1, "A", None, None), (1, 2, 1, "A", None, None), (7, 1, 1, "Q", None, None), (8, 1, 1, "Q", None, None)],
        invoice_changes=[(5, "delete", dt.datetime(2000, 1, 1), 1, None, None, None, None), (4, "update", dt.datetime(2000, 1, 1), 1, DAY, 9, 0, 0),
                         (6, "insert", dt.datetime(2000, 1, 1), 7, DAY, 9, 0, 0), (6, "insert", dt.datetime(2000, 1, 1), 7, DAY, 9, 0, 0)],
        line_changes=[change(1, "delete", 8, 1, old=image(1, "Q")), change(2, "insert", 1, 3, new=image(1, "R"))])
    got = sorted(tuple(r) for r in references.reference_faults_after_changes(t, str(tmp_path / "run")).collect())
    assert got == [
        ("invoice_lines", "article_id", "Q", 2, 1), ("invoice_lines", "article_id", "R", 0, 1), ("invoice_lines", "invoice_id", "1", 0, 3),
        ("invoice_lines", "invoice_id", "7", 1, 0), ("invoice_lines", "invoice_id", "8", 1, 0), ("invoices", "customer_id", "9", 1, 2)]
    assert references.reference_faults_after_changes(tables(spark), str(tmp_path / "none")).count() == 0
