"""Typed scans and tables written by jobs, on small invented tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from helpers import frame, tables
from ledgerline import jobs
from ledgerline import schema as S
from ledgerline.plans.publish import publish_tables
from ledgerline.sources.tables import Tables, scan_typed_table


def store(spark, folder):
    for name in S.MODEL_TABLES:
        frame(spark, name, []).write.parquet(f"{folder}/{name}.parquet")
    frame(spark, "invoices", [(1, dt.date(1999, 1, 1), 7, 16, None)]).write.mode("append").parquet(f"{folder}/invoices.parquet")
    lines = [(1, 1, 2, "A", D("1.0"), None), (1, 2, 3, "B", D("2.0"), 5), (2, 1, 1, "A", D("1.0"), None)]
    frame(spark, "invoice_lines", lines).write.mode("append").parquet(f"{folder}/invoice_lines.parquet")


def test_scan_counts_and_lookups(spark, tmp_path):
    store(spark, tmp_path)
    counts = dict(map(tuple, scan_typed_table(Tables(spark, str(tmp_path))).collect()))
    assert counts == {name: 0 for name in S.MODEL_TABLES} | {"invoices": 1, "invoice_lines": 3}
    assert [r.line_no for r in jobs.lookup_by_key(spark, str(tmp_path)).orderBy("line_no").collect()] == [1, 2]
    assert [r.quantity for r in jobs.lookup_by_key(spark, str(tmp_path), 1, 2).collect()] == [3]
    assert jobs.lookup_by_key(spark, str(tmp_path), 5).count() == 0


@pytest.mark.parametrize("column, other", [("vat_pct", "string"), ("invoice_id", "int")])
def test_a_wrong_type_in_any_file_fails_the_scan(spark, tmp_path, column, other):
    store(spark, tmp_path)
    path = f"{tmp_path}/invoices.parquet"
    odd = spark.read.parquet(path)
    odd.withColumn(column, odd[column].cast(other)).write.mode("append").parquet(path)
    with pytest.raises(TypeError):
        scan_typed_table(Tables(spark, str(tmp_path)))


def test_publishing_without_clean_rows(spark, tmp_path):
    t = tables(spark, invoices=[(2, None, 98, None, None), (1, None, 99, 16, None)])
    summary = publish_tables(spark, {name: t.read(name) for name in S.MODEL_TABLES}, str(tmp_path / "out"))
    assert {r.table_name: tuple(r)[1:] for r in summary.collect()} == {n: (0, 0, 0) for n in S.MODEL_TABLES} | {"invoices": (2, 0, 2)}
