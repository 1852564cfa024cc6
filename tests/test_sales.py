"""Documents, demand forecasts, edits by condition and script folders on small invented tables."""

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from helpers import frame, tables
from ledgerline import jobs
from ledgerline.operators.edits import Edit, edit_lines
from ledgerline.plans import sales
from ledgerline.sources.scripts import read_script_lines
from ledgerline.sources.tables import Tables

DAY = dt.date(1999, 3, 1)


def test_invoice_documents(spark):
    t = tables(
        spark, towns=[("T1", "ALMA", "01")], customers=[(1, "ANA", "STREET 1", None, "T1")],
        articles=[("A", "BOX", D("1.0"), 5, 1)],
        invoices=[(1, DAY, 1, 16, 10), (1, DAY, 1, 16, 10), (2, None, None, None, None), (3, DAY, 9, 0, None)],
        invoice_lines=[(1, 2, 1, "A", D("5.0"), 20), (1, 1, None, "X", D("1.0"), None), (1, 2, 1, "A", D("5.0"), 20),
                       (1, 3, 2, "A", D("10.0"), None), (9, 1, 1, "A", D("1.0"), None)])
    got = {r.invoice_id: r for r in sales.invoice_documents(t).collect()}
    assert sorted(got) == [1, 2, 3] and got[2].lines == got[3].lines == [] and got[2].net_total is None
    assert (got[1].customer_name, got[1].town_name, got[3].customer_name) == ("ANA", "ALMA", None)
    assert [tuple(line) for line in got[1].lines] == [
        (1, "X", None, None, D("1.0"), None, None), (2, "A", "BOX", 1, D("5.0"), 20, D("4.300")),
        (3, "A", "BOX", 2, D("10.0"), None, D("21.200"))]
    assert got[1].net_total == D("25.500")


def test_forecast_beats_the_month_before_and_ignores_later_sales(spark, tables_dirs):
    t = Tables(spark, tables_dirs[0])
    got = {r.article_id: r for r in sales.forecast_article_demand(t).collect()}
    november = {r.article_id: r.actual_units for r in sales.forecast_article_demand(t, dt.date(1999, 11, 1)).collect()}

    def error(guess):
        return math.sqrt(sum((math.log1p(max(guess(r), 0)) - math.log1p(max(r.actual_units, 0))) ** 2 for r in got.values()) / len(got))

    assert all(r.forecast_units >= 0 for r in got.values())
    assert error(lambda r: r.forecast_units) <= 0.9 * error(lambda r: november[r.article_id])
    earlier = t.replace(invoices=t.invoices.filter(F.col("invoice_date") < dt.date(1999, 12, 1)))
    assert {r.article_id: round(r.forecast_units, 9) for r in sales.forecast_article_demand(earlier).collect()} == {
        i: round(r.forecast_units, 9) for i, r in got.items()}


def test_edits_pass_the_line_rules(spark, tmp_path):
    lines = frame(spark, "invoice_lines", [
        (1, 1, 2, "A", D("1.0"), None), (1, 1, 2, "A", D("1.0"), None), (2, 1, 1, "A", D("1.0"), None), (3, 1, 1, "Q", D("1.0"), 60),
        (4, 2, 7, "A", D("1.0"), 70), (5, 1, None, "B", None, None)])
    articles = frame(spark, "articles", [("A", "X", D("1.0"), 4, 1), ("B", "Y", D("1.0"), 9, 1)])
    edits = [Edit(lambda: F.col("line_no") == 1, {"quantity": 6}), Edit(lambda: F.col("line_discount_pct") > 50)]
    verdicts, edited, stock = edit_lines(lines, articles, edits, str(tmp_path / "out"))
    got = sorted((r.statement, r.op, r.invoice_id, r.old_quantity, r.new_quantity, r.error_code, r.stock_after) for r in verdicts.collect())
    # Line 1 may take 2 + 4 units, which empties the stock; line 2 then finds none; article Q is unknown; the deleted
    # line gives 7 units back.
    assert got == [
        (1, "update", 1, 2, 6, None, 0), (1, "update", 2, 1, 6, -20003, 0), (1, "update", 3, 1, 6, -20002, None),
        (1, "update", 5, None, 6, None, 9), (2, "delete", 3, 1, None, None, None), (2, "delete", 4, 7, None, None, 7)]
    assert sorted((r.invoice_id, r.quantity) for r in edited.collect()) == [(1, 6), (2, 1), (5, 6)]
    assert dict(map(tuple, stock.collect())) == {"A": 7, "B": 9}


def test_script_folder_with_own_names(spark, tmp_path):
    (tmp_path / "in").mkdir()
    rows = [f"insert into REGIONES (Cod, nombre) values ('{i:02d}', 'UNO, ({i})');\ncommit;\n\n" for i in range(40)]
    (tmp_path / "in" / "a b.sql").write_text("".join(rows))
    (tmp_path / "in" / "c.sql").write_text("insert into regiones (cod, other) values ('90', 'x');\ninsert into elsewhere (cod) values ('1');\n"
                                           "insert into provinces (province_id) values ('91');\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = read_script_lines(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
        names = {"regiones": ("provinces", {"cod": "province_id", "nombre": "province_name"})}
        got = jobs.load_script_folder(spark, str(tmp_path / "in"), names).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("a b.sql", i + 1): line for i, line in enumerate("".join(rows).split("\n")[:-1])}
    assert {(r.script, r.line_number): r.line for r in lines if r.script == "a b.sql"} == expected
    assert sorted(tuple(r) for r in got if r.script == "a b.sql") == [
        ("a b.sql", 3 * i + 1, "provinces", f"{i:02d}", "accepted") for i in range(40)]
    assert [(r.table_name, r.key_text, r.status) for r in got if r.script == "c.sql"] == [(None, None, "rejected")] * 3


def test_exported_documents_are_compressed(spark, tables_dirs, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: str(tmp_path))
    documents = jobs.export_invoice_documents(spark, tables_dirs[0])
    assert list(tmp_path.glob("json/*.json.gz")) and spark.read.json(str(tmp_path / "json")).count() == documents.count()
