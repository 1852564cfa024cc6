"""Loading insert dumps: every non-skipped line gets one verdict; accepted rows are typed exactly."""

import datetime as dt
from decimal import Decimal

from helpers import frame
from ledgerline.sources.dumps import load_dumps

# Made-up dump lines for the tests, with the awkward cases a dump can hold.
LINES = [
    ("p.sql", 1, "insert into provinces (province_id, province_name) values ('01','UNO');"),
    ("p.sql", 2, "commit;"),
    ("p.sql", 3, "   "),
    ("p.sql", 4, "INSERT  INTO provinces (province_id, province_name) VALUES ('01','OTRO');"),
    ("p.sql", 5, "insert into provinces (province_id, province_name) values ('123','LARGO');"),
    ("t.sql", 1, "insert into towns (town_id, town_name, province_id) values ('00007','L''ALDEA (LA), \"X\"','01');   "),
    ("c.sql", 1, "insert into customers (customer_id, customer_name, address, postal_code, town_id) "
                 "values ('42','SOTO, ANA','C/ MAYOR, 3 (BAJO)',NULL,'00007');"),
    ("a.sql", 1, "insert into articles (article_id, description, price, stock, min_stock) "
                 "values ('A1','CAJA\tROJA',2.25,10,null);"),
    ("a.sql", 2, "insert into articles (article_id, description, price, stock, min_stock) "
                 "values ('A2','CAJA',-2.25,9999999,1);"),
    ("a.sql", 3, "insert into articles (article_id, description, price, stock, min_stock) values ('A3','CA"),
    ("i.sql", 1, "insert into invoices (invoice_id, invoice_date, customer_id, vat_pct, invoice_discount_pct) "
                 "values (7,to_date(  '02-08-1997',  'dd-mm-yyyy'),'42',16,null);"),
    ("i.sql", 2, "insert into invoices (invoice_id, invoice_date, customer_id, vat_pct, invoice_discount_pct) "
                 "values (8,to_date('30-02-1999','dd-mm-yyyy'),42,16,0);"),
    ("i.sql", 3, "insert into invoices (invoice_id, invoice_date, customer_id, vat_pct, invoice_discount_pct) "
                 "values (9,to_date('01-01-1999','dd-mm-yyyy'),42,16,0,5);"),
    ("l.sql", 1, "insert into invoice_lines (invoice_id, line_no, quantity, article_id, unit_price, "
                 "line_discount_pct) values (7,1,-3,'A1',12.35,'5');"),
    ("l.sql", 2, "insert into invoice_lines (invoice_id, line_no, quantity, article_id, unit_price, "
                 "line_discount_pct) values (7,2,3,'A1',100000,5);"),
    ("l.sql", 3, "insert into nowhere (a) values (1);"),
]


def test_verdicts_and_typed_rows(spark):
    lines = spark.createDataFrame(LINES, "script string, line_number long, line string")
    verdicts, accepted = load_dumps(lines)
    got = {(r.script, r.line_number): (r.table_name, r.status, r.reason) for r in verdicts.collect()}
    assert ("p.sql", 2) not in got and ("p.sql", 3) not in got
    assert len(got) == len(LINES) - 2
    status = {k: v[1] for k, v in got.items()}
    assert status[("p.sql", 1)] == "accepted"
    assert got[("p.sql", 4)][2] == "key already loaded"
    assert "province_id" in got[("p.sql", 5)][2]
    assert status[("t.sql", 1)] == status[("c.sql", 1)] == status[("a.sql", 1)] == "accepted"
    assert "stock" in got[("a.sql", 2)][2]
    assert got[("a.sql", 3)][0] is None and status[("a.sql", 3)] == "rejected"
    assert status[("i.sql", 1)] == "accepted"
    assert "invoice_date" in got[("i.sql", 2)][2]
    assert status[("i.sql", 3)] == "rejected"
    assert status[("l.sql", 1)] == "accepted"
    assert "unit_price" in got[("l.sql", 2)][2]
    assert got[("l.sql", 3)][1:] == ("rejected", "unknown table")

    town = accepted["towns"].collect()[0]
    assert town.town_name == "L'ALDEA (LA), \"X\""
    customer = accepted["customers"].collect()[0]
    assert (customer.customer_id, customer.address, customer.postal_code) == (42, "C/ MAYOR, 3 (BAJO)", None)
    article = accepted["articles"].collect()[0]
    assert (article.description, article.price, article.min_stock) == ("CAJA\tROJA", Decimal("2.3"), None)
    invoice = accepted["invoices"].collect()[0]
    assert (invoice.invoice_date, invoice.customer_id) == (dt.date(1997, 8, 2), 42)
    line = accepted["invoice_lines"].collect()[0]
    assert (line.quantity, line.unit_price, line.line_discount_pct) == (-3, Decimal("12.4"), 5)


def test_rerun_gives_the_same_rows(spark):
    lines = spark.createDataFrame(LINES, "script string, line_number long, line string")
    first = sorted(map(tuple, load_dumps(lines)[0].collect()))
    second = sorted(map(tuple, load_dumps(lines)[0].collect()))
    assert first == second


def test_very_long_texts_are_judged(spark):
    rows = [("s.sql", 1, "insert into provinces (province_id, province_name) values ('01', '" + "a''b" * 250_000 + "');"),
            ("s.sql", 2, "insert into provinces (province_id, province_name) values ('02', '" + "x" * 1_000_000 + ");"),
            ("s.sql", 3, "insert into provinces (province_id, province_name) values ('03', 'ok');")]
    verdicts, accepted = load_dumps(frame(spark, "load_script_lines", rows))
    assert sorted((r.line_number, r.status) for r in verdicts.collect()) == [(1, "rejected"), (2, "rejected"), (3, "accepted")]
    assert accepted["provinces"].count() == 1


def test_numbers_round_once_and_away_from_zero(spark):
    cases = {"0.0499999999999": "0.0", "0.05": "0.1", "-0.05": "-0.1", "-0.0499999999999999999": "0.0", "2.": "2.0", ".25": "0.3",
             "99999.9499999999999": "99999.9", "'7.15'": "7.2", "99999.95": None}
    lines = [("a.sql", i, f"insert into articles (article_id, price, stock) values ('A{i}',{text},{i}.4999999999999);")
             for i, text in enumerate(cases)]
    _, accepted = load_dumps(spark.createDataFrame(lines, "script string, line_number long, line string"))
    got = {r.stock: r.price for r in accepted["articles"].collect()}
    assert got == {i: Decimal(price) for i, price in enumerate(cases.values()) if price}
