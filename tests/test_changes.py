"""Snapshots, merges and publishing on invented rows."""

import datetime as dt
from decimal import Decimal

from helpers import BASE_TIME, change, frame, image, tables
from ledgerline import schema as S
from ledgerline.operators import changes, merge, references
from ledgerline.plans import publish
from ledgerline.sources.tables import Tables
from pyspark.sql import functions as F

LINE = (1, 1, 2, "A", Decimal("10.0"), 0)


def test_snapshot_replays_the_last_change_per_key(spark):
    lines = frame(spark, "invoice_lines", [LINE, LINE, (1, 2, 5, "A", Decimal("1.0"), 0)])
    log = frame(spark, "line_changes", [
        change(1, "update", 1, 1, old=image(2, "A"), new=image(4, "A")),
        change(2, "delete", 1, 2, old=image(5, "A")),
        change(3, "insert", 2, 1, new=image(1, "B")),
        change(4, "update", 1, 1, old=image(4, "A"), new=image(9, "A")),
    ])
    at_3 = sorted((r.invoice_id, r.line_no, r.quantity) for r in changes.snapshot_as_of(lines, log, 3).collect())
    assert at_3 == [(1, 1, 4), (2, 1, 1)]
    at_0 = sorted((r.invoice_id, r.line_no, r.quantity) for r in changes.snapshot_as_of(lines, log, 0).collect())
    assert at_0 == [(1, 1, 2), (1, 2, 5)]


def test_invoice_merge_rejects_and_defaults_the_date(spark):
    t = tables(
        spark,
        customers=[(1, "A", None, None, None)],
        invoices=[(10, dt.date(1999, 1, 1), 1, 16, 0), (10, dt.date(1999, 1, 1), 1, 16, 0)],
        invoice_lines=[(10, 1, 1, "A", Decimal("1.0"), 0)],
        invoice_changes=[
            (1, "insert", BASE_TIME, 20, None, 1, 7, 0),
            (2, "insert", BASE_TIME, 21, None, 99, 7, 0),
            (3, "insert", BASE_TIME, 22, None, 1, 8, 0),
            (4, "delete", BASE_TIME, 10, None, None, None, None),
            (5, "update", BASE_TIME, 20, dt.date(2000, 2, 1), 1, 0, 60),
        ],
    )
    merged, rejected = merge.apply_invoice_changes(t.invoices, t.invoice_changes, t.customers, t.invoice_lines)
    assert sorted(tuple(r) for r in merged.collect()) == [
        (10, dt.date(1999, 1, 1), 1, 16, 0), (20, BASE_TIME.date(), 1, 7, 0)]
    assert sorted((r.seq, r.error_code) for r in rejected.collect()) == [(2, -20001), (3, -2290), (4, -2292), (5, -2290)]


def test_publish_quarantines_children_of_quarantined_parents(spark, tmp_path):
    t = tables(
        spark,
        provinces=[("01", "P"), ("01", "Q")],
        towns=[("T1", "ONE", "01"), ("T2", "TWO", None)],
        customers=[(1, "A", None, None, "T1"), (2, "B", None, None, "T2"), (2, "B", None, None, "T2")],
        articles=[("A", "X", Decimal("1.0"), 1, 1)],
        invoices=[(10, dt.date(1999, 1, 1), 2, 16, 0), (11, dt.date(1999, 1, 1), 2, 8, 0)],
        invoice_lines=[(10, 1, 1, "A", Decimal("1.0"), 0), (11, 1, 1, "A", Decimal("1.0"), 0)],
    )
    frames = {name: t.read(name) for name in ("provinces", "towns", "customers", "articles", "invoices",
                                              "invoice_lines")}
    summary = {r.table_name: (r.rows_in, r.rows_published, r.rows_quarantined)
               for r in publish.publish_tables(spark, frames, str(tmp_path / "run")).collect()}
    assert summary == {
        "provinces": (2, 0, 2), "towns": (2, 1, 1), "customers": (3, 1, 1), "articles": (1, 1, 0),
        "invoices": (2, 1, 1), "invoice_lines": (2, 1, 1),
    }


def test_row_edits_treat_a_null_condition_as_false(spark):
    df = frame(spark, "invoice_lines", [LINE, (1, 2, None, "B", None, 10)])
    updated = changes.update_where(df, F.col("quantity") > 1, {"line_discount_pct": F.lit(None)})
    assert sorted((r.line_no, r.line_discount_pct) for r in updated.collect()) == [(1, None), (2, 10)]
    kept = changes.delete_where(df, F.col("quantity") > 1)
    assert [r.line_no for r in kept.collect()] == [2]
    grown = changes.append_rows(df, spark.createDataFrame([(3, 1)], "invoice_id long, line_no int"))
    assert grown.count() == 3 and grown.filter(F.col("article_id").isNull()).count() == 1


def test_line_history_holds_every_snapshot(spark, tables_dirs):
    for folder in tables_dirs:
        t = Tables(spark, folder)
        history = changes.invoice_line_history(t.invoice_lines, t.line_changes)
        at = t.line_changes.agg(((F.min("seq") + F.max("seq")) / 2).cast("long")).first()[0]
        held = history.filter(f"(from_seq is null or from_seq <= {at}) and (to_seq is null or to_seq > {at})")
        columns = t.invoice_lines.columns
        expected = changes.snapshot_as_of(t.invoice_lines, t.line_changes, at).select(*columns)
        assert held.select(*columns).exceptAll(expected).count() == 0 and expected.exceptAll(held.select(*columns)).count() == 0


def test_changes_that_do_not_fit_their_line(spark):
    lines = frame(spark, "invoice_lines", [(1, 1, 2, "A", None, None), (1, 1, 3, "A", None, None)])
    a, b = (2, "A", None, None), (5, "A", None, None)
    log = [change(1, "insert", 1, 1, new=a), change(2, "update", 1, 1, old=b, new=b), change(3, "update", 1, 1, old=b, new=a),
           change(4, "delete", 1, 1, old=a), change(5, "delete", 1, 1, old=a), change(6, "insert", 1, 1, new=a),
           change(7, "update", 2, 1, old=a, new=b), change(8, "update", 2, 1, old=b, new=None), change(9, "delete", 2, 1, old=None)]
    got = changes.check_change_images(lines, frame(spark, "line_changes", log[::-1] + log[:3])).collect()
    assert sorted((r.seq, r.fault) for r in got) == [(1, "exists"), (2, "differs"), (5, "missing"), (7, "missing")]


def test_headers_as_of_a_position(spark):
    day = dt.date(1999, 1, 1)
    invoices = frame(spark, "invoices", [(1, day, 1, 16, 0), (2, day, 1, 7, 0)])
    log = [(1, "update", BASE_TIME, 1, day, 5, 7, 0), (2, "delete", BASE_TIME, 2, None, None, None, None),
           (3, "insert", BASE_TIME, 3, None, 1, 0, 0), (1, "update", BASE_TIME, 1, day, 5, 7, 0)]
    log = frame(spark, "invoice_changes", log)
    at = lambda s: sorted(tuple(r) for r in changes.invoice_snapshot_as_of(invoices, log, s).collect())
    assert at(1) == [(1, day, 5, 7, 0), (2, day, 1, 7, 0)]
    assert at(3) == [(1, day, 5, 7, 0), (3, None, 1, 0, 0)]


def test_dumps_published_on_top_of_stored_tables(spark, tmp_path):
    stored = tables(spark, provinces=[("01", "UNO"), ("02", "DOS")])
    rows = [("p.sql", i + 1, f"insert into provinces (province_id, province_name) values ('{p}', '{n}');")
            for i, (p, n) in enumerate([("02", "OTHER"), ("03", "TRES"), ("03", "AGAIN"), ("1234", "BAD")])]
    frames = {name: stored.read(name) for name in S.MODEL_TABLES}
    summary = publish.load_and_publish(spark, frames, frame(spark, "load_script_lines", rows), str(tmp_path / "out"))
    # The stored and the loaded row of province 02 differ, so both are set aside.
    assert [tuple(r)[1:] for r in summary.collect() if r.table_name == "provinces"] == [(4, 2, 2)]


def test_history_shuffles_lines_and_changes_once(spark):
    t = tables(spark, invoice_lines=[LINE], line_changes=[change(1, "delete", 1, 1, old=image(2, "A"))])
    history = changes.invoice_line_history(t.invoice_lines, t.line_changes)
    assert [(r.from_seq, r.to_seq) for r in history.collect()] == [(None, 1)]
    assert history._jdf.queryExecution().sparkPlan().toString().count("Window") == 1
    assert "Join" not in history._jdf.queryExecution().optimizedPlan().toString()


def test_values_are_counted_before_they_are_compared(spark):
    t = tables(spark, invoice_lines=[LINE])
    last = changes.last_change_per_key(changes.flatten_line_changes(t.line_changes), changes.LINE_KEYS, changes.LINE_IMAGE_COLUMNS)
    found = references.changed_orphans(t.invoice_lines, last, changes.LINE_KEYS, "article_id", t.articles)
    # Semi joins find the rows of changed keys (a part that is used twice) and the parents; none gathers all rows of an article.
    assert found._jdf.queryExecution().analyzed().toString().count("Join LeftSemi") == 3
