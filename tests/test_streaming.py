"""Streaming jobs give the batch result whatever the micro-batch split, arrival order and restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import BASE_TIME, brute_force_admission, change, frame, image
from ledgerline import schema as S
from ledgerline.operators import merge
from ledgerline.streaming import batches, current, totals
from ledgerline.streaming import changes as SC

ARTICLES = [("A", "X", Decimal("1.0"), 10, 1), ("B", "Y", Decimal("1.0"), 4, 1), ("C", "Z", Decimal("1.0"), None, 1)]


def _log():
    """A made-up log: ordered changes, then late and repeated deliveries."""
    rows = []
    for i in range(1, 31):
        art = "ABC"[i % 3]
        op = ["insert", "update", "delete"][i % 3]
        old = None if op == "insert" else image(i % 4, art)
        new = None if op == "delete" else image(i % 5 + (7 if i % 7 == 0 else 0), art if i % 11 else "Q")
        rows.append(change(i * 10, op, invoice_id=i // 4, line_no=i % 4 + 1, old=old, new=new,
                           at=BASE_TIME + dt.timedelta(hours=i)))
    late = [rows[3], rows[4], rows[20]]
    ordered = [r for r in rows if r not in late]
    return ordered[:10] + [rows[20]] + ordered[10:] + late[:2] + [rows[7], rows[7]]


def _feed(spark, rows, folder, start, split=(4, 9, 17, 30)):
    """Write the rows as files in delivery order and run ``start`` twice over one checkpoint (a restart)."""
    bounds = [0, *split]
    for round_files in ((0, 2), (2, len(bounds) - 1)):
        for f in range(*round_files):
            chunk = rows[bounds[f]:bounds[f + 1]]
            frame(spark, "line_changes", chunk).coalesce(1).write.parquet(f"{folder}/source/chunk-{f:03d}")
        stream = spark.readStream.schema(S.LINE_CHANGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/source/*")
        start(stream).awaitTermination()
    rest = rows[bounds[-1]:]
    if rest:
        frame(spark, "line_changes", rest).coalesce(1).write.parquet(f"{folder}/source/chunk-999")
        stream = spark.readStream.schema(S.LINE_CHANGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/source/*")
        start(stream).awaitTermination()


def test_ordered_admission_stream_equals_batch(spark, tmp_path):
    rows = _log()
    arts = frame(spark, "articles", ARTICLES)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(spark, rows, str(tmp_path), lambda s: SC.start_ordered_admission(s, arts, out, ckpt, dt.timedelta(hours=40)))
    SC.flush_ordered_admission(spark, arts, out)
    got = sorted((r.seq, r.op, r.article_id, r.error_code, r.stock_after) for r in SC.admitted_verdicts(spark, out).collect())
    assert got == brute_force_admission(ARTICLES, rows)


def test_deliveries_beyond_the_allowance_are_rejected_not_dropped(spark, tmp_path):
    rows = _log()
    arts = frame(spark, "articles", ARTICLES)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(spark, rows, str(tmp_path), lambda s: SC.start_ordered_admission(s, arts, out, ckpt, dt.timedelta(hours=3)))
    SC.flush_ordered_admission(spark, arts, out)
    got = {r.seq: r.error_code for r in SC.admitted_verdicts(spark, out).collect()}
    assert sorted(got) == sorted({r[0] for r in rows})
    assert got[40] == got[50] == S.OUT_OF_ORDER_CODE


def test_stock_balance_stream_equals_batch_sum(spark, tmp_path):
    rows = _log()
    arts = frame(spark, "articles", ARTICLES)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(spark, rows, str(tmp_path), lambda s: SC.start_stock_balance(s, arts, out, ckpt))
    got = {r.article_id: r.stock for r in SC.stock_balances(spark, arts, out).collect()}
    from ledgerline.operators import stock
    ledger = stock.stock_ledger(arts, frame(spark, "line_changes", rows))
    last = {r.article_id: r.stock_after for r in ledger.orderBy("seq").collect()}
    assert got == {"A": last.get("A", 10), "B": last.get("B", 4), "C": None}


def test_arrival_order_stream_rejects_late_changes(spark, tmp_path):
    rows = _log()
    arts = frame(spark, "articles", ARTICLES)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(spark, rows, str(tmp_path), lambda s: SC.start_arrival_order_admission(s, arts, out, ckpt))
    got = {r.seq: r.error_code for r in spark.read.parquet(out).collect()}
    assert len(got) == len({r[0] for r in rows})
    assert got[40] == S.OUT_OF_ORDER_CODE and got[50] == S.OUT_OF_ORDER_CODE


def test_arrival_order_keeps_stock_and_judges_repeats_once(spark, tmp_path):
    arts = frame(spark, "articles", ARTICLES)
    out = str(tmp_path / "out")
    first = [change(1, "insert", new=image(3, "A")), change(4, "insert", new=image(1, "A")), change(5, "insert", new=image(1, "Q"))]
    second = [*first, change(3, "insert", new=image(1, "A")), change(6, "insert", new=image(7, "A")), change(7, "insert", new=image(6, "A"))]
    for i, part in enumerate((first, second)):
        frame(spark, "line_changes", part).coalesce(1).write.parquet(f"{tmp_path}/source/chunk-{i}")
        stream = spark.readStream.schema(S.LINE_CHANGES).parquet(f"{tmp_path}/source/*")
        SC.start_arrival_order_admission(stream, arts, out, str(tmp_path / "ckpt")).awaitTermination()
    got = sorted((r.seq, r.error_code, r.stock_after) for r in spark.read.parquet(out).collect())
    assert got == [(1, None, 7), (3, S.OUT_OF_ORDER_CODE, 6), (4, None, 6), (5, S.UNKNOWN_ARTICLE_CODE, None),
                   (6, S.NO_STOCK_CODE, 6), (7, None, 0)]
    stock = spark.read.parquet(f"{out}/batch=1/_stock/*.parquet").collect()
    assert [(r.article_id, r.stock_now, r.last_seq) for r in stock] == [("A", 0, 7)]


def test_a_micro_batch_writes_only_the_rows_that_it_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "FOLDERS_AT_MOST", 3)
    lines = frame(spark, "invoice_lines", [(i, 1, 1, "A", Decimal("10.0"), None) for i in range(50)] * 2)
    table, previous = str(tmp_path / "table"), None
    # The change of seq 9 comes before those of seq 1 to 4, which must not override it.
    for version, seq in enumerate((9, 1, 2, 3, 4)):
        rows = [(seq, "delete" if seq == 9 else "insert", 7, 1, seq, "B", None, None), (seq, "insert", 100 + seq, 1, seq, "B", None, None)]
        changes = spark.createDataFrame(rows, current._change_schema(S.INVOICE_LINES))
        current.apply_to_current(lines, changes, ["invoice_id", "line_no"], table, previous, str(version))
        previous = str(version)
    assert [spark.read.parquet(f"{table}/{v}").count() for v in range(5)] == [2, 2, 2, 5, 2]
    got = current.read_current(spark, table, previous, S.INVOICE_LINES, ["invoice_id", "line_no"]).collect()
    assert sorted(r.invoice_id for r in got) == [i for i in range(50) if i != 7] + [101, 102, 103, 104, 109]


def test_invoice_stream_merge_equals_batch(spark, tmp_path):
    customers = frame(spark, "customers", [(1, "A", None, None, None)])
    invoices = frame(spark, "invoices", [(10, dt.date(1999, 1, 1), 1, 16, 0)])
    lines = frame(spark, "invoice_lines", [])
    log = [
        (1, "insert", BASE_TIME, 20, None, 1, 7, 0),
        (3, "update", BASE_TIME, 20, dt.date(2000, 2, 1), 1, 16, 5),
        (2, "update", BASE_TIME, 20, dt.date(2000, 3, 1), 1, 0, 0),
        (4, "delete", BASE_TIME, 10, None, None, None, None),
        (5, "insert", BASE_TIME, 30, None, 99, 7, 0),
        (3, "update", BASE_TIME, 20, dt.date(2000, 2, 1), 1, 16, 5),
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate((log[:2], log[2:4], log[4:])):
        spark.createDataFrame(part, S.INVOICE_CHANGES).coalesce(1).write.parquet(f"{tmp_path}/source/chunk-{i}")
        stream = spark.readStream.schema(S.INVOICE_CHANGES).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/source/*")
        SC.start_apply_invoice_changes(stream, invoices, customers, lines, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in SC.invoices_after_stream(spark, invoices, out).collect())
    batch, _ = merge.apply_invoice_changes(invoices, spark.createDataFrame(log, S.INVOICE_CHANGES), customers, lines)
    assert got == sorted(tuple(r) for r in batch.collect()) == [(20, dt.date(2000, 2, 1), 1, 16, 5)]


def test_reorder_alerts_follow_the_sealed_stock(spark, tmp_path):
    arts_rows = [("A", "X", Decimal("1.0"), 10, 8), ("B", "Y", Decimal("1.0"), 4, 3), ("C", "Z", Decimal("1.0"), None, 1),
                 ("Q", "W", Decimal("1.0"), 0, 2)]
    rows = _log()
    arts = frame(spark, "articles", arts_rows)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(spark, rows, str(tmp_path), lambda s: SC.start_ordered_admission(s, arts, out, ckpt, dt.timedelta(hours=5)))
    SC.flush_ordered_admission(spark, arts, out)
    got = sorted((r.seal, r.article_id, r.stock_before, r.stock_after, r.units_needed)
                 for r in SC.reorder_alerts(spark, arts, out).collect())
    # A plain loop over the stock each seal left, starting from the opening stock.
    minimum = {a[0]: a[4] for a in arts_rows}
    level = {a[0]: a[3] for a in arts_rows}
    sealed = spark.read.parquet(f"{out}/stock/*").collect()
    expected = []
    for seal in sorted({r.seal for r in sealed}):
        for r in sorted((r for r in sealed if r.seal == seal), key=lambda r: r.article_id):
            prev, level[r.article_id] = level[r.article_id], r.stock
            under = r.stock is not None and r.stock < minimum[r.article_id]
            was_under = prev is not None and prev < minimum[r.article_id]
            if under and not was_under:
                expected.append((seal, r.article_id, prev, r.stock, minimum[r.article_id] - r.stock))
    assert got == sorted(expected)
    assert got, "the made-up log should push some article under its minimum"
    # Every article that the stream leaves under its minimum without starting there has been alerted.
    final = SC.current_stock(spark, arts, out).collect()
    ends_under = {r.article_id for r in final if r.stock is not None and r.stock < minimum[r.article_id]}
    fell = ends_under - {a[0] for a in arts_rows if a[3] is not None and a[3] < a[4]}
    assert fell
    assert fell <= {g[1] for g in got}


def test_flushing_twice_and_going_on_repeats_no_verdict(spark, tmp_path):
    arts = frame(spark, "articles", ARTICLES)
    lines = frame(spark, "invoice_lines", [(1, 1, 1, "A", Decimal("10.0"), None), (900_000, 1, 1, "A", None, None)])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    log = [change(i, "insert", invoice_id=i, new=image(1, "A")) for i in range(1, 9)]

    def deliver(rows, name):
        frame(spark, "line_changes", rows).coalesce(1).write.parquet(f"{tmp_path}/source/{name}")
        stream = spark.readStream.schema(S.LINE_CHANGES).parquet(f"{tmp_path}/source/*")
        SC.start_ordered_admission(stream, arts, out, ckpt, dt.timedelta(hours=1), invoice_lines=lines).awaitTermination()

    def state():
        verdicts = sorted((r.seq, r.error_code, r.stock_after) for r in SC.admitted_verdicts(spark, out).collect())
        stock = {r.article_id: r.stock for r in SC.current_stock(spark, arts, out).collect()}
        return verdicts, stock["A"], SC.lines_after_stream(spark, lines, out).count()

    deliver(log[:5], "one")
    for _ in range(2):
        SC.flush_ordered_admission(spark, arts, out, lines)
        assert state() == ([(i, None, 10 - i) for i in range(1, 6)], 5, 6)
    deliver([*log[5:], log[2]], "two")
    SC.flush_ordered_admission(spark, arts, out, lines)
    assert state() == ([(i, None, 10 - i) for i in range(1, 9)], 2, 9)


def test_header_verdicts_stream(spark, tmp_path):
    customers = frame(spark, "customers", [(1, "A", None, None, None)])
    log = [(1, "insert", BASE_TIME, 20, None, 1, 7, 0), (2, "update", BASE_TIME, 20, None, 9, 7, 0),
           (3, "insert", BASE_TIME, 21, None, None, 7, 0), (4, "delete", BASE_TIME, 20, None, None, None, None)]
    spark.createDataFrame(log + log[:2], S.INVOICE_CHANGES).write.parquet(f"{tmp_path}/source")
    stream = spark.readStream.schema(S.INVOICE_CHANGES).parquet(f"{tmp_path}/source")
    SC.start_validate_invoices(stream, customers, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    got = sorted((r.seq, r.error_code) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == [(1, None), (2, S.UNKNOWN_CUSTOMER_CODE), (3, S.UNKNOWN_CUSTOMER_CODE)]


def test_daily_sales_stream_equals_a_plain_sum(spark, tmp_path):
    rows = _log()
    _feed(spark, rows, str(tmp_path), lambda s: SC.start_daily_sales(s, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    expected = {}
    for _, _, at, _, _, old, new in {r[0]: r for r in rows}.values():
        for sign, held in ((1, new), (-1, old)):
            if held:
                units, value = expected.get((at.date(), held[1]), (0, 0))
                expected[at.date(), held[1]] = units + sign * held[0], value + sign * held[0] * held[2]
    got = {(r.day, r.article_id): (r.net_units, r.net_value) for r in SC.daily_sales(spark, str(tmp_path / "out")).collect()}
    assert got == expected


def test_deduplicated_header_changes(spark, tmp_path):
    log = [(i, "delete", BASE_TIME, i, None, None, None, None) for i in (1, 2, 1, 3, 3)]
    spark.createDataFrame(log, S.INVOICE_CHANGES).write.parquet(f"{tmp_path}/source")
    stream = spark.readStream.schema(S.INVOICE_CHANGES).parquet(f"{tmp_path}/source")
    SC.start_dedupe(stream, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [1, 2, 3]


@pytest.mark.parametrize("whole_every", [2, 16])
def test_sums_count_late_and_repeated_changes_once(spark, tmp_path, monkeypatch, whole_every):
    monkeypatch.setattr(totals, "WRITTEN_WHOLE_EVERY", whole_every)
    days = [BASE_TIME + dt.timedelta(days=d) for d in range(4)]
    log = [change(i, "insert", new=image(i, "AB"[i % 2]), at=days[i // 5]) for i in range(1, 20)]
    # The second day's changes come last, and each micro-batch repeats one of every earlier day.
    parts = [log[:4], log[9:14] + log[:1], log[14:] + log[1:2] + log[10:11], log[4:9] + log[:9] + log[12:15], log[5:6]]
    arts, out = frame(spark, "articles", [("A", "X", None, 900, 1), ("B", "Y", None, 900, 1), ("C", "Z", None, 5, 1)]), str(tmp_path / "out")
    for i, part in enumerate(parts):
        frame(spark, "line_changes", part).coalesce(1).write.parquet(f"{tmp_path}/source/chunk-{i}")
        stream = spark.readStream.schema(S.LINE_CHANGES).parquet(f"{tmp_path}/source/*")
        SC.start_stock_balance(stream, arts, out, str(tmp_path / "ckpt")).awaitTermination()
    expected = {"A": 900 - sum(range(2, 20, 2)), "B": 900 - sum(range(1, 20, 2)), "C": 5}
    assert {r.article_id: r.stock for r in SC.stock_balances(spark, arts, out).collect()} == expected
    commits = batches.commits(spark, out)
    written = [spark.read.parquet(f"{out}/sums/{c.attempt}").count() for c in commits]
    assert written[-1] == (2 if commits[-1].marks == (4,) else 0)  # a micro-batch of copies moves nothing
    # A replay of the last micro-batch whose commit was lost counts its changes once.
    replayed = totals.unseen_changes(spark, frame(spark, "line_changes", parts[3]), commits[3].batch_id, out, "again")
    assert sorted(r.seq for r in replayed.collect()) == [5, 6, 7, 8, 9]


def test_seen_changes_lie_in_few_files(spark, tmp_path):
    log = [change(seq, "insert", 1, seq, new=image(1, "A")) for seq in range(60)]
    batch = frame(spark, "line_changes", log).repartition(20)
    totals.unseen_changes(spark, batch, 0, str(tmp_path), "first")
    folders = list(tmp_path.glob("seen/day=*"))
    assert folders and len(list(tmp_path.glob("seen/day=*/*.parquet"))) <= len(folders) + 1
