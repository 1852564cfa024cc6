"""Small invented tables for tests (every row here is made up for the tests)."""

import datetime as dt
from decimal import Decimal

from ledgerline import schema as S
from ledgerline.sources.tables import Tables

BASE_TIME = dt.datetime(2000, 1, 3, 9, 0, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, S.SCHEMAS[name])


def tables(spark, **rows):
    """A Tables object whose tables are the given invented rows (empty when not given)."""
    t = Tables(spark, "unused")
    return t.replace(**{name: frame(spark, name, rows.get(name, [])) for name in S.SCHEMAS if name != "load_script_lines"})


def image(quantity, article_id, price="10.0", discount=None):
    return (quantity, article_id, Decimal(price) if price is not None else None, discount)


def change(seq, op, invoice_id=1, line_no=1, old=None, new=None, at=None):
    return (seq, op, at or BASE_TIME + dt.timedelta(minutes=seq), invoice_id, line_no, old, new)


def brute_force_admission(articles, changes):
    """Sequential reference: judge each distinct seq in order against the stock left by accepted changes."""
    stock = {a[0]: a[3] for a in articles}
    out = {}
    for c in sorted({c[0]: c for c in changes}.values()):
        seq, op, _, _, _, old, new = c
        old = old or (None, None, None, None)
        new = new or (None, None, None, None)
        art = old[1] if op == "delete" else new[1]
        if art is None or art not in stock:
            out[seq] = (seq, op, art, None if op == "delete" else -20002, None)
            continue
        s, code = stock[art], None
        if op == "delete":
            if s is not None:
                s = None if old[0] is None else s + old[0]
        else:
            qn, qo = new[0], old[0]
            if op == "insert":
                fail = qn is not None and s is not None and qn > s
            else:
                fail = qo is not None and qn is not None and qo != qn and s is not None and qn > s + qo
            if fail:
                code = -20003
            elif new[3] is not None and not 0 <= new[3] <= 50:
                code = -2290
            if code is None and s is not None:
                if op == "insert":
                    s = None if qn is None else s - qn
                elif qo is not None and qn is not None and qo != qn and old[1] == new[1]:
                    s = s + qo - qn
        stock[art] = s
        out[seq] = (seq, op, art, code, s)
    return sorted(out.values())


def rows_of(df):
    return sorted(repr(tuple(tuple(v) if isinstance(v, list) else v for v in r)) for r in df.collect())


def sql_rows(con, sql):
    return sorted(repr(tuple(tuple(v) if isinstance(v, list) else v for v in r)) for r in con.execute(sql).fetchall())
