"""Stock checks and stock movements of invoice-line changes, judged or summed as set operations.

Each line change touches one article: the new article for inserts and updates, the old one for deletes. An
update moves stock only when its quantity changed and its article did not; a swap of article moves nothing.
Arithmetic with a NULL quantity or stock gives NULL, and a NULL comparison lets a change pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.operators.changes import DELETE, INSERT, UPDATE, dedupe_changes
from ledgerline.operators.integrity import unknown_article_verdict, with_article_known


def change_article() -> Column:
    """The article a change is judged against and moves: new.article_id, or old.article_id for deletes."""
    return F.when(F.col("op") == DELETE, F.col("old.article_id")).otherwise(F.col("new.article_id"))


def quantity_changed() -> Column:
    """Old and new quantities differ, both known."""
    return F.coalesce(F.col("old.quantity") != F.col("new.quantity"), F.lit(False))


def stock_delta() -> Column:
    """Stock movement of an accepted change; NULL when a quantity it needs is NULL."""
    same_article = F.coalesce(F.col("old.article_id") == F.col("new.article_id"), F.lit(False))
    return (
        F.when(F.col("op") == INSERT, -F.col("new.quantity"))
        .when(F.col("op") == DELETE, F.col("old.quantity"))
        .when(quantity_changed() & same_article, F.col("old.quantity") - F.col("new.quantity"))
        .otherwise(F.lit(0))
        .cast("int")
    )


def stock_test_fails(stock: str = "stock") -> Column:
    """The availability test of the line trigger; NULL operands pass."""
    s = F.col(stock)
    insert_fails = (F.col("op") == INSERT) & F.coalesce(F.col("new.quantity") > s, F.lit(False))
    update_fails = (F.col("op") == UPDATE) & quantity_changed() & F.coalesce(
        F.col("new.quantity") > s + F.col("old.quantity"), F.lit(False)
    )
    return insert_fails | update_fails


def _judge_alone(line_changes: DataFrame, articles: DataFrame, op: str) -> DataFrame:
    changes = dedupe_changes(line_changes).filter(F.col("op") == op)
    judged = with_article_known(changes, "new.article_id", articles, extra=[F.col("stock")])
    unknown_code, unknown_message = unknown_article_verdict()
    fails = stock_test_fails()
    code = F.coalesce(unknown_code, F.when(fails, F.lit(S.NO_STOCK_CODE))).cast("int")
    message = F.coalesce(unknown_message, F.when(fails, F.lit(S.NO_STOCK_MESSAGE)))
    return judged.select("seq", F.col("new.article_id").alias("article_id"), code.alias("error_code"),
                         message.alias("error_message"))


def check_stock_on_insert(line_changes: DataFrame, articles: DataFrame) -> DataFrame:
    """Each line insert judged alone against the opening stock of its article."""
    return _judge_alone(line_changes, articles, INSERT)


def check_stock_on_update(line_changes: DataFrame, articles: DataFrame) -> DataFrame:
    """Each line update judged alone against the opening stock of its new article."""
    return _judge_alone(line_changes, articles, UPDATE)


def stock_after_moves(articles: DataFrame, moves: DataFrame) -> DataFrame:
    """Opening stock plus summed moves per article; NULL when the opening stock or any move is NULL.

    Moves are summed per article before the join (a partial aggregate absorbs the hot article), so the join is
    one row per article on both sides; articles without moves keep their stock.
    """
    per_article = moves.groupBy("article_id").agg(
        F.sum("delta").alias("moved"), F.count_if(F.col("delta").isNull()).alias("null_moves")
    )
    joined = articles.select("article_id", "stock").join(per_article, "article_id", "left")
    stock = F.when(F.coalesce(F.col("null_moves"), F.lit(0)) > 0, F.lit(None)).otherwise(
        F.col("stock").cast("bigint") + F.coalesce(F.col("moved"), F.lit(0))
    )
    return joined.select("article_id", stock.cast("bigint").alias("stock"))


def stock_after_inserts(articles: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Stock after subtracting every line insert of the log, each taken as accepted."""
    moves = dedupe_changes(line_changes).filter(F.col("op") == INSERT).select(
        F.col("new.article_id").alias("article_id"), (-F.col("new.quantity")).cast("bigint").alias("delta")
    )
    return stock_after_moves(articles, moves)


def stock_after_deletes(articles: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Stock after adding back the quantity of every line delete of the log."""
    moves = dedupe_changes(line_changes).filter(F.col("op") == DELETE).select(
        F.col("old.article_id").alias("article_id"), F.col("old.quantity").cast("bigint").alias("delta")
    )
    return stock_after_moves(articles, moves)


def stock_after_updates(articles: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Stock after every quantity update of the log that keeps its article, each taken as accepted."""
    moves = (
        dedupe_changes(line_changes)
        .filter((F.col("op") == UPDATE) & quantity_changed() & (F.col("old.article_id") == F.col("new.article_id")))
        .select(F.col("new.article_id").alias("article_id"),
                (F.col("old.quantity") - F.col("new.quantity")).cast("bigint").alias("delta"))
    )
    return stock_after_moves(articles, moves)


def running_total(df: DataFrame, key: str, order: str, value: str, chunks: int = 512) -> DataFrame:
    """Add ``run_sum`` and ``run_nulls``: the sum and the number of NULLs of ``value`` over all rows of the same
    ``key`` up to and including this one in ``order``.

    A window partitioned by ``key`` alone would sort a hot key's rows in a single task. Instead the order column
    is cut into ``chunks`` equal ranges: each (key, chunk) is summed in parallel, a small window over the chunk
    sums gives each chunk its offset, and the running total inside a chunk is a window partitioned by
    (key, chunk), co-partitioned with the offset join. Memory and time per task stay bounded by one chunk.
    """
    bounds = df.agg(F.struct(F.min(order).alias("lo"), F.max(order).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = F.greatest((hi - lo) / F.lit(chunks), F.lit(1.0))
    chunked = df.withColumn("_chunk", F.least(F.floor((F.col(order) - lo) / width), F.lit(chunks - 1)).cast("int"))
    sums = chunked.groupBy(key, "_chunk").agg(
        F.sum(value).alias("_chunk_sum"), F.count_if(F.col(value).isNull()).alias("_chunk_nulls")
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        key, "_chunk",
        F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_chunk_nulls").over(before), F.lit(0)).alias("_offset_nulls"),
    )
    inside = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        chunked.join(offsets, [key, "_chunk"])
        .withColumn("run_sum", F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .withColumn("run_nulls", F.col("_offset_nulls") + F.count_if(F.col(value).isNull()).over(inside))
        .drop("_chunk", "_offset", "_offset_nulls")
    )


def stock_ledger(articles: DataFrame, line_changes: DataFrame, chunks: int = 512) -> DataFrame:
    """Each article's balance after every change of an accepted log.

    Changes on articles missing from ``articles`` are left out; a NULL opening stock or any earlier NULL delta
    makes the balance NULL from there on.
    """
    changes = dedupe_changes(line_changes).select("seq", change_article().alias("article_id"),
                                                  stock_delta().alias("delta"))
    known = changes.join(articles.select("article_id", "stock"), "article_id")
    totals = running_total(known, "article_id", "seq", "delta", chunks)
    stock_after = F.when((F.col("run_nulls") > 0) | F.col("stock").isNull(), F.lit(None)).otherwise(
        F.col("stock").cast("bigint") + F.col("run_sum")
    )
    return totals.select("seq", "article_id", "delta", stock_after.cast("bigint").alias("stock_after"))


CHECK_STOCK_ON_INSERT_SQL = """
select c.seq, c.new.article_id as article_id,
       case when a.article_id is null then -20002 when c.new.quantity > a.stock then -20003 end as error_code,
       case when a.article_id is null then 'Codigo de articulo no encontrado o no valido.'
            when c.new.quantity > a.stock then 'Stock insuficiente.' end as error_message
from (select distinct on (seq) * from line_changes) c left join articles a on a.article_id = c.new.article_id
where c.op = 'insert'
"""

CHECK_STOCK_ON_UPDATE_SQL = """
select c.seq, c.new.article_id as article_id,
       case when a.article_id is null then -20002
            when c.old.quantity <> c.new.quantity and c.new.quantity > a.stock + c.old.quantity then -20003
       end as error_code,
       case when a.article_id is null then 'Codigo de articulo no encontrado o no valido.'
            when c.old.quantity <> c.new.quantity and c.new.quantity > a.stock + c.old.quantity
            then 'Stock insuficiente.' end as error_message
from (select distinct on (seq) * from line_changes) c left join articles a on a.article_id = c.new.article_id
where c.op = 'update'
"""

STOCK_AFTER_INSERTS_SQL = """
select a.article_id,
       case when m.nulls > 0 then null else a.stock - coalesce(m.q, 0) end :: bigint as stock
from articles a left join (
  select c.new.article_id as article_id, sum(c.new.quantity) as q, count(*) - count(c.new.quantity) as nulls
  from (select distinct on (seq) * from line_changes) c where c.op = 'insert' group by 1) m
on a.article_id = m.article_id
"""

STOCK_AFTER_DELETES_SQL = """
select a.article_id,
       case when m.nulls > 0 then null else a.stock + coalesce(m.q, 0) end :: bigint as stock
from articles a left join (
  select c.old.article_id as article_id, sum(c.old.quantity) as q, count(*) - count(c.old.quantity) as nulls
  from (select distinct on (seq) * from line_changes) c where c.op = 'delete' group by 1) m
on a.article_id = m.article_id
"""

STOCK_AFTER_UPDATES_SQL = """
select a.article_id, (a.stock + coalesce(m.q, 0)) :: bigint as stock
from articles a left join (
  select c.new.article_id as article_id, sum(c.old.quantity - c.new.quantity) as q
  from (select distinct on (seq) * from line_changes) c
  where c.op = 'update' and c.old.quantity <> c.new.quantity and c.old.article_id = c.new.article_id
  group by 1) m
on a.article_id = m.article_id
"""

STOCK_LEDGER_SQL = """
with c as (
  select seq,
         case when op = 'delete' then old.article_id else new.article_id end as article_id,
         cast(case when op = 'insert' then -new.quantity
                   when op = 'delete' then old.quantity
                   when old.quantity <> new.quantity and old.article_id = new.article_id
                   then old.quantity - new.quantity else 0 end as integer) as delta
  from (select distinct on (seq) * from line_changes))
select c.seq, c.article_id, c.delta,
       case when a.stock is null
              or count(*) over w > count(c.delta) over w then null
            else a.stock + sum(c.delta) over w end :: bigint as stock_after
from c join articles a on a.article_id = c.article_id
window w as (partition by c.article_id order by c.seq rows between unbounded preceding and current row)
"""
