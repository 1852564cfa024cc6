"""How change logs affect the references between tables, found from the changes and the rows they concern.

A reference breaks from either side: a child row arrives or changes, or its parent goes. Both sides give the values whose
orphans may differ. Stored rows are counted by value before they meet those values, so that a value that very many rows
hold, such as a popular article, never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changes import (
    DELETE, INVOICE_IMAGE_COLUMNS, LINE_IMAGE_COLUMNS, LINE_KEYS, dedupe_changes, flatten_line_changes, last_change_per_key,
)
from ledgerline.sources.tables import Tables, write_and_read


def changed_orphans(stored: DataFrame, last: DataFrame, keys: list[str], column: str, parents: DataFrame,
                    last_parents: DataFrame | None = None) -> DataFrame:
    """Values of ``column`` that have another number of orphans after the changes than before.

    ``last`` holds the last change of each changed key of ``stored``; ``last_parents`` likewise, if the parents changed too.
    Parents are keyed by a column of the same name. Stored rows that repeat exactly count once; NULL references pass.
    """
    known = F.col(column).isNotNull()
    rows = stored.repartition(*keys).distinct().filter(known)
    gone = rows.join(last.select(*keys), keys, "left_semi").select(column, F.lit(-1).alias("step"))
    come = last.filter(known & (F.col("op") != DELETE)).select(column, F.lit(1).alias("step"))
    moved = gone.unionByName(come).groupBy(column).agg(F.sum("step").alias("step")).filter(F.col("step") != 0)
    if last_parents is None:
        moved = moved.withColumn("stays", F.lit(None).cast("boolean"))
    else:
        moved = moved.join(last_parents.select(column, (F.col("op") != DELETE).alias("stays")), column, "full")
    held = rows.groupBy(column).agg(F.count(F.lit(1)).alias("held"))
    present = parents.select(column).join(moved.select(column), column, "left_semi").distinct().withColumn("present", F.lit(True))
    both = moved.join(held, column, "left").join(present, column, "left")
    had_parent = F.coalesce("present", F.lit(False))
    before, after = F.coalesce("held", F.lit(0)), F.coalesce("held", F.lit(0)) + F.coalesce("step", F.lit(0))
    return both.select(
        F.col(column).cast("string").alias("value"), F.when(had_parent, 0).otherwise(before).alias("orphans_before"),
        F.when(F.coalesce("stays", had_parent), 0).otherwise(after).alias("orphans_after"),
    ).filter(F.col("orphans_before") != F.col("orphans_after"))


def reference_faults_after_changes(t: Tables, run: str) -> DataFrame:
    """References to missing parents that the invoice and line change logs create, worsen or mend, replayed as recorded.

    The last change of every key is written under ``run`` first, since several comparisons read it.
    """
    headers = write_and_read(last_change_per_key(dedupe_changes(t.invoice_changes), ["invoice_id"], INVOICE_IMAGE_COLUMNS), f"{run}/invoices")
    lines = write_and_read(last_change_per_key(flatten_line_changes(dedupe_changes(t.line_changes)), LINE_KEYS, LINE_IMAGE_COLUMNS), f"{run}/lines")
    checks = [
        ("invoices", "customer_id", changed_orphans(t.invoices, headers, ["invoice_id"], "customer_id", t.customers)),
        ("invoice_lines", "invoice_id", changed_orphans(t.invoice_lines, lines, LINE_KEYS, "invoice_id", t.invoices, headers)),
        ("invoice_lines", "article_id", changed_orphans(t.invoice_lines, lines, LINE_KEYS, "article_id", t.articles)),
    ]
    found = [faults.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*") for table, column, faults in checks]
    return found[0].unionByName(found[1]).unionByName(found[2])


REFERENCE_FAULTS_AFTER_CHANGES_SQL = """
with last_header as (select * from invoice_changes qualify row_number() over (partition by invoice_id order by seq desc) = 1),
last_line as (select * from line_changes qualify row_number() over (partition by invoice_id, line_no order by seq desc) = 1),
invoices_before as (select distinct * from invoices), lines_before as (select distinct * from invoice_lines),
invoices_after as (
  select invoice_id, customer_id from invoices_before where invoice_id not in (select invoice_id from last_header)
  union all select invoice_id, customer_id from last_header where op <> 'delete'),
lines_after as (
  select invoice_id, article_id from lines_before where (invoice_id, line_no) not in (select (invoice_id, line_no) from last_line)
  union all select invoice_id, new.article_id from last_line where op <> 'delete'),
orphans as (
  select 'invoices' as table_name, 'customer_id' as column_name, customer_id::varchar as value, 1 as before, 0 as after
  from invoices_before where customer_id is not null and customer_id not in (select customer_id from customers)
  union all select 'invoices', 'customer_id', customer_id::varchar, 0, 1
  from invoices_after where customer_id is not null and customer_id not in (select customer_id from customers)
  union all select 'invoice_lines', 'invoice_id', invoice_id::varchar, 1, 0
  from lines_before where invoice_id not in (select invoice_id from invoices_before)
  union all select 'invoice_lines', 'invoice_id', invoice_id::varchar, 0, 1
  from lines_after where invoice_id not in (select invoice_id from invoices_after)
  union all select 'invoice_lines', 'article_id', article_id, 1, 0
  from lines_before where article_id is not null and article_id not in (select article_id from articles)
  union all select 'invoice_lines', 'article_id', article_id, 0, 1
  from lines_after where article_id is not null and article_id not in (select article_id from articles))
select table_name, column_name, value, sum(before)::bigint as orphans_before, sum(after)::bigint as orphans_after
from orphans group by all having sum(before) <> sum(after)
"""
