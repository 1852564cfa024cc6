"""Key, reference and value checks, run as jobs that return the offending rows.

A database enforces these rules on every write; over files they are set operations: duplicate keys are a group
count, orphans an anti join, value rules a row-local filter. Counts are taken before joins wherever possible so
that shuffles carry one row per distinct value rather than one per stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.operators.changes import DELETE, INSERT, UPDATE, dedupe_changes
from ledgerline.sources.tables import Tables


def key_text(keys) -> F.Column:
    """The key as text, composite parts joined with '|'; NULL when any part is NULL."""
    parts = [F.col(k).cast("string") for k in keys]
    items = [parts[0]]
    for part in parts[1:]:
        items += [F.lit("|"), part]
    return items[0] if len(items) == 1 else F.concat(*items)


def primary_key_violations(df: DataFrame, table_name: str, keys) -> DataFrame:
    """Keys held by two or more rows, and one row for all NULL keys, with how many distinct rows share them.

    Exact repeats are first counted per key and row, then per key. Of each row only its key and a 96-bit hash are
    shuffled; NULLs are hashed as such, since Spark's hashes skip them.
    """
    marked = [c for name in df.columns for c in (F.col(name), F.col(name).isNull())]
    per_row = df.groupBy(key_text(keys).alias("key_text"), F.xxhash64(*marked).alias("h1"), F.hash(*marked).alias("h2")).agg(
        F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy("key_text").agg(
        F.sum("copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter((F.col("occurrences") >= 2) | F.col("key_text").isNull()).select(
        F.lit(table_name).alias("table_name"), "key_text", "occurrences", "distinct_rows"
    )


def check_primary_keys(t: Tables) -> DataFrame:
    """Repeated and NULL primary keys of the six tables."""
    out = None
    for name in S.MODEL_TABLES:
        one = primary_key_violations(t.read(name), name, S.PRIMARY_KEYS[name])
        out = one if out is None else out.unionByName(one)
    return out


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      table_name: str) -> DataFrame:
    """Non-NULL references that match no parent key, with the number of child rows holding each."""
    refs = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("ref")).agg(
        F.count(F.lit(1)).alias("orphan_rows")
    )
    keys = parent.select(F.col(parent_col).alias("ref"))
    return refs.join(keys, "ref", "left_anti").select(
        F.lit(table_name).alias("table_name"),
        F.lit(child_col).alias("column_name"),
        F.col("ref").cast("string").alias("value"),
        "orphan_rows",
    )


def check_foreign_keys(t: Tables) -> DataFrame:
    """Orphan references across the five foreign keys; NULL references pass."""
    out = None
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        one = orphan_references(t.read(child), col, t.read(parent), pcol, child)
        out = one if out is None else out.unionByName(one)
    return out


def rule_passes(col: str, allowed, bounds) -> F.Column:
    """True when the value is NULL or within its rule."""
    c = F.col(col)
    ok = c.isin(list(allowed)) if allowed is not None else c.between(bounds[0], bounds[1])
    return c.isNull() | ok


def failed_rules(table_name: str) -> F.Column:
    """Array of the names of the value rules a row of ``table_name`` breaks, in declaration order."""
    names = [
        F.when(~rule_passes(col, allowed, bounds), F.lit(rule))
        for rule, table, col, allowed, bounds in S.VALUE_RULES
        if table == table_name
    ]
    return F.array_compact(F.array(*names))


def check_value_rules(t: Tables) -> DataFrame:
    """Invoice and line rows breaking the VAT or discount rules; each stored row is reported."""
    inv = t.invoices.select(
        F.lit("invoices").alias("table_name"), "invoice_id", F.lit(None).cast("int").alias("line_no"),
        failed_rules("invoices").alias("failed"),
    )
    lines = t.invoice_lines.select(
        F.lit("invoice_lines").alias("table_name"), "invoice_id", "line_no", failed_rules("invoice_lines").alias("failed")
    )
    return inv.unionByName(lines).filter(F.size("failed") > 0)


def check_restricted_deletes(t: Tables) -> DataFrame:
    """Invoice deletes that the restricting foreign key from invoice_lines would block."""
    deletes = dedupe_changes(t.invoice_changes).filter(F.col("op") == DELETE).select("seq", "invoice_id")
    line_rows = t.invoice_lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("line_rows"))
    return deletes.join(line_rows, "invoice_id").select("seq", "invoice_id", "line_rows")


def validate_invoice_customer(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored invoice rows whose customer is NULL or unknown, with the invoice trigger's error."""
    known = customers.select("customer_id", F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    bad = invoices.join(known, "customer_id", "left").filter(F.col("_known").isNull())
    return bad.select(
        "invoice_id", "customer_id",
        F.lit(S.UNKNOWN_CUSTOMER_CODE).alias("error_code"), F.lit(S.UNKNOWN_CUSTOMER_MESSAGE).alias("error_message"),
    )


def with_article_known(df: DataFrame, article_col: str, articles: DataFrame, extra=()) -> DataFrame:
    """Attach ``known`` (article exists) and any extra article columns by a left join on the exact code."""
    dim = articles.select(F.col("article_id").alias("_article"), F.lit(True).alias("known"), *extra)
    joined = df.join(dim, F.col(article_col) == F.col("_article"), "left").drop("_article")
    return joined.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def unknown_article_verdict(known: str = "known") -> tuple[F.Column, F.Column]:
    code = F.when(~F.col(known), F.lit(S.UNKNOWN_ARTICLE_CODE))
    message = F.when(~F.col(known), F.lit(S.UNKNOWN_ARTICLE_MESSAGE))
    return code, message


def validate_line_article(line_changes: DataFrame, articles: DataFrame) -> DataFrame:
    """Verdict of every line insert and update on whether its new article exists."""
    changes = dedupe_changes(line_changes).filter(F.col("op").isin(INSERT, UPDATE)).select(
        "seq", F.col("new.article_id").alias("article_id")
    )
    judged = with_article_known(changes, "article_id", articles)
    code, message = unknown_article_verdict()
    return judged.select("seq", "article_id", code.cast("int").alias("error_code"), message.alias("error_message"))


VALIDATE_LINE_ARTICLE_SQL = """
select c.seq, c.new.article_id as article_id,
       case when a.article_id is null then -20002 end as error_code,
       case when a.article_id is null then 'Codigo de articulo no encontrado o no valido.' end as error_message
from (select distinct on (seq) * from line_changes) c
left join articles a on a.article_id = c.new.article_id
where c.op in ('insert', 'update')
"""

VALIDATE_INVOICE_CUSTOMER_SQL = """
select i.invoice_id, i.customer_id, -20001 as error_code, 'Codigo de cliente no encontrado.' as error_message
from invoices i where i.customer_id is null or i.customer_id not in (select customer_id from customers)
"""

CHECK_RESTRICTED_DELETES_SQL = """
select c.seq, c.invoice_id, count(*) as line_rows
from (select distinct on (seq) * from invoice_changes) c join invoice_lines l on l.invoice_id = c.invoice_id
where c.op = 'delete' group by c.seq, c.invoice_id
"""

CHECK_FOREIGN_KEYS_SQL = """
select 'towns' as table_name, 'province_id' as column_name, province_id as value, count(*) as orphan_rows
from towns where province_id is not null and province_id not in (select province_id from provinces) group by 3
union all
select 'customers', 'town_id', town_id, count(*)
from customers where town_id is not null and town_id not in (select town_id from towns) group by 3
union all
select 'invoices', 'customer_id', cast(customer_id as varchar), count(*)
from invoices where customer_id is not null and customer_id not in (select customer_id from customers) group by 3
union all
select 'invoice_lines', 'invoice_id', cast(invoice_id as varchar), count(*)
from invoice_lines where invoice_id not in (select invoice_id from invoices) group by 3
union all
select 'invoice_lines', 'article_id', article_id, count(*)
from invoice_lines where article_id is not null and article_id not in (select article_id from articles) group by 3
"""

CHECK_VALUE_RULES_SQL = """
select * from (
  select 'invoices' as table_name, invoice_id, cast(null as integer) as line_no,
         list_filter([case when vat_pct not in (0, 7, 16) then 'ri_iva' end,
                      case when invoice_discount_pct not between 0 and 50 then 'ri_dto_fac' end], lambda x: x is not null)
         as failed
  from invoices
  union all
  select 'invoice_lines', invoice_id, line_no,
         list_filter([case when line_discount_pct not between 0 and 50 then 'ri_dto_lin' end], lambda x: x is not null)
  from invoice_lines) where len(failed) > 0
"""

CHECK_PRIMARY_KEYS_SQL = """
with rows as (
  select 'provinces' as table_name, province_id as key_text, md5(concat_ws('|', province_id, province_name)) as h
  from provinces
  union all select 'towns', town_id, md5(concat_ws('|', town_id, town_name, province_id)) from towns
  union all select 'customers', cast(customer_id as varchar),
    md5(concat_ws('|', customer_id, customer_name, address, postal_code, town_id,
        (customer_name is null)::int, (address is null)::int, (postal_code is null)::int, (town_id is null)::int))
    from customers
  union all select 'articles', article_id,
    md5(concat_ws('|', article_id, description, price, stock, min_stock,
        (description is null)::int, (price is null)::int, (stock is null)::int, (min_stock is null)::int))
    from articles
  union all select 'invoices', cast(invoice_id as varchar),
    md5(concat_ws('|', invoice_id, invoice_date, customer_id, vat_pct, invoice_discount_pct,
        (invoice_date is null)::int, (customer_id is null)::int, (vat_pct is null)::int,
        (invoice_discount_pct is null)::int))
    from invoices
  union all select 'invoice_lines', cast(invoice_id as varchar) || '|' || cast(line_no as varchar),
    md5(concat_ws('|', invoice_id, line_no, quantity, article_id, unit_price, line_discount_pct,
        (quantity is null)::int, (article_id is null)::int, (unit_price is null)::int,
        (line_discount_pct is null)::int))
    from invoice_lines)
select table_name, key_text, count(*) as occurrences, count(distinct h) as distinct_rows
from rows group by table_name, key_text having count(*) >= 2 or key_text is null
"""
