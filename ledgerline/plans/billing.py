"""The wide billing fact and per-invoice totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY, net_amount, net_from_partials
from ledgerline.plans.reports import customer_geography, header_totals, lines_per_invoice
from ledgerline.sources.tables import Tables, write_and_read


def enriched_invoice_lines(t: Tables) -> DataFrame:
    """Every line with its header, customer, town, province and net amount; no line is lost.

    Customer, town and province are joined to the headers first, so that the lines, by far the most rows, are joined
    and shuffled only once. The customer join carries the hot customer; AQE splits that partition when it is skewed.
    """
    headers = t.invoices.select(
        "invoice_id", "invoice_date", "customer_id", "vat_pct", "invoice_discount_pct"
    )
    dims = customer_geography(t).select("customer_id", "customer_name", "town_name", "province_name")
    return t.invoice_lines.join(headers.join(dims, "customer_id", "left"), "invoice_id", "left").select(
        "invoice_id",
        "line_no",
        "invoice_date",
        "customer_id",
        "customer_name",
        "town_name",
        "province_name",
        "article_id",
        "quantity",
        net_amount().alias("net_amount"),
    )


ENRICHED_INVOICE_LINES_SQL = """
select l.invoice_id, l.line_no, i.invoice_date, i.customer_id, c.customer_name, t.town_name, p.province_name,
       l.article_id, l.quantity,
       cast(l.quantity * l.unit_price * (100 - coalesce(l.line_discount_pct, 0)
            - coalesce(i.invoice_discount_pct, 0) + coalesce(i.vat_pct, 0)) * 0.01 as decimal(38,3)) as net_amount
from invoice_lines l left join invoices i on l.invoice_id = i.invoice_id
left join customers c on c.customer_id = i.customer_id
left join towns t on t.town_id = c.town_id
left join provinces p on p.province_id = t.province_id
"""


def write_enriched_invoice_lines(t: Tables, path: str) -> DataFrame:
    """Write the fact partitioned by invoice year (NULL dates in their own partition) and read it back."""
    fact = enriched_invoice_lines(t)
    by_year = fact.withColumn("invoice_year", F.year("invoice_date"))
    return write_and_read(by_year, path, "invoice_year").select(*fact.columns)


def invoice_net_totals(t: Tables) -> DataFrame:
    """Net total and joined row count of every invoice that has lines (inner join, repeats count each time)."""
    per_invoice = lines_per_invoice(t.invoice_lines)
    headers = t.invoices.select("invoice_id", "vat_pct", "invoice_discount_pct")
    per_header = per_invoice.join(headers, "invoice_id").select(
        "invoice_id", "line_rows", net_from_partials().alias("net")
    )
    return per_header.groupBy("invoice_id").agg(
        F.sum("line_rows").alias("line_rows"), F.sum("net").cast(MONEY).alias("net_total")
    )


INVOICE_NET_TOTALS_SQL = """
select l.invoice_id, count(*) as line_rows,
       cast(sum(l.quantity * l.unit_price * (100 - coalesce(l.line_discount_pct, 0)
            - coalesce(i.invoice_discount_pct, 0) + coalesce(i.vat_pct, 0)) * 0.01) as decimal(38,3)) as net_total
from invoice_lines l join invoices i on l.invoice_id = i.invoice_id
group by l.invoice_id
"""


def billing_by_province_month(t: Tables) -> DataFrame:
    """Net billing per province and calendar month of the invoice date.

    Invoice totals (lines reduced per invoice, then paired with each header row) are summed per customer and
    month before the customer dimension is joined, so the join sees one row per customer and month. Invoices
    without a known customer are left out; a customer whose town or province is unknown bills under a NULL
    province. Sorted by year, month and province name.
    """
    per_header = header_totals(t, keep_orphans=False).filter(F.col("invoice_date").isNotNull())
    per_customer = per_header.groupBy(
        "customer_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(F.count_distinct("invoice_id").alias("invoices"), F.sum("net").alias("net"))
    dims = customer_geography(t).select("customer_id", "province_name")
    return (
        per_customer.join(dims, "customer_id")
        .groupBy("province_name", "year", "month")
        .agg(F.sum("invoices").cast("bigint").alias("invoice_count"), F.sum("net").cast(MONEY).alias("net_total"))
        .select("year", "month", "province_name", "invoice_count", "net_total")
        .orderBy("year", "month", F.col("province_name").asc_nulls_last())
    )


BILLING_BY_PROVINCE_MONTH_SQL = """
with per_customer as (
  select i.customer_id, year(i.invoice_date) as year, month(i.invoice_date) as month,
         count(distinct i.invoice_id) as invoices,
         sum(l.quantity * l.unit_price * (100 - coalesce(l.line_discount_pct, 0)
             - coalesce(i.invoice_discount_pct, 0) + coalesce(i.vat_pct, 0)) * 0.01) as net
  from invoices i join invoice_lines l on i.invoice_id = l.invoice_id
  where i.invoice_date is not null
  group by 1, 2, 3)
select x.year, x.month, p.province_name, cast(sum(x.invoices) as bigint) as invoice_count,
       cast(sum(x.net) as decimal(38,3)) as net_total
from per_customer x join customers c on c.customer_id = x.customer_id
left join towns t on t.town_id = c.town_id left join provinces p on p.province_id = t.province_id
group by 1, 2, 3
order by 1, 2, 3 nulls last
"""
