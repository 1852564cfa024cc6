"""Sales analyses over invoices, lines and articles: tax, classes, baskets, demand, and whole invoice documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import in_range
from ledgerline.functions.money import MONEY, ONE_PERCENT, line_partials, net_amount
from ledgerline.sources.tables import Tables


def vat_by_quarter(t: Tables) -> DataFrame:
    """Taxable base and VAT per calendar quarter and rate, as a VAT return needs them.

    VAT is taken on the amount before discounts. Lines are summed per invoice before they meet the headers; NULL dates
    and invalid rates have rows of their own, and a NULL rate counts as 0.
    """
    base, gross = line_partials()
    per_invoice = t.invoice_lines.groupBy("invoice_id").agg(F.sum(base).alias("base"), F.sum(gross).alias("gross"))
    discount, rate = F.coalesce("invoice_discount_pct", F.lit(0)), F.coalesce("vat_pct", F.lit(0))
    return (
        per_invoice.join(t.invoices, "invoice_id")
        .groupBy(F.year("invoice_date").alias("year"), F.quarter("invoice_date").alias("quarter"), rate.alias("vat_pct"))
        .agg(
            F.count_distinct("invoice_id").alias("invoice_count"),
            F.sum((F.col("base") - F.col("gross") * discount * F.lit(ONE_PERCENT)).cast(MONEY)).cast(MONEY).alias("taxable_base"),
            F.sum((F.col("gross") * rate * F.lit(ONE_PERCENT)).cast(MONEY)).cast(MONEY).alias("vat_amount"),
        )
    )


VAT_BY_QUARTER_SQL = """
with dated as (
  select i.*, l.quantity * l.unit_price as gross, coalesce(l.line_discount_pct, 0) + coalesce(i.invoice_discount_pct, 0) as off
  from invoice_lines l join invoices i using (invoice_id))
select year(invoice_date)::int as year, quarter(invoice_date)::int as quarter, coalesce(vat_pct, 0) as vat_pct,
       count(distinct invoice_id) as invoice_count, sum(gross * (100 - off) * 0.01)::decimal(38,3) as taxable_base,
       sum(gross * coalesce(vat_pct, 0) * 0.01)::decimal(38,3) as vat_amount
from dated group by 1, 2, 3
"""


def classify_articles_abc(t: Tables, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """Rank articles by sales value and class them A, B or C by the share of value sold before them.

    Values are cut into ranges by their size; the sums of the ranges are added up first, so the running total over all
    articles needs no task that sees them all.
    """
    value = F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(38,1)")).cast("decimal(38,1)")
    sold = t.invoice_lines.filter(F.col("article_id").isNotNull()).groupBy("article_id").agg(value.alias("sold"))
    articles = t.articles.select("article_id").join(sold, "article_id", "left").select(
        "article_id", F.coalesce("sold", F.lit(0)).cast("decimal(38,1)").alias("sold_value"))
    # The binary exponent orders values of one sign; sixteenths of it keep the ranges small.
    size = F.floor(F.log2(F.abs("sold_value").cast("double") + 1) * 16)
    articles = articles.withColumn("value_range", F.when(F.col("sold_value") < 0, size).otherwise(-size))
    ranges = articles.groupBy("value_range").agg(F.sum("sold_value").alias("value"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("value_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("value_range", F.coalesce(F.sum("value").over(earlier), F.lit(0)).alias("value_before"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                           F.sum("value").over(Window.partitionBy()).alias("total"))
    in_range_order = Window.partitionBy("value_range").orderBy(F.desc("sold_value"), "article_id")
    ranked = articles.withColumns({
        "place": F.row_number().over(in_range_order),
        "within": F.coalesce(F.sum("sold_value").over(in_range_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    }).join(ranges, "value_range")
    before = (F.col("value_before") + F.col("within")) * 100
    return ranked.select(
        "article_id", "sold_value", (F.col("n_before") + F.col("place")).cast("bigint").alias("sales_rank"),
        F.when(before < F.col("total") * a_share, "A").when(before < F.col("total") * b_share, "B").otherwise("C").alias("class"))


CLASSIFY_ARTICLES_ABC_SQL = """
with sold as (
  select a.article_id, coalesce(sum(l.quantity * l.unit_price), 0)::decimal(38,1) as sold_value
  from articles a left join invoice_lines l using (article_id) group by 1),
ranked as (
  select *, row_number() over w as sales_rank, 100 * (sum(sold_value) over w - sold_value) as before, sum(sold_value) over () as total
  from sold window w as (order by sold_value desc, article_id rows unbounded preceding))
select article_id, sold_value, sales_rank, case when before < 80 * total then 'A' when before < 95 * total then 'B' else 'C' end as class
from ranked
"""


def articles_bought_together(t: Tables, min_invoices: int = 20) -> DataFrame:
    """Pairs of articles on at least ``min_invoices`` common invoices, with their lift.

    Only articles that are on that many invoices themselves can form such a pair, so the others go before pairs are
    made. An invoice has few lines; pairs are made within one invoice and counted with a partial sum.
    """
    on_invoice = t.invoice_lines.select("invoice_id", "article_id").filter(F.col("article_id").isNotNull()).distinct()
    counts = on_invoice.groupBy("article_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_invoices)
    frequent = on_invoice.join(counts.select("article_id"), "article_id", "left_semi")
    baskets = frequent.groupBy("invoice_id").agg(F.array_sort(F.collect_list("article_id")).alias("articles"))
    first = baskets.select("articles", F.posexplode("articles").alias("place", "article_a"))
    pairs = first.select("article_a", F.explode(F.slice("articles", F.col("place") + 2, F.size("articles"))).alias("article_b"))
    together = pairs.groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("invoices")).filter(F.col("invoices") >= min_invoices)
    total = t.invoice_lines.agg(F.count_distinct("invoice_id")).scalar()
    of_a, of_b = (counts.select(F.col("article_id").alias(f"article_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("invoices").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return together.join(of_a, "article_a").join(of_b, "article_b").select("article_a", "article_b", "invoices", lift.alias("lift"))


ARTICLES_BOUGHT_TOGETHER_SQL = """
with held as (select distinct invoice_id, article_id from invoice_lines where article_id is not null),
alone as (select article_id, count(*) as n from held group by 1)
select a.article_id as article_a, b.article_id as article_b, count(*) as invoices,
       count(*)::double * (select count(distinct invoice_id) from invoice_lines) / (any_value(x.n)::double * any_value(y.n)) as lift
from held a join held b on a.invoice_id = b.invoice_id and a.article_id < b.article_id
join alone x on x.article_id = a.article_id join alone y on y.article_id = b.article_id
group by 1, 2 having count(*) >= 20
"""


def _units_by_month(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Units per article and month (as its first day) of the invoices dated in ``[start, end)``."""
    dated = t.invoices.filter(in_range("invoice_date", start, end)).select("invoice_id", F.trunc("invoice_date", "month").alias("month"))
    return (t.invoice_lines.select("invoice_id", "article_id", "quantity").join(dated, "invoice_id")
            .groupBy("article_id", "month").agg(F.sum("quantity").alias("units")))


def forecast_article_demand(t: Tables, month: dt.date = dt.date(1999, 12, 1), history: int = 24) -> DataFrame:
    """Units that each article sold in ``month``, and the units expected from the ``history`` months before it.

    Most articles sell in few months, so the log of units is forecast, which keeps single large orders from dominating:
    the article's mean over its history, weighted towards recent months, is drawn towards the mean of all articles as
    far as its own months vary. Sales of the month itself or later change no forecast.
    """
    first = (month.year * 12 + month.month - 1) - history
    start = dt.date(first // 12, first % 12 + 1, 1)
    after = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
    sold = _units_by_month(t, start, after)
    actual = sold.filter(F.col("month") == F.lit(month)).select("article_id", F.col("units").alias("actual"))
    age = F.months_between(F.lit(month), F.col("month"))
    weight = F.pow(F.lit(0.97), age)
    all_weights = sum(0.97 ** a for a in range(1, history + 1))
    log_units = F.log1p(F.greatest("units", F.lit(0)).cast("double"))
    past = sold.filter(F.col("month") < F.lit(month)).groupBy("article_id").agg(
        (F.sum(weight * log_units) / all_weights).alias("level"), (F.sum(weight * log_units * log_units) / all_weights).alias("square"))
    level, square = F.coalesce("level", F.lit(0.0)), F.coalesce("square", F.lit(0.0))
    levels = t.articles.select("article_id").join(past, "article_id", "left").select(
        "article_id", level.alias("level"), (square - level * level).alias("noise"))
    overall = levels.agg(F.struct(F.avg("level").alias("mean"), F.var_pop("level").alias("spread"), F.avg("noise").alias("noise"))).scalar()
    error = overall["noise"] / history
    own = F.when(overall["spread"] > 0, F.greatest(F.lit(0.0), 1 - error / overall["spread"])).otherwise(F.lit(0.0))
    forecast = F.expm1(own * F.col("level") + (1 - own) * overall["mean"])
    return levels.join(actual, "article_id", "left").select(
        "article_id", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_units"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"))


def _nulls_last(*columns: str) -> list[Column]:
    return [c for name in columns for c in (F.col(name).isNull(), F.col(name))]


def invoice_documents(t: Tables) -> DataFrame:
    """Every invoice as one document: its customer, its lines in order with description and net amount, its total.

    Exact repeated rows count once. Lines are collected per invoice, which has few of them, and priced inside the list
    with the percentages of each header row, so they are shuffled by invoice only once and lists never.
    """
    people = t.customers.select("customer_id", "customer_name", "address", "postal_code", "town_id").join(
        t.towns.select("town_id", "town_name"), "town_id", "left").drop("town_id")
    headers = t.invoices.select("invoice_id", "invoice_date", "customer_id", "vat_pct", "invoice_discount_pct")
    headers = headers.join(people, "customer_id", "left").repartition("invoice_id").distinct()
    described = t.invoice_lines.join(t.articles.select("article_id", "description"), "article_id", "left")
    order = _nulls_last("line_no", "quantity", "article_id", "unit_price", "line_discount_pct")
    columns = ["line_no", "article_id", "description", "quantity", "unit_price", "line_discount_pct"]
    placed = F.array_sort(F.collect_list(F.struct(*(c.alias(f"o{i}") for i, c in enumerate(order)), F.struct(*columns).alias("line"))))
    found = described.repartition("invoice_id").distinct().groupBy("invoice_id").agg(placed.alias("placed"))

    def priced(x: Column) -> Column:
        line = x["line"]
        net = net_amount(line["quantity"], line["unit_price"], line["line_discount_pct"])
        return F.struct(*(line[c].alias(c) for c in columns), net.alias("net_amount"))

    def added(total: Column, line: Column) -> Column:
        more = (F.coalesce(total, F.lit(0).cast(MONEY)) + line["net_amount"]).cast(MONEY)
        return F.when(line["net_amount"].isNull(), total).otherwise(more)

    documents = headers.join(found, "invoice_id", "left").withColumn("lines", F.transform("placed", priced))
    none = F.array().cast(documents.schema["lines"].dataType)
    return documents.select(
        "invoice_id", "invoice_date", "customer_id", "customer_name", "address", "postal_code", "town_name", "vat_pct",
        "invoice_discount_pct", F.coalesce("lines", none).alias("lines"),
        F.aggregate("lines", F.lit(None).cast(MONEY), added).alias("net_total"))
