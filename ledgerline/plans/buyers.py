"""Exact distinct counts of customers, invoices and articles that add up across provinces and quarters.

A distinct count can't be summed: who buys in two quarters is one customer of the year. Bitmaps can be merged, so they are
what is stored: one bit for each customer, invoice or article, in buckets of 32,768 numbers. Any coarser count is the union
of stored bitmaps, and a new month's bitmaps join the old ones without reading old invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows
from ledgerline.sources.tables import Tables, write_and_read

MEASURES = ("customers", "invoices", "articles")


def buyer_bitmaps(t: Tables, article_numbers: DataFrame) -> DataFrame:
    """Bitmaps of who bought, on which invoices, and what, per province and quarter.

    Lines count with each header row of their invoice; lines without one count nowhere. A customer, town or date that is
    NULL or unknown gives a NULL province or quarter. ``article_numbers`` numbers the articles (``article_id``, ``number``).
    """
    homes = t.customers.join(t.towns, "town_id", "left").select("customer_id", "province_id")
    headers = t.invoices.select("invoice_id", "customer_id", F.trunc("invoice_date", "quarter").alias("quarter_start")).distinct()
    headers = headers.join(t.invoice_lines.select("invoice_id"), "invoice_id", "left_semi").join(homes, "customer_id", "left")
    group = ["province_id", "quarter_start"]
    sold = t.invoice_lines.select("invoice_id", "article_id").filter(F.col("article_id").isNotNull())
    # Articles are counted once per group before they meet their numbers.
    articles = headers.select("invoice_id", *group).join(sold, "invoice_id").select(*group, "article_id").distinct()
    articles = articles.join(article_numbers, "article_id").select(*group, F.lit("articles").alias("measure"), F.col("number").alias("id"))
    ids = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(c).alias("id"))
                              for m, c in (("customers", "customer_id"), ("invoices", "invoice_id")))))
    members = headers.select(*group, ids.alias("member")).select(*group, "member.*").filter(F.col("id").isNotNull()).unionByName(articles)
    return members.groupBy(*group, "measure", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("members"))


def count_buyers(bitmaps: DataFrame) -> DataFrame:
    """Distinct counts per province and quarter, province, quarter, and over everything, from stored bitmaps.

    Each bucket is merged by itself, so no task holds more than a few bitmaps of 4 KB.
    """
    province, quarter = F.col("province_id"), F.col("quarter_start")
    bucket = [F.col("measure"), F.col("bucket")]
    merged = bitmaps.groupingSets(
        [[province, quarter, *bucket], [province, *bucket], [quarter, *bucket], bucket], province, quarter, *bucket,
    ).agg(F.grouping("province_id").alias("all_provinces"), F.grouping("quarter_start").alias("all_quarters"),
          F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
    level = (F.when(F.col("all_provinces") + F.col("all_quarters") == 2, "all").when(F.col("all_provinces") == 1, "quarter")
             .when(F.col("all_quarters") == 1, "province").otherwise("province_quarter"))
    return merged.groupBy(level.alias("level"), "province_id", "quarter_start").agg(
        *(F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).alias(m) for m in MEASURES))


def buyers_by_province_quarter(t: Tables, run: str) -> DataFrame:
    """Write the article numbers and bitmaps under ``run``; return the counts of all four levels. No lines, no rows."""
    sold = t.invoice_lines.select("article_id").filter(F.col("article_id").isNotNull()).distinct()
    numbers = number_rows(sold, [F.col("article_id")], f"{run}/articles")
    return count_buyers(write_and_read(buyer_bitmaps(t, numbers), f"{run}/bitmaps"))


BUYERS_BY_PROVINCE_QUARTER_SQL = """
select case grouping(t.province_id, date_trunc('quarter', i.invoice_date)::date)
         when 0 then 'province_quarter' when 1 then 'province' when 2 then 'quarter' else 'all' end as level,
       t.province_id, date_trunc('quarter', i.invoice_date)::date as quarter_start,
       count(distinct i.customer_id) as customers, count(distinct i.invoice_id) as invoices,
       count(distinct l.article_id) as articles
from invoice_lines l join invoices i using (invoice_id)
left join customers c on c.customer_id = i.customer_id left join towns t on t.town_id = c.town_id
group by cube (t.province_id, date_trunc('quarter', i.invoice_date)::date)
having count(*) > 0
"""
