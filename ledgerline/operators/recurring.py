"""Recurring invoices: the invoices of a month issued again on another day, under the invoice and line rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.functions.dates import in_month, utc_date
from ledgerline.operators import admission
from ledgerline.operators.changes import INSERT, LINE_IMAGE_COLUMNS
from ledgerline.operators.integrity import rule_passes
from ledgerline.operators.numbering import number_rows
from ledgerline.sources.tables import write_and_read

#: More lines than one invoice can have: new lines are judged in the order of invoice * this + line.
LINES_IN_INVOICE = 1 << 20


def issue_again(invoices: DataFrame, lines: DataFrame, customers: DataFrame, articles: DataFrame, out: str, year: int,
                month: int, as_of: dt.date | None = None) -> DataFrame:
    """Issue the invoices of a month again, dated ``as_of`` (default: today in UTC); return a row for each new line.

    Exact repeats of a row count once. An invoice without lines, with an unknown customer, or against the VAT or discount
    rules is not issued. New numbers follow the highest one in use without gaps, in the order of the old invoices, and lines
    are numbered from 1. The new lines are judged in order as inserts against the stock, like any line change. Writes under
    ``out`` the new ``invoices``, the accepted ``invoice_lines``, ``rejected_lines`` with code and message, and ``article_stock``.
    """
    lines = lines.distinct()
    last = invoices.select("invoice_id").union(lines.select("invoice_id")).agg(F.max("invoice_id")).scalar()
    due = (
        invoices.distinct().filter(in_month("invoice_date", year, month))
        .filter(rule_passes("vat_pct", S.VALID_VAT, None) & rule_passes("invoice_discount_pct", None, S.DISCOUNT_RANGE))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .join(lines.select("invoice_id"), "invoice_id", "left_semi")
    )
    order = [F.col(c).asc_nulls_last() for c in ("invoice_id", "invoice_date", "customer_id", "vat_pct", "invoice_discount_pct")]
    day = utc_date(F.current_timestamp()) if as_of is None else F.lit(as_of)
    issued = number_rows(due, order, f"{out}/numbered").withColumnRenamed("invoice_id", "source_invoice_id")
    issued = write_and_read(issued.select(
        (last + F.col("number")).alias("invoice_id"), day.alias("invoice_date"), "customer_id", "vat_pct", "invoice_discount_pct",
        "source_invoice_id", "number"), f"{out}/issued")
    issued.select(*S.INVOICES.fieldNames()).write.parquet(f"{out}/invoices")

    place = Window.partitionBy("number").orderBy(*(F.col(c).asc_nulls_last() for c in ("line_no", *LINE_IMAGE_COLUMNS)))
    copied = (
        issued.join(lines.withColumnRenamed("invoice_id", "source_invoice_id"), "source_invoice_id")
        .withColumn("line_no", F.row_number().over(place)).withColumn("seq", F.col("number") * LINES_IN_INVOICE + F.col("line_no"))
    )
    copied = write_and_read(copied, f"{out}/copied_lines")
    image = F.struct(*LINE_IMAGE_COLUMNS)
    changes = copied.select("seq", F.lit(INSERT).alias("op"), F.when(F.lit(False), image).alias("old"), image.alias("new"))
    judged = write_and_read(admission.admit_line_changes(articles, changes), f"{out}/judged")
    results = copied.join(judged.select("seq", "error_code", "error_message", "stock_after"), "seq")
    accepted = F.col("error_code").isNull()
    results.filter(accepted).select(*S.INVOICE_LINES.fieldNames()).write.parquet(f"{out}/invoice_lines")
    results.filter(~accepted).select(*S.INVOICE_LINES.fieldNames(), "error_code", "error_message").write.parquet(f"{out}/rejected_lines")
    admission.closing_stock(articles, judged).select("article_id", F.col("closing_stock").alias("stock")).write.parquet(f"{out}/article_stock")
    return results.select("invoice_id", "invoice_date", "customer_id", "source_invoice_id", "line_no", "article_id", "quantity",
                          "error_code", "stock_after")
