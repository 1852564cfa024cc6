"""Runnable jobs: each takes a session and the folder holding the stored tables and returns a DataFrame.

Jobs that publish tables write them into a fresh run folder under the shared folder named by
``spark.checkpoint.dir`` (see ``ledgerline.session``) and return the main result read back from what they
wrote, so later actions start from the written files rather than recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.operators import admission, archive, changes, integrity, merge, references, stock
from ledgerline.operators.edits import Edit, edit_lines
from ledgerline.operators.recurring import issue_again
from ledgerline.plans import billing, buyers, publish, reports, sales
from ledgerline.session import new_run_dir
from ledgerline.sources import dumps, scripts, statements
from ledgerline.sources.tables import Tables, scan_typed_table as scan_tables, write_and_read


#: Set line 6 of every invoice to five units, then drop lines whose discount breaks the rule.
DEFAULT_EDITS = (
    Edit(lambda: F.col("line_no") == 6, {"quantity": 5}),
    Edit(lambda: ~F.col("line_discount_pct").between(*S.DISCOUNT_RANGE)),
)


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("invoice_year", F.year("invoice_date"))


# --- scans and lookups -------------------------------------------------------------------------------------------


def scan_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_tables(Tables(spark, tables_dir))


def lookup_lines(lines: DataFrame, invoice_id, line_no=None) -> DataFrame:
    """All stored lines of one invoice, or one line when ``line_no`` is given (equality filters reach the scan)."""
    hit = F.col("invoice_id") == F.lit(invoice_id)
    if line_no is not None:
        hit = hit & (F.col("line_no") == F.lit(line_no))
    return lines.filter(hit)


def lookup_by_key(spark: SparkSession, tables_dir: str, invoice_id=None, line_no=None) -> DataFrame:
    """Lines of ``invoice_id`` (default: the invoice with the most stored lines, the costliest lookup)."""
    t = Tables(spark, tables_dir)
    if invoice_id is None:
        per_invoice = t.invoice_lines.groupBy("invoice_id").count()
        invoice_id = per_invoice.agg(F.max_by("invoice_id", F.struct("count", -F.col("invoice_id")))).scalar()
    return lookup_lines(t.invoice_lines, invoice_id, line_no)


# --- reports -----------------------------------------------------------------------------------------------------


def cheap_articles_repriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cheap_articles_repriced(Tables(spark, tables_dir))


def small_discounted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.small_discounted_lines(Tables(spark, tables_dir))


def stock_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stock_shortfall(Tables(spark, tables_dir))


def towns_by_postal_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.towns_by_postal_prefix(Tables(spark, tables_dir))


def customers_without_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_without_invoices(Tables(spark, tables_dir))


def stock_margin_in_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stock_margin_in_price_band(Tables(spark, tables_dir))


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stock_status(Tables(spark, tables_dir))


def month_invoice_customer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_invoice_customer_pairs(Tables(spark, tables_dir))


def invoices_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoices_per_year(Tables(spark, tables_dir))


def customers_above_town_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_above_town_average(Tables(spark, tables_dir))


def billing_by_customer_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.billing_by_customer_date(Tables(spark, tables_dir))


def billing_by_town_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.billing_by_town_customer(Tables(spark, tables_dir))


def large_provinces_by_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.large_provinces_by_customers(Tables(spark, tables_dir))


def customers_above_period_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_above_period_total(Tables(spark, tables_dir))


def customers_above_province_min_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_above_province_min_units(Tables(spark, tables_dir))


def stock_range_in_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stock_range_in_price_band(Tables(spark, tables_dir))


def month_invoices_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_invoices_with_customer(Tables(spark, tables_dir))


def large_provinces_by_served_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.large_provinces_by_served_towns(Tables(spark, tables_dir))


def invoice_net_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.invoice_net_totals(Tables(spark, tables_dir))


def billing_by_province_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.billing_by_province_month(Tables(spark, tables_dir))


def enriched_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the billing fact partitioned by invoice year; return it read back."""
    run = new_run_dir(spark, "enriched_invoice_lines")
    return billing.write_enriched_invoice_lines(Tables(spark, tables_dir), f"{run}/fact")


def vat_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.vat_by_quarter(Tables(spark, tables_dir))


def classify_articles_abc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.classify_articles_abc(Tables(spark, tables_dir))


def articles_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.articles_bought_together(Tables(spark, tables_dir))


def forecast_article_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.forecast_article_demand(Tables(spark, tables_dir))


def export_invoice_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every invoice document as a line of compressed JSON; return the documents."""
    run = new_run_dir(spark, "export_invoice_documents")
    documents = write_and_read(sales.invoice_documents(Tables(spark, tables_dir)), f"{run}/documents")
    documents.write.option("ignoreNullFields", False).json(f"{run}/json", compression="gzip")
    return documents


def buyers_by_province_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write who bought what as bitmaps per province and quarter; return the distinct counts of every level."""
    return buyers.buyers_by_province_quarter(Tables(spark, tables_dir), new_run_dir(spark, "buyers_by_province_quarter"))


# --- integrity ---------------------------------------------------------------------------------------------------


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_primary_keys(Tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(Tables(spark, tables_dir))


def reference_faults_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references.reference_faults_after_changes(Tables(spark, tables_dir), new_run_dir(spark, "reference_faults_after_changes"))


def check_value_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_value_rules(Tables(spark, tables_dir))


def check_restricted_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_restricted_deletes(Tables(spark, tables_dir))


def validate_invoice_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.validate_invoice_customer(t.invoices, t.customers)


def validate_line_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.validate_line_article(t.line_changes, t.articles)


# --- stock -------------------------------------------------------------------------------------------------------


def check_stock_on_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.check_stock_on_insert(t.line_changes, t.articles)


def check_stock_on_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.check_stock_on_update(t.line_changes, t.articles)


def stock_after_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.stock_after_inserts(t.articles, t.line_changes)


def stock_after_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.stock_after_deletes(t.articles, t.line_changes)


def stock_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.stock_after_updates(t.articles, t.line_changes)


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.stock_ledger(t.articles, t.line_changes)


def run_admission(t: Tables, run: str) -> DataFrame:
    """Admit the line change log and write the verdicts, the accepted log, the rejected changes with code and
    message, and the closing article stock; return the verdicts read back."""
    verdicts = write_and_read(admission.admit_line_changes(t.articles, t.line_changes), f"{run}/verdicts")
    # One join of the log with its verdicts feeds both change tables: status=accepted and status=rejected.
    log = changes.dedupe_changes(t.line_changes)
    judged = log.join(verdicts.select("seq", "error_code", "error_message"), "seq").withColumn(
        "status", F.when(F.col("error_code").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    judged.write.mode("errorifexists").partitionBy("status").parquet(f"{run}/changes")
    admission.closing_stock(t.articles, verdicts).select(
        "article_id", F.col("closing_stock").alias("stock")
    ).write.mode("errorifexists").parquet(f"{run}/article_stock")
    return verdicts


def admit_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_admission(Tables(spark, tables_dir), new_run_dir(spark, "admit_line_changes"))


def closing_stock_after_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return admission.closing_stock(t.articles, admission.admit_line_changes(t.articles, t.line_changes))


def reorder_after_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    closing = admission.closing_stock(t.articles, admission.admit_line_changes(t.articles, t.line_changes))
    return admission.reorder_after_admission(t.articles, closing)


def admission_verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return admission.verdict_counts(admission.admit_line_changes(t.articles, t.line_changes))


def stock_as_of(spark: SparkSession, tables_dir: str, as_of_seq=None) -> DataFrame:
    """Stock after admission up to ``as_of_seq`` (default: the middle of the log's seq range)."""
    t = Tables(spark, tables_dir)
    position = changes.middle_seq(t.line_changes) if as_of_seq is None else as_of_seq
    return admission.stock_as_of(t.articles, t.line_changes, position)


# --- change logs and merges --------------------------------------------------------------------------------------


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of_seq=None) -> DataFrame:
    """Invoice lines at ``as_of_seq`` (default: the middle of the log's seq range)."""
    t = Tables(spark, tables_dir)
    position = changes.middle_seq(t.line_changes) if as_of_seq is None else as_of_seq
    return changes.snapshot_as_of(t.invoice_lines, t.line_changes, position)


def archived_lines_as_of(spark: SparkSession, tables_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """Archive the invoice lines with their log; return the lines at ``as_of_seq`` (default: the middle of the log's seq
    range), rebuilt from the nearest snapshot."""
    t, run = Tables(spark, tables_dir), new_run_dir(spark, "archived_lines_as_of")
    archive.write_line_archive(t.invoice_lines, t.line_changes, run)
    if as_of_seq is None:
        as_of_seq = t.line_changes.agg(F.coalesce((F.min("seq") + F.max("seq")) / 2, F.lit(0)).cast("long")).first()[0]
    return archive.lines_at(spark, run, as_of_seq)


def invoice_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of_seq=None) -> DataFrame:
    """Invoices at ``as_of_seq`` (default: the middle of the log's seq range)."""
    t = Tables(spark, tables_dir)
    position = changes.middle_seq(t.invoice_changes) if as_of_seq is None else as_of_seq
    return changes.invoice_snapshot_as_of(t.invoices, t.invoice_changes, position)


def invoice_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every version of every invoice line."""
    t = Tables(spark, tables_dir)
    history = changes.invoice_line_history(t.invoice_lines, t.line_changes)
    return write_and_read(history, f"{new_run_dir(spark, 'invoice_line_history')}/history")


def check_change_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.check_change_images(t.invoice_lines, t.line_changes)


def edit_lines_by_condition(spark: SparkSession, tables_dir: str, edits: Sequence[Edit] = DEFAULT_EDITS) -> DataFrame:
    """Edit the stored lines by condition under the line rules; write lines, stock and verdicts, return the verdicts."""
    t = Tables(spark, tables_dir)
    verdicts, _, _ = edit_lines(t.invoice_lines, t.articles, edits, new_run_dir(spark, "edit_lines_by_condition"))
    return verdicts.drop("error_message")


def issue_recurring_invoices(spark: SparkSession, tables_dir: str, year: int = 1999, month: int = 12,
                             as_of: dt.date | None = None) -> DataFrame:
    """Issue a month's invoices again, dated ``as_of`` (default: today in UTC); write the new tables, return the new lines."""
    t = Tables(spark, tables_dir)
    return issue_again(t.invoices, t.invoice_lines, t.customers, t.articles, new_run_dir(spark, "issue_recurring_invoices"),
                       year, month, as_of)


def run_invoice_merge(t: Tables, run: str) -> DataFrame:
    """Judge and merge the invoice change log; write rejects and the merged table (partitioned by year)."""
    judged = write_and_read(merge.judge_invoice_changes(t.invoice_changes, t.customers, t.invoice_lines), f"{run}/judged_changes")
    merged, rejected = merge.merge_invoice_changes(t.invoices, judged), merge.rejected_invoice_changes(judged)
    rejected.write.mode("errorifexists").parquet(f"{run}/rejected_changes")
    return write_and_read(_with_year(merged), f"{run}/invoices", "invoice_year").select(*S.INVOICES.fieldNames())


def apply_invoice_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_invoice_merge(Tables(spark, tables_dir), new_run_dir(spark, "apply_invoice_changes"))


def run_line_merge(t: Tables, run: str) -> DataFrame:
    """Admit the line change log, merge the accepted changes, write the lines and the matching stock."""
    verdicts = run_admission(t, f"{run}/admission")
    merged = merge.merge_line_changes(t.invoice_lines, t.line_changes, verdicts)
    return write_and_read(merged, f"{run}/invoice_lines")


def merge_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_line_merge(Tables(spark, tables_dir), new_run_dir(spark, "merge_line_changes"))


def billing_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing per customer and date on the tables after merging the accepted header and line changes."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "billing_after_changes")
    merged = t.replace(invoices=run_invoice_merge(t, f"{run}/headers"), invoice_lines=run_line_merge(t, f"{run}/lines"))
    return reports.billing_by_customer_date(merged)


# --- loading and publishing --------------------------------------------------------------------------------------


def load_insert_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the insert dumps: write each table's accepted rows and the rejected lines; return all verdicts."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "load_insert_dumps")
    verdicts, accepted = dumps.load_dumps(t.load_script_lines, f"{run}/work")
    verdicts = write_and_read(verdicts, f"{run}/verdicts")
    verdicts.filter(F.col("status") == "rejected").write.mode("errorifexists").parquet(f"{run}/rejected_lines")
    for table, rows in accepted.items():
        rows.write.mode("errorifexists").parquet(f"{run}/tables/{table}.parquet")
    return verdicts


def load_script_folder(spark: SparkSession, folder: str, tables: dict[str, tuple[str, dict[str, str]]]) -> DataFrame:
    """Load a folder of dump files whose names differ from the model's (``tables``: see ``rename_statements``).

    Writes each table's accepted rows and the rejected lines with reasons; returns a row for each statement line with
    the loaded table and key.
    """
    run = new_run_dir(spark, "load_script_folder")
    lines = scripts.rename_statements(scripts.read_script_lines(spark, folder, run), tables)
    verdicts, accepted = dumps.load_dumps(lines, f"{run}/work")
    verdicts = write_and_read(verdicts, f"{run}/verdicts", "status")
    for table, rows in accepted.items():
        rows.write.mode("errorifexists").parquet(f"{run}/tables/{table}.parquet")
    keys = dumps.loaded_keys(spark, f"{run}/work")
    loaded = F.col("status") == "accepted"
    return verdicts.join(keys, ["script", "line_number"], "left").select(
        "script", "line_number", F.when(loaded, F.col("table_name")).alias("table_name"),
        F.when(loaded, F.col("key_text")).alias("key_text"), "status")


def load_multiline_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of SQL scripts whose statements may span lines and carry comments.

    Writes each table's accepted rows and the rejected statements with script, position and reason; returns a row for each
    statement with the loaded row as text.
    """
    run = new_run_dir(spark, "load_multiline_scripts")
    found = statements.split_statements(scripts.read_script_lines(spark, folder, run), run)
    verdicts, accepted = dumps.load_dumps(found, f"{run}/work")
    verdicts = write_and_read(verdicts, f"{run}/verdicts", "status")
    verdicts.filter(F.col("status") == "rejected").select(
        "script", F.col("line_number").alias("statement_number"), "reason").write.parquet(f"{run}/rejected_statements")
    for table, rows in accepted.items():
        rows.write.mode("errorifexists").parquet(f"{run}/tables/{table}.parquet")
    loaded = dumps.loaded_rows(spark, f"{run}/work")
    return verdicts.join(loaded, ["script", "line_number"], "left").select(
        "script", F.col("line_number").alias("statement_number"), "status",
        F.when(F.col("status") == "accepted", F.col("table_name")).alias("table_name"), "row_values")


def publish_validated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    frames = {name: t.read(name) for name in S.MODEL_TABLES}
    return publish.publish_tables(spark, frames, new_run_dir(spark, "publish_validated_tables"))


def load_and_publish_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    frames = {name: t.read(name) for name in S.MODEL_TABLES}
    return publish.load_and_publish(spark, frames, t.load_script_lines, new_run_dir(spark, "load_and_publish_dumps"))
