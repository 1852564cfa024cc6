"""Every query that SQL can state is compared with its SQL over the stored tables (DuckDB)."""

import pytest

from helpers import rows_of, sql_rows
from ledgerline.operators import integrity, stock
from ledgerline.plans import billing, sales
from ledgerline.sources.tables import Tables

TABLE_QUERIES = {
    "vat_by_quarter": (sales.vat_by_quarter, sales.VAT_BY_QUARTER_SQL),
    "classify_articles_abc": (sales.classify_articles_abc, sales.CLASSIFY_ARTICLES_ABC_SQL),
    "articles_bought_together": (sales.articles_bought_together, sales.ARTICLES_BOUGHT_TOGETHER_SQL),
    "enriched_invoice_lines": (billing.enriched_invoice_lines, billing.ENRICHED_INVOICE_LINES_SQL),
    "invoice_net_totals": (billing.invoice_net_totals, billing.INVOICE_NET_TOTALS_SQL),
    "billing_by_province_month": (billing.billing_by_province_month, billing.BILLING_BY_PROVINCE_MONTH_SQL),
    "check_primary_keys": (integrity.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "check_value_rules": (integrity.check_value_rules, integrity.CHECK_VALUE_RULES_SQL),
    "check_restricted_deletes": (integrity.check_restricted_deletes, integrity.CHECK_RESTRICTED_DELETES_SQL),
    "validate_invoice_customer": (lambda t: integrity.validate_invoice_customer(t.invoices, t.customers),
                                  integrity.VALIDATE_INVOICE_CUSTOMER_SQL),
    "validate_line_article": (lambda t: integrity.validate_line_article(t.line_changes, t.articles),
                              integrity.VALIDATE_LINE_ARTICLE_SQL),
    "check_stock_on_insert": (lambda t: stock.check_stock_on_insert(t.line_changes, t.articles),
                              stock.CHECK_STOCK_ON_INSERT_SQL),
    "check_stock_on_update": (lambda t: stock.check_stock_on_update(t.line_changes, t.articles),
                              stock.CHECK_STOCK_ON_UPDATE_SQL),
    "stock_after_inserts": (lambda t: stock.stock_after_inserts(t.articles, t.line_changes),
                            stock.STOCK_AFTER_INSERTS_SQL),
    "stock_after_deletes": (lambda t: stock.stock_after_deletes(t.articles, t.line_changes),
                            stock.STOCK_AFTER_DELETES_SQL),
    "stock_after_updates": (lambda t: stock.stock_after_updates(t.articles, t.line_changes),
                            stock.STOCK_AFTER_UPDATES_SQL),
    "stock_ledger": (lambda t: stock.stock_ledger(t.articles, t.line_changes), stock.STOCK_LEDGER_SQL),
}


@pytest.mark.parametrize("name", sorted(TABLE_QUERIES))
def test_query_matches_its_sql(spark, duck, tables_dirs, name):
    build, sql = TABLE_QUERIES[name]
    for tables_dir in tables_dirs:
        got = rows_of(build(Tables(spark, tables_dir)))
        expected = sql_rows(duck(tables_dir), sql)
        assert got == expected, f"{name} differs on {tables_dir}"
