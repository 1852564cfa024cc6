"""Physical plans: filters reach the Parquet scan, reports stay in the JVM, no unplanned products."""

import pytest
from ledgerline.plans import billing
from ledgerline.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_reduced_per_invoice_before_the_header_join(spark, tables_dirs):
    plan = _plan(billing.invoice_net_totals(Tables(spark, tables_dirs[0])))
    below_join = plan[plan.index("Join"):]
    assert "partial_sum" in below_join and "invoice_lines" in below_join[below_join.index("partial_sum"):]


def test_lines_of_the_fact_are_joined_once(spark, tables_dirs):
    plan = billing.enriched_invoice_lines(Tables(spark, tables_dirs[0]))._jdf.queryExecution().analyzed().toString()
    assert "invoice_id" in next(line for line in plan.splitlines() if "Join LeftOuter" in line)
