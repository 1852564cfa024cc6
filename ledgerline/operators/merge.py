"""Merging validated changes into the invoices and invoice_lines tables.

The merge is set-based: the last accepted change of every key (a ``max_by`` aggregate) replaces or removes the
key's stored rows through one anti join and one union. Stored rows are de-duplicated first (exact repeats of a
row collapse); rows whose key no accepted change touches are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.operators.changes import (
    DELETE,
    INVOICE_IMAGE_COLUMNS,
    LINE_IMAGE_COLUMNS,
    LINE_KEYS,
    dedupe_changes,
    default_invoice_date,
    flatten_line_changes,
    last_change_per_key,
    replay_last_changes,
)
from ledgerline.operators.integrity import rule_passes

# Codes for rejected header changes: the trigger's unknown customer, a broken check constraint, and a delete
# restricted by the invoice_lines foreign key.
CHECK_CONSTRAINT_CODE = -2290
CHILD_ROWS_CODE = -2292
CHILD_ROWS_MESSAGE = "ri_lin_fac"

INVOICE_VERDICTS_COLUMNS = ["seq", "op", "invoice_id", "error_code", "error_message"]


def judge_invoice_changes(invoice_changes: DataFrame, customers: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Every header change once, with its verdict: -20001 unknown or NULL customer, -2290 a VAT or discount
    rule, -2292 a delete of an invoice that still has lines; NULL code when accepted.

    Verdicts depend only on the change and the stored customers and lines, never on other changes, so they are
    two left joins against one-row-per-key sides.
    """
    changes = dedupe_changes(invoice_changes)
    known = customers.select("customer_id", F.lit(True).alias("customer_known")).dropDuplicates(["customer_id"])
    has_lines = invoice_lines.select("invoice_id").distinct().withColumn("has_lines", F.lit(True))
    judged = changes.join(known, "customer_id", "left").join(has_lines, "invoice_id", "left")
    is_delete = F.col("op") == DELETE
    unknown_customer = ~is_delete & F.col("customer_known").isNull()
    vat_ok = rule_passes("vat_pct", S.VALID_VAT, None)
    discount_ok = rule_passes("invoice_discount_pct", None, S.DISCOUNT_RANGE)
    blocked = is_delete & F.col("has_lines").isNotNull()
    code = (
        F.when(unknown_customer, F.lit(S.UNKNOWN_CUSTOMER_CODE))
        .when(~is_delete & ~vat_ok, F.lit(CHECK_CONSTRAINT_CODE))
        .when(~is_delete & ~discount_ok, F.lit(CHECK_CONSTRAINT_CODE))
        .when(blocked, F.lit(CHILD_ROWS_CODE))
    )
    message = (
        F.when(unknown_customer, F.lit(S.UNKNOWN_CUSTOMER_MESSAGE))
        .when(~is_delete & ~vat_ok, F.lit("ri_iva"))
        .when(~is_delete & ~discount_ok, F.lit("ri_dto_fac"))
        .when(blocked, F.lit(CHILD_ROWS_MESSAGE))
    )
    return judged.select(*invoice_changes.columns, code.cast("int").alias("error_code"), message.alias("error_message"))


def merge_invoice_changes(invoices: DataFrame, judged: DataFrame) -> DataFrame:
    """Invoices after every accepted header change; a NULL date takes the UTC date of the change."""
    accepted = judged.filter(F.col("error_code").isNull()).withColumn("invoice_date", default_invoice_date())
    last = last_change_per_key(accepted, ["invoice_id"], INVOICE_IMAGE_COLUMNS)
    return replay_last_changes(invoices.select(*S.INVOICES.fieldNames()), last, ["invoice_id"])


def rejected_invoice_changes(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("error_code").isNotNull()).select(*INVOICE_VERDICTS_COLUMNS)


def apply_invoice_changes(invoices: DataFrame, invoice_changes: DataFrame, customers: DataFrame,
                          invoice_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged invoices, rejected change verdicts)."""
    judged = judge_invoice_changes(invoice_changes, customers, invoice_lines)
    return merge_invoice_changes(invoices, judged), rejected_invoice_changes(judged)


def merge_line_changes(invoice_lines: DataFrame, line_changes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Invoice lines after every change accepted by ordered admission (``verdicts`` from admission)."""
    accepted = verdicts.filter(F.col("error_code").isNull()).select("seq")
    changes = flatten_line_changes(dedupe_changes(line_changes)).join(accepted, "seq", "left_semi")
    last = last_change_per_key(changes, LINE_KEYS, LINE_IMAGE_COLUMNS)
    return replay_last_changes(invoice_lines.select(*S.INVOICE_LINES.fieldNames()), last, LINE_KEYS)
