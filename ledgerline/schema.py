"""Declared schemas, keys, value rules and error codes of the invoicing tables.

Six tables form the model: provinces 1-* towns 1-* customers 1-* invoices 1-* invoice_lines *-1 articles.
Two change logs (line_changes, invoice_changes) record inserts, updates and deletes with row images, and
load_script_lines holds raw SQL insert dumps.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROVINCES = T.StructType(
    [
        T.StructField("province_id", T.StringType(), False),
        T.StructField("province_name", T.StringType(), True),
    ]
)

TOWNS = T.StructType(
    [
        T.StructField("town_id", T.StringType(), False),
        T.StructField("town_name", T.StringType(), True),
        T.StructField("province_id", T.StringType(), True),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("postal_code", T.StringType(), True),
        T.StructField("town_id", T.StringType(), True),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("price", T.DecimalType(6, 1), True),
        T.StructField("stock", T.IntegerType(), True),
        T.StructField("min_stock", T.IntegerType(), True),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType(), False),
        T.StructField("invoice_date", T.DateType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("vat_pct", T.IntegerType(), True),
        T.StructField("invoice_discount_pct", T.IntegerType(), True),
    ]
)

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("article_id", T.StringType(), True),
        T.StructField("unit_price", T.DecimalType(6, 1), True),
        T.StructField("line_discount_pct", T.IntegerType(), True),
    ]
)

LINE_IMAGE = T.StructType(
    [
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("article_id", T.StringType(), True),
        T.StructField("unit_price", T.DecimalType(6, 1), True),
        T.StructField("line_discount_pct", T.IntegerType(), True),
    ]
)

LINE_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("invoice_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("old", LINE_IMAGE, True),
        T.StructField("new", LINE_IMAGE, True),
    ]
)

INVOICE_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("invoice_id", T.LongType(), False),
        T.StructField("invoice_date", T.DateType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("vat_pct", T.IntegerType(), True),
        T.StructField("invoice_discount_pct", T.IntegerType(), True),
    ]
)

LOAD_SCRIPT_LINES = T.StructType(
    [
        T.StructField("script", T.StringType(), False),
        T.StructField("line_number", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# The six model tables in parent-first order (a table's parents come before it).
MODEL_TABLES = ("provinces", "towns", "customers", "articles", "invoices", "invoice_lines")

SCHEMAS = {
    "provinces": PROVINCES,
    "towns": TOWNS,
    "customers": CUSTOMERS,
    "articles": ARTICLES,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "line_changes": LINE_CHANGES,
    "invoice_changes": INVOICE_CHANGES,
    "load_script_lines": LOAD_SCRIPT_LINES,
}

PRIMARY_KEYS = {
    "provinces": ("province_id",),
    "towns": ("town_id",),
    "customers": ("customer_id",),
    "articles": ("article_id",),
    "invoices": ("invoice_id",),
    "invoice_lines": ("invoice_id", "line_no"),
}

# Foreign keys as (child table, child column, parent table, parent column), parent-first order.
FOREIGN_KEYS = (
    ("towns", "province_id", "provinces", "province_id"),
    ("customers", "town_id", "towns", "town_id"),
    ("invoices", "customer_id", "customers", "customer_id"),
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("invoice_lines", "article_id", "articles", "article_id"),
)

# Value rules: constraint name, table, column, and the allowed set or inclusive range. NULL always passes.
VALID_VAT = (0, 7, 16)
DISCOUNT_RANGE = (0, 50)
VALUE_RULES = (
    ("ri_iva", "invoices", "vat_pct", VALID_VAT, None),
    ("ri_dto_fac", "invoices", "invoice_discount_pct", None, DISCOUNT_RANGE),
    ("ri_dto_lin", "invoice_lines", "line_discount_pct", None, DISCOUNT_RANGE),
)

# Error codes and messages raised by the change triggers, stated as the application shows them.
UNKNOWN_CUSTOMER_CODE = -20001
UNKNOWN_CUSTOMER_MESSAGE = "Codigo de cliente no encontrado."
UNKNOWN_ARTICLE_CODE = -20002
UNKNOWN_ARTICLE_MESSAGE = "Codigo de articulo no encontrado o no valido."
NO_STOCK_CODE = -20003
NO_STOCK_MESSAGE = "Stock insuficiente."
LINE_DISCOUNT_CODE = -2290
LINE_DISCOUNT_MESSAGE = "ri_dto_lin"

# Stock status labels, under, at and over the minimum.
STOCK_LOW = "STOCK INSUFICIENTE"
STOCK_TIGHT = "STOCK AJUSTADO"
STOCK_OK = "STOCK SUFICIENTE"

# Low-latency admission rejects a change that arrives after a later change of its article.
OUT_OF_ORDER_CODE = -20004
OUT_OF_ORDER_MESSAGE = "Cambio recibido fuera de orden."
