"""Exact money arithmetic.

Discounts and VAT are percentages that add, they do not compound:
``net = quantity * unit_price * (100 - line_discount_pct - invoice_discount_pct + vat_pct) / 100``.
A NULL percentage counts as 0; a NULL quantity or price gives NULL, which sums skip. Nothing is rounded: decimals
are multiplied by the exact decimal 0.01 (never by a float) and totals are ``decimal(38,3)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,3)"
ONE_PERCENT = Decimal("0.01")


def _pct(c) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def net_amount(quantity="quantity", unit_price="unit_price", line_pct="line_discount_pct",
               invoice_pct="invoice_discount_pct", vat_pct="vat_pct") -> Column:
    """Net amount of one line paired with one header."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    rate = F.lit(100) - _pct(line_pct) - _pct(invoice_pct) + _pct(vat_pct)
    return (q * p * rate * F.lit(ONE_PERCENT)).cast(MONEY)


def gross_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """Quantity times the line price, before discounts and VAT."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q * p).cast(MONEY)


def line_partials(quantity="quantity", unit_price="unit_price", line_pct="line_discount_pct"):
    """The two header-independent parts of the net amount of a line.

    ``net = base + gross * (vat_pct - invoice_discount_pct) / 100`` with ``base = q * p * (100 - line_pct) / 100``
    and ``gross = q * p``. Both parts sum per invoice before the header is known, which lets the line table be
    aggregated to one row per invoice ahead of the header join.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    base = (q * p * (F.lit(100) - _pct(line_pct)) * F.lit(ONE_PERCENT)).cast(MONEY)
    gross = (q * p).cast(MONEY)
    return base, gross


def net_from_partials(base="base", gross="gross", invoice_pct="invoice_discount_pct", vat_pct="vat_pct") -> Column:
    """Recombine per-invoice partial sums with the header percentages; exact."""
    b = F.col(base) if isinstance(base, str) else base
    g = F.col(gross) if isinstance(gross, str) else gross
    return (b + g * (_pct(vat_pct) - _pct(invoice_pct)) * F.lit(ONE_PERCENT)).cast(MONEY)
