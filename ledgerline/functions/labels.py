"""Stock status label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import schema as S


def stock_status(stock: str = "stock", min_stock: str = "min_stock") -> Column:
    """Under, at or over the minimum; a NULL stock or minimum reads as sufficient."""
    s, m = F.col(stock), F.col(min_stock)
    return F.when(s < m, F.lit(S.STOCK_LOW)).when(s == m, F.lit(S.STOCK_TIGHT)).otherwise(F.lit(S.STOCK_OK))
