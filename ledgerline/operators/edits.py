"""Edits of stored invoice lines by condition, each touched line passing the same rules as a change of the log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import admission
from ledgerline.operators.changes import DELETE, LINE_IMAGE_COLUMNS, LINE_KEYS, UPDATE
from ledgerline.sources.tables import write_and_read

VERDICT_COLUMNS = ["statement", "op", "invoice_id", "line_no", "article_id", "old_quantity", "new_quantity", "error_code",
                   "error_message", "stock_after"]


@dataclass(frozen=True)
class Edit:
    """Update lines where ``condition`` is true by the assignments, or delete them if there are none."""

    condition: Callable[[], Column]
    assignments: dict[str, object] = field(default_factory=dict)


def _numbered(rows: DataFrame, path: str) -> DataFrame:
    """Rows with a ``seq`` that grows in key order, NULLs last: sorted in ranges, so no task sorts them all."""
    order = [F.col(c).asc_nulls_last() for c in (*LINE_KEYS, "quantity", "article_id", "unit_price", "line_discount_pct")]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return write_and_read(ranged.withColumn("seq", F.monotonically_increasing_id()), path)


def edit_lines(lines: DataFrame, articles: DataFrame, edits: Sequence[Edit], out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the edits in turn; return (verdicts, edited lines, article stock), all written under ``out``.

    Exact repeats of a line count once. Each touched line is a change that is judged in key order against the stock
    left by earlier accepted changes; a rejected one leaves its line as it was, and the next edit sees the result.
    """
    columns = lines.columns
    lines, stock = lines.distinct(), articles.select("article_id", "stock")
    verdicts = None
    for number, edit in enumerate(edits, 1):
        folder = f"{out}/statement-{number}"
        hit = F.coalesce(edit.condition(), F.lit(False))
        touched = _numbered(lines.filter(hit), f"{folder}/touched")
        new = {c: F.lit(edit.assignments[c]).cast(touched.schema[c].dataType) if c in edit.assignments else F.col(c) for c in columns}
        image = F.struct(*(new[c].alias(c) for c in LINE_IMAGE_COLUMNS))
        op = UPDATE if edit.assignments else DELETE
        changes = touched.select(
            "seq", F.lit(op).alias("op"), *LINE_KEYS, F.struct(*LINE_IMAGE_COLUMNS).alias("old"),
            (image if edit.assignments else F.when(F.lit(False), image)).alias("new"))
        judged = write_and_read(admission.admit_line_changes(stock, changes), f"{folder}/judged")
        results = touched.join(judged.select("seq", "error_code", "error_message", "stock_after"), "seq")
        report = results.select(
            F.lit(number).alias("statement"), F.lit(op).alias("op"), *LINE_KEYS, "article_id", F.col("quantity").alias("old_quantity"),
            (new["quantity"] if edit.assignments else F.lit(None)).cast("int").alias("new_quantity"),
            "error_code", "error_message", "stock_after")
        verdicts = report if verdicts is None else verdicts.unionByName(report)
        accepted = F.col("error_code").isNull()
        left = results.filter(~accepted).select(*columns)
        if edit.assignments:
            left = left.unionByName(results.filter(accepted).select(*(new[c].alias(c) for c in columns)))
        lines = write_and_read(lines.filter(~hit).unionByName(left), f"{folder}/invoice_lines")
        closing = admission.closing_stock(stock, judged)
        stock = write_and_read(closing.select("article_id", F.col("closing_stock").alias("stock")), f"{folder}/article_stock")
    verdicts = write_and_read(verdicts.select(*VERDICT_COLUMNS), f"{out}/verdicts")
    return verdicts, lines, stock
