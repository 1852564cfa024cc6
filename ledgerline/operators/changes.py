"""Row changes as DataFrames: de-duplication of at-least-once logs, row edits and point-in-time snapshots.

A change log row is one insert, update or delete with its commit position ``seq``; rows sharing a ``seq`` are
redeliveries of the same change. Tables are never edited in place: every operation returns a new DataFrame that a
job writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``. Copies of a seq are identical, so any survivor serves (a hash aggregate on seq)."""
    return changes.dropDuplicates(["seq"])


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert rows by column name; columns the new rows lack are NULL."""
    return df.unionByName(rows, allowMissingColumns=True)


def update_where(df: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """Set columns (possibly to NULL) where ``cond`` is true; a NULL condition leaves the row unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.filter(~cond.eqNullSafe(F.lit(True)))


def last_change_per_key(changes: DataFrame, keys: list[str], image_cols: list[str]) -> DataFrame:
    """The latest change (largest seq) of every key, as ``keys`` plus ``op`` and the image columns.

    ``max_by`` over a struct is an ordinary hash aggregate with a partial (map-side) step, so a key with many
    changes is reduced before the shuffle.
    """
    payload = F.struct(F.col("op").alias("op"), *[F.col(c).alias(c) for c in image_cols])
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(payload, F.col("seq")).alias("last"))
        .select(*keys, "last.*")
    )


def replay_last_changes(base: DataFrame, last: DataFrame, keys: list[str]) -> DataFrame:
    """Apply the last change of each key to a table: the key's stored rows go, and the change's image replaces
    them unless it is a delete. Stored rows are de-duplicated first (exact repeats collapse). One shuffle by key
    serves both that and the join."""
    columns = base.columns
    kept = base.repartition(*keys).distinct().join(last.select(*keys), keys, "left_anti")
    images = last.filter(F.col("op") != F.lit(DELETE)).select(*columns)
    return append_rows(kept, images)


LINE_IMAGE_COLUMNS = ["quantity", "article_id", "unit_price", "line_discount_pct"]
LINE_KEYS = ["invoice_id", "line_no"]
INVOICE_IMAGE_COLUMNS = ["invoice_date", "customer_id", "vat_pct", "invoice_discount_pct"]


def flatten_line_changes(changes: DataFrame) -> DataFrame:
    """Line changes with the new image as top-level columns (NULL for deletes)."""
    return changes.select("seq", "op", *LINE_KEYS, *[F.col(f"new.{c}").alias(c) for c in LINE_IMAGE_COLUMNS])


def snapshot_as_of(lines: DataFrame, line_changes: DataFrame, as_of_seq) -> DataFrame:
    """Invoice lines as they stood at log position ``as_of_seq``, replaying every change as recorded."""
    upto = dedupe_changes(line_changes.filter(F.col("seq") <= F.lit(as_of_seq)))
    last = last_change_per_key(flatten_line_changes(upto), LINE_KEYS, LINE_IMAGE_COLUMNS)
    return replay_last_changes(lines, last, LINE_KEYS)


def invoice_snapshot_as_of(invoices: DataFrame, invoice_changes: DataFrame, as_of_seq) -> DataFrame:
    """Invoices as they stood at log position ``as_of_seq``, replaying every change as recorded."""
    upto = dedupe_changes(invoice_changes.filter(F.col("seq") <= F.lit(as_of_seq)))
    last = last_change_per_key(upto, ["invoice_id"], INVOICE_IMAGE_COLUMNS)
    return replay_last_changes(invoices, last, ["invoice_id"])


def _line_log(lines: DataFrame, line_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored lines (exact repeats collapsed) and changes once per seq, both with an ``image`` of the four values."""
    stored = lines.distinct().select(*LINE_KEYS, F.struct(*LINE_IMAGE_COLUMNS).alias("image"))
    image = F.struct(*(F.col(f"new.{c}").alias(c) for c in LINE_IMAGE_COLUMNS))
    before = F.struct(*(F.col(f"old.{c}").alias(c) for c in LINE_IMAGE_COLUMNS))
    return stored, dedupe_changes(line_changes).select(*LINE_KEYS, "seq", "op", "changed_at", image.alias("image"), before.alias("before"))


def invoice_line_history(lines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Every version that a line ever had, with the span of the change log in which it held.

    A stored row holds from the start, an insert or update from its own seq, each until the line's next change. Stored
    rows and changes are shuffled together by line, once; going back from a line's last change, each row finds the next one.
    """
    columns = [F.col(f"new.{c}").alias(c) for c in LINE_IMAGE_COLUMNS]
    log = line_changes.select(*LINE_KEYS, *columns, "seq", "changed_at", "op")
    rows = append_rows(lines.select(*LINE_KEYS, *LINE_IMAGE_COLUMNS), log).repartition(*LINE_KEYS).distinct()
    later = Window.partitionBy(*LINE_KEYS).orderBy(F.desc_nulls_last("seq")).rowsBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("seq").isNotNull(), F.struct("seq", "changed_at"))
    versions = rows.withColumn("next", F.last(change, ignorenulls=True).over(later)).filter(F.col("op").isNull() | (F.col("op") != DELETE))
    return versions.select(*LINE_KEYS, *LINE_IMAGE_COLUMNS, F.col("seq").alias("from_seq"), F.col("next.seq").alias("to_seq"),
                           F.col("changed_at").alias("valid_from"), F.col("next.changed_at").alias("valid_to"))


def check_change_images(lines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Changes that do not fit the line as earlier changes left it: ``exists``, ``missing`` or ``differs``."""
    stored, log = _line_log(lines, line_changes)
    order = Window.partitionBy(*LINE_KEYS).orderBy("seq")
    log = log.withColumns({"last_op": F.lag("op").over(order), "last_image": F.lag("image").over(order)})
    # Only a line's first change meets stored rows, of which there may be several.
    rows = stored.groupBy(*LINE_KEYS).agg(F.collect_list("image").alias("rows"))
    log = log.join(rows, LINE_KEYS, "left")
    held = (F.when(F.col("last_op").isNull(), F.coalesce("rows", F.expr("slice(array(image), 1, 0)")))
            .when(F.col("last_op") == DELETE, F.expr("slice(array(image), 1, 0)")).otherwise(F.array("last_image")))
    present = F.size("held") > 0
    fits = F.exists("held", lambda row: row.eqNullSafe(F.col("before")))
    fault = (F.when(F.col("op") == INSERT, F.when(present, F.lit("exists")))
             .when(~present, F.lit("missing")).when(~fits, F.lit("differs")))
    return log.withColumn("held", held).select("seq", "op", *LINE_KEYS, fault.alias("fault")).filter(F.col("fault").isNotNull())


def middle_seq(changes: DataFrame) -> Column:
    """A log position halfway between the first and last seq, as a scalar subquery (no driver round trip)."""
    bounds = changes.agg(((F.min("seq") + F.max("seq")) / 2).cast("bigint"))
    return bounds.scalar()


def default_invoice_date(date_col: str = "invoice_date", ts_col: str = "changed_at") -> Column:
    """The invoice date of a header image, defaulting to the UTC date of the change's commit time."""
    return F.coalesce(F.col(date_col), utc_date(ts_col))
