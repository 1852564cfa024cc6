"""Validate loaded tables and publish the clean rows, parent tables first.

For each table, in parent-first order: exact repeated rows collapse to one copy (a hash aggregate that also
counts the copies); a row is quarantined when its key is NULL, its key is held by two or more different rows,
a VAT or discount rule fails, or a non-NULL reference has no *published* parent. Each published parent is
written before its children are judged, and the children read it back: the write cuts the lineage (a lost
executor recomputes from the written table, not from the start) and keeps a quarantined parent from
validating its children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.operators.changes import append_rows
from ledgerline.operators.integrity import rule_passes
from ledgerline.sources.dumps import load_dumps
from ledgerline.sources.tables import write_and_read

SUMMARY_COLUMNS = ["table_name", "rows_in", "rows_published", "rows_quarantined"]


def judge_table(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``table`` with ``copies`` and ``broken`` (array of broken rule names, empty if clean)."""
    columns = S.SCHEMAS[table].fieldNames()
    keys = list(S.PRIMARY_KEYS[table])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    # One shuffle by key serves the row count and the window. Rows without a key are spread by their content.
    apart = F.when(null_key, F.xxhash64(*columns)).otherwise(F.lit(0))
    rows = df.select(*columns, apart.alias("_apart")).repartition(*keys, "_apart")
    rows = rows.groupBy(*columns, "_apart").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("_holders", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_apart")))
    checks = [
        F.when(null_key, F.lit("null_key")),
        F.when(~null_key & (F.col("_holders") >= 2), F.lit("duplicate_key")),
    ]
    for rule, rule_table, col, allowed, bounds in S.VALUE_RULES:
        if rule_table == table:
            checks.append(F.when(~rule_passes(col, allowed, bounds), F.lit(rule)))
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        if child != table:
            continue
        flag = f"_has_{col}"
        published_keys = parents[parent].select(F.col(pcol).alias(f"_ref_{col}")).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(published_keys, F.col(col) == F.col(f"_ref_{col}"), "left").drop(f"_ref_{col}")
        checks.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"fk_{col}_{parent}")))
    broken = F.array_compact(F.array(*checks))
    return rows.select(*columns, "copies", broken.alias("broken"))


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Judge and write the six tables under ``out_dir``; return one summary row per table.

    Each table is written once, to ``judged/<table>``, partitioned by ``clean`` (invoices by invoice year
    too): rows with ``clean=true`` are the
    published table, the others are quarantined with the names of their broken rules. Both carry the number of stored
    copies.
    """
    published: dict[str, DataFrame] = {}
    summaries = []
    for table in S.MODEL_TABLES:
        judged = judge_table(frames[table], table, published).withColumn("clean", F.size("broken") == 0)
        folders = ["clean"]
        if table == "invoices":
            judged = judged.withColumn("invoice_year", F.year("invoice_date"))
            folders.append("invoice_year")
        judged = write_and_read(judged, f"{out_dir}/judged/{table}", *folders)
        published[table] = judged.filter("clean").select(*S.SCHEMAS[table].fieldNames())
        summaries.append(
            judged.agg(
                F.sum("copies").alias("rows_in"),
                F.count_if("clean").alias("rows_published"),
                F.sum(F.when(~F.col("clean"), F.col("copies")).otherwise(0)).alias("rows_quarantined"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    summary = summaries[0]
    for part in summaries[1:]:
        summary = summary.unionByName(part)
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS[1:]]
    return summary.select("table_name", *counts)


def load_and_publish(spark: SparkSession, stored: dict[str, DataFrame], script_lines: DataFrame,
                     out_dir: str) -> DataFrame:
    """Load the insert dumps on top of the stored tables, then validate and publish the combined tables."""
    verdicts, accepted = load_dumps(script_lines, f"{out_dir}/work")
    write_and_read(verdicts, f"{out_dir}/dump_verdicts", "status")
    combined = {t: append_rows(stored[t].select(*S.SCHEMAS[t].fieldNames()), accepted[t]) for t in S.MODEL_TABLES}
    return publish_tables(spark, combined, out_dir)
