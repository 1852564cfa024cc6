"""Folders of SQL dump files: numbered lines for the dump loader, and the dumps' own names mapped to the model's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import write_and_read

_HEAD = r"(?is)^(\s*insert\s+into\s+)([A-Za-z_][A-Za-z0-9_]*)(\s*\()([^()]*)(\).*)$"


def read_script_lines(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """(script, line_number, line) of every text file in ``folder``, line numbers from 1.

    Large files are read in splits by several tasks. Lines are numbered within their split, and the splits' line
    counts, one row each, give the number at which a split starts; no task sees a whole file.
    """
    block = F.col("_metadata.file_block_start")
    lines = spark.read.text(folder).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("script"), block.alias("block"),
        F.monotonically_increasing_id().alias("position"), F.col("value").alias("line"))
    lines = write_and_read(lines.withColumn("script", F.url_decode("script")), f"{work_dir}/lines")
    blocks = lines.groupBy("script", "block").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("script").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.col("before") + F.col("position") - F.col("first") + 1
    return lines.join(blocks, ["script", "block"]).select("script", number.cast("bigint").alias("line_number"), "line")


def _mapped(name: Column, names: dict[str, str]) -> Column:
    """The model's name for a dump's name; a name that the mapping lacks becomes one that no table has."""
    key = F.lower(F.trim(name))
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return F.coalesce(F.try_element_at(known, key), F.concat(F.lit("unmapped_"), key))


def rename_statements(lines: DataFrame, tables: dict[str, tuple[str, dict[str, str]]]) -> DataFrame:
    """Put the model's table and column names into each statement's head.

    ``tables`` has, by the dump's table name, the model's table and its columns by the dump's names, all in lower case.
    """
    table = F.lower(F.regexp_extract("line", _HEAD, 2))
    columns = F.split(F.regexp_extract("line", _HEAD, 4), ",")
    head = F.lit(None).cast("string")
    for own, (model, names) in tables.items():
        renamed = F.array_join(F.transform(columns, _renamer(names)), ", ")
        head = F.when(table == own, F.concat(F.lit(model), F.regexp_extract("line", _HEAD, 3), renamed)).otherwise(head)
    unknown = F.concat(F.lit("unmapped_"), table, F.regexp_extract("line", _HEAD, 3), F.regexp_extract("line", _HEAD, 4))
    statement = F.concat(F.regexp_extract("line", _HEAD, 1), F.coalesce(head, unknown), F.regexp_extract("line", _HEAD, 5))
    return lines.withColumn("line", F.when(F.col("line").rlike(_HEAD), statement).otherwise(F.col("line")))


def _renamer(names: dict[str, str]):
    return lambda column: _mapped(column, names)
