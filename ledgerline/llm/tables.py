"""Helpers shared by the corpus operators: table access, intermediate tables, text columns for in-task functions."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

#: A word: a longest run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage at files that every executor can read, so a lost executor never repeats earlier stages,
    and gives the planner the table's real size, from which it picks broadcast or shuffled joins by itself.
    """
    path = new_run_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while stem in taken:
        stem += "_"
    return stem


def utf8(text: Column | str) -> Column:
    """The text's UTF-8 bytes, empty for NULL, as in-task functions take it."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Number of words (``WORD_PATTERN``) of a text; 0 for NULL."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def with_range(df: DataFrame, number_column: str, cuts: list[float], name: str = "range") -> DataFrame:
    """Add the position of the range that holds each number, as a double; ``cuts`` are the lower ends but the first."""
    if not cuts:
        return df.withColumn(name, F.lit(0.0))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    position = name + "_position"
    numbered = df.withColumn(position, F.coalesce(F.col(number_column).cast("double"), F.lit(float("-inf"))))
    return Bucketizer(splits=splits, inputCol=position, outputCol=name).transform(numbered).drop(position)


def even_cuts(df: DataFrame, number_column: str, rows_in_range: int) -> list[float]:
    """Cuts that leave about ``rows_in_range`` rows in each range."""
    numbers = df.select(F.col(number_column).cast("double").alias("n"))
    ranges = max(1, numbers.count() // rows_in_range)
    return numbers.approxQuantile("n", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
