"""Typed scans of the stored tables.

Each table lives in ``<tables_dir>/<name>.parquet``. Scans use the declared schema, so Catalyst prunes columns and
pushes filters into the Parquet reader; the stored schema is checked against the declaration first (a footer read,
no data scan) so that a file with a different column type fails instead of being silently converted.
"""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        stored_fields = {f.name: f.dataType for f in stored.fields}
        return all(f.name in stored_fields and _same_type(stored_fields[f.name], f.dataType) for f in declared.fields)
    return stored == declared


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``TypeError`` when a declared column is missing or stored with another type in any file of the table.

    Spark reads all footers in tasks and merges their schemas, which fails if two files differ in a column's type.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise TypeError(f"{path} has files that store a column with different types") from error
    stored = {f.name: f.dataType for f in merged.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(f"{field.name}: stored {stored[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise TypeError(f"{path} does not match its declared schema: " + "; ".join(problems))


def nullable(dtype: T.DataType) -> T.DataType:
    """The same type with every field nullable (Parquet does not store NOT NULL)."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in dtype.fields])
    return dtype


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back under the same schema, which also holds when it has no rows."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(nullable(df.schema)).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one table under its declared schema."""
    declared = S.SCHEMAS[name]
    path = table_path(tables_dir, name)
    if check:
        check_stored_schema(spark, path, declared)
    # Parquet does not enforce nullability; the declared schema is applied as nullable.
    return spark.read.schema(nullable(declared)).parquet(path)


class Tables:
    """Lazy access to the stored tables of one folder; each attribute is a typed DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        if name in self.__dict__:
            return self.__dict__[name]
        return read_table(self.spark, self.tables_dir, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced by other DataFrames (for example merged ones)."""
        other = Tables(self.spark, self.tables_dir)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("spark", "tables_dir")})
        other.__dict__.update(frames)
        return other

    @cached_property
    def provinces(self) -> DataFrame:
        return self.read("provinces")

    @cached_property
    def towns(self) -> DataFrame:
        return self.read("towns")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def articles(self) -> DataFrame:
        return self.read("articles")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.read("invoices")

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self.read("invoice_lines")

    @cached_property
    def line_changes(self) -> DataFrame:
        return self.read("line_changes")

    @cached_property
    def invoice_changes(self) -> DataFrame:
        return self.read("invoice_changes")

    @cached_property
    def load_script_lines(self) -> DataFrame:
        return self.read("load_script_lines")


def scan_typed_table(tables: Tables) -> DataFrame:
    """Row count of each of the six tables, read under its declared schema (fails on a type mismatch)."""
    spark = tables.spark
    counts = None
    for name in S.MODEL_TABLES:
        one = tables.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
