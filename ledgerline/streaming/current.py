"""A keyed table kept current by micro-batches: each batch adds the rows that it changes, readers merge them.

The table starts as one copy of the stored rows, which is never written again. Every version has a small manifest with
the folders of the changes made since. They keep the ``seq`` of each key's last change, deletes included, so a late
change never overrides a newer one. Now and then a batch writes the last changes of all keys, so that readers merge few
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.changes import replay_last_changes

#: Folders of changes that a version may have before they are written as one.
FOLDERS_AT_MOST = 16
_MANIFEST = "position int, folder string"


def _change_schema(schema: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name, f.dataType) for f in schema.fields]
    return T.StructType([T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()), *fields])


def _folders(spark: SparkSession, table: str, version: str) -> list[str]:
    """The folder of the stored rows, then those of changes."""
    return [r.folder for r in sorted(spark.read.schema(_MANIFEST).parquet(f"{table}/{version}-manifest").collect())]


def _last_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "seq").alias("last")).select(*keys, "last.*")


def apply_to_current(base: DataFrame, changes: DataFrame, keys: list[str], table: str, previous: str | None, version: str) -> None:
    """Write ``version`` of the table: ``previous`` (at first ``base``) with changes applied.

    ``changes`` has seq, op and the table's columns.
    """
    spark, schema = base.sparkSession, _change_schema(base.schema)
    if previous is None:
        base.write.parquet(f"{table}/{version}-base")
        folders = [f"{table}/{version}-base"]
    else:
        folders = _folders(spark, table, previous)
    if len(folders) > FOLDERS_AT_MOST:
        changes = changes.select(*schema.fieldNames()).unionByName(spark.read.schema(schema).parquet(*folders[1:]))
        folders = folders[:1]
    _last_changes(changes.select(*schema.fieldNames()), keys).write.parquet(f"{table}/{version}")
    manifest = list(enumerate([*folders, f"{table}/{version}"]))
    spark.createDataFrame(manifest, _MANIFEST).coalesce(1).write.parquet(f"{table}/{version}-manifest")


def read_current(spark: SparkSession, table: str, version: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The rows of one version, exact repeats of stored rows collapsed."""
    stored, *changed = _folders(spark, table, version)
    changes = spark.read.schema(_change_schema(schema)).parquet(*changed)
    base = spark.read.schema(T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])).parquet(stored)
    return replay_last_changes(base, _last_changes(changes, keys), keys)
