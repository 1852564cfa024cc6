"""Exactly-once output for ``foreachBatch`` sinks, on plain Parquet folders and a log of commits.

A micro-batch writes each of its tables to ``<out>/<table>/<attempt>`` under a fresh attempt name and then adds one
entry to the commit log. Readers see only attempts that the log names, and a replayed micro-batch finds itself in the
log and does nothing, so a crash at any point leaves either nothing visible or a whole batch. Nothing is deleted or
overwritten. An entry is an empty folder whose name holds its few numbers: making it is atomic, and one listing reads
the whole log without opening a file.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True, order=True)
class Commit:
    """The ``number``-th commit: its micro-batch (or the last one before it), attempt name and marks of the job's own."""

    number: int
    batch_id: int
    attempt: str
    marks: tuple[int, ...] = ()


def new_attempt() -> str:
    return uuid.uuid4().hex


def _folder(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _folder(spark, path)
    return fs.exists(folder)


def commits(spark: SparkSession, out: str) -> list[Commit]:
    """The commit log of ``out``, oldest first."""
    fs, log = _folder(spark, f"{out}/commits")
    if not fs.exists(log):
        return []
    fields = [entry.getPath().getName().split("_") for entry in fs.listStatus(log)]
    return sorted(Commit(int(f[0]), int(f[1]), f[2], tuple(map(int, f[3:]))) for f in fields)


def commit(spark: SparkSession, out: str, after: list[Commit], batch_id: int, attempt: str, *marks: int) -> None:
    """Make an attempt visible, as the commit that follows ``after``."""
    number = after[-1].number + 1 if after else 0
    fs, entry = _folder(spark, f"{out}/commits/" + "_".join(map(str, (f"{number:012d}", batch_id, attempt, *marks))))
    fs.mkdirs(entry)


def read_attempts(spark: SparkSession, table: str, log: list[Commit], schema: T.StructType) -> DataFrame:
    """The rows that the given commits wrote to ``table``."""
    if not log:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table}/{c.attempt}" for c in log))


def numbered(spark: SparkSession, out: str, name: str) -> list[int]:
    """The numbers of the folders ``<name>=<number>`` in ``out``, in order."""
    fs, folder = _folder(spark, out)
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Give a finished folder the name by which readers find it."""
    fs, source = _folder(spark, written)
    if not fs.rename(source, _folder(spark, path)[1]):
        raise OSError(f"{written} could not be renamed to {path}")
