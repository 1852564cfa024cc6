"""Running sums by key over a change stream that delivers changes late and more than once.

Sums do not depend on order, so a micro-batch only has to find the changes that no earlier one had and add theirs up.
Nothing is kept in streaming state: the numbers of the changes seen so far are a table by commit day, of which a
micro-batch reads the days that it holds changes of. That is today's for most of them, and an old day's for a late one,
however late. Each micro-batch writes the keys that it moved; now and then one writes the sums of all keys, so that a
reader adds up few files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.dates import utc_date
from ledgerline.sources.tables import write_and_read
from ledgerline.streaming import batches

#: Micro-batches between two that write the sums of all keys.
WRITTEN_WHOLE_EVERY = 16
_SEEN = "seq long, batch_id long"


def unseen_changes(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, attempt: str) -> DataFrame:
    """The changes of a micro-batch that no earlier one had, each ``seq`` once; notes them as seen.

    Copies of a change have its commit time, so only days in the micro-batch can hold them. A replayed micro-batch
    ignores what its own first run noted.
    """
    changes = write_and_read(batch.dropDuplicates(["seq"]).withColumn("day", utc_date("changed_at")), f"{out}/arrived/{attempt}")
    days = [f"{out}/seen/day={r.day}" for r in changes.select("day").distinct().collect()]
    known = [path for path in days if batches.exists(spark, path)]
    if known:
        seen = spark.read.schema(_SEEN).parquet(*known).filter(F.col("batch_id") < batch_id)
        changes = changes.join(seen, "seq", "left_anti")
    noted = changes.select("seq", F.lit(batch_id).cast("long").alias("batch_id"), "day")
    # In ranges, a day lies in few files; else each task would write a file for each day.
    noted.repartitionByRange("day", "seq").write.mode("append").partitionBy("day").parquet(f"{out}/seen")
    return changes


def start_totals(stream: DataFrame, moves: Callable[[DataFrame], DataFrame], keys: list[str], schema: T.StructType, out: str,
                 checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the sums of ``moves(changes)`` by ``keys``; all other columns of ``schema`` are added up (NULLs as 0)."""

    def added_up(rows: DataFrame) -> DataFrame:
        sums = [F.coalesce(F.sum(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in schema if f.name not in keys]
        return rows.groupBy(*keys).agg(*sums).select(*schema.fieldNames())

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = batches.commits(spark, out)
        if log and log[-1].batch_id >= batch_id:
            return
        attempt = batches.new_attempt()
        sums = added_up(moves(unseen_changes(spark, batch, batch_id, out, attempt)))
        whole = log[-1].marks[0] if log else 0  # the commit that wrote all keys last
        if len(log) - whole >= WRITTEN_WHOLE_EVERY:
            sums, whole = added_up(sums.unionByName(_parts(spark, out, log, schema))), len(log)
        sums.write.parquet(f"{out}/sums/{attempt}")
        batches.commit(spark, out, log, batch_id, attempt, whole)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(**trigger).start()


def _parts(spark: SparkSession, out: str, log: list[batches.Commit], schema: T.StructType) -> DataFrame:
    return batches.read_attempts(spark, f"{out}/sums", log[log[-1].marks[0]:] if log else [], schema)


def read_totals(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The sums as they stand, one row for each key that any change moved."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in keys]
    return _parts(spark, out, batches.commits(spark, out), schema).groupBy(*keys).agg(*sums)
