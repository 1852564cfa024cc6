"""Numbers without gaps for the rows of a table in a given order, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import write_and_read


def number_rows(rows: DataFrame, order: Sequence[Column], path: str, name: str = "number") -> DataFrame:
    """Write ``rows`` to ``path`` with their place from 1 in ``order``, and return them read back.

    Rows are sorted in ranges, one for each task, and placed within their range. The ranges' sizes, one row each, give the
    place at which a range starts. Rows equal in all of ``order`` get different numbers.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    placed = write_and_read(ranged.withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), path)
    ranges = placed.groupBy("_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return placed.join(ranges, "_range").withColumn(name, number).drop("_range", "_place", "_first", "_before")
