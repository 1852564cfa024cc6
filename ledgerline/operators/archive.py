"""Stored snapshots of a table with its change log in segments, to rebuild any log position from little.

Replaying a log from its start costs more with every day. An archive keeps the table as it stood at some positions, and the
log cut into segments by ``seq``, one folder each. A position is rebuilt from the nearest snapshot before it and the segments
in between; nothing older or newer is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schema as S
from ledgerline.operators.changes import (
    LINE_IMAGE_COLUMNS, LINE_KEYS, flatten_line_changes, invoice_line_history, last_change_per_key, replay_last_changes,
)
from ledgerline.sources.tables import nullable

#: Snapshots and segments are read under declared schemas, which also hold for empty ones.
LINES_SCHEMA = nullable(S.INVOICE_LINES)
TABLES_SCHEMA = T.StructType([*LINES_SCHEMA.fields, T.StructField("snapshot", T.IntegerType())])
LOG_SCHEMA = T.StructType([S.LINE_CHANGES["seq"], S.LINE_CHANGES["op"], *S.INVOICE_LINES.fields, T.StructField("segment", T.IntegerType())])
SEGMENTS = 32
SEGMENTS_PER_SNAPSHOT = 8


def write_line_archive(lines: DataFrame, line_changes: DataFrame, path: str, segments: int = SEGMENTS,
                       per_snapshot: int = SEGMENTS_PER_SNAPSHOT) -> None:
    """Archive invoice lines and their change log under ``path``, with a snapshot before every ``per_snapshot`` segments.

    Segments cover equal spans of ``seq``, and each holds a change once, however often it was delivered. All snapshots are
    taken from one history of the lines: a version goes to those whose position lies in its span.
    """
    spark = lines.sparkSession
    log = flatten_line_changes(line_changes)
    first, last = line_changes.agg(F.min("seq"), F.max("seq")).first()
    first, last = (0, 0) if first is None else (first, last)
    width = (last - first) // segments + 1
    segment = F.floor((F.col("seq") - first) / width).cast("int")
    # Changes of a segment lie in few files; the seq spreads a segment over more than one task, copies of a change in one.
    log = log.withColumn("segment", segment).repartitionByRange("segment", "seq").dropDuplicates(["segment", "seq"])
    log.write.partitionBy("segment").parquet(f"{path}/log")
    bounds = [(first + n * width - 1, n) for n in range(0, segments, per_snapshot)]
    positions = [(seq, n, first, width) for seq, n in bounds]
    spark.createDataFrame(positions, "seq long, segment int, first_seq long, width long").write.parquet(f"{path}/snapshots")
    held = [F.when(F.coalesce(F.col("from_seq") <= seq, F.lit(True)) & F.coalesce(F.col("to_seq") > seq, F.lit(True)), n) for seq, n in bounds]
    versions = invoice_line_history(lines, line_changes).withColumn("snapshot", F.explode(F.array_compact(F.array(*held))))
    versions.select(*LINES_SCHEMA.fieldNames(), "snapshot").write.partitionBy("snapshot").parquet(f"{path}/tables")


def lines_at(spark: SparkSession, path: str, as_of_seq: int) -> DataFrame:
    """Invoice lines as they stood at ``as_of_seq``, from the archive's nearest snapshot.

    A position before the log gives the lines it started from; one after it gives the lines it leaves.
    """
    kept = spark.read.parquet(f"{path}/snapshots").collect()  # one row for each snapshot
    start = min(kept, key=lambda s: s.segment)
    start = max((s for s in kept if s.seq <= as_of_seq), key=lambda s: s.seq, default=start)
    newest = (as_of_seq - start.first_seq) // start.width
    since = spark.read.schema(nullable(LOG_SCHEMA)).parquet(f"{path}/log").filter(
        F.col("segment").between(start.segment, newest) & (F.col("seq") <= as_of_seq))
    stored = spark.read.schema(TABLES_SCHEMA).parquet(f"{path}/tables").filter(F.col("snapshot") == start.segment)
    return replay_last_changes(stored.drop("snapshot"), last_change_per_key(since, LINE_KEYS, LINE_IMAGE_COLUMNS), LINE_KEYS)
