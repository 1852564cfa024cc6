"""Session settings and the shared work folder.

Jobs that write tables or cut lineage use a folder that every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; the jobs read it from the session and never pick a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: exact decimals (ANSI), UTC dates, AQE for runtime coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Target size of a shuffle partition after AQE coalescing; set spark.sql.shuffle.partitions high on large
    # clusters (for example 4x the total cores) and let AQE merge the small ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming de-duplication and per-article state grow with the logs; RocksDB keeps them on local disk with
    # incremental checkpoints instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs, from ``spark.checkpoint.dir``.

    A cluster must name it. Only a local-mode session, whose executors all run in this process, gets a fresh
    folder of its own when none is set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a folder shared by all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/ledgerline/{job}/run-{uuid.uuid4().hex[:12]}"
