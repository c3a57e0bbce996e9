"""Spark session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every farebox job relies on: adaptive execution (coalescing, skew
# splitting, rebalanced writes), 256 MB scan splits and shuffle targets, zstd
# Parquet, streaming state kept in RocksDB rather than the executor heap, UTC
# session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Target bytes of one shuffle partition when sizing a job from its input.
PARTITION_TARGET_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, total_cores: int) -> int:
    """Initial shuffle partitions for an input of ``input_bytes`` on ``total_cores`` cores.

    Enough partitions that each holds about 256 MB of input, and at least three
    waves of tasks; adaptive execution then coalesces the small ones.  For
    100 TB on 8,000 cores this gives about 400,000 partitions.
    """
    by_size = -(-int(input_bytes) // PARTITION_TARGET_BYTES)
    return max(3 * int(total_cores), by_size, 1)


def size_shuffles(spark: SparkSession, input_bytes: int) -> int:
    """Set the session's initial shuffle partitions for a job reading ``input_bytes``."""
    n = shuffle_partitions_for(input_bytes, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n


def build_session(master: str | None = None, app_name: str = "farebox", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


# Session key that remembers the work folder chosen when no checkpoint folder is configured.
WORK_DIR_KEY = "farebox.work.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder is read from the session (or from a checkpoint folder already
    set on the ``SparkContext``).  Only a local-mode session without one gets
    a private folder of its own; on a cluster the setting must name shared
    storage, so its absence is an error rather than a silent fallback to a
    machine-local path.  ``spark.checkpoint.dir`` cannot be changed on a
    running session, so a chosen folder is recorded under ``farebox.work.dir``.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="farebox-")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set(WORK_DIR_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder.

    Jobs that materialize tables write there; every call gets a new folder so a
    job never overwrites or deletes data it did not create in the same run.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named catalog database stored in a fresh work folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:10]}"
    location = new_work_dir(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
