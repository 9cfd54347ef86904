"""Session settings and the shared working folder.

``build_session`` gives the settings the jobs are tuned for: adaptive query
execution (runtime broadcast of small join sides behind Spark's own size
check, skew-join splitting of hot keys, partition coalescing), a UTC
session clock and a RocksDB state store for streaming state.  ``shared_dir`` is where jobs write the tables they persist:
the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # CSV rows with a wrong field count must be dropped whatever columns a
    # query reads, so the parser always sees every column.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    # Streaming state (dedup keys, open windows and sessions) lives in
    # RocksDB off the JVM heap, and checkpoints ship only changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "clickwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for persisted tables and checkpoints.

    It is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local-mode
    session, whose executors all run on this machine, may lack it; there a
    fresh folder is made and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by "
            "all executors to persist tables and checkpoints")
    folder = tempfile.mkdtemp(prefix="clickwise-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of one job."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
