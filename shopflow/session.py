"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aim shuffle and scan partitions at a few hundred MB; AQE coalesces small ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state for daily dedup and sliding windows can be large; RocksDB spills to disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "shopflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    Times are computed in UTC explicitly by the operators, so the session
    time zone only affects how timestamps are displayed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and job outputs live below it, so that any executor
    (and a restarted driver) can reach them.  Raises when the cluster names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    root = root or context_dir
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/shopflow/{job}/{uuid.uuid4().hex}"
