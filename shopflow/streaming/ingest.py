"""Collector job: archive raw app-log lines, route stamped lines to topics, quarantine bad lines.

All three outputs are append-only file sinks over the same log stream, each with
its own checkpoint, so a restart resumes without duplicating or losing lines.
The archive keeps every raw body unchanged in one folder per UTC receive date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date
from shopflow.operators import logs as L
from shopflow.session import new_job_dir
from shopflow.sources.tables import APP_LOGS, stream_table
from shopflow.streaming.common import REPLAY_TRIGGER, await_all, file_sink


def start_ingest_job(spark: SparkSession, logs: DataFrame, out: str, checkpoints: str,
                     trigger: dict | None = None):
    """Start the archive, topic and quarantine outputs; returns the queries."""
    archive = logs.select(F.col("body").alias("value"),
                          utc_date(F.col("received_at")).alias("log_date"))
    return [
        file_sink(archive, f"{out}/archive", f"{checkpoints}/archive", trigger, fmt="text",
                  partition_by=["log_date"]),
        file_sink(L.stamp_and_route(logs), f"{out}/topics", f"{checkpoints}/topics", trigger,
                  partition_by=["topic"]),
        file_sink(L.log_rejects(logs), f"{out}/log_rejects", f"{checkpoints}/log_rejects",
                  trigger),
    ]


def read_topics(spark: SparkSession, out: str) -> DataFrame:
    """Topic records written so far."""
    return spark.read.parquet(f"{out}/topics").select("log_id", "topic", "log_date", "value")


def log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Topic outputs of the collector job after replaying the app logs."""
    root = new_job_dir(spark, "log_ingest")
    await_all(start_ingest_job(spark, stream_table(spark, base, APP_LOGS), f"{root}/out",
                               f"{root}/checkpoints", REPLAY_TRIGGER))
    return read_topics(spark, f"{root}/out")
