"""Daily actives job and its live hourly feed.

App-log lines stream in; startups are decoded and reduced per (UTC day, device)
to the earliest (ts, log_id) by a stateful aggregation.  The day is a
``window(ts, '1 day')`` so that, with a watermark of the allowed lateness,
per-day device state is dropped once the day is past the bound.  Update mode
emits every changed (day, device) each micro-batch; the keyed daily table keeps
the earliest version, so an earlier startup arriving late corrects the row in
place.  The live feed recounts the touched dates from the table each batch and
writes all 24 hours of them, zeros included, so counts can move between hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import activity as A
from shopflow.operators import logs as L
from shopflow.session import new_job_dir
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.tables import APP_LOGS, stream_table
from shopflow.streaming.common import (REPLAY_TRIGGER, await_all, file_sink, persisted_nonempty,
                                       with_trigger)

LATENESS = "24 hours"

DAU_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), T.StructField("uid", T.StringType()),
    T.StructField("appid", T.StringType()), T.StructField("area", T.StringType()),
    T.StructField("os", T.StringType()), T.StructField("ch", T.StringType()),
    T.StructField("log_type", T.StringType()), T.StructField("vs", T.StringType()),
    T.StructField("log_hour", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("log_id", T.LongType()), T.StructField("log_date", T.DateType()),
])
LIVE_SCHEMA = T.StructType([
    T.StructField("log_hour", T.StringType()), T.StructField("ct", T.LongType()),
    T.StructField("log_date", T.DateType()),
])


def dau_table(out: str) -> KeyedTable:
    """Daily active table keyed by (log_date, mid); the earliest (ts, log_id) wins."""
    return KeyedTable(f"{out}/dau", DAU_SCHEMA, ["log_date", "mid"], ["ts", "log_id"],
                      smallest_wins=True, partition_by="log_date")


def live_table(out: str) -> KeyedTable:
    """Live hourly counts keyed by (log_date, log_hour); the latest batch wins."""
    return KeyedTable(f"{out}/dau_hourly_live", LIVE_SCHEMA, ["log_date", "log_hour"],
                      partition_by="log_date")


def first_startups(logs: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming form of the daily dedup: running earliest startup per (UTC day, device)."""
    starts = L.decode_startups(logs).withWatermark("ts", lateness)
    rest = [c for c in A.DAU_COLUMNS if c not in ("log_date", "mid", "ts")]
    agg = starts.groupBy(F.window("ts", "1 day").alias("day"), "mid").agg(
        F.min(F.struct("ts", "log_id", "log_date", *rest)).alias("f"))
    return agg.select("mid", *[F.col(f"f.{c}").alias(c) for c in rest], F.col("f.ts").alias("ts"),
                      F.col("f.log_id").alias("log_id"), F.col("f.log_date").alias("log_date"))


def start_dau_job(spark: SparkSession, logs: DataFrame, out: str, checkpoints: str,
                  trigger: dict | None = None, lateness: str = LATENESS):
    """Start the daily-active upsert, its live hourly feed and the quarantine of bad lines."""
    table, live = dau_table(out), live_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if persisted_nonempty(batch):
            table.write_batch(batch, batch_id)
            touched = batch.select("log_date").distinct()
            current = table.read(batch.sparkSession, only=touched)
            counts = current.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("ct"))
            grid = touched.select("log_date", F.explode(A.all_hours()).alias("log_hour"))
            full = grid.join(counts, ["log_date", "log_hour"], "left").select(
                "log_hour", F.coalesce("ct", F.lit(0)).cast("long").alias("ct"), "log_date")
            live.write_batch(full, batch_id)
        batch.unpersist()

    dedup = with_trigger(first_startups(logs, lateness).writeStream.outputMode("update")
                         .foreachBatch(upsert).option("checkpointLocation", f"{checkpoints}/dau"),
                         trigger).start()
    rejects = file_sink(L.log_rejects(logs), f"{out}/log_rejects", f"{checkpoints}/log_rejects",
                        trigger)
    return [dedup, rejects]


def read_dau(spark: SparkSession, out: str, where: Column | None = None) -> DataFrame:
    """Current daily active table; a condition ``where`` on log_date limits what is read."""
    return dau_table(out).read(spark, where=where).select(*A.DAU_COLUMNS)


def read_live(spark: SparkSession, out: str) -> DataFrame:
    """Current live hourly counts (hours with devices)."""
    return (live_table(out).read(spark).where(F.col("ct") > 0)
            .select("log_date", "log_hour", "ct"))


def replay(spark: SparkSession, base: str, job: str = "dau_stream") -> str:
    """Run the job over all available app logs and stop; returns its output folder."""
    root = new_job_dir(spark, job)
    await_all(start_dau_job(spark, stream_table(spark, base, APP_LOGS), f"{root}/out",
                            f"{root}/checkpoints", REPLAY_TRIGGER))
    return f"{root}/out"


def dau_stream(spark: SparkSession, base: str) -> DataFrame:
    """Daily active table as the streaming job leaves it after replaying the app logs."""
    return read_dau(spark, replay(spark, base, "dau_stream"))


def dau_hourly_live(spark: SparkSession, base: str) -> DataFrame:
    """Live hourly feed as the streaming job leaves it after replaying the app logs."""
    return read_live(spark, replay(spark, base, "dau_hourly_live"))
