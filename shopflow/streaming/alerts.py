"""Coupon-abuse alert job.

Events stream in and are aggregated per device and 5 s pane by a stateful
aggregation with a watermark of the allowed lateness, so streaming state holds
each event once (not once per each of the 60 sliding windows that contain
it).  Update mode emits each changed pane every micro-batch into a keyed pane
table.  Windows near a changed pane are then recomputed from that table, but
only in the stretches of ten minutes where enough accounts took coupons.  A window can only ever alert once it holds three coupon accounts, and
after that it can only be vetoed by a click, never lose accounts, so only such
windows are kept, in a keyed window table.  For the alert ids those windows
belong to, the alerts are recomputed (the latest qualifying window of the
minute) and written keyed by alert id; an id whose windows were all vetoed
gets a deletion marker.  An empty batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import utc_date
from shopflow.operators import alerts as AL
from shopflow.operators import logs as L
from shopflow.session import new_job_dir
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.tables import APP_LOGS, stream_table
from shopflow.streaming.common import (REPLAY_TRIGGER, await_all, file_sink, persisted_nonempty,
                                       with_trigger)

LATENESS = "24 hours"
_ARR = T.ArrayType(T.StringType())

PANE_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), T.StructField("pane", T.LongType()),
    T.StructField("u", _ARR), T.StructField("i", _ARR), T.StructField("e", _ARR),
    T.StructField("c", T.BooleanType()), T.StructField("day", T.DateType()),
])
WINDOW_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("uids", _ARR),
    T.StructField("item_ids", _ARR), T.StructField("events", _ARR),
    T.StructField("clicked", T.BooleanType()), T.StructField("alert_id", T.StringType()),
    T.StructField("day", T.DateType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()), T.StructField("mid", T.StringType()),
    T.StructField("uids", _ARR), T.StructField("item_ids", _ARR), T.StructField("events", _ARR),
    T.StructField("ts", T.TimestampType()), T.StructField("deleted", T.BooleanType()),
])


def pane_table(out: str) -> KeyedTable:
    """Pane evidence keyed by (mid, pane), in one folder per UTC day of the pane."""
    return KeyedTable(f"{out}/panes", PANE_SCHEMA, ["mid", "pane"], partition_by="day")


def window_table(out: str) -> KeyedTable:
    """Windows with three or more accounts, in one folder per UTC day of the window end."""
    return KeyedTable(f"{out}/windows", WINDOW_SCHEMA, ["mid", "window_start"],
                      partition_by="day")


def _pane_day(step_s: int, pane: Column | None = None) -> Column:
    return utc_date(F.timestamp_micros((F.col("pane") if pane is None else pane) * F.lit(step_s * 1_000_000)))


def alert_table(out: str) -> KeyedTable:
    """Alerts keyed by alert id; the latest batch wins; deletion markers hide ids."""
    return KeyedTable(f"{out}/alerts", ALERT_SCHEMA, ["alert_id"], deleted_col="deleted")


def streaming_panes(logs: DataFrame, lateness: str = LATENESS,
                    step_s: int = AL.SLIDE_SECONDS) -> DataFrame:
    """Running per-device pane evidence of the event stream (panes are tumbling windows)."""
    events = L.decode_events(logs).withWatermark("ts", lateness)
    agg = events.groupBy("mid", F.window("ts", f"{step_s} seconds").alias("w")).agg(
        *AL.pane_aggregates())
    pane = (F.unix_micros("w.start") / F.lit(step_s * 1_000_000)).cast("long")
    return agg.select("mid", pane.alias("pane"), "u", "i", "e", "c")


def start_alert_job(spark: SparkSession, logs: DataFrame, out: str, checkpoints: str,
                    trigger: dict | None = None, lateness: str = LATENESS,
                    min_accounts: int = AL.MIN_ACCOUNTS, size_s: int = AL.WINDOW_SECONDS,
                    step_s: int = AL.SLIDE_SECONDS):
    """Start the alert job and the quarantine of bad lines; returns the queries."""
    panes, windows, alerts = pane_table(out), window_table(out), alert_table(out)
    n = size_s // step_s

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if persisted_nonempty(batch):
            spark_ = batch.sparkSession
            panes.write_batch(batch.withColumn("day", _pane_day(step_s)), batch_id)
            # Stretches with a pane of the batch begin less than two windows before it.
            oldest = batch.agg(F.min("pane")).first()[0] - 2 * n
            recent = panes.versions(spark_).where(F.col("day") >= _pane_day(step_s, F.lit(oldest).cast("long")))
            busy = AL.busy_stretches(recent, batch, min_accounts, size_s, step_s).persist()
            ends = F.array(F.col("b") * n, (F.col("b") + 2) * n - 1)
            days = busy.select("mid", F.explode(F.transform(ends, lambda pane: _pane_day(step_s, pane))).alias("day"))
            recomputed = AL.windows_from_panes(panes.read(spark_, only=days), busy, size_s, step_s)
            ready = (recomputed.where(F.size("uids") >= min_accounts)
                     .withColumn("alert_id", AL.alert_id(F.col("mid"), F.col("window_end")))
                     .withColumn("day", utc_date(F.col("window_end"))).persist())
            if not ready.isEmpty():
                windows.write_batch(ready, batch_id)
                touched = ready.select("alert_id", "day").distinct()
                current = windows.read(spark_, only=touched)
                fresh = AL.throttle(AL.qualifying(current.drop("alert_id", "day"), min_accounts))
                marked = touched.join(fresh, "alert_id", "left").select(
                    "alert_id", "mid", "uids", "item_ids", "events", "ts",
                    F.col("ts").isNull().alias("deleted"))
                alerts.write_batch(marked, batch_id)
            ready.unpersist()
            busy.unpersist()
        batch.unpersist()

    q = with_trigger(streaming_panes(logs, lateness, step_s).writeStream.outputMode("update")
                     .foreachBatch(upsert).option("checkpointLocation", f"{checkpoints}/alerts"),
                     trigger).start()
    rejects = file_sink(L.log_rejects(logs), f"{out}/log_rejects", f"{checkpoints}/log_rejects",
                        trigger)
    return [q, rejects]


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Current alerts."""
    return alert_table(out).read(spark).select(*AL.ALERT_COLUMNS)


def coupon_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alerts as the streaming job stores them after replaying the app logs."""
    root = new_job_dir(spark, "coupon_alert_stream")
    await_all(start_alert_job(spark, stream_table(spark, base, APP_LOGS), f"{root}/out",
                              f"{root}/checkpoints", REPLAY_TRIGGER))
    return read_alerts(spark, f"{root}/out")
