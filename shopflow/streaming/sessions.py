"""Session job: visits of one account on one device, kept right while late lines arrive.

Each batch stores what its lines add to visits (see ``operators.sessions``) and
builds anew the visits they can reach, from the stored lines of their accounts.
Visits that a late line has joined to others are withdrawn.  Nothing is kept in
the stream's own state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import utc_date
from shopflow.operators import logs as L
from shopflow.operators import sessions as S
from shopflow.session import new_job_dir
from shopflow.sources.keyed_table import BATCH_COL, KeyedTable
from shopflow.sources.tables import APP_LOGS, stream_table
from shopflow.streaming.common import REPLAY_TRIGGER, await_all, file_sink, with_trigger

LATENESS = "24 hours"
PIECE_SCHEMA = (T.StructType().add("mid", "string").add("account", "string").add("slot", "long").add("ts", "timestamp")
                .add("log_id", "long").add("startup", "boolean").add("itemid", "string").add("pgid", "string")
                .add("npgid", "string").add("slot_date", "date"))
SESSION_SCHEMA = (T.StructType().add("mid", "string").add("account", "string").add("started_at", "timestamp")
                  .add("ended_at", "timestamp").add("startups", "long").add("events", "long").add("items", "long")
                  .add("entry_page", "string").add("exit_page", "string").add("deleted", "boolean"))


def piece_table(out: str) -> KeyedTable:
    """Stored lines; each batch adds its own."""
    return KeyedTable(f"{out}/lines", PIECE_SCHEMA, ["log_id"], partition_by="slot_date")


def session_table(out: str) -> KeyedTable:
    """Stored visits keyed by device, account and start; the latest batch wins."""
    return KeyedTable(f"{out}/sessions", SESSION_SCHEMA, S.SESSION_KEYS, deleted_col="deleted")


def start_session_job(spark: SparkSession, logs: DataFrame, out: str, checkpoints: str,
                      trigger: dict | None = None, lateness: str = LATENESS):
    """Start the session job and the quarantine of bad lines.

    Lines older than the newest line of earlier batches by more than ``lateness`` are left out.
    """
    stored, visits = piece_table(out), session_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = stored.versions(session, before=batch_id)
        oldest_ts = F.unix_micros(F.max("ts") - F.expr(f"INTERVAL {lateness}"))
        bound = earlier.agg(oldest_ts).first()[0]
        stored.write_batch(batch if bound is None else batch.where(F.unix_micros("ts") >= bound), batch_id)
        added = stored.versions(session).where(F.col(BATCH_COL) == batch_id)
        first = added.agg(F.min(F.unix_micros("ts"))).first()[0]
        if first is None:
            return
        accounts = added.select("mid", "account").distinct()
        # Only visits that end after this can be reached by a line of the batch.
        since = first - S.PAUSE_SECONDS * 1_000_000
        reachable = F.unix_micros("ended_at") >= since
        old = visits.read(session, only=accounts, before=batch_id).where(reachable).persist()
        oldest = old.agg(F.min(F.unix_micros("started_at"))).first()[0]
        low = F.timestamp_micros(F.lit(since if oldest is None else min(since, oldest)))
        known = earlier.where(F.col("slot_date") >= utc_date(low)).join(accounts, ["mid", "account"], "left_semi")
        parts = added if bound is None else added.unionByName(known)
        fresh = S.sessions(parts).where(reachable).withColumn("deleted", F.lit(False))
        if oldest is None:
            visits.write_batch(fresh, batch_id)
        else:
            fresh.persist()
            joined = old.join(fresh, S.SESSION_KEYS, "left_anti").withColumn("deleted", F.lit(True))
            visits.write_batch(fresh.unionByName(joined), batch_id)
            fresh.unpersist()
        old.unpersist()

    lines = S.pieces(L.decode_lines(logs))
    job = with_trigger(lines.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoints}/sessions"), trigger).start()
    return [job, file_sink(L.log_rejects(logs), f"{out}/log_rejects", f"{checkpoints}/log_rejects", trigger)]


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Current visits; ``uid`` is null for lines without an account."""
    return session_table(out).read(spark).select(
        "mid", F.nullif("account", F.lit("")).alias("uid"), "started_at", "ended_at", "startups", "events", "items",
        "entry_page", "exit_page")


def app_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Visits as the streaming job leaves them after replaying the app logs."""
    root = new_job_dir(spark, "app_sessions")
    await_all(start_session_job(spark, stream_table(spark, base, APP_LOGS), f"{root}/out", f"{root}/checkpoints", REPLAY_TRIGGER))
    return read_sessions(spark, f"{root}/out")
