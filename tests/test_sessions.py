"""Visits: worked answers, late lines that join visits, and agreement of stream and batch."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from shopflow.operators import logs as L
from shopflow.operators import sessions as S
from shopflow.sources.tables import APP_LOGS, read_table, stream_table
from shopflow.streaming import sessions as job
from shopflow.streaming.common import REPLAY_TRIGGER, await_all
from tests.builders import app_logs, at, event, startup
from tests.frames import spark_rows
from tests.test_streaming import _land, _run


def _visits(rows):
    return sorted((r["mid"], r["uid"] or "", f"{r['started_at']:%H:%M}", f"{r['ended_at']:%H:%M}", r["startups"], r["events"],
                   r["items"], r["entry_page"], r["exit_page"]) for r in rows)


def test_a_visit_ends_after_a_pause_of_more_than_half_an_hour(spark):
    lines = [("2024-01-01 23:50:00", startup("m1", uid="a")), ("2024-01-01 23:55:00", event("m1", "clickItem", "a", 7, pgid=None, npgid=4)),
             ("2024-01-02 00:25:00", event("m1", "addCart", "a", 8, pgid=5, npgid=None)),     # exactly 30 minutes later
             ("2024-01-02 00:55:00.001", event("m1", "addCart", "a", 8, pgid=6, npgid=6)),    # a millisecond more
             ("2024-01-02 00:00:00", event("m1", "clickItem", None, 7)), ("2024-01-02 00:10:00", startup("m1", uid="")),
             ("2024-01-02 00:10:00", "not json")]
    found = S.sessions(S.pieces(L.decode_lines(app_logs(spark, lines)))).withColumnRenamed("account", "uid").collect()
    assert _visits(found) == [("m1", "", "00:00", "00:10", 1, 1, 1, "1", "2"), ("m1", "a", "00:55", "00:55", 0, 1, 1, "6", "6"),
                              ("m1", "a", "23:50", "00:25", 1, 2, 2, "5", "4")]


def test_late_lines_extend_and_join_stored_visits(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/in/app_logs.parquet")
    batches = [[("10:00", 1), ("10:50", 2), ("12:00", 3)], [("10:25", 4)], [("09:45", 5), ("12:10", 3)], []]
    schema = pa.schema([("log_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])
    for i, lines in enumerate(batches):
        rows = [{"log_id": 10 * i + k, "received_at": at(f"2024-01-01 {t}:00").replace(tzinfo=dt.timezone.utc),
                 "body": json.dumps(event("m1", "clickItem", "a", item))} for k, (t, item) in enumerate(lines)]
        path = f"{work}/in/app_logs.parquet/part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    _run(job.start_session_job, spark, f"{work}/in", "app_logs", f"{work}/out", f"{work}/ck")
    assert _visits(job.read_sessions(spark, f"{work}/out").collect()) == [
        ("m1", "a", "09:45", "10:50", 0, 4, 4, "1", "2"), ("m1", "a", "12:00", "12:10", 0, 2, 1, "1", "2")]


def test_session_job_resumes_and_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "app_logs.parquet")
    for first, last in [(0, 2), (2, 4)]:
        _land(src, "app_logs", "log_id", 4, f"{work}/in", first, last)
        _run(job.start_session_job, spark, f"{work}/in", "app_logs", f"{work}/out", f"{work}/ck", lateness="60 days")
    whole = S.sessions(S.pieces(L.decode_lines(read_table(spark, base, APP_LOGS))))
    stored = job.read_sessions(spark, f"{work}/out").fillna("", ["uid"])
    assert spark_rows(stored) == spark_rows(whole.select("mid", "account", *stored.columns[2:]))


def test_session_job_leaves_out_very_late_lines_and_keeps_no_state(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for times in [["2024-01-02 12:00:00"], ["2024-01-01 11:50:00", "2024-01-01 12:05:00", "2024-01-02 12:10:00"]]:
        lines = [(time, event("m1", "clickItem", "a", 7)) for time in times]
        app_logs(spark, lines).coalesce(1).write.mode("append").parquet(f"{work}/in/app_logs.parquet")
        jobs = job.start_session_job(spark, stream_table(spark, f"{work}/in", APP_LOGS), f"{work}/out", f"{work}/ck", REPLAY_TRIGGER)
        await_all(jobs)
        assert jobs[0].lastProgress["stateOperators"] == []
    assert _visits(job.read_sessions(spark, f"{work}/out").collect()) == [
        ("m1", "a", "12:00", "12:10", 0, 2, 1, "1", "2"), ("m1", "a", "12:05", "12:05", 0, 1, 1, "1", "2")]
