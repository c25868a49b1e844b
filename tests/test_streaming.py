"""Streaming jobs: several micro-batches, a stop and a resume, equal to the batch reports."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopflow.operators import alerts as AL
from shopflow.operators import search as SE
from shopflow.plans import activity as PA
from shopflow.plans import changes as PC
from shopflow.plans import sales as PS
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.tables import stream_table
from shopflow.streaming import activity as SA
from shopflow.streaming import alerts as SAL
from shopflow.streaming import changes as SC
from shopflow.streaming import sales as SS
from shopflow.streaming.common import REPLAY_TRIGGER, await_all
from tests.builders import at, binlog, detail_row, entry, order_row, rows_of, snapshot, startup, user_row
from tests.frames import spark_rows


def _land(src: str, name: str, order: str, parts: int, dest: str, first: int = 0,
          last: int | None = None) -> None:
    """Copy a table into ``dest/name.parquet/`` as ordered files (oldest first)."""
    table = pq.read_table(src).sort_by(order)
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run(starter, spark, dest, name, out, ck, **kw):
    stream = stream_table(spark, dest, name, max_files_per_trigger=1)
    await_all(starter(spark, stream, out, ck, REPLAY_TRIGGER, **kw))


def test_dau_stream_resumes_and_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    src = os.path.join(base, "app_logs.parquet")
    _land(src, "app_logs", "log_id", 5, land, 0, 3)
    _run(SA.start_dau_job, spark, land, "app_logs", out, ck)
    _land(src, "app_logs", "log_id", 5, land, 3, 5)
    _run(SA.start_dau_job, spark, land, "app_logs", out, ck)
    expected = PA.dau_daily(spark, base)
    assert spark_rows(SA.read_dau(spark, out)) == spark_rows(expected)
    counts = expected.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("ct"))
    assert spark_rows(SA.read_live(spark, out)) == spark_rows(counts)
    _run(SA.start_dau_job, spark, land, "app_logs", out, ck)      # nothing new: unchanged
    assert spark_rows(SA.read_dau(spark, out)) == spark_rows(expected)


def test_late_earlier_startup_corrects_row_and_hour(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, out, ck = f"{work}/in/app_logs.parquet", f"{work}/out", f"{work}/ck"
    os.makedirs(land)
    batches = [[("2024-01-01 10:00:00", startup("m1", uid="later"))],
               [("2024-01-01 09:00:00", startup("m1", uid="earlier"))]]
    schema = pa.schema([("log_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                        ("body", pa.string())])
    for i, lines in enumerate(batches):
        rows = [(i, at(t).replace(tzinfo=dt.timezone.utc), json.dumps(b)) for t, b in lines]
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        pq.write_table(table, f"{land}/part-{i}.parquet")
        os.utime(f"{land}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    _run(SA.start_dau_job, spark, f"{work}/in", "app_logs", out, ck)
    rows = SA.read_dau(spark, out).collect()
    assert [(r["mid"], r["uid"], r["log_hour"]) for r in rows] == [("m1", "earlier", "09")]
    live = [(r["log_hour"], r["ct"]) for r in SA.read_live(spark, out).collect()]
    assert live == [("09", 1)]


def test_alert_stream_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(os.path.join(base, "app_logs.parquet"), "app_logs", "log_id", 4, f"{work}/in")
    _run(SAL.start_alert_job, spark, f"{work}/in", "app_logs", f"{work}/out", f"{work}/ck")
    got = spark_rows(SAL.read_alerts(spark, f"{work}/out"))
    assert got == spark_rows(AL.throttle(AL.alert_windows(PA.event_logs(spark, base))))


def test_order_and_user_streams_ignore_redelivery(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "binlog_entries.parquet")
    _land(src, "binlog_entries", "entry_id", 3, f"{work}/in")
    _run(SC.start_order_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    _run(SC.start_user_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    # The whole feed again, as a reader restart would deliver it.
    pq.write_table(pq.read_table(src), f"{work}/in/binlog_entries.parquet/again.parquet")
    _run(SC.start_order_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    _run(SC.start_user_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    assert spark_rows(SC.read_orders(spark, f"{work}/out")) == spark_rows(PC.order_table(spark, base))
    assert spark_rows(SC.read_order_rejects(spark, f"{work}/out")) == spark_rows(
        PC.order_rejects(spark, base))
    assert spark_rows(SC.read_users(spark, f"{work}/out")) == spark_rows(PC.user_dim(spark, base))
    hourly = PC.orders(spark, base).groupBy("create_date", "create_hour").agg(
        F.sum("total_amount").cast("decimal(18,2)").alias("amount"),
        F.count(F.lit(1)).alias("orders"))
    assert spark_rows(SC.read_order_live(spark, f"{work}/out")) == spark_rows(hourly)


def test_sale_stream_equals_as_of_table(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert spark_rows(SS.sale_detail_stream(spark, base)) == spark_rows(
        PS.sale_detail_as_of(spark, base))


def test_sale_stream_keeps_the_newest_version_of_an_order(spark, tmp_path):
    # A made-up order that is inserted twice, with the newer version first in the file.
    entries = [entry(3, "order_info", "INSERT", "2024-01-01 10:00:05", 3, [order_row("o1", "2024-01-01 10:00:00", "5.00", status="paid")]),
               entry(1, "order_info", "INSERT", "2024-01-01 10:00:00", 1, [order_row("o1", "2024-01-01 10:00:00", "5.00")]),
               entry(2, "order_detail", "INSERT", "2024-01-01 10:00:01", 2, [detail_row("d1", "o1"), detail_row("d2", "o1")])]
    binlog(spark, entries).coalesce(1).write.parquet(str(tmp_path / "binlog_entries.parquet"))
    snapshot(spark).write.parquet(str(tmp_path / "user_snapshot.parquet"))
    spark.createDataFrame([("red",)], "word string").write.parquet(str(tmp_path / "custom_words.parquet"))
    stored = SS.sale_detail_stream(spark, str(tmp_path))
    assert rows_of(stored, "order_detail_id", "order_status") == [("d1", "paid"), ("d2", "paid")]
    assert spark_rows(stored) == spark_rows(PS.sale_detail_as_of(spark, str(tmp_path)))


def _sales_after(spark, folder, batches, dump=()):
    """Stored sales after each batch of made-up entries, checked against the batch table of all entries so far."""
    known = SE.dictionary(spark.createDataFrame([("red",)], "word string"))
    snapshot(spark, list(dump)).write.parquet(f"{folder}/user_snapshot.parquet")
    after = []
    for batch in batches:
        binlog(spark, batch).coalesce(1).write.mode("append").parquet(f"{folder}/binlog_entries.parquet")
        stream = stream_table(spark, folder, "binlog_entries", max_files_per_trigger=1)
        await_all(SS.start_sale_job(spark, stream, snapshot(spark, list(dump)), known,
                                    f"{folder}/out", f"{folder}/ck", REPLAY_TRIGGER))
        stored = SS.read_docs(spark, f"{folder}/out")
        assert spark_rows(stored.drop("tokens")) == spark_rows(PS.sale_detail_as_of(spark, folder))
        after.append(rows_of(stored, "order_detail_id", "order_status", "user_level"))
    return after


def _order(seq, time, created="2024-01-01 10:00:00", amount="5.00", status="created"):
    return entry(seq, "order_info", "INSERT", f"2024-01-01 {time}", seq, [order_row("o1", created, amount, status=status)])


def test_sales_are_withdrawn_and_return_with_newer_versions_of_the_order(spark, tmp_path):
    lines = entry(2, "order_detail", "INSERT", "2024-01-01 10:00:01", 2, [detail_row("d1", "o1"), detail_row("d2", "o1")])
    user = lambda seq, time, level: entry(seq, "user_info", "UPDATE", f"2024-01-01 {time}", seq, [user_row("1", level)])
    sold = lambda status, level: [("d1", status, level), ("d2", status, level)]
    dump = [(1, "ann", "1", "1990-01-01", "F", at("2023-12-31 23:00:00"))]
    after = _sales_after(spark, str(tmp_path), [
        [lines], [_order(3, "10:05:00")],
        [_order(4, "10:06:00", amount="n/a")],                                  # the newer version is rejected
        [_order(5, "10:07:00", created="2024-01-02 00:00:00", status="paid")],  # another date
        [_order(6, "11:07:00", status="sent")],                                 # commits an hour later
        [_order(8, "10:08:00", status="done"), user(7, "10:07:30", "2")],       # the buyer changes in the same batch
        [user(1, "10:07:45", "3")],                                             # an older change arrives late
        [entry(9, "order_detail", "INSERT", "2024-01-01 10:09:00", 9, [detail_row("d1", "o2")])]], dump)
    assert after == [[], sold("created", "1"), [], sold("paid", "1"), [], sold("done", "2"), sold("done", "2"), [("d2", "done", "2")]]


def test_sale_job_in_batches_equals_as_of_table(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(os.path.join(base, "binlog_entries.parquet"), "binlog_entries", [("entry_id", "descending")], 4, f"{work}/in")
    known = SE.dictionary(spark.createDataFrame([], "word string"))
    users = spark.read.parquet(os.path.join(base, "user_snapshot.parquet"))
    start = lambda spark, stream, out, ck, trigger: SS.start_sale_job(spark, stream, users, known, out, ck, trigger)
    _run(start, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    assert spark_rows(SS.read_docs(spark, f"{work}/out").drop("tokens")) == spark_rows(PS.sale_detail_as_of(spark, base))


def _write_batches(folder: str, batches: list[list[tuple[str, dict]]]) -> None:
    schema = pa.schema([("log_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                        ("body", pa.string())])
    os.makedirs(folder, exist_ok=True)
    log_id = 0
    for i, lines in enumerate(batches):
        rows = []
        for t, body in lines:
            rows.append({"log_id": log_id, "received_at": at(t).replace(tzinfo=dt.timezone.utc),
                         "body": json.dumps(body)})
            log_id += 1
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_late_click_retracts_stored_alerts(spark):
    from tests.builders import event
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    coupons = [("2024-01-01 10:00:01", event("a", "coupon", uid="u1")),
               ("2024-01-01 10:00:11", event("a", "coupon", uid="u2")),
               ("2024-01-01 10:00:21", event("a", "coupon", uid="u3"))]
    _write_batches(f"{work}/in/app_logs.parquet",
                   [coupons, [("2024-01-01 10:00:15", event("a", "clickItem"))]])
    stream = stream_table(spark, f"{work}/in", "app_logs", max_files_per_trigger=1)
    first = SAL.start_alert_job(spark, stream, f"{work}/out", f"{work}/ck",
                                {"availableNow": True})
    await_all(first)
    assert SAL.read_alerts(spark, f"{work}/out").count() == 0
    versions = SAL.alert_table(f"{work}/out").versions(spark)
    assert versions.where("NOT deleted").count() == 6      # stored after the first batch
    assert versions.where("deleted").count() == 6          # then retracted by the click


def test_ingest_archives_every_line_and_routes_once(spark, data_dir):
    from shopflow.plans import activity as plans
    from shopflow.streaming import ingest as SI
    base = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "app_logs.parquet")
    _land(src, "app_logs", "log_id", 3, f"{work}/in", 0, 2)
    _run(SI.start_ingest_job, spark, f"{work}/in", "app_logs", f"{work}/out", f"{work}/ck")
    _land(src, "app_logs", "log_id", 3, f"{work}/in", 2, 3)
    _run(SI.start_ingest_job, spark, f"{work}/in", "app_logs", f"{work}/out", f"{work}/ck")
    raw = spark.read.parquet(src)
    archive = spark.read.text(f"{work}/out/archive")
    assert spark_rows(archive.select("value", "log_date")) == spark_rows(
        raw.select(F.col("body").alias("value"),
                   F.to_date(F.col("received_at")).alias("log_date")))
    assert spark_rows(SI.read_topics(spark, f"{work}/out")) == spark_rows(
        plans.log_ingest(spark, base))
    rejects = spark.read.parquet(f"{work}/out/log_rejects")
    assert spark_rows(rejects) == spark_rows(plans.log_rejects(spark, base))


def test_route_job_skips_redelivered_entries(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "binlog_entries.parquet")
    _land(src, "binlog_entries", "entry_id", 3, f"{work}/in")
    pq.write_table(pq.read_table(src), f"{work}/in/binlog_entries.parquet/again.parquet")
    os.utime(f"{work}/in/binlog_entries.parquet/again.parquet", (1_800_000_000, 1_800_000_000))
    _run(SC.start_route_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    assert spark_rows(SC.read_routes(spark, f"{work}/out")) == spark_rows(
        PC.change_route(spark, base))


def test_route_job_keeps_rows_that_arrive_days_late(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "binlog_entries.parquet")
    _land(src, "binlog_entries", [("entry_id", "descending")], 3, f"{work}/in")    # newest first
    _run(SC.start_route_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    assert spark_rows(SC.read_routes(spark, f"{work}/out")) == spark_rows(PC.change_route(spark, base))


def test_order_job_restarts_after_a_stop_between_its_writes(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(os.path.join(base, "binlog_entries.parquet"), "binlog_entries", "entry_id", 2, f"{work}/in")
    write = KeyedTable.write_batch

    def stop(self, rows, batch_id):
        if self.path.endswith("gmv_hourly_live"):
            raise RuntimeError("stopped for the test")
        write(self, rows, batch_id)

    monkeypatch.setattr(KeyedTable, "write_batch", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        _run(SC.start_order_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    monkeypatch.undo()
    _run(SC.start_order_job, spark, f"{work}/in", "binlog_entries", f"{work}/out", f"{work}/ck")
    orders = SC.read_orders(spark, f"{work}/out")
    assert spark_rows(orders) == spark_rows(PC.order_table(spark, base))
    totals = orders.groupBy("create_hour").count()
    live = SC.read_order_live(spark, f"{work}/out").groupBy("create_hour").agg(F.sum("orders").alias("count"))
    assert spark_rows(live) == spark_rows(totals)


@pytest.mark.parametrize("job, tables", [("route", {"topics"}), ("mirror", {"mirror", "mirror_rejects"}),
                                         ("sale", {"sale_orders", "sale_lines", "user_versions"})])
def test_raw_entries_are_not_cached(spark, data_dir, monkeypatch, job, tables):
    from shopflow.sources.keyed_table import KeyedTable
    from shopflow.streaming import mirror as SM
    replays = {"route": SC.change_route, "mirror": SM.shop_mirror, "sale": SS.sale_detail_stream}
    write, uncached = KeyedTable.write_batch, set()

    def watched(table, rows, batch_id):
        if spark._jsparkSession.sharedState().cacheManager().isEmpty():
            uncached.add(os.path.basename(table.path))
        write(table, rows, batch_id)

    spark.catalog.clearCache()
    monkeypatch.setattr(KeyedTable, "write_batch", watched)
    replays[job](spark, os.path.join(data_dir, "sf0.001"))
    assert tables <= uncached
