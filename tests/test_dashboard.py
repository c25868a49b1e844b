"""The dashboard reads the stored tables of its two dates, and the order job keeps them exact."""

from shopflow.sources.tables import stream_table
from shopflow.streaming import activity as SA
from shopflow.streaming import changes as SC
from shopflow.streaming.common import REPLAY_TRIGGER, await_all
from shopflow.streaming.dashboard import read_dashboard
from tests.builders import app_logs, binlog, entry, order_row, rows_of, startup


def _deliver(table, folder, name):
    table.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _run(start, spark, folder, name):
    stream = stream_table(spark, folder, name, max_files_per_trigger=1)
    await_all(start(spark, stream, f"{folder}/out", f"{folder}/ck", REPLAY_TRIGGER))


def test_dashboard_shows_rows_stored_since_the_last_report(spark, tmp_path):
    folder = str(tmp_path)
    report = lambda: read_dashboard(spark, f"{folder}/out", f"{folder}/out", "2024-01-02")
    _deliver(app_logs(spark, [("2024-01-01 10:00:00", startup("a")), ("2024-01-02 10:00:00", startup("a"))]), folder, "app_logs")
    _deliver(binlog(spark, [entry(1, "order_info", "INSERT", "2024-01-01 09:00:00", 1, [order_row("o1", "2024-01-01 09:00:00", "5.00")])]),
             folder, "binlog_entries")
    _run(SA.start_dau_job, spark, folder, "app_logs")
    _run(SC.start_order_job, spark, folder, "binlog_entries")
    first = report()
    assert first.count() == 48
    assert rows_of(first.where("today > 0 or yesterday > 0"), "metric", "hour", "today", "yesterday", "total") == [
        ("dau", "10", 1.0, 1.0, 1.0), ("order_amount", "09", 0.0, 5.0, None)]
    plan = first._jdf.queryExecution().toString()
    for column in ("log_date", "create_date"):
        assert any(column in part[:200] and " IN (" in part[:200] for part in plan.split("PartitionFilters:")[1:]), column
    _deliver(app_logs(spark, [("2024-01-02 11:00:00", startup("b"))]), folder, "app_logs")
    _deliver(binlog(spark, [entry(2, "order_info", "INSERT", "2024-01-02 09:00:00", 2, [order_row("o2", "2024-01-02 09:30:00", "7.25")])]),
             folder, "binlog_entries")
    _run(SA.start_dau_job, spark, folder, "app_logs")
    _run(SC.start_order_job, spark, folder, "binlog_entries")
    assert rows_of(report().where("today > 0"), "metric", "hour", "today", "total") == [
        ("dau", "10", 1.0, 2.0), ("dau", "11", 1.0, 2.0), ("order_amount", "09", 7.25, 7.25)]


def test_an_order_that_changes_its_date_counts_once(spark, tmp_path):
    folder = str(tmp_path)
    version = lambda seq, time, amount: binlog(spark, [entry(seq, "order_info", "INSERT", "2024-01-05 00:00:00", seq, [order_row("o1", time, amount)])])

    def totals():
        _run(SC.start_order_job, spark, folder, "binlog_entries")
        live = [(str(r["create_date"]), r["create_hour"], str(r["amount"]), r["orders"]) for r in SC.read_order_live(spark, f"{folder}/out").collect()]
        stored = [(str(r["create_date"]), r["create_hour"], str(r["total_amount"]), 1) for r in SC.read_orders(spark, f"{folder}/out").collect()]
        assert live == stored
        return live

    _deliver(version(3, "2024-01-01 10:00:00", "5.00"), folder, "binlog_entries")
    assert totals() == [("2024-01-01", "10", "5.00", 1)]
    _deliver(version(1, "2024-01-02 10:00:00", "9.00"), folder, "binlog_entries")       # older, arrives late
    assert totals() == [("2024-01-01", "10", "5.00", 1)]
    _deliver(version(4, "2024-01-03 11:00:00", "6.00"), folder, "binlog_entries")       # moves to another date
    assert totals() == [("2024-01-03", "11", "6.00", 1)]
    _deliver(version(5, "2024-01-01 12:00:00", "7.00"), folder, "binlog_entries")       # and back
    assert totals() == [("2024-01-01", "12", "7.00", 1)]
    _deliver(version(6, "soon", "8.00"), folder, "binlog_entries")                      # the newest version is rejected
    assert totals() == []
    assert rows_of(SC.read_order_rejects(spark, f"{folder}/out"), "id", "reason") == [("o1", "bad_create_time")]
