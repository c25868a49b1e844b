"""Worked answers for the daily reports on one small made-up shop."""

import datetime as dt

import pytest

from shopflow.plans import activity, alerts, orders, search
from tests.builders import app_logs, at, binlog, detail_row, entry, event, order_row, rows_of, snapshot, startup, user_row

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("shop"))
    lines = [("2024-01-01 10:00:00", startup("a")), ("2024-01-01 11:00:00", startup("a", ch="web")),
             ("2024-01-01 10:30:00", startup("b", ch="web")), ("2024-01-02 09:00:00", startup("a")),
             ("2024-01-02 12:00:00", startup("c"))]
    lines += [(f"2024-01-01 10:00:{s}", event("x", "coupon", uid=u)) for s, u in (("01", "u1"), ("11", "u2"), ("21", "u3"))]

    def order(seq, oid, time, amount, **more):
        return entry(seq, "order_info", "INSERT", time, seq, [order_row(oid, time, amount, **more)])

    feed = [order(1, "o1", "2024-01-01 10:00:00", "5.00"), order(2, "o2", "2024-01-01 11:00:00", "2.50", province_id="0"),
            order(3, "o3", "2024-01-02 09:00:00", "4.00", user_id="2"),
            entry(4, "order_info", "UPDATE", "2024-01-03 00:00:00", 4, [order_row("o1", "2024-01-01 10:00:00", "5.00", status="paid")]),
            entry(5, "order_detail", "INSERT", "2024-01-01 10:00:01", 5, [detail_row("d1", "o1"), detail_row("d2", "o1", "blue phone")]),
            entry(6, "order_detail", "INSERT", "2024-01-02 09:00:01", 6, [detail_row("d3", "o3", "red case")]),
            entry(7, "user_info", "UPDATE", "2023-12-31 23:30:00", 7, [user_row("2", "3", "2010-01-01", "F")])]
    users = [(n, f"user{n}", "1", "1990-01-01", "M", at("2023-12-31 23:00:00")) for n in (1, 2)]
    tables = {"app_logs": app_logs(spark, lines), "binlog_entries": binlog(spark, feed), "user_snapshot": snapshot(spark, users),
              "provinces": spark.createDataFrame([(1, "North")], "province_id int, name string"),
              "custom_words": spark.createDataFrame([("wi-fi",)], "word string")}
    for name, table in tables.items():
        table.write.parquet(f"{base}/{name}.parquet")
    return base


def _money(rows):
    return [tuple(str(v) if type(v).__name__ == "Decimal" else v for v in r) for r in rows]


def test_actives(spark, shop):
    assert rows_of(activity.dau_by_channel(spark, shop), "log_date", "ch", "vs", "dau") == [
        (D1, "store", "1.0", 1), (D1, "web", "1.0", 1), (D2, "store", "1.0", 2)]
    assert rows_of(activity.dau_incremental(spark, shop, cutoff=4), "log_date", "mid") == [(D2, "c")]
    # Device a is already stored for the first date, so its later startup adds nothing.
    assert rows_of(activity.dau_incremental(spark, shop, cutoff=1), "log_date", "mid") == [(D1, "b"), (D2, "a"), (D2, "c")]


def test_revenue(spark, shop):
    found = orders.province_sales(spark, shop).orderBy("create_date", "province_id").collect()
    assert _money(found) == [(D1, "0", None, 1, "2.50"), (D1, "1", "North", 1, "5.00"), (D2, "1", "North", 1, "4.00")]
    found = orders.order_status_daily(spark, shop).orderBy("create_date", "order_status").collect()
    assert _money(found) == [(D1, "created", 1, "2.50"), (D1, "paid", 1, "5.00"), (D2, "created", 1, "4.00")]


def test_headlines(spark, shop):
    assert rows_of(orders.daily_totals(spark, shop, report_date="2024-01-02"), "id", "value") == [
        ("dau", 2.0), ("new_mid", 1.0), ("order_amount", 4.0)]
    found = orders.daily_totals_all_dates(spark, shop).orderBy("dt").collect()
    assert _money(found) == [(D1, 2, 2, "7.50", 2), (D2, 2, 1, "4.00", 1)]
    hours = {(r["metric"], r["dt"]): r["hours"] for r in orders.hour_value_map(spark, shop).collect()}
    assert hours == {("dau", D1): {"10": 2.0}, ("dau", D2): {"09": 1.0, "12": 1.0},
                     ("order_amount", D1): {"10": 5.0, "11": 2.5}, ("order_amount", D2): {"09": 4.0}}


def test_alerts_per_device_and_day(spark, shop):
    # The three coupons share a window from 10:00:25 to 10:05:00, which touches six minutes.
    assert rows_of(alerts.alert_device_daily(spark, shop), "mid", "dt", "alerts", "accounts", "items", "first_alert", "last_alert") == [
        ("x", D1, 6, 3, 1, at("2024-01-01 10:00:55"), at("2024-01-01 10:05:00"))]


def test_keyword_reports(spark, shop):
    assert rows_of(search.sale_facets(spark, shop, "phone", "2024-01-01"), "facet", "bucket", "hits", "rank") == [
        ("user_age", "34", 2, 1), ("user_gender", "M", 2, 1)]
    columns = ["dt", "total", "under_20", "age_20_29", "age_30_plus", "male", "female"]
    assert rows_of(search.keyword_daily_shares(spark, shop, "red"), *columns) == [
        (D1, 1, 0.0, 0.0, 100.0, 100.0, 0.0), (D2, 1, 100.0, 0.0, 0.0, 0.0, 100.0)]
