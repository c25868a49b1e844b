import datetime as dt

from shopflow.operators import changes as C
from shopflow.operators import sales as S
from tests.builders import binlog, detail_row, entry, order_row, rows_of, snapshot, user_row

T = "2024-01-01 10:00:00"
F4 = [
    entry(1, "user_info", "INSERT", "2024-01-01 09:00:00", 1, [user_row("1", "1", "2004-01-06")]),
    entry(2, "order_info", "INSERT", T, 2, [order_row("o1", T, "1.00", user_id="1"),
                                            order_row("o2", T, "2.00", user_id="99"),
                                            order_row("o3", T, "3.00", user_id="1")]),
    entry(3, "order_detail", "INSERT", "2024-01-01 09:55:00", 3, [detail_row("d1", "o1")]),
    entry(4, "order_detail", "INSERT", "2024-01-01 10:00:00", 4, [detail_row("d4", "o2"),
                                                                 detail_row("d5", "o9")]),
    entry(5, "user_info", "UPDATE", "2024-01-01 10:05:00", 5, [user_row("1", "2", "2004-01-06")]),
    entry(6, "order_detail", "INSERT", "2024-01-01 10:10:00", 6, [detail_row("d2", "o1")]),
    entry(7, "order_detail", "INSERT", "2024-01-01 10:10:01", 7, [detail_row("d3", "o1")]),
]


def _parts(spark):
    entries = binlog(spark, F4)
    orders = C.clean_orders(C.order_winners(entries))
    matched = S.match_details(orders, C.order_details(entries))
    return entries, orders, matched


def test_band_join(spark):
    _, _, matched = _parts(spark)
    assert rows_of(matched, "order_detail_id", "order_id") == [
        ("d1", "o1"), ("d2", "o1"), ("d4", "o2")]


def test_reconcile(spark):
    entries = binlog(spark, F4)
    out = S.reconcile(C.order_winners(entries), C.order_details(entries))
    assert rows_of(out, "order_id", "order_detail_id", "status", "gap_seconds") == sorted([
        ("o1", "d1", "matched", -300), ("o1", "d2", "matched", 600), ("o1", "d3", "late", 601),
        ("o2", "d4", "matched", 0), ("o9", "d5", "detail_only", None),
        ("o3", None, "order_only", None)], key=lambda r: tuple("" if x is None else str(x) for x in r))


def test_current_and_as_of_buyer(spark):
    entries, _, matched = _parts(spark)
    snap = snapshot(spark)
    users = C.backfill_users(snap, C.user_changes(entries))
    cur = rows_of(S.enrich(matched, users), "order_detail_id", "user_level", "user_age",
                  "user_gender")
    assert cur == [("d1", "2", 20, "M"), ("d2", "2", 20, "M"), ("d4", None, 0, None)]
    hist = C.user_history(snap, C.user_changes(entries))
    as_of = rows_of(S.enrich_as_of(matched, hist), "order_detail_id", "user_level")
    assert as_of == [("d1", "1"), ("d2", "2"), ("d4", None)]


def test_age_is_elapsed_days_over_365(spark):
    from pyspark.sql import functions as F

    from shopflow.functions.time import elapsed_years
    df = spark.createDataFrame([("2004-01-06",), ("2004-01-07",), ("0000-00-00",), ("",), (None,)],
                               "b string")
    ages = [r[0] for r in df.select(elapsed_years(F.col("b"), F.lit(dt.date(2024, 1, 1)))).collect()]
    assert ages == [20, 19, 0, 0, 0]


def test_daily_summary(spark):
    matched = spark.createDataFrame(
        [("l1", "u1", "10.50", "d1"), ("l2", "u1", "1.00", "d1"), ("l3", None, "2.00", "d1"), ("l4", "u9", None, "d2")],
        "order_detail_id string, user_id string, price string, dt string",
    ).selectExpr("order_detail_id", "user_id", "cast(price as decimal(18,2)) as sku_price", "dt")
    details = spark.createDataFrame([("l1", "2"), ("l2", "1.5"), ("l3", "+3"), ("l4", "1")], "id string, sku_num string")
    users = spark.createDataFrame([("u1",)], "id string")
    found = S.daily_summary(matched, details, users).orderBy("dt").collect()
    assert [(r["dt"], r["lines"], r["buyers"], r["revenue"] and str(r["revenue"]), r["unknown_share"]) for r in found] == [
        ("d1", 3, 1, "27.00", 33.3), ("d2", 1, 1, None, 100.0)]
