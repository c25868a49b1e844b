import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from shopflow.operators import changes as C
from shopflow.operators import orders as O
from tests.builders import (binlog, detail_row, entry, order_row, rows_of, snapshot, user_row)

# Orders of one day and the next, with short, empty and missing phones, and a bad time.
F2 = [
    entry(1, "order_info", "INSERT", "2024-01-01 09:05:00", 1,
          [order_row("1", "2024-01-01 09:05:00", "10.10", "13812345678")]),
    entry(2, "order_info", "INSERT", "2024-01-01 09:59:59", 2,
          [order_row("2", "2024-01-01 09:59:59", "20.20", "12345")]),
    entry(3, "order_info", "INSERT", "2024-01-01 10:00:00", 3,
          [order_row("3", "2024-01-01 10:00:00", "5.00", "")]),
    entry(4, "order_info", "INSERT", "2024-01-02 00:00:00", 4,
          [order_row("4", "2024-01-02 00:00:00", "7.00", None)]),
    entry(5, "order_info", "INSERT", "2024-01-02 00:00:01", 5,
          [order_row("5", "not a time", "1.00", "13812345678")]),
    entry(6, "order_info", "INSERT", "2024-01-02 00:00:02", 6,
          [order_row("6", "2024-01-02 00:00:02", "n/a")]),
]


def _day(text):
    return F.lit(text).cast("date")


def _orders(spark, entries):
    return C.clean_orders(C.order_winners(binlog(spark, entries)))


def test_phone_masks_and_rejects(spark):
    orders = _orders(spark, F2)
    assert rows_of(orders, "id", "consignee_tel") == [
        ("1", "138****5678"), ("2", "123****"), ("3", "****"), ("4", None)]
    rejects = C.order_rejects(C.order_winners(binlog(spark, F2)))
    assert rows_of(rejects, "id", "reason", "total_amount") == [
        ("5", "bad_create_time", "1.00"), ("6", "bad_amount", "n/a")]


def test_revenue_and_redelivery(spark):
    twice = F2 + [F2[0]]                       # order 1 delivered again
    orders = _orders(spark, twice)
    day = _day
    total = [O.gmv_total(orders, day(d)).first()["gmv"] for d in
             ("2024-01-01", "2024-01-02", "2024-01-03")]
    assert total == [decimal.Decimal("35.30"), decimal.Decimal("7.00"), None]
    assert rows_of(O.gmv_hourly(orders, day("2024-01-01")), "create_hour", "amount") == [
        ("09", decimal.Decimal("30.30")), ("10", decimal.Decimal("5.00"))]


def test_routing_and_after_image(spark):
    entries = binlog(spark, [
        entry(1, "order_info", "INSERT", "2024-01-01 10:00:00", 1,
              [order_row("1", "2024-01-01 10:00:00", "1.00")]),
        entry(2, "order_detail", "INSERT", "2024-01-01 10:00:00", 1,
              [detail_row("d1", "1"), detail_row("d2", "1")]),
        entry(3, "user_info", "UPDATE", "2024-01-01 10:00:00", 2, [user_row("7", "2")]),
        entry(4, "order_info", "UPDATE", "2024-01-01 10:00:00", 2, [order_row("1", None, "2")]),
        entry(5, "user_info", "DELETE", "2024-01-01 10:00:00", 3, [user_row("7", "2")]),
        entry(6, "cart_info", "INSERT", "2024-01-01 10:00:00", 3, [{"id": "c"}]),
        entry(7, None, None, "2024-01-01 10:00:00", 3, [], "TRANSACTIONEND"),
        entry(8, "user_info", "INSERT", "2024-01-01 10:00:00", 4, []),
        entry(9, "user_info", "INSERT", "2024-01-01 10:00:00", 5,
              [{"id": "8", "gender": "M", "gender ": "x", "level": None}]),
    ])
    entries = entries.unionByName(entries.where("entry_id = 2"))   # a redelivered entry
    routed = C.change_route(entries)
    assert rows_of(routed, "entry_id", "row_no", "topic") == [
        (1, 1, "order"), (2, 1, "order_detail"), (2, 2, "order_detail"), (3, 1, "user"),
        (9, 1, "user")]
    value = json.loads(routed.where("entry_id = 9").first()["value"])
    assert value == {"id": "8", "gender": "M", "gender ": "x", "level": None}
    audit = {(r["entry_type"], r["table_name"], r["op"]): r for r in C.audit(entries).collect()}
    detail = audit[("ROWDATA", "order_detail", "INSERT")]
    assert (detail["routed"], detail["entries"], detail["redelivered"], detail["changed_rows"]) == (
        True, 1, 1, 2)
    assert audit[("TRANSACTIONEND", None, None)]["routed"] is False


def test_last_pair_wins_in_after_image(spark):
    row = [{"name": "id", "value": "1"}, {"name": "id", "value": "2"}]
    df = spark.createDataFrame([(row,)], "r array<struct<name:string,value:string>>")
    out = df.select(C.field(F.col("r"), "id").alias("id"),
                    C.after_image_json(F.col("r")).alias("j")).first()
    assert out["id"] == "2" and json.loads(out["j"]) == {"id": "2"}


def test_user_history_and_backfill(spark):
    snap = snapshot(spark, [(1, "a", "1", "2000-01-01", "F", dt.datetime(2023, 12, 31, 23)),
                            (2, "b", "3", None, None, dt.datetime(2023, 12, 31, 23))])
    entries = binlog(spark, [
        entry(10, "user_info", "UPDATE", "2024-01-01 10:00:00", 7, [user_row("1", "2")]),
        entry(11, "user_info", "UPDATE", "2024-01-01 11:00:00", 8, [user_row("1", "5")]),
        entry(12, "user_info", "INSERT", "2024-01-01 12:00:00", 9, [user_row("3", "1")]),
    ])
    changes = C.user_changes(entries.unionByName(entries))          # every entry twice
    hist = C.user_history(snap, changes)
    assert rows_of(hist, "id", "version", "user_level", "valid_to") == [
        ("1", 1, "1", dt.datetime(2024, 1, 1, 10)), ("1", 2, "2", dt.datetime(2024, 1, 1, 11)),
        ("1", 3, "5", None), ("2", 1, "3", None), ("3", 1, "1", None)]
    cur = C.backfill_users(snap, changes)
    assert rows_of(cur, "id", "user_level", "source") == [
        ("1", "5", "change"), ("2", "3", "snapshot"), ("3", "1", "change")]
