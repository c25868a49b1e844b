"""Small input tables built inside the tests.

All rows here are made up for the tests: invented devices, accounts, orders and
product names, shaped like the app-log and change-feed tables the jobs read.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

APP_LOGS_DDL = "log_id long, received_at timestamp, body string"
BINLOG_DDL = ("entry_id long, entry_type string, table_name string, op string, "
              "change_ts timestamp, seq long, "
              "changed_rows array<array<struct<name:string,value:string>>>")
SNAPSHOT_DDL = ("user_id long, login_name string, user_level string, birthday string, "
                "gender string, snapshot_ts timestamp")


def at(text: str) -> dt.datetime:
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text)


def app_logs(spark: SparkSession, lines: list[tuple[str, object]]) -> DataFrame:
    """Lines of (received_at, body); a dict body is serialized, a string is kept as is."""
    rows = [(i, at(t), b if isinstance(b, str) else json.dumps(b)) for i, (t, b) in enumerate(lines)]
    return spark.createDataFrame(rows, APP_LOGS_DDL)


def startup(mid: str, **extra) -> dict:
    return {"type": "startup", "mid": mid, "uid": "1", "appid": "shop", "area": "north",
            "os": "ios", "ch": "store", "vs": "1.0", **extra}


def event(mid: str, evid: str, uid: str | None = "1", itemid: int = 7, **extra) -> dict:
    return {"type": "event", "mid": mid, "uid": uid, "appid": "shop", "area": "north",
            "os": "ios", "evid": evid, "pgid": 1, "npgid": 2, "itemid": itemid, **extra}


def entry(entry_id: int, table: str | None, op: str | None, change_ts: str, seq: int,
          rows: list[dict], entry_type: str = "ROWDATA") -> tuple:
    image = [[{"name": k, "value": v} for k, v in r.items()] for r in rows]
    return (entry_id, entry_type, table, op, at(change_ts), seq, image)


def binlog(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    return spark.createDataFrame(entries, BINLOG_DDL)


def order_row(oid: str, create_time: str | None, amount: str | None, tel: str | None = None,
              user_id: str = "1", province_id: str = "1", status: str = "created") -> dict:
    return {"id": oid, "province_id": province_id, "consignee": "Ann Example",
            "order_comment": None, "consignee_tel": tel, "order_status": status,
            "payment_way": "card", "user_id": user_id, "img_url": None, "total_amount": amount,
            "expire_time": None, "delivery_address": "1 Test Road", "create_time": create_time,
            "operate_time": None, "tracking_no": None, "parent_order_id": None,
            "out_trade_no": None, "trade_body": None}


def detail_row(did: str, oid: str, name: str = "red phone", price: str = "1.00") -> dict:
    return {"id": did, "order_id": oid, "sku_name": name, "sku_id": "9", "order_price": price,
            "img_url": None, "sku_num": "1"}


def user_row(uid: str, level: str, birthday: str | None = "1990-01-01",
             gender: str | None = "M") -> dict:
    return {"id": uid, "login_name": f"user{uid}", "user_level": level, "birthday": birthday,
            "gender": gender}


def snapshot(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows or [], SNAPSHOT_DDL)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
