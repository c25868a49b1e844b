"""Database change feed: routing, after-images and typed order, line and user records.

An entry is ``(entry_id, entry_type, table_name, op, change_ts, seq, changed_rows)``;
``changed_rows`` holds the after-image of each changed row as (name, value)
pairs, all values text.  A reader restart may deliver an entry again with the
same entry_id.  The decoders never need a separate dedup shuffle: per key they
keep the row with the greatest (seq, entry_id, row_no), and identical copies
cannot change that winner.  ``max_by`` aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import mask_phone, to_money
from shopflow.functions.time import parse_utc_datetime, utc_date, utc_hour

ROWDATA = "ROWDATA"

ORDER_COLUMNS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                 "order_status", "payment_way", "user_id", "img_url", "total_amount",
                 "expire_time", "delivery_address", "create_time", "operate_time", "tracking_no",
                 "parent_order_id", "out_trade_no", "trade_body"]
DETAIL_COLUMNS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]
USER_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender"]

# (table_name, op) -> topic; every other pair is dropped.
ROUTES = {
    ("order_info", "INSERT"): "order",
    ("order_detail", "INSERT"): "order_detail",
    ("user_info", "INSERT"): "user",
    ("user_info", "UPDATE"): "user",
}

VERSION_ORDER = ["seq", "entry_id", "row_no"]


def route_topic(table: Column, op: Column) -> Column:
    """Topic of a (table, op) pair, or null when the change is dropped."""
    expr = None
    for (t, o), topic in ROUTES.items():
        cond = (table == F.lit(t)) & (op == F.lit(o))
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def is_routed(entry_type: Column, table: Column, op: Column) -> Column:
    """True for (entry type, table, op) groups whose rows the router keeps."""
    return F.coalesce((entry_type == F.lit(ROWDATA)) & route_topic(table, op).isNotNull(),
                      F.lit(False))


def changed_rows(entries: DataFrame, table: str | None = None,
                 ops: list[str] | None = None) -> DataFrame:
    """One row per changed row of ROWDATA entries, optionally for one table and some ops.

    ``row_no`` is the 1-based position of the row in its entry.  The table and op
    filters are plain column predicates, so they reach the Parquet scan.
    """
    cond = F.col("entry_type") == F.lit(ROWDATA)
    if table is not None:
        cond = cond & (F.col("table_name") == F.lit(table))
    if ops is not None:
        cond = cond & F.col("op").isin(*ops)
    return (entries.where(cond)
                   .select("entry_id", "entry_type", "table_name", "op", "change_ts", "seq",
                           F.posexplode("changed_rows").alias("pos", "row"))
                   .where(F.col("row").isNotNull())
                   .withColumn("row_no", (F.col("pos") + 1).cast("int"))
                   .drop("pos"))


def field(row: Column, name: str) -> Column:
    """Value of column ``name`` in an after-image; the last pair wins when a name repeats."""
    return F.try_element_at(F.filter(row, lambda x: x["name"] == F.lit(name)), F.lit(-1))["value"]


def after_image_json(row: Column) -> Column:
    """JSON object of an after-image: name -> value as a JSON string (or null), last pair wins."""
    def later_same_name(x, i):
        rest = F.slice(row, i + 2, F.greatest(F.size(row), F.lit(1)))
        return F.exists(rest, lambda y: y["name"] == x["name"])

    kept = F.filter(row, lambda x, i: x["name"].isNotNull() & ~later_same_name(x, i))
    return F.to_json(F.map_from_entries(kept))


def change_route(entries: DataFrame) -> DataFrame:
    """Per-row JSON records of routed changes, redelivered entries counted once."""
    rows = changed_rows(entries)
    topic = route_topic(F.col("table_name"), F.col("op"))
    return (rows.withColumn("topic", topic).where(F.col("topic").isNotNull())
                .dropDuplicates(["entry_id", "row_no"])
                .select("entry_id", "row_no", "topic", "table_name", "op", "change_ts", "seq",
                        after_image_json(F.col("row")).alias("value")))


def audit(entries: DataFrame) -> DataFrame:
    """Entries, redelivered copies and changed rows per (entry_type, table_name, op)."""
    keys = ["entry_type", "table_name", "op"]
    per_entry = entries.groupBy(*keys, "entry_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.size("changed_rows")).alias("n_rows"))
    return (per_entry.groupBy(*keys).agg(
                F.count(F.lit(1)).alias("entries"),
                F.sum(F.col("copies") - 1).alias("redelivered"),
                F.sum(F.greatest(F.col("n_rows"), F.lit(0))).alias("changed_rows"))
            .select(*keys, is_routed(F.col("entry_type"), F.col("table_name"),
                                     F.col("op")).alias("routed"),
                    "entries", "redelivered", "changed_rows"))


def decode(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Typed text columns of each changed row, with its version keys."""
    return rows.select("entry_id", "row_no", "seq", "change_ts", "op",
                       *[field(F.col("row"), c).alias(c) for c in columns])


def latest_per_key(records: DataFrame, key: str, order: list[str] = VERSION_ORDER) -> DataFrame:
    """The record with the greatest ``order`` per key (null keys dropped)."""
    payload = [c for c in records.columns if c != key]
    winner = F.max_by(F.struct(*payload), F.struct(*order)).alias("w")
    return (records.where(F.col(key).isNotNull()).groupBy(key).agg(winner)
                   .select(key, *[F.col(f"w.{c}").alias(c) for c in payload]))


def order_winners(entries: DataFrame) -> DataFrame:
    """Latest inserted after-image per order id, with its entry's change_ts and entry_id."""
    return latest_per_key(decode(changed_rows(entries, "order_info", ["INSERT"]), ORDER_COLUMNS),
                          "id")


def order_reject_reason() -> Column:
    """'bad_amount', 'bad_create_time' or null for a decoded order row."""
    bad_time = parse_utc_datetime(F.col("create_time")).isNull()
    return F.when(to_money(F.col("total_amount")).isNull(), F.lit("bad_amount")) \
        .when(bad_time, F.lit("bad_create_time"))


ORDER_TABLE_COLUMNS = ORDER_COLUMNS + ["create_date", "create_hour"]


def latest_order_status(entries: DataFrame) -> DataFrame:
    """(id, order_status) of the newest insert or update of each order id."""
    rows = changed_rows(entries, "order_info", ["INSERT", "UPDATE"])
    return latest_per_key(decode(rows, ["id", "order_status"]), "id").select("id", "order_status")


def clean_orders(winners: DataFrame, stars: int = 4) -> DataFrame:
    """Stored orders: typed money and time, masked phone, UTC create date and hour.

    Keeps ``change_ts`` and ``entry_id`` of the winning entry for the sale join.
    """
    ok = winners.where(order_reject_reason().isNull())
    created = parse_utc_datetime(F.col("create_time"))
    typed = {
        "total_amount": to_money(F.col("total_amount")),
        "create_time": created,
        "consignee_tel": mask_phone(F.col("consignee_tel"), stars),
    }
    return ok.select(*[typed.get(c, F.col(c)).alias(c) for c in ORDER_COLUMNS],
                     utc_date(created).alias("create_date"), utc_hour(created).alias("create_hour"),
                     "change_ts", "entry_id")


def order_rejects(winners: DataFrame) -> DataFrame:
    """Winning order versions that cannot be stored, with the reason and raw text."""
    return (winners.withColumn("reason", order_reject_reason())
                   .where(F.col("reason").isNotNull())
                   .select("id", "entry_id", "reason", "total_amount", "create_time"))


def order_details(entries: DataFrame) -> DataFrame:
    """One record per order-detail id: text columns, price as money, and its entry's change_ts."""
    winners = latest_per_key(
        decode(changed_rows(entries, "order_detail", ["INSERT"]), DETAIL_COLUMNS), "id")
    return winners.select("id", "order_id", "sku_name", "sku_id", "order_price",
                          to_money(F.col("order_price")).alias("sku_price"),
                          "img_url", "sku_num", "change_ts")


def payments(entries: DataFrame) -> DataFrame:
    """(order_id, total_amount as text) of the latest inserted version of each payment id."""
    rows = decode(changed_rows(entries, "payment_info", ["INSERT"]), ["id", "order_id", "total_amount"])
    return latest_per_key(rows, "id").select("order_id", "total_amount")


def user_changes(entries: DataFrame) -> DataFrame:
    """User inserts and updates, one row per (entry_id, row_no)."""
    rows = changed_rows(entries, "user_info", ["INSERT", "UPDATE"])
    return decode(rows, USER_COLUMNS)


def latest_users(changes: DataFrame) -> DataFrame:
    """Latest change per user id with its change_ts and seq."""
    return latest_per_key(changes, "id").select(*USER_COLUMNS, "change_ts", "seq")


def _user_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows and changes in one frame with a version order key (snapshot first)."""
    snap = snapshot.select(F.col("user_id").cast("string").alias("id"), "login_name",
                           "user_level", "birthday", "gender",
                           F.lit("snapshot").alias("source"),
                           F.col("snapshot_ts").alias("valid_from"),
                           F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("seq"),
                           F.lit(None).cast("bigint").alias("entry_id"),
                           F.lit(None).cast("int").alias("row_no"))
    chg = changes.where(F.col("id").isNotNull()).select(
        *USER_COLUMNS, F.lit("change").alias("source"), F.col("change_ts").alias("valid_from"),
        F.lit(1).alias("src"), "seq", "entry_id", "row_no")
    return snap.unionByName(chg)


def backfill_users(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Current user per id: the last of its snapshot row and changes."""
    versions = _user_versions(snapshot, changes)
    winner = F.max_by(F.struct(*USER_COLUMNS[1:], "source", "valid_from"),
                      F.struct("src", "seq", "entry_id", "row_no")).alias("w")
    return versions.groupBy("id").agg(winner).select(
        "id", *[F.col(f"w.{c}").alias(c) for c in USER_COLUMNS[1:] + ["source", "valid_from"]])


def user_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each user with its validity interval [valid_from, valid_to)."""
    from pyspark.sql.window import Window

    versions = _user_versions(snapshot, changes.dropDuplicates(["entry_id", "row_no"]))
    order = Window.partitionBy("id").orderBy("src", "seq", "entry_id", "row_no")
    return versions.select(
        "id", F.row_number().over(order).cast("int").alias("version"), *USER_COLUMNS[1:],
        "valid_from", F.lead("valid_from").over(order).alias("valid_to"))
