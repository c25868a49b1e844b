"""Change-feed jobs: routing to topics, the order table with its live revenue feed, users.

The order and user jobs upsert per-batch winners into keyed tables whose
ordering is the change order (seq, entry_id, row_no), so a redelivered entry
changes nothing.  Orders are kept by date: when a newer version moves an order
to another date, a mark on the old one hides it there, and a report reads the
folders of its own dates alone.  The live revenue of an hour changes by the
difference between an order's new and old version.  Routing stores each
changed row once: copies of an entry share their commit time, so a batch looks
for earlier copies only among the stored rows of its own dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.text import mask_phone, to_money
from shopflow.functions.time import parse_utc_datetime, utc_date, utc_hour
from shopflow.operators import changes as C
from shopflow.session import new_job_dir
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.tables import BINLOG, stream_table
from shopflow.streaming.common import REPLAY_TRIGGER, await_all, persisted_nonempty, with_trigger

_S = T.StringType()
ORDER_SCHEMA = T.StructType(
    [T.StructField(c, T.DecimalType(18, 2) if c == "total_amount" else
                   T.TimestampType() if c == "create_time" else _S) for c in C.ORDER_COLUMNS]
    + [T.StructField("create_hour", _S), T.StructField("raw_amount", _S),
       T.StructField("raw_create_time", _S), T.StructField("reason", _S),
       T.StructField("change_ts", T.TimestampType()), T.StructField("seq", T.LongType()),
       T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
       T.StructField("create_date", T.DateType())])
LIVE_SCHEMA = T.StructType([
    T.StructField("create_hour", _S), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("orders", T.LongType()), T.StructField("create_date", T.DateType())])
USER_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in C.USER_COLUMNS]
    + [T.StructField("change_ts", T.TimestampType()), T.StructField("seq", T.LongType()),
       T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType())])

ROUTE_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("topic", _S), T.StructField("table_name", _S), T.StructField("op", _S),
    T.StructField("change_ts", T.TimestampType()), T.StructField("seq", T.LongType()),
    T.StructField("value", _S), T.StructField("change_date", T.DateType())])


#: Reason of the mark that an order has left a date.
MOVED = "moved"


def order_table(out: str) -> KeyedTable:
    """Inserted versions of each order (stored and rejected), by create_date."""
    return KeyedTable(f"{out}/orders", ORDER_SCHEMA, ["create_date", "id"], C.VERSION_ORDER,
                      partition_by="create_date")


def _stored_orders(spark: SparkSession, out: str, **kw) -> DataFrame:
    """Newest version of each order id with its reject reason, read as :meth:`KeyedTable.read` does."""
    return order_table(out).read(spark, **kw).where(~F.col("reason").eqNullSafe(F.lit(MOVED)))


def order_live_table(out: str) -> KeyedTable:
    """Live hourly revenue keyed by (create_date, create_hour)."""
    return KeyedTable(f"{out}/gmv_hourly_live", LIVE_SCHEMA, ["create_date", "create_hour"],
                      partition_by="create_date")


def user_table(out: str) -> KeyedTable:
    """Latest user row per id."""
    return KeyedTable(f"{out}/users", USER_SCHEMA, ["id"], C.VERSION_ORDER)


def _order_versions(rows: DataFrame) -> DataFrame:
    """Typed order rows with their reject reason (null when storable)."""
    created = parse_utc_datetime(F.col("create_time"))
    typed = {"total_amount": to_money(F.col("total_amount")), "create_time": created,
             "consignee_tel": mask_phone(F.col("consignee_tel"))}
    return rows.select(
        *[typed.get(c, F.col(c)).alias(c) for c in C.ORDER_COLUMNS],
        utc_hour(created).alias("create_hour"), F.col("total_amount").alias("raw_amount"),
        F.col("create_time").alias("raw_create_time"), C.order_reject_reason().alias("reason"),
        "change_ts", "seq", "entry_id", "row_no", utc_date(created).alias("create_date"))


def _changed_hours(fresh: DataFrame, live: KeyedTable, batch_id: int) -> DataFrame:
    """Live revenue of the hours that gain or lose orders by the ``fresh`` versions."""
    def part(prefix: str, sign: int) -> DataFrame:
        counted = fresh.where(F.col(f"{prefix}create_date").isNotNull() & F.col(f"{prefix}reason").isNull())
        return counted.select(F.col(f"{prefix}create_date").alias("create_date"), F.col(f"{prefix}create_hour").alias("create_hour"),
                              (F.col(f"{prefix}total_amount") * sign).alias("amount"), F.lit(sign).alias("orders"))

    change = part("", 1).unionByName(part("old.", -1))
    before = live.read(fresh.sparkSession, only=change.select("create_date"), before=batch_id)
    dates = change.select("create_date", "create_hour").distinct()
    both = change.unionByName(before.join(dates, ["create_date", "create_hour"], "left_semi"))
    return both.groupBy("create_date", "create_hour").agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"), F.sum("orders").cast("bigint").alias("orders"))


def start_order_job(spark: SparkSession, entries: DataFrame, out: str, checkpoints: str,
                    trigger: dict | None = None):
    """Upsert inserted orders by id, quarantine rejected winners, keep hourly revenue live."""
    table, live = order_table(out), order_live_table(out)
    rows = C.decode(C.changed_rows(entries, "order_info", ["INSERT"]), C.ORDER_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if persisted_nonempty(batch):
            found = _order_versions(C.latest_per_key(batch, "id"))
            figures = ["create_date", "create_hour", "total_amount", "reason", *C.VERSION_ORDER]
            stored = _stored_orders(batch.sparkSession, out, only=found.select("id"), columns=figures, before=batch_id)
            version = lambda row: F.struct(*[F.col(f"{row}{c}") for c in C.VERSION_ORDER])
            # Versions that replace the stored one, each with it as ``old``.
            fresh = (found.join(stored.select("id", F.struct(*figures).alias("old")), "id", "left")
                     .where(F.col("old").isNull() | (version("") > version("old."))).persist())
            moved = fresh.where(F.col("old").isNotNull() & ~F.col("old.create_date").eqNullSafe(F.col("create_date")))
            kept = {"id", "change_ts", *C.VERSION_ORDER}
            marks = moved.select(*[F.col("old.create_date") if f.name == "create_date" else F.lit(MOVED).alias("reason")
                                   if f.name == "reason" else F.col(f.name) if f.name in kept
                                   else F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA])
            table.write_batch(fresh.drop("old").unionByName(marks), batch_id)
            live.write_batch(_changed_hours(fresh, live, batch_id), batch_id)
            fresh.unpersist()
        batch.unpersist()

    q = with_trigger(rows.writeStream.foreachBatch(upsert)
                     .option("checkpointLocation", f"{checkpoints}/orders"), trigger).start()
    return [q]


def read_orders(spark: SparkSession, out: str, where: Column | None = None) -> DataFrame:
    """Current order table (stored orders only); a condition ``where`` on create_date limits what is read."""
    return (_stored_orders(spark, out, where=where).where(F.col("reason").isNull())
            .select(*C.ORDER_TABLE_COLUMNS))


def read_order_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Current quarantine of rejected orders."""
    return (_stored_orders(spark, out).where(F.col("reason").isNotNull())
            .select("id", "entry_id", "reason", F.col("raw_amount").alias("total_amount"),
                    F.col("raw_create_time").alias("create_time")))


def read_order_live(spark: SparkSession, out: str) -> DataFrame:
    """Current live hourly revenue (hours with orders)."""
    return (order_live_table(out).read(spark).where(F.col("orders") > 0)
            .select("create_date", "create_hour", "amount", "orders"))


def start_user_job(spark: SparkSession, entries: DataFrame, out: str, checkpoints: str,
                   trigger: dict | None = None):
    """Upsert the latest row of each account from user inserts and updates."""
    table = user_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if persisted_nonempty(batch):
            table.write_batch(C.latest_per_key(batch, "id"), batch_id)
        batch.unpersist()

    changes = C.user_changes(entries).select(*[f.name for f in USER_SCHEMA])
    q = with_trigger(changes.writeStream.foreachBatch(upsert)
                     .option("checkpointLocation", f"{checkpoints}/users"), trigger).start()
    return [q]


def read_users(spark: SparkSession, out: str) -> DataFrame:
    """Current user table."""
    return user_table(out).read(spark).select(*C.USER_COLUMNS, "change_ts", "seq")


def route_table(out: str) -> KeyedTable:
    """Routed records, one per changed row, in a folder per topic and UTC date of the change."""
    return KeyedTable(f"{out}/topics", ROUTE_SCHEMA, ["entry_id", "row_no"], partition_by=["topic", "change_date"])


def start_route_job(spark: SparkSession, entries: DataFrame, out: str, checkpoints: str,
                    trigger: dict | None = None):
    """Store each routed changed row once, however late it or a copy of it arrives."""
    table = route_table(out)

    def route(batch: DataFrame, batch_id: int) -> None:
        # Raw entries are read again where needed: cached, they take many times the space of their files.
        if not batch.isEmpty():
            day = F.coalesce(utc_date(F.col("change_ts")), F.lit("1970-01-01").cast("date")).alias("change_date")
            rows = C.change_route(batch).select("*", day)
            stored = table.versions(batch.sparkSession, before=batch_id).join(
                batch.select(day).distinct(), "change_date", "left_semi")
            table.write_batch(rows.join(stored, ["entry_id", "row_no"], "left_anti"), batch_id)

    q = with_trigger(entries.writeStream.foreachBatch(route)
                     .option("checkpointLocation", f"{checkpoints}/route"), trigger).start()
    return [q]


def read_routes(spark: SparkSession, out: str, topic: str | None = None) -> DataFrame:
    """Routed records written so far, of all topics or of one, whose folders alone are then read."""
    rows = route_table(out).versions(spark)
    return (rows if topic is None else rows.where(F.col("topic") == F.lit(topic))).select(
        "entry_id", "row_no", "topic", "table_name", "op", "change_ts", "seq", "value")


def _replay(spark: SparkSession, base: str, job: str, starter) -> str:
    root = new_job_dir(spark, job)
    await_all(starter(spark, stream_table(spark, base, BINLOG), f"{root}/out",
                      f"{root}/checkpoints", REPLAY_TRIGGER))
    return f"{root}/out"


def replay_orders(spark: SparkSession, base: str, job: str) -> str:
    """Run the order job over the whole change feed and stop; returns its output folder."""
    return _replay(spark, base, job, start_order_job)


def order_stream(spark: SparkSession, base: str) -> DataFrame:
    """Order table as the order job stores it after replaying the change feed."""
    return read_orders(spark, replay_orders(spark, base, "order_stream"))


def gmv_hourly_live(spark: SparkSession, base: str) -> DataFrame:
    """Live hourly revenue as the order job leaves it after replaying the feed."""
    return read_order_live(spark, replay_orders(spark, base, "gmv_hourly_live"))


def user_dim_stream(spark: SparkSession, base: str) -> DataFrame:
    """User table as the user job stores it after replaying the change feed."""
    return read_users(spark, _replay(spark, base, "user_dim_stream", start_user_job))


def change_route(spark: SparkSession, base: str) -> DataFrame:
    """Routed records as the routing job writes them after replaying the feed."""
    return read_routes(spark, _replay(spark, base, "change_route", start_route_job))
