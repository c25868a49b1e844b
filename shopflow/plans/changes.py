"""Change-feed reports: routing, audit, orders, order lines and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import changes as C
from shopflow.operators import mirror as M
from shopflow.sources.tables import BINLOG, USER_SNAPSHOT, read_table


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, BINLOG)


def change_route(spark: SparkSession, base: str) -> DataFrame:
    """Routed changes as per-row JSON records, redelivered entries counted once."""
    return C.change_route(_entries(spark, base))


def change_feed_audit(spark: SparkSession, base: str) -> DataFrame:
    """Entries, redelivered copies and changed rows per (entry type, table, op), with routing."""
    return C.audit(_entries(spark, base))


def orders(spark: SparkSession, base: str) -> DataFrame:
    """Stored orders (with the winning entry's change_ts and entry_id)."""
    return C.clean_orders(C.order_winners(_entries(spark, base)))


def order_table(spark: SparkSession, base: str) -> DataFrame:
    """The order table as the order job stores it: 18 after-image columns, date and hour."""
    return orders(spark, base).select(*C.ORDER_TABLE_COLUMNS)


def order_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Inserted orders whose winning version cannot be stored, with the reason."""
    return C.order_rejects(C.order_winners(_entries(spark, base)))


def order_details(spark: SparkSession, base: str) -> DataFrame:
    """One record per order line id from the latest inserted version, price as money."""
    return C.order_details(_entries(spark, base))


def user_dim(spark: SparkSession, base: str) -> DataFrame:
    """Latest row of each account from user inserts and updates."""
    return C.latest_users(C.user_changes(_entries(spark, base)))


def user_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Current account per id: the user dump overridden by later inserts and updates."""
    return C.backfill_users(read_table(spark, base, USER_SNAPSHOT),
                            C.user_changes(_entries(spark, base)))


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Every known version of each account with its validity interval."""
    return C.user_history(read_table(spark, base, USER_SNAPSHOT),
                          C.user_changes(_entries(spark, base)))


def shop_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Current copy of every shop record: the user dump with all changes applied, deletes included."""
    return M.mirror(read_table(spark, base, USER_SNAPSHOT), _entries(spark, base))
