"""Sale-detail tables built from the change feed and the user dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import baskets as B
from shopflow.operators import changes as C
from shopflow.operators import sales as S
from shopflow.sources.tables import BINLOG, USER_SNAPSHOT, read_table


def _matched(spark: SparkSession, base: str) -> DataFrame:
    entries = read_table(spark, base, BINLOG)
    orders = C.clean_orders(C.order_winners(entries))
    return S.match_details(orders, C.order_details(entries))


def order_detail_match(spark: SparkSession, base: str) -> DataFrame:
    """Order lines joined to their orders committed within 600 s, as sale fields."""
    return _matched(spark, base).select(*S.MATCH_COLUMNS)


def order_detail_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Every order and line classified as matched, late, detail_only or order_only."""
    entries = read_table(spark, base, BINLOG)
    return S.reconcile(C.order_winners(entries), C.order_details(entries))


def sale_detail(spark: SparkSession, base: str) -> DataFrame:
    """Matched lines with the buyer's current gender, level and age at the order date."""
    entries = read_table(spark, base, BINLOG)
    users = C.backfill_users(read_table(spark, base, USER_SNAPSHOT), C.user_changes(entries))
    return S.enrich(_matched(spark, base), users)


def sale_detail_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Matched lines with the buyer version current when the line was joined."""
    entries = read_table(spark, base, BINLOG)
    history = C.user_history(read_table(spark, base, USER_SNAPSHOT), C.user_changes(entries))
    return S.enrich_as_of(_matched(spark, base), history)


def sale_detail_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sale lines, buyers, revenue and share of unknown buyers per date."""
    entries = read_table(spark, base, BINLOG)
    users = C.backfill_users(read_table(spark, base, USER_SNAPSHOT), C.user_changes(entries))
    return S.daily_summary(_matched(spark, base), C.order_details(entries), users)


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that share orders, with how far that exceeds chance."""
    return B.bought_together(C.order_details(read_table(spark, base, BINLOG)))
