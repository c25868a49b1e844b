"""Revenue reports over the stored order table (one row per order id)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import MONEY_TYPE, is_plain_decimal, to_money


def _money_sum(col: str = "total_amount") -> Column:
    return F.sum(col).cast(MONEY_TYPE)


def gmv_total(orders: DataFrame, report_date: Column) -> DataFrame:
    """Exact revenue of orders created on the report date, any status; null for a day without orders."""
    return (orders.where(F.col("create_date") == report_date)
                  .agg(_money_sum().alias("gmv"))
                  .select(report_date.alias("dt"), "gmv"))


def gmv_hourly(orders: DataFrame, report_date: Column) -> DataFrame:
    """Exact revenue per creation hour of the report date."""
    return (orders.where(F.col("create_date") == report_date)
                  .groupBy("create_hour").agg(_money_sum().alias("amount")))


def province_sales(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and revenue per (create_date, province_id text), with the province name.

    The name joins on the text read as an integer; the province table is small
    and fixed, so the planner broadcasts it by its measured size.
    """
    per = orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount"))
    names = provinces.select(F.col("province_id").alias("pid"), F.col("name").alias("province_name"))
    return (per.join(names, F.col("province_id").try_cast("int") == F.col("pid"), "left")
               .select("create_date", "province_id", "province_name", "orders", "amount"))


def daily_order_totals(orders: DataFrame) -> DataFrame:
    """Revenue and order count per creation date."""
    return orders.groupBy(F.col("create_date").alias("dt")).agg(
        _money_sum().alias("gmv"), F.count(F.lit(1)).alias("orders"))


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, and per other order id that payments name: what was ordered beside what was paid.

    ``status`` is the first that applies of no_order, unpaid, bad_amount (a
    payment without a readable amount), paid, underpaid and overpaid.  Payments
    are summed per order before the join.
    """
    readable = is_plain_decimal(F.col("total_amount"))
    paid = payments.groupBy(F.col("order_id").alias("paid_id")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(~readable).alias("bad"),
        F.sum(to_money(F.col("total_amount"))).cast(MONEY_TYPE).alias("paid_amount"))
    both = orders.select("id", F.col("total_amount").alias("order_amount")).join(paid, F.col("id") == F.col("paid_id"), "full_outer")
    status = (F.when(F.col("id").isNull(), F.lit("no_order")).when(F.col("payments").isNull(), F.lit("unpaid"))
               .when(F.col("bad") > 0, F.lit("bad_amount")).when(F.col("paid_amount") == F.col("order_amount"), F.lit("paid"))
               .when(F.col("paid_amount") < F.col("order_amount"), F.lit("underpaid")).otherwise(F.lit("overpaid")))
    return both.select(F.coalesce("id", "paid_id").alias("order_id"), status.alias("status"), "order_amount", "paid_amount",
                       F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))


def status_daily(orders: DataFrame, latest_status: DataFrame) -> DataFrame:
    """Orders and revenue per (create_date, latest order_status).

    ``latest_status`` is (id, order_status) from the newest insert or update of each order.
    """
    current = orders.select("id", "create_date", "total_amount").join(
        latest_status.select("id", F.col("order_status").alias("status")), "id", "left")
    return current.groupBy("create_date", F.col("status").alias("order_status")).agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount"))
