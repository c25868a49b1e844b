"""Revenue reports and the combined dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import activity as A
from shopflow.operators import changes as C
from shopflow.operators import funnel
from shopflow.operators import orders as O
from shopflow.operators import reports as R
from shopflow.plans.activity import DEFAULT_REPORT_DATE, date_literal, dau_daily
from shopflow.plans.changes import orders as stored_orders
from shopflow.sources.tables import APP_LOGS, BINLOG, PROVINCES, read_table


def gmv_total(spark: SparkSession, base: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Exact revenue of orders created on the report date, any status (null without orders)."""
    return O.gmv_total(stored_orders(spark, base), date_literal(report_date))


def gmv_hourly(spark: SparkSession, base: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Revenue per creation hour of the report date; hours without orders absent."""
    return O.gmv_hourly(stored_orders(spark, base), date_literal(report_date))


def gmv_vs_yesterday(spark: SparkSession, base: str,
                     report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Hourly revenue of the report date beside the day before, 24 rows, as doubles."""
    return A.today_vs_yesterday(stored_orders(spark, base), "create_date", "create_hour",
                                F.col("total_amount"), date_literal(report_date))


def province_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per (creation date, province id text) with the province name."""
    return O.province_sales(stored_orders(spark, base), read_table(spark, base, PROVINCES))


def daily_totals(spark: SparkSession, base: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Dashboard headline of one date: actives, new devices and revenue as three rows."""
    return R.daily_totals(dau_daily(spark, base), stored_orders(spark, base), date_literal(report_date))


def daily_totals_all_dates(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures for every date with actives or orders."""
    return R.daily_totals_all_dates(dau_daily(spark, base), stored_orders(spark, base))


def hour_value_map(spark: SparkSession, base: str) -> DataFrame:
    """One hour-to-value map per (metric, date): new daily actives and revenue."""
    return R.hour_value_map(dau_daily(spark, base), stored_orders(spark, base))


def order_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Stored orders and revenue per creation date, by each order's latest status."""
    return O.status_daily(stored_orders(spark, base),
                          C.latest_order_status(read_table(spark, base, BINLOG)))


def payment_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """What was paid beside what was ordered, order by order, with unpaid orders and payments without an order."""
    return O.reconcile_payments(stored_orders(spark, base), C.payments(read_table(spark, base, BINLOG)))


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per date: accounts that start the app, then click an item, fill the cart and order."""
    return funnel.purchase_funnel(read_table(spark, base, APP_LOGS), stored_orders(spark, base))
