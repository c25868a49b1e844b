"""Dashboard of one date, answered from the tables that the daily-actives and order jobs keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import reports as R
from shopflow.plans.activity import DEFAULT_REPORT_DATE, date_literal
from shopflow.streaming import activity as actives
from shopflow.streaming import changes


def read_dashboard(spark: SparkSession, dau_out: str, order_out: str, report_date: str) -> DataFrame:
    """Hourly actives and revenue beside the day before, with day totals.

    Reads the stored folders of these two dates alone, and shows rows that the jobs have stored since the last call.
    """
    day = date_literal(report_date)
    both_days = lambda column: F.col(column).isin(day, F.date_sub(day, 1))
    dau = actives.read_dau(spark, dau_out, where=both_days("log_date"))
    orders = changes.read_orders(spark, order_out, where=both_days("create_date"))
    return R.hourly_dashboard(dau, orders, day)


def stored_dashboard(spark: SparkSession, base: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Fill both stored tables from their feeds, then answer the dashboard from them."""
    return read_dashboard(spark, actives.replay(spark, base, "stored_dashboard"),
                          changes.replay_orders(spark, base, "stored_dashboard"), report_date)
