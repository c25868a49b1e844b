"""Reports about customers: channels, segments, recommendations and the win-back list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import changes as C
from shopflow.operators import customers, recommend, returning
from shopflow.plans.activity import startup_logs
from shopflow.plans.changes import orders as stored_orders
from shopflow.sources.tables import APP_LOGS, BINLOG, read_table

DEFAULT_RETURN_DATE = "2025-06-22"


def channel_value(spark: SparkSession, base: str) -> DataFrame:
    """Accounts won per date and download channel, and what they went on to order."""
    return customers.channel_value(startup_logs(spark, base), stored_orders(spark, base))


def buyer_segments(spark: SparkSession, base: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by recency, frequency and value."""
    return customers.buyer_segments(stored_orders(spark, base))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """The ten products closest to what each buyer bought, without the bought ones."""
    details = C.order_details(read_table(spark, base, BINLOG))
    return recommend.recommend(recommend.purchases(stored_orders(spark, base), details))


def device_return_scores(spark: SparkSession, base: str, report_date: str = DEFAULT_RETURN_DATE) -> DataFrame:
    """Chance of each device to start the app within the seven days from the report date."""
    return returning.return_scores(read_table(spark, base, APP_LOGS), dt.date.fromisoformat(report_date))
