"""Coupon-abuse reports over the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import alerts as AL
from shopflow.operators import rings as RI
from shopflow.plans.activity import event_logs
from shopflow.plans.changes import orders


def device_window_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per device and sliding 5-minute window: coupon accounts and items, actions, clicks."""
    return AL.window_activity(event_logs(spark, base))


def coupon_alert_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows with coupons from three or more accounts and no item click."""
    return AL.alert_windows(event_logs(spark, base))


def coupon_alerts(spark: SparkSession, base: str) -> DataFrame:
    """At most one alert per device and minute: the latest qualifying window of the minute."""
    return AL.throttle(AL.alert_windows(event_logs(spark, base)))


def alert_device_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per device and day: how often it alerted and how many accounts and items were involved."""
    return AL.device_daily(coupon_alerts(spark, base))


def coupon_abuse_rings(spark: SparkSession, base: str) -> DataFrame:
    """Accounts of coupon-abuse alerts, grouped into rings that share devices, with what each has ordered."""
    return RI.with_orders(RI.account_rings(coupon_alerts(spark, base)), orders(spark, base))
