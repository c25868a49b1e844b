"""Fraud rings: accounts of coupon-abuse alerts that are joined by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import MONEY_TYPE
from shopflow.operators.components import connected_components
from shopflow.session import checkpoint

# First letters that keep a device apart from an account of the same text.  Devices sort first,
# so the smallest node of a ring is always its smallest device.
DEVICE, ACCOUNT = "d", "u"


def account_rings(alerts: DataFrame) -> DataFrame:
    """(uid, ring_id, ring_devices, ring_accounts, alerts) for every account in an alert.

    An alert links its device to each of its accounts; a ring is everything
    joined by a chain of links, named after its smallest device.
    """
    named = checkpoint(alerts.select("mid", F.explode("uids").alias("uid")).groupBy("mid", "uid").agg(
        F.count(F.lit(1)).alias("alerts")))
    links = named.select(F.concat(F.lit(DEVICE), "mid").alias("a"), F.concat(F.lit(ACCOUNT), "uid").alias("b"))
    found = connected_components(links)
    # The root of a ring is the one device that the components leave out.
    sizes = found.groupBy("root").agg(
        (F.count_if(F.startswith("node", F.lit(DEVICE))) + 1).alias("ring_devices"),
        F.count_if(F.startswith("node", F.lit(ACCOUNT))).alias("ring_accounts"))
    members = found.where(F.startswith("node", F.lit(ACCOUNT))).select(F.substr("node", F.lit(2)).alias("uid"), "root")
    per_account = named.groupBy("uid").agg(F.sum("alerts").alias("alerts"))
    return members.join(sizes, "root").join(per_account, "uid").select(
        "uid", F.substr("root", F.lit(2)).alias("ring_id"), "ring_devices", "ring_accounts", "alerts")


def with_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each account's number of orders (0 when none) and their exact amount (null when none)."""
    bought = orders.groupBy(F.col("user_id").alias("uid")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_TYPE).alias("amount"))
    return accounts.join(bought, "uid", "left").select(
        *accounts.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "amount")
