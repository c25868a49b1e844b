"""Daily conversion funnel: accounts that start the app, then click an item, fill the cart and order.

Each step is the first of its kind at or after the step before, within one UTC
date.  The log is read once into narrow rows; each step then meets one row per
account and date and is reduced to its earliest time, so an account with very
many actions is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import MONEY_TYPE
from shopflow.operators import logs as L
from shopflow.session import checkpoint

CLICK, CART = "clickItem", "addCart"
START = "startup"


def _account(uid: Column) -> Column:
    """The account as text, null for an empty one."""
    return F.nullif(uid, F.lit(""))


def log_steps(logs: DataFrame) -> DataFrame:
    """(dt, uid, ts, step) of startups, item clicks and cart additions with an account."""
    parsed = L.decode_lines(logs)
    step = F.when(L.is_startup(), F.lit(START)).otherwise(F.col("evid"))
    steps = parsed.select(F.col("log_date").alias("dt"), _account(F.col("uid")).alias("uid"), "ts", step.alias("step"))
    return steps.where(F.col("uid").isNotNull() & F.col("step").isin(START, CLICK, CART))


def _next_step(steps: DataFrame, step: str, before: DataFrame, name: str) -> DataFrame:
    """Add the time ``name`` of each account's first ``step`` at or after its latest time in ``before``."""
    last = before.columns[-1]
    later = steps.where(F.col("step") == F.lit(step)).join(before.select("dt", "uid", last), ["dt", "uid"])
    return later.where(F.col("ts") >= F.col(last)).groupBy("dt", "uid").agg(F.min("ts").alias(name))


def purchase_funnel(logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts that reached each step per date, and the exact amount of the orders that completed it."""
    steps = checkpoint(log_steps(logs))
    started = steps.where(F.col("step") == F.lit(START)).groupBy("dt", "uid").agg(F.min("ts").alias("started_at"))
    clicked = _next_step(steps, CLICK, started, "clicked_at")
    carted = _next_step(steps, CART, clicked, "carted_at")
    bought = orders.select(F.col("create_date").alias("dt"), _account(F.col("user_id")).alias("uid"), "create_time", "total_amount")
    ordered = (bought.join(carted, ["dt", "uid"]).where(F.col("create_time") >= F.col("carted_at"))
               .groupBy("dt", "uid").agg(F.sum("total_amount").alias("amount")))
    # One row per account, date and step reached, counted together.
    reached = [df.select("dt", F.lit(name).alias("step"), amount.alias("amount"))
               for df, name, amount in [(started, "started", F.lit(None).cast("decimal(28,2)")),
                                        (clicked, "clicked", F.lit(None).cast("decimal(28,2)")),
                                        (carted, "carted", F.lit(None).cast("decimal(28,2)")),
                                        (ordered, "ordered", F.col("amount"))]]
    rows = reached[0].unionByName(reached[1]).unionByName(reached[2]).unionByName(reached[3])
    count = lambda name: F.count_if(F.col("step") == F.lit(name)).alias(name)
    return rows.groupBy("dt").agg(count("started"), count("clicked"), count("carted"), count("ordered"),
                                  F.sum("amount").cast(MONEY_TYPE).alias("amount"))
