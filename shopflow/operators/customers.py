"""What customers are worth: by the channel that won them, and against all other buyers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.functions.text import MONEY_TYPE
from shopflow.session import checkpoint

#: Highest score of a buyer; scores cut the buyers into this many steps.
TOP_SCORE = 5


def _named(account: Column) -> Column:
    """The account as text, null for an empty one."""
    return F.nullif(account, F.lit(""))


def won_accounts(startups: DataFrame) -> DataFrame:
    """(uid, won_at, dt, ch): the first startup of each account in the whole log, on any device."""
    first = F.min(F.struct("ts", "log_id", "log_date", "ch")).alias("f")
    named = startups.withColumn("uid", _named(F.col("uid"))).where(F.col("uid").isNotNull())
    return named.groupBy("uid").agg(first).select(
        "uid", F.col("f.ts").alias("won_at"), F.col("f.log_date").alias("dt"), F.col("f.ch").alias("ch"))


def channel_value(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date and channel: accounts won, and what they have ordered since then.

    Orders are reduced to one row per account before they meet the channels, so
    an account with very many orders counts once among the buyers.
    """
    won = won_accounts(startups)
    since = orders.select(F.col("user_id").alias("uid"), "create_time", "total_amount").join(won.select("uid", "won_at"), "uid")
    bought = since.where(F.col("create_time") >= F.col("won_at")).groupBy("uid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    return won.join(bought, "uid", "left").groupBy("dt", "ch").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"), F.sum("amount").cast(MONEY_TYPE).alias("amount"))


def score_cuts(rows: DataFrame, measures: dict[str, Column]) -> dict[str, list]:
    """For each measure, the smallest values that earn the scores 2 to ``TOP_SCORE`` (None where no row does).

    A row's score is 1 + floor(TOP_SCORE * worse / all), ``worse`` being the rows with a strictly
    smaller value.  Distinct values are counted in sorted partitions and numbered through by the
    partitions' totals, so no task sees all of them.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("decimal(28,2)").alias("value"))
                      for name, value in measures.items()])
    tallies = (rows.select(F.inline(pairs)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
               .repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    tallies = checkpoint(tallies)
    # One row per measure and partition.
    parts = tallies.groupBy("measure", "part").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("measure")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("measure", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(whole).alias("all"))
    below = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.col("n_below"), F.lit(0))
    counted = tallies.withColumn("n_below", F.sum("n").over(below)).join(parts, ["measure", "part"])
    cuts = counted.groupBy("measure").agg(*[
        F.min(F.when(TOP_SCORE * worse >= k * F.col("all"), F.col("value"))).alias(f"cut_{k}") for k in range(1, TOP_SCORE)])
    found = {r["measure"]: list(r)[1:] for r in cuts.collect()}
    return {name: found.get(name, [None] * (TOP_SCORE - 1)) for name in measures}


def buyer_segments(orders: DataFrame) -> DataFrame:
    """Every buyer scored from 1 to 5 by last order, number of orders and amount, against all others."""
    buyers = checkpoint(orders.withColumn("user_id", _named(F.col("user_id"))).where(F.col("user_id").isNotNull())
                        .groupBy("user_id").agg(F.max("create_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                                                F.sum("total_amount").cast(MONEY_TYPE).alias("amount")))
    measures = {"recency": F.unix_date("last_order"), "frequency": F.col("orders"), "value": F.col("amount")}
    cuts = score_cuts(buyers, measures)

    def score(name: str) -> Column:
        passed = [(measures[name] >= F.lit(cut)).cast("int") for cut in cuts[name] if cut is not None]
        return reduce(lambda a, b: a + b, passed, F.lit(1)).alias(name)

    return buyers.select("*", *[score(name) for name in measures])
