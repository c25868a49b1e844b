"""Sale detail: order lines joined to their orders within a time band, enriched with the buyer.

The order-line join is an equi-join on the order id with a band condition on
the two commit times, written in the interval form that Structured Streaming
also uses to expire join state.  Buyer lookups are equi-joins on the user id;
the versioned form adds a validity-range condition on the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import half_up_percent
from shopflow.functions.time import elapsed_years

JOIN_SECONDS = 600

MATCH_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id",
                 "sku_id", "sku_price", "sku_name", "dt"]
SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id",
                "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
                         F.col("create_date").alias("dt"), F.col("change_ts").alias("o_ts"))


def _detail_side(details: DataFrame) -> DataFrame:
    return details.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_price",
                          "sku_name", F.col("change_ts").alias("d_ts"))


def within_band(d_ts: str, o_ts: str, seconds: int):
    """d_ts within ``seconds`` of o_ts, both ends inclusive (interval form)."""
    band = F.expr(f"INTERVAL {seconds} SECONDS")
    return (F.col(d_ts) >= F.col(o_ts) - band) & (F.col(d_ts) <= F.col(o_ts) + band)


def match_details(orders: DataFrame, details: DataFrame, within_s: int = JOIN_SECONDS) -> DataFrame:
    """Lines whose order commits within ``within_s`` seconds (inclusive), either side first.

    Keeps both commit times (o_ts, d_ts) for the versioned buyer lookup.
    """
    o = _order_side(orders)
    d = _detail_side(details)
    cond = (F.col("order_id") == F.col("o_id")) & within_band("d_ts", "o_ts", within_s)
    return d.join(o, cond, "inner").select(*MATCH_COLUMNS, "o_ts", "d_ts")


def reconcile(orders: DataFrame, details: DataFrame, within_s: int = JOIN_SECONDS) -> DataFrame:
    """Full outer join of orders and lines: matched, late, detail_only or order_only."""
    o = orders.select(F.col("id").alias("o_id"), F.col("change_ts").alias("o_ts"))
    d = details.select(F.col("id").alias("order_detail_id"), "order_id",
                       F.col("change_ts").alias("d_ts"))
    # Lines without an order id get keys of their own, so that they do not meet in one task.
    key = F.coalesce("order_id", F.concat(F.lit("line "), "order_detail_id"))
    joined = d.join(o, (key == F.col("o_id")) & (F.col("order_id") == F.col("o_id")), "full_outer")
    gap = F.expr("(unix_micros(d_ts) - unix_micros(o_ts)) div 1000000")
    status = (F.when(F.col("order_detail_id").isNull(), F.lit("order_only"))
               .when(F.col("o_id").isNull(), F.lit("detail_only"))
               .when(F.abs(F.unix_micros("d_ts") - F.unix_micros("o_ts"))
                     <= F.lit(within_s * 1_000_000), F.lit("matched"))
               .otherwise(F.lit("late")))
    return joined.select(F.coalesce("o_id", "order_id").alias("order_id"), "order_detail_id",
                         status.alias("status"), gap.alias("gap_seconds"))


def enrich(matched: DataFrame, users: DataFrame) -> DataFrame:
    """Buyer's current gender, level and age (365-day years at dt); unknown buyers get age 0."""
    u = users.select(F.col("id").alias("u_id"), F.col("gender").alias("user_gender"),
                     "user_level", "birthday")
    joined = matched.join(u, F.col("user_id") == F.col("u_id"), "left")
    return joined.withColumn("user_age", elapsed_years(F.col("birthday"), F.col("dt"))) \
        .select(*SALE_COLUMNS)


def enrich_as_of(matched: DataFrame, history: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Buyer version current at join time, the later of the two commit times; columns in ``keep`` stay."""
    h = history.select(F.col("id").alias("u_id"), F.col("gender").alias("user_gender"),
                       "user_level", "birthday", "valid_from", "valid_to")
    jt = F.greatest(F.col("o_ts"), F.col("d_ts"))
    cond = ((F.col("user_id") == F.col("u_id")) & (F.col("valid_from") <= jt)
            & (F.col("valid_to").isNull() | (jt < F.col("valid_to"))))
    joined = matched.join(h, cond, "left")
    return joined.withColumn("user_age", elapsed_years(F.col("birthday"), F.col("dt"))) \
        .select(*SALE_COLUMNS, *(keep or []))


def daily_summary(matched: DataFrame, details: DataFrame, users: DataFrame) -> DataFrame:
    """Per date: sale lines, distinct buyers, revenue, and the percentage of lines without a known buyer.

    Lines are first combined per date and buyer, so only those sums meet the users.
    Lines without a valid price or whole quantity add no revenue.
    """
    count = F.when(F.col("sku_num").rlike(r"^[+-]?[0-9]+\z"), F.col("sku_num").try_cast("decimal(18,0)"))
    quantity = details.select(F.col("id").alias("order_detail_id"), count.alias("quantity"))
    per_buyer = matched.join(quantity, "order_detail_id", "left").groupBy("dt", "user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("sku_price") * F.col("quantity")).alias("revenue"))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    unknown = F.sum(F.when(F.col("known").isNull(), F.col("lines")).otherwise(0))
    return per_buyer.join(known, "user_id", "left").groupBy("dt").agg(
        F.sum("lines").alias("lines"), F.count("user_id").alias("buyers"),
        F.sum("revenue").try_cast("decimal(18,2)").alias("revenue"),
        half_up_percent(unknown, F.sum("lines")).alias("unknown_share"))
