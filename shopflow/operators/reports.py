"""Dashboard headline and chart shapes that combine actives and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.operators import activity as A
from shopflow.operators import orders as O

# Headline labels shown on the dashboard: daily actives, new devices, order revenue.
HEADLINE_NAMES = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}


def daily_totals(dau: DataFrame, orders: DataFrame, report_date: Column) -> DataFrame:
    """Three rows (id, name, value): actives, new devices and revenue of the report date."""
    actives = A.dau_total(dau, report_date).select(
        F.lit("dau").alias("id"), F.col("dau").cast("double").alias("value"))
    new = (A.first_seen(dau).where(F.col("first_date") == report_date)
           .agg(F.count(F.lit(1)).cast("double").alias("value"))
           .select(F.lit("new_mid").alias("id"), "value"))
    revenue = O.gmv_total(orders, report_date).select(
        F.lit("order_amount").alias("id"), F.col("gmv").cast("double").alias("value"))
    names = F.create_map(*[x for k, v in HEADLINE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (actives.unionByName(new).unionByName(revenue)
                   .select("id", names[F.col("id")].alias("name"), "value"))


def daily_totals_all_dates(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date with actives or orders: dau, new devices, revenue and order count."""
    per_dau = dau.groupBy(F.col("log_date").alias("dt")).agg(F.count(F.lit(1)).alias("dau"))
    per_new = A.first_seen(dau).groupBy(F.col("first_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("new_mid"))
    per_order = O.daily_order_totals(orders)
    joined = per_dau.join(per_new, "dt", "left").join(per_order, "dt", "full_outer")
    return joined.select("dt", F.coalesce("dau", F.lit(0)).alias("dau"),
                         F.coalesce("new_mid", F.lit(0)).alias("new_mid"), "gmv",
                         F.coalesce("orders", F.lit(0)).alias("orders"))


def hour_value_map(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """One hour -> value map per (metric, date): new daily actives, and revenue as double."""
    actives = dau.groupBy(F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).withColumn("metric", F.lit("dau"))
    revenue = orders.groupBy(F.col("create_date").alias("dt"),
                             F.col("create_hour").alias("hour")).agg(
        F.sum("total_amount").cast("double").alias("value")).withColumn("metric",
                                                                        F.lit("order_amount"))
    series = actives.unionByName(revenue)
    entries = F.array_sort(F.collect_list(F.struct("hour", "value")))
    return series.groupBy("metric", "dt").agg(F.map_from_entries(entries).alias("hours"))


def hourly_dashboard(dau: DataFrame, orders: DataFrame, report_date: Column) -> DataFrame:
    """48 rows (metric, hour, today, yesterday, total): new daily actives and revenue, zero-filled, as doubles.

    ``total`` is the metric's figure for the whole report date; revenue has none on a day without orders.
    """
    exact = "decimal(28,2)"
    rows = dau.select(F.lit("dau").alias("metric"), F.col("log_date").alias("dt"), F.col("log_hour").alias("hour"),
                      F.lit(1).cast(exact).alias("value"))
    rows = rows.unionByName(orders.select(F.lit("order_amount").alias("metric"), F.col("create_date").alias("dt"),
                                          F.col("create_hour").alias("hour"), F.col("total_amount").cast(exact).alias("value")))
    on = lambda date: F.sum(F.when(F.col("dt") == date, F.col("value")))
    sums = rows.groupBy("metric", "hour").agg(on(report_date).alias("today"),
                                              on(F.date_sub(report_date, 1)).alias("yesterday"))
    grid = A.hour_spine(dau.sparkSession).select(F.explode(F.array(F.lit("dau"), F.lit("order_amount"))).alias("metric"), "hour")
    day = F.sum("today").over(Window.partitionBy("metric"))
    total = F.when(F.col("metric") == F.lit("dau"), F.coalesce(day, F.lit(0))).otherwise(day)
    figures = grid.join(sums, ["metric", "hour"], "left").withColumn("total", total.cast("double"))
    return figures.select("metric", "hour", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                              for c in ("today", "yesterday")], "total")
