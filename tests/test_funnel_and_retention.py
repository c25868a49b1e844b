"""Worked answers for the purchase funnel and the retention table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shopflow.operators import activity as A
from shopflow.operators.funnel import purchase_funnel
from shopflow.plans import activity as PA
from tests.builders import app_logs, at, event, startup


def _orders(spark, rows):
    table = spark.createDataFrame([(u, at(t), a) for u, t, a in rows], "user_id string, create_time timestamp, amount string")
    return table.select("user_id", "create_time", F.to_date("create_time").alias("create_date"),
                        F.col("amount").cast("decimal(18,2)").alias("total_amount"))


def test_funnel_counts_steps_in_order_within_a_date(spark):
    lines = [("2024-01-01 10:00:00", startup("m1", uid="a")), ("2024-01-01 10:00:00", event("m2", "clickItem", uid="a")),
             ("2024-01-01 10:05:00", event("m1", "addCart", uid="a")),          # all steps, on two devices
             ("2024-01-01 10:00:00", startup("m3", uid="b")), ("2024-01-01 10:01:00", event("m3", "addCart", uid="b")),
             ("2024-01-01 10:02:00", event("m3", "clickItem", uid="b")),        # the cart came before the click
             ("2024-01-01 09:59:00", event("m4", "clickItem", uid="c")), ("2024-01-01 10:00:00", startup("m4", uid="c")),
             ("2024-01-01 23:59:00", startup("m5", uid="d")), ("2024-01-02 00:01:00", event("m5", "clickItem", uid="d")),
             ("2024-01-02 08:00:00", event("m1", "clickItem", uid="a")), ("2024-01-03 08:00:00", startup("m6", uid="")),
             ("2024-01-02 08:00:00", startup("m1", uid="a")), ("2024-01-02 09:00:00", startup("m1", uid="a"))]
    orders = _orders(spark, [("a", "2024-01-01 10:05:00", "5.00"), ("a", "2024-01-01 12:00:00", "2.50"),
                             ("a", "2024-01-01 10:04:59", "9.00"), ("a", "2024-01-02 10:00:00", "9.00"),
                             ("b", "2024-01-01 12:00:00", "9.00")])
    found = [tuple(r) for r in purchase_funnel(app_logs(spark, lines), orders).orderBy("dt").collect()]
    day = lambda n: dt.date(2024, 1, n)
    assert [(*r[:5], r[5] and str(r[5])) for r in found] == [(day(1), 4, 2, 1, 1, "7.50"), (day(2), 1, 1, 0, 0, None)]


def test_retention_fills_days_without_returns(spark):
    days = [("a", 1), ("a", 1), ("a", 4), ("b", 1), ("b", 2), ("c", 1), ("d", 4)]
    table = spark.createDataFrame([(m, dt.date(2024, 1, d)) for m, d in days], "mid string, log_date date")
    found = [(r["cohort"].day, *tuple(r)[1:]) for r in A.retention(table).orderBy("cohort", "day_no").collect()]
    assert found == [(1, 0, 3, 3, 100.0), (1, 1, 3, 1, 33.3), (1, 2, 3, 0, 0.0), (1, 3, 3, 1, 33.3), (4, 0, 1, 1, 100.0)]
    assert A.retention(table.where("mid = 'x'")).count() == 0


def test_retention_of_a_calendar_date_sums_to_its_actives(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    found = PA.device_retention(spark, base).groupBy(F.date_add("cohort", F.col("day_no")).alias("log_date")).agg(F.sum("active"))
    assert dict(found.collect()) == dict(PA.dau_daily(spark, base).groupBy("log_date").count().collect())
