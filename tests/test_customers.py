"""Worked answers for channels, segments, recommendations and the win-back list."""

import datetime as dt
import os
import re

import numpy as np
from pyspark.sql import functions as F

from shopflow.operators import customers, recommend, returning
from shopflow.operators import logs as L
from shopflow.plans import activity as PA
from shopflow.plans import customers as PC
from shopflow.sources.tables import APP_LOGS, read_table
from tests.builders import app_logs, at, event, startup


def _orders(spark, rows):
    table = spark.createDataFrame([(str(i), u, at(t), a) for i, (u, t, a) in enumerate(rows)],
                                  "id string, user_id string, create_time timestamp, amount string")
    return table.select("id", "user_id", "create_time", F.to_date("create_time").alias("create_date"),
                        F.col("amount").cast("decimal(18,2)").alias("total_amount"))


def test_an_account_belongs_to_the_channel_of_its_first_startup(spark):
    lines = [("2024-01-01 10:00:00", startup("m1", uid="a", ch="web")), ("2024-01-01 10:00:00", startup("m2", uid="a", ch="store")),
             ("2024-01-01 11:00:00", startup("m3", uid="b", ch="web")), ("2024-01-02 10:00:00", startup("m3", uid="c", ch=None)),
             ("2024-01-02 11:00:00", startup("m3", uid="", ch="web"))]
    orders = _orders(spark, [("a", "2024-01-01 09:59:59", "9.00"), ("a", "2024-01-01 10:00:00", "1.50"), ("a", "2024-02-01 10:00:00", "2.00"),
                             ("", "2024-02-01 10:00:00", "9.00"), ("unseen", "2024-02-01 10:00:00", "9.00")])
    found = customers.channel_value(L.decode_startups(app_logs(spark, lines)), orders).orderBy("dt").collect()
    assert [(r[0].day, *r[1:5], r[5] and str(r[5])) for r in found] == [(1, "web", 2, 1, 2, "3.50"), (2, None, 1, 0, 0, None)]


def test_segments_count_the_buyers_that_are_strictly_worse(spark):
    rows = [(f"u{k}", f"2024-01-{1 + k // 2:02d} 10:00:00", f"{k}.00") for k in range(10)]
    found = {r["user_id"]: tuple(r)[2:] for r in customers.buyer_segments(_orders(spark, [*rows, ("u0", "2024-01-01 00:00:00", "100.00"),
                                                                                       (None, "2024-01-09 00:00:00", "1.00")])).collect()}
    assert len(found) == 10
    scores = {u: f[2:] for u, f in found.items()}
    assert scores["u0"] == (1, 5, 5) and scores["u1"] == (1, 1, 1) and scores["u3"] == (2, 1, 2) and scores["u9"] == (5, 1, 5)
    assert customers.buyer_segments(_orders(spark, rows).limit(0)).count() == 0


def test_recommendations_rank_near_products_that_are_not_bought(spark):
    bought = {"a": "xy", "b": "xyz", "c": "x", "d": "zw", "e": "q"}
    table = spark.createDataFrame([(u, s) for u, skus in bought.items() for s in skus], "user_id string, sku_id string")
    found = [(r[0], r[1], r[2], round(r[3], 6)) for r in recommend.recommend(table).orderBy("user_id", "rank").collect()]
    xy, xz, yz, zw = 2 / 6 ** .5, 1 / 6 ** .5, 1 / 2, 1 / 2 ** .5
    want = [("a", 1, "z", xz + yz), ("b", 1, "w", zw), ("c", 1, "y", xy), ("c", 2, "z", xz), ("d", 1, "y", yz), ("d", 2, "x", xz)]
    assert found == [(*w[:3], round(w[3], 6)) for w in want]
    assert [tuple(r)[:3] for r in recommend.recommend(table.where("user_id <> 'd'"), limit=1, near=1).orderBy("user_id").collect()] == [
        ("c", 1, "y")]


def test_offers_are_added_up_where_the_account_is_gathered(spark):
    table = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "user_id string, sku_id string")
    plan = recommend.recommend(table)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id#" in plan and not re.search(r"hashpartitioning\(user_id#\d+, (sku_id|other)#", plan)


def _auc(score, returned):
    better = sum((score[returned][:, None] > part).sum() + (score[returned][:, None] == part).sum() / 2
                 for part in np.array_split(score[~returned], 50))
    return better / (returned.sum() * (~returned).sum())


def test_return_scores_foretell_the_next_week(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = PC.device_return_scores(spark, base)
    later = PA.startup_logs(spark, base).where("log_date between date'2025-06-22' and date'2025-06-28'").select("mid").distinct()
    rows = found.join(later.withColumn("came", F.lit(True)), "mid", "left").toPandas()
    came, chance = rows["came"].notna().to_numpy(), rows["probability"].to_numpy()
    assert len(rows) > 100 and not np.isnan(chance).any() and chance.min() >= 0 and chance.max() <= 1
    assert _auc(chance, came) >= _auc(rows["active_days"].to_numpy(), came) - 0.01
    assert ((chance - came) ** 2).mean() < came.mean() * (1 - came.mean())


def test_return_scores_ignore_later_lines_and_work_on_short_logs(spark, data_dir):
    lines = [("2024-01-01 10:00:00", startup("m1")), ("2024-01-02 10:00:00", startup("m1")), ("2024-01-02 10:00:00", startup("m2")),
             ("2024-01-02 10:00:00", event("m3", "clickItem")), ("2024-01-03 00:00:00", startup("m4"))]
    found = {r[0]: r[1:] for r in returning.return_scores(app_logs(spark, lines), dt.date(2024, 1, 3)).collect()}
    assert found == {"m1": (2, 1.0), "m2": (1, 1 - 0.5 ** 7)}
    assert returning.return_scores(app_logs(spark, lines).limit(0), dt.date(2024, 1, 3)).count() == 0
    logs, day = read_table(spark, os.path.join(data_dir, "sf0.001"), APP_LOGS), dt.date(2025, 6, 22)
    known = returning.return_scores(logs.where("received_at < '2025-06-22'"), day).toPandas().sort_values("mid")
    whole = returning.return_scores(logs, day).toPandas().sort_values("mid")
    assert known["mid"].tolist() == whole["mid"].tolist() and np.allclose(known["probability"], whole["probability"], atol=1e-6)
