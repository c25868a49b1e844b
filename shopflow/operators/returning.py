"""How likely each device is to start the app again within a week, learned from the weeks before.

Every device is described by its activity up to a date.  For past dates the
following week is known, so a logistic regression learns from those and is then
applied to the report date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import utc_midnight
from shopflow.operators import logs as L
from shopflow.session import checkpoint

WEEK = 7
#: Past weeks that are learned from, the latest first.
TRAINING_WEEKS = 2
FEATURES = ["share", "recent_share", "gap", "tenure", "recent_startups", "recent_events"]


def daily_activity(logs: DataFrame, before: Column) -> DataFrame:
    """(mid, log_date, startups, events) of the dates before ``before``; later lines are not read."""
    lines = L.decode_lines(logs.where(F.col("received_at") < utc_midnight(before)))
    return lines.groupBy("mid", "log_date").agg(F.count_if(L.is_startup()).alias("startups"),
                                                F.count_if(~L.is_startup()).alias("events"))


def _odds(days: Column, of: Column) -> Column:
    """Log odds of being active on a day, kept finite by half a day on each side."""
    return F.log((days + 0.5) / (of - days + 0.5))


def describe(daily: DataFrame, dates: list[dt.date], first: dt.date) -> DataFrame:
    """One row per (mid, cutoff) with a startup before the cutoff: its activity, and ``returned`` in the week after."""
    cutoffs = F.explode(F.array(*[F.lit(d) for d in dates])).alias("cutoff")
    rows = daily.select("*", cutoffs).withColumn("ago", F.datediff("cutoff", "log_date")).where(F.col("ago") > -WEEK)
    started, past = F.col("startups") > 0, F.col("ago") > 0
    recent = past & (F.col("ago") <= WEEK)
    told = rows.groupBy("mid", "cutoff").agg(
        F.count_if(started & past).alias("active_days"), F.count_if(started & recent).alias("recent_days"),
        F.min(F.when(started & past, F.col("ago"))).alias("last"), F.max(F.when(started & past, F.col("ago"))).alias("oldest"),
        F.coalesce(F.sum(F.when(recent, F.col("startups"))), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.when(recent, F.col("events"))), F.lit(0)).alias("e"),
        F.max((started & ~past).cast("double")).alias("returned"))
    days = F.datediff("cutoff", F.lit(first))
    return told.where(F.col("active_days") > 0).select(
        "mid", "cutoff", "active_days", days.alias("days"), "returned", _odds(F.col("active_days"), days).alias("share"),
        _odds(F.col("recent_days"), F.least(days, F.lit(WEEK))).alias("recent_share"), F.log1p("last").alias("gap"),
        F.log1p("oldest").alias("tenure"), F.log1p("s").alias("recent_startups"), F.log1p("e").alias("recent_events"))


def return_scores(logs: DataFrame, cutoff: dt.date) -> DataFrame:
    """(mid, active_days, probability) for every device with a startup before ``cutoff``.

    A log too short to learn from, or in which all or no devices returned,
    takes each device's share of active days as its daily chance instead.
    """
    daily = checkpoint(daily_activity(logs, F.lit(cutoff)))
    first = daily.agg(F.min("log_date")).first()[0] or cutoff
    past = [cutoff - dt.timedelta(days=WEEK * k) for k in range(1, TRAINING_WEEKS + 1)]
    past = [d for d in past if (d - first).days >= WEEK]
    rows = checkpoint(describe(daily, [cutoff, *past], first))
    now, known = rows.where(F.col("cutoff") == F.lit(cutoff)), rows.where(F.col("cutoff") < F.lit(cutoff))
    if known.select("returned").distinct().count() < 2:
        daily_chance = F.col("active_days") / F.greatest("days", "active_days")
        return now.select("mid", "active_days", (1 - F.pow(1 - daily_chance, F.lit(WEEK))).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=1e-4, maxIter=50).fit(vectors.transform(known))
    return model.transform(vectors.transform(now)).select(
        "mid", "active_days", vector_to_array("probability")[1].alias("probability"))
