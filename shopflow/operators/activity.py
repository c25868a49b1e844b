"""Daily actives: first startup per device and day, and the reports built on it.

Dedup uses ``min(struct(ts, log_id, ...))`` per (log_date, mid): a declarative
aggregate with map-side partial aggregation, so a device that starts the app
thousands of times a day is collapsed before the shuffle instead of being
sorted in one task as a window ranking would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import half_up_percent

DAU_COLUMNS = ["mid", "uid", "appid", "area", "os", "ch", "log_type", "vs",
               "log_date", "log_hour", "ts"]
HOURS = [f"{h:02d}" for h in range(24)]


def first_per_day(startups: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the startup with the earliest ts, ties by smallest log_id."""
    rest = [c for c in DAU_COLUMNS if c not in ("log_date", "mid", "ts")]
    first = F.min(F.struct("ts", "log_id", *rest)).alias("first")
    return (startups.groupBy("log_date", "mid").agg(first)
                    .select(*[F.col(f"first.{c}").alias(c) if c not in ("log_date", "mid")
                              else F.col(c) for c in DAU_COLUMNS]))


def unseen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Startups whose (log_date, mid) is not in ``seen``."""
    return startups.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def dau_total(dau: DataFrame, report_date: Column) -> DataFrame:
    """Distinct devices on the report date; 0 for a day without startups."""
    return (dau.where(F.col("log_date") == report_date)
               .agg(F.count(F.lit(1)).alias("dau"))
               .select(report_date.alias("dt"), F.col("dau")))


def dau_hourly(dau: DataFrame, report_date: Column) -> DataFrame:
    """New daily actives per hour of first startup on the report date (hours with none absent)."""
    return (dau.where(F.col("log_date") == report_date)
               .groupBy("log_hour").agg(F.count(F.lit(1)).alias("ct")))


def all_hours() -> Column:
    """Array literal of the 24 two-digit hours."""
    return F.array(*[F.lit(h) for h in HOURS])


def hour_spine(spark) -> DataFrame:
    """One row per two-digit hour."""
    return spark.range(1).select(F.explode(all_hours()).alias("hour"))


def today_vs_yesterday(series: DataFrame, date_col: str, hour_col: str, value: Column,
                       report_date: Column) -> DataFrame:
    """24 rows (hour, today, yesterday) of a per-(date, hour) value, zero-filled, as doubles.

    Only the two dates are read; both sums are computed in one conditional aggregate.
    """
    yesterday = F.date_sub(report_date, 1)
    picked = series.where(F.col(date_col).isin(report_date, yesterday))
    sums = picked.groupBy(F.col(hour_col).alias("hour")).agg(
        F.sum(F.when(F.col(date_col) == report_date, value)).cast("double").alias("today"),
        F.sum(F.when(F.col(date_col) == yesterday, value)).cast("double").alias("yesterday"),
    )
    spine = hour_spine(series.sparkSession)
    return (spine.join(sums, "hour", "left")
                 .select("hour", F.coalesce("today", F.lit(0.0)).alias("today"),
                         F.coalesce("yesterday", F.lit(0.0)).alias("yesterday")))


def first_seen(dau: DataFrame) -> DataFrame:
    """(mid, first_date, first_hour): the day a device was first active and its first hour then."""
    first = F.min(F.struct("log_date", "log_hour")).alias("f")
    return dau.groupBy("mid").agg(first).select(
        "mid", F.col("f.log_date").alias("first_date"), F.col("f.log_hour").alias("first_hour"))


def date_spine(dates: DataFrame, date_col: str) -> DataFrame:
    """Every date from the smallest to the largest value of ``date_col``."""
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt")).where(F.col("dt").isNotNull())


def new_devices(dau: DataFrame) -> DataFrame:
    """Per date from first to last: devices first ever seen that day, and the day's actives."""
    new = first_seen(dau).groupBy(F.col("first_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("new_mid"))
    daily = dau.groupBy(F.col("log_date").alias("dt")).agg(F.count(F.lit(1)).alias("dau"))
    return (date_spine(dau, "log_date")
            .join(new, "dt", "left").join(daily, "dt", "left")
            .select("dt", F.coalesce("new_mid", F.lit(0)).alias("new_mid"),
                    F.coalesce("dau", F.lit(0)).alias("dau")))


def activity_kpis(startups: DataFrame, dau: DataFrame) -> DataFrame:
    """Hourly tiles for every (date, hour) in the startup range, each with the same hour yesterday."""
    from pyspark.sql.window import Window

    per_hour = startups.groupBy(F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("launches"), F.count_distinct("mid").alias("actives"))
    new_dau = dau.groupBy(F.col("log_date").alias("dt"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("new_dau"))
    new_mid = first_seen(dau).groupBy(F.col("first_date").alias("dt"),
                                      F.col("first_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("new_mid"))
    grid = date_spine(startups, "log_date").select("dt", F.explode(all_hours()).alias("hour"))
    measures = ["launches", "actives", "new_dau", "new_mid"]
    tiles = (grid.join(per_hour, ["dt", "hour"], "left")
                 .join(new_dau, ["dt", "hour"], "left")
                 .join(new_mid, ["dt", "hour"], "left")
                 .select("dt", "hour", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m)
                                         for m in measures]))
    running = Window.partitionBy("dt").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    tiles = tiles.withColumn("cum_dau", F.sum("new_dau").over(running))
    prev = tiles.select(F.date_add("dt", 1).alias("dt"), "hour",
                        *[F.col(m).alias(f"prev_{m}") for m in
                          ["launches", "actives", "new_dau", "cum_dau", "new_mid"]])
    out = tiles.join(prev, ["dt", "hour"], "left")
    cols = ["launches", "actives", "new_dau", "cum_dau", "new_mid"]
    return out.select("dt", "hour", *cols,
                      *[F.coalesce(f"prev_{m}", F.lit(0)).cast("bigint").alias(f"prev_{m}")
                        for m in cols])


def approx_daily_devices(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per date (relative std. error ``rsd``)."""
    return startups.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("dau_estimate"))


def dau_by_channel(dau: DataFrame) -> DataFrame:
    """Daily actives per (date, channel, app version) of each device's first startup that day."""
    return dau.groupBy("log_date", "ch", "vs").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_area(dau: DataFrame) -> DataFrame:
    """Daily actives per (date, area); padding and case of the area's name do not matter.

    A missing area is a group of its own, apart from blank ones.
    """
    area = F.lower(F.regexp_replace("area", r"^\s+|\s+\z", ""))
    return dau.groupBy(F.col("log_date").alias("dt"), area.alias("area")).agg(F.count(F.lit(1)).alias("dau"))


def retention(active: DataFrame) -> DataFrame:
    """Per cohort date and day number since: devices new on that date, and how many were active again.

    ``active`` has a row for every (mid, log_date); repeats do not matter.  Each
    device is reduced to its dates at once, so nothing is joined back to the log.
    Days up to the last active date of all devices are filled with 0.
    """
    from pyspark.sql.window import Window

    dates = active.groupBy("mid").agg(F.min("log_date").alias("cohort"), F.collect_set("log_date").alias("dates"))
    returns = (dates.select("cohort", F.explode("dates").alias("dt"))
               .groupBy("cohort", F.datediff("dt", "cohort").alias("day_no")).agg(F.count(F.lit(1)).alias("active")))
    # One row per cohort date from here on.
    cohorts = returns.groupBy("cohort").agg(F.max(F.when(F.col("day_no") == 0, F.col("active"))).alias("devices"),
                                            F.max(F.date_add("cohort", F.col("day_no"))).alias("last"))
    end = F.max("last").over(Window.partitionBy())
    grid = cohorts.select("cohort", "devices", F.datediff(end, "cohort").alias("days")).select(
        "cohort", F.explode(F.sequence(F.lit(0), "days")).alias("day_no"), "devices")
    count = F.coalesce("active", F.lit(0))
    return grid.join(returns, ["cohort", "day_no"], "left").select(
        "cohort", "day_no", "devices", count.alias("active"), half_up_percent(count, F.col("devices")).alias("share"))
