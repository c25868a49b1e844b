"""Visits: runs of log lines of one account on one device without a pause of more than 30 minutes.

Lines of one half hour always belong to one visit, so visits are runs of half
hours.  Only the half hours of an account are put in order; neither its lines nor
its items are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.functions.time import utc_date
from shopflow.operators import logs as L

PAUSE_SECONDS = 1800
SLOT_KEYS = ["mid", "account", "slot"]
SESSION_KEYS = ["mid", "account", "started_at"]


def pieces(lines: DataFrame) -> DataFrame:
    """What each decoded log line adds to its visit; works on streams too.

    ``account`` is '' for lines without one.  ``slot`` is the number of the half hour.
    """
    start = L.is_startup()
    of_event = lambda name: F.when(~start, F.col(name)).alias(name)
    return lines.select("mid", F.coalesce("uid", F.lit("")).alias("account"),
                        F.floor(F.unix_seconds("ts") / PAUSE_SECONDS).alias("slot"), "ts", "log_id", start.alias("startup"),
                        of_event("itemid"), of_event("pgid"), of_event("npgid"), utc_date(F.col("ts")).alias("slot_date"))


def sessions(parts: DataFrame) -> DataFrame:
    """One row per visit, keyed by device, account and start."""
    slots = parts.groupBy(*SLOT_KEYS).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    order = Window.partitionBy("mid", "account").orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(order))
    begins = F.when(pause.isNull() | (pause > PAUSE_SECONDS * 1_000_000), F.col("first_ts"))
    placed = slots.withColumn("begins", begins).select(*SLOT_KEYS, F.last("begins", ignorenulls=True).over(order).alias("started_at"))
    page = lambda name: F.when(F.col(name).isNotNull(), F.struct("ts", "log_id", F.col(name).alias("page")))
    return parts.join(placed, SLOT_KEYS).groupBy(*SESSION_KEYS).agg(
        F.max("ts").alias("ended_at"), F.count_if("startup").alias("startups"), F.count_if(~F.col("startup")).alias("events"),
        F.count_distinct("itemid").alias("items"), F.min(page("pgid"))["page"].alias("entry_page"),
        F.max(page("npgid"))["page"].alias("exit_page"))
