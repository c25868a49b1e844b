"""Coupon-abuse detection over sliding event-time windows.

A device is suspicious in a window [s, s + 300 s) (s on a 5 s boundary) when
coupons are taken by three or more distinct accounts and no item is clicked
anywhere in the window.  At most one alert per device and minute of window end
is stored: the latest qualifying window of that minute.

Events are combined per device and pane of 5 s.  Each pane is then copied into
two stretches of ten minutes, and a stretch is cut into all windows that begin
in its first half, so the windows share its panes instead of copying them 60 times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_SECONDS = 300
SLIDE_SECONDS = 5
MIN_ACCOUNTS = 3
COUPON = "coupon"
CLICK = "clickItem"

ACTIVITY_COLUMNS = ["mid", "window_start", "window_end", "uids", "item_ids", "events", "clicked"]


def _coupon_account() -> Column:
    uid = F.col("uid")
    return F.when((F.col("evid") == F.lit(COUPON)) & uid.isNotNull() & (uid != F.lit("")), uid)


def pane_aggregates() -> list[Column]:
    """Per-pane evidence: coupon accounts, coupon items, actions in (ts, log_id) order, click flag.

    A pane's actions are ordered once here, so the window copies carry only the names.
    """
    return [
        F.collect_set(_coupon_account()).alias("u"),
        F.collect_set(F.when(F.col("evid") == F.lit(COUPON), F.col("itemid"))).alias("i"),
        F.sort_array(F.collect_list(F.struct("ts", "log_id", "evid")))["evid"].alias("e"),
        F.bool_or(F.col("evid") == F.lit(CLICK)).alias("c"),
    ]


def _panes(events: DataFrame, step_s: int) -> DataFrame:
    """Per device and pane of ``step_s`` seconds (pane = epoch seconds // step_s)."""
    pane = F.floor(F.unix_micros("ts") / F.lit(step_s * 1_000_000)).cast("long")
    return events.groupBy("mid", pane.alias("pane")).agg(*pane_aggregates())


def _stretches(panes: DataFrame, n: int) -> DataFrame:
    """Per device and number ``b``: its panes from ``b * n`` to ``(b + 2) * n - 1``, in time order.

    Every window of ``n`` panes that starts in the first half of a stretch lies within it.
    """
    spread = panes.select("mid", F.explode(_stretch_numbers(n)).alias("b"), F.struct("pane", "u", "i", "e", "c").alias("p"))
    return spread.groupBy("mid", "b").agg(F.sort_array(F.collect_list("p")).alias("panes"))


def _runs(stretches: DataFrame, n: int) -> DataFrame:
    """(mid, first, next, held): the windows from ``first`` to before ``next`` hold the same panes ``held``.

    They begin in the first half of a stretch.  What a window holds changes only where
    a pane enters or leaves it; windows without panes are left out.
    """
    low = F.col("b") * n
    turns = F.flatten(F.transform("panes.pane", lambda at: F.array(at - (n - 1), at + 1)))
    begins = F.sort_array(F.array_distinct(F.concat(F.array(low), F.filter(turns, lambda at: (at > low) & (at < low + n)))))
    cut = stretches.select("mid", "panes", (low + n).alias("stop"), begins.alias("first"))
    run = lambda first, i: F.struct(
        first.alias("first"), F.coalesce(F.get("first", i + 1), "stop").alias("next"),
        F.filter("panes", lambda p: (p["pane"] >= first) & (p["pane"] < first + n)).alias("held"))
    return cut.select("mid", F.inline(F.transform("first", run))).where(F.size("held") > 0)


def _slide(stretches: DataFrame, n: int, step_s: int) -> DataFrame:
    """Activity of the windows that begin in the first half of each stretch; equal neighbours are put together once."""
    ids = lambda name: F.sort_array(F.array_distinct(F.flatten(f"held.{name}")))
    activity = _runs(stretches, n).select(
        "mid", "first", "next", ids("u").alias("uids"), ids("i").alias("item_ids"),
        F.flatten("held.e").alias("events"),
        F.coalesce(F.array_contains("held.c", True), F.lit(False)).alias("clicked"))
    step = step_s * 1_000_000
    content = ["uids", "item_ids", "events", "clicked"]
    return activity.select("mid", *content, F.explode(F.sequence("first", F.col("next") - 1)).alias("ws")).select(
        "mid", F.timestamp_micros(F.col("ws") * step).alias("window_start"),
        F.timestamp_micros((F.col("ws") + n) * step).alias("window_end"), *content)


def _window_panes(size_s: int, step_s: int) -> int:
    if size_s % step_s:
        raise ValueError("window size must be a multiple of the slide")
    return size_s // step_s


def window_activity(events: DataFrame, size_s: int = WINDOW_SECONDS,
                    step_s: int = SLIDE_SECONDS) -> DataFrame:
    """Per device and sliding window: coupon accounts, coupon items, actions in order, click flag."""
    n = _window_panes(size_s, step_s)
    return _slide(_stretches(_panes(events, step_s), n), n, step_s)


def _stretch_numbers(n: int) -> Column:
    """The two stretches that hold a pane; all windows with the pane begin in their first halves."""
    half = F.floor(F.col("pane") / F.lit(n))
    return F.array(half - 1, half)


def busy_stretches(panes: DataFrame, changed: DataFrame, min_accounts: int = MIN_ACCOUNTS,
                   size_s: int = WINDOW_SECONDS, step_s: int = SLIDE_SECONDS) -> DataFrame:
    """(mid, b) of the stretches with a pane of ``changed`` and coupons from ``min_accounts`` accounts in ``panes``.

    No other stretch that has changed can hold a window with so many accounts.
    """
    numbers = F.explode(_stretch_numbers(_window_panes(size_s, step_s))).alias("b")
    taken = panes.where(F.size("u") > 0).select("mid", numbers, "u").select("mid", "b", F.explode("u").alias("uid"))
    many = taken.groupBy("mid", "b").agg(F.count_distinct("uid").alias("accounts")).where(F.col("accounts") >= min_accounts)
    return many.select("mid", "b").join(changed.select("mid", numbers), ["mid", "b"], "left_semi")


def windows_from_panes(panes: DataFrame, stretches: DataFrame, size_s: int = WINDOW_SECONDS,
                       step_s: int = SLIDE_SECONDS) -> DataFrame:
    """Activity of all windows that begin in the first halves of ``stretches`` (mid, b), from pane aggregates."""
    n = _window_panes(size_s, step_s)
    return _slide(_stretches(panes, n).join(stretches, ["mid", "b"], "left_semi"), n, step_s)


def qualifying(activity: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows with at least ``min_accounts`` coupon accounts and no click."""
    return (activity.where((F.size("uids") >= min_accounts) & ~F.col("clicked"))
                    .select(*[c for c in ACTIVITY_COLUMNS if c != "clicked"]))


def alert_windows(events: DataFrame, size_s: int = WINDOW_SECONDS, step_s: int = SLIDE_SECONDS,
                  min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Every qualifying window.

    Only stretches with coupons from enough accounts are cut into windows; no other can hold one.
    """
    n = _window_panes(size_s, step_s)
    accounts = F.array_distinct(F.flatten(F.transform("panes", lambda p: p["u"])))
    busy = _stretches(_panes(events, step_s), n).where(F.size(accounts) >= min_accounts)
    return qualifying(_slide(busy, n, step_s), min_accounts)


def alert_id(mid: Column, window_end: Column) -> Column:
    """mid, '_', and the epoch minute of the window end."""
    minute = (F.unix_millis(window_end) - F.pmod(F.unix_millis(window_end), F.lit(60_000))) \
        / F.lit(60_000)
    return F.concat(mid, F.lit("_"), minute.cast("long").cast("string"))


ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]


def throttle(windows: DataFrame) -> DataFrame:
    """One alert per (device, minute of window end): the window with the latest end."""
    keyed = windows.withColumn("alert_id", alert_id(F.col("mid"), F.col("window_end")))
    last = F.max_by(F.struct("mid", "uids", "item_ids", "events", "window_end"),
                    F.col("window_end")).alias("a")
    return keyed.groupBy("alert_id").agg(last).select(
        "alert_id", "a.mid", "a.uids", "a.item_ids", "a.events", F.col("a.window_end").alias("ts"))


def device_daily(alerts: DataFrame) -> DataFrame:
    """Per device and UTC day of the alert: alerts, distinct coupon accounts and items, first/last."""
    from shopflow.functions.time import utc_date

    return alerts.groupBy("mid", utc_date(F.col("ts")).alias("dt")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("uids")))).alias("accounts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("items"),
        F.min("ts").alias("first_alert"), F.max("ts").alias("last_alert"))
