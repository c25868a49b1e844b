"""Daily-active reports over the app-log table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import parse_utc_datetime
from shopflow.operators import activity as A
from shopflow.operators import logs as L
from shopflow.sources.tables import APP_LOGS, read_table

DEFAULT_REPORT_DATE = "2025-06-14"
DEFAULT_CUTOFF_TIME = "2025-06-15 00:00:00"


def date_literal(value: str | _dt.date):
    """A date column from 'yyyy-MM-dd' text or a date."""
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def startup_logs(spark: SparkSession, base: str) -> DataFrame:
    """Typed startup records decoded from the app logs."""
    return L.decode_startups(read_table(spark, base, APP_LOGS))


def event_logs(spark: SparkSession, base: str) -> DataFrame:
    """Typed action records decoded from the app logs."""
    return L.decode_events(read_table(spark, base, APP_LOGS))


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine report of unusable app-log lines."""
    return L.log_rejects(read_table(spark, base, APP_LOGS))


def log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Collector output (log_id, topic, log_date, stamped value) for every JSON-object line."""
    return L.stamp_and_route(read_table(spark, base, APP_LOGS))


def dau_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily active table: first startup of each device per UTC day."""
    return A.first_per_day(startup_logs(spark, base))


def dau_until(spark: SparkSession, base: str, report_date: str, days: int = 1) -> DataFrame:
    """Daily active table of the last ``days`` days up to the report date, read from their lines alone."""
    last = date_literal(report_date)
    logs = L.received_on(read_table(spark, base, APP_LOGS), F.date_sub(last, days - 1), last)
    return A.first_per_day(L.decode_startups(logs))


def dau_total(spark: SparkSession, base: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Distinct devices active on the report date (0 for a day without startups)."""
    return A.dau_total(dau_until(spark, base, report_date), date_literal(report_date))


def dau_hourly(spark: SparkSession, base: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """New daily actives per hour of first startup on the report date; empty hours absent."""
    return A.dau_hourly(dau_until(spark, base, report_date), date_literal(report_date))


def dau_vs_yesterday(spark: SparkSession, base: str,
                     report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Hourly new daily actives on the report date beside the day before, 24 rows."""
    return A.today_vs_yesterday(dau_until(spark, base, report_date, days=2), "log_date", "log_hour", F.lit(1),
                                date_literal(report_date))


def new_devices(spark: SparkSession, base: str) -> DataFrame:
    """Per date from the first to the last active day: devices first seen ever, and actives."""
    return A.new_devices(dau_daily(spark, base))


def activity_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Hourly tiles per (date, hour): launches, actives, new and running daily actives,
    new devices, each beside the same hour of the day before."""
    starts = startup_logs(spark, base)
    return A.activity_kpis(starts, A.first_per_day(starts))


def dau_approx_daily(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct devices per date (HyperLogLog++, about 1% standard error)."""
    return A.approx_daily_devices(startup_logs(spark, base))


def first_log_id_at(spark: SparkSession, base: str, received_from: str) -> int | None:
    """log_id of the first line (in log_id order) received at or after ``received_from`` (UTC)."""
    logs = read_table(spark, base, APP_LOGS)
    start = parse_utc_datetime(F.lit(received_from))
    row = (logs.where(F.col("received_at") >= start)
               .agg(F.min("log_id").alias("c")).first())
    return row["c"]


def dau_incremental(spark: SparkSession, base: str, cutoff: int | None = None) -> DataFrame:
    """Devices active in the new batch (log_id >= cutoff) and absent from the stored batch that day."""
    if cutoff is None:
        cutoff = first_log_id_at(spark, base, DEFAULT_CUTOFF_TIME)
    starts = startup_logs(spark, base)
    if cutoff is None:
        return A.first_per_day(starts.where(F.lit(False)))
    stored = A.first_per_day(starts.where(F.col("log_id") < cutoff))
    fresh = A.first_per_day(starts.where(F.col("log_id") >= cutoff))
    return A.unseen(fresh, stored).select(*A.DAU_COLUMNS)


def dau_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Daily actives per channel and app version."""
    return A.dau_by_channel(dau_daily(spark, base))


def area_dau_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily actives per area, with differently written names of an area counted together."""
    return A.dau_by_area(dau_daily(spark, base))


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the devices new on each date, how many are active again on each later day."""
    return A.retention(startup_logs(spark, base).select("mid", "log_date"))
