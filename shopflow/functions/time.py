"""Time expressions that do not depend on the session time zone.

Dates and hours are derived from the epoch value of a timestamp, so a job
gives the same UTC date and hour on any cluster, whatever its default zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    m = _micros(ts)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(date: Column) -> Column:
    """The timestamp at which a UTC calendar date begins."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(MICROS_PER_DAY // 1_000_000))


def utc_hour(ts: Column) -> Column:
    """Two-character UTC hour, '00'..'23'."""
    hour = (F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def truncate_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond digits of a timestamp."""
    return F.timestamp_millis(F.unix_millis(ts))


DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def parse_utc_datetime(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp; null when not a valid time."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATETIME_PATTERN, i).cast("int")

    return F.when(text.rlike(DATETIME_PATTERN),
                  F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6),
                                       F.lit("UTC")))


DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"


def parse_date(text: Column) -> Column:
    """Date of 'yyyy-MM-dd' text; null when it is not a valid calendar date."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_PATTERN, i).cast("int")

    midnight = F.try_make_timestamp(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0),
                                    F.lit("UTC"))
    return F.when(text.rlike(DATE_PATTERN), utc_date(midnight))


def elapsed_years(birthday: Column, as_of: Column) -> Column:
    """Whole 365-day years from birthday to as_of; 0 when the birthday is missing or invalid.

    This is deliberately not calendar age: it counts elapsed days and divides by 365.
    """
    days = F.datediff(as_of, parse_date(birthday))
    return F.coalesce((days / F.lit(365)).cast("int"), F.lit(0))
