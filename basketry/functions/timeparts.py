"""Calendar parts of UTC instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * MICROS_PER_HOUR)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_month_text(ts: Column) -> Column:
    """'yyyy-MM' of the UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def iso_weekday(ts: Column) -> Column:
    """Monday = 1 ... Sunday = 7 of the UTC date."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def iso_text(ts: Column) -> Column:
    """ISO-8601 text in UTC with microseconds and an explicit offset."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
