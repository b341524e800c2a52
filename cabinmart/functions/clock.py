"""Date and timestamp_ntz helpers. All expressions are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IANA names that are missing from Java's available zone IDs but that Spark converts correctly.
_FIXED_OFFSET_ZONES = ("EST", "MST", "HST")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load timestamps are stored."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: date) -> Column:
    """Build a timestamp_ntz literal. Dates become midnight, and timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(
    date_col: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date is in an inclusive range. A bound of None is unbounded; null dates return false."""
    in_range = date_col.isNotNull()
    if start_date:
        in_range &= date_col >= start_date
    if end_date:
        in_range &= date_col <= end_date
    return in_range


def week_of(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def months_since(start: Column, end: Column) -> Column:
    """Return the number of calendar month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timestamp_ntz values as a decimal."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / 60


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def iana_zone(spark: SparkSession, zone: Column) -> Column:
    """Return the zone if it exactly matches an IANA name, otherwise null. Spark raises on invalid zones."""
    java = spark._jvm.java
    java_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    valid_zones = sorted(
        name
        for name in (*java_zones, *_FIXED_OFFSET_ZONES)
        if not name.startswith("SystemV/")
    )
    return F.when(
        F.array_contains(F.split(F.lit(",".join(valid_zones)), ","), zone), zone
    )


def to_utc(local_time: Column, zone: Column) -> Column:
    """Convert a local timestamp to UTC. Times in a DST gap or overlap use the offset before the transition."""
    return F.convert_timezone(zone, F.lit("UTC"), local_time)
