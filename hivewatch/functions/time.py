"""UTC conversions between stored wall-clock values and in-memory instants."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_datetime(dt: datetime) -> datetime:
    """``dt`` as an aware UTC datetime; naive values are taken as UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def session_is_utc() -> bool:
    """Whether the active session's time zone is UTC, where wall clock and instant coincide."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT")


def as_instant(col: Column | str) -> Column:
    """A stored UTC wall-clock ``TIMESTAMP_NTZ`` as a ``TIMESTAMP`` instant, whatever the session zone.

    In a UTC session this is a plain cast; otherwise the wall clock is first moved from UTC
    to the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    if session_is_utc():
        return c.cast("timestamp")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast("timestamp")


def as_utc_wallclock(col: Column | str) -> Column:
    """A ``TIMESTAMP`` instant as its UTC wall-clock ``TIMESTAMP_NTZ``, the stored form."""
    c = F.col(col) if isinstance(col, str) else col
    if session_is_utc():
        return c.cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar day of a ``TIMESTAMP`` instant."""
    return F.to_date(as_utc_wallclock(col))


def instant_lit(dt: datetime) -> Column:
    """A ``TIMESTAMP`` literal for a Python datetime; naive values are taken as UTC."""
    micros = (utc_datetime(dt) - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def wallclock_lit(dt: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal holding the UTC wall clock of ``dt``; comparable with stored columns,
    so filters on it reach the Parquet scan."""
    text = utc_datetime(dt).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def day_bounds(as_of: datetime, days_before: int = 1) -> tuple[datetime, datetime]:
    """``(start, end)`` of the UTC day a rollup selects.

    ``end`` is UTC midnight at the start of ``as_of``'s day, moved back
    ``days_before - 1`` days; ``start`` is one day earlier.
    """
    midnight = utc_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    end = midnight - timedelta(days=days_before - 1)
    return end - timedelta(days=1), end
