"""UTC calendar parts of epoch-microsecond timestamps.

They are integer arithmetic on the stored microseconds, so the results do not
depend on the session time zone and stay inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(us: Column, unit: int) -> Column:
    return ((us - F.pmod(us, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_unix_day(us: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date."""
    return _floor_div(_col(us), MICROS_PER_DAY)


def utc_date(us: Column | str) -> Column:
    """UTC date of an epoch-microsecond timestamp."""
    return F.date_from_unix_date(utc_unix_day(us).cast("int"))


def utc_hour(us: Column | str) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.pmod(_floor_div(_col(us), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_of_week(us: Column | str) -> Column:
    """Day of week in UTC, 1 = Sunday .. 7 = Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_unix_day(us) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_hour_start(us: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    us = _col(us)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def micros_to_timestamp(us: Column | str) -> Column:
    return F.timestamp_micros(_col(us))


def whole_seconds(us: Column | str) -> Column:
    """Whole epoch seconds, truncated toward minus infinity."""
    return _floor_div(_col(us), MICROS_PER_SECOND)
