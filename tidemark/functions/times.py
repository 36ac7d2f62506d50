"""Strict date, time and clock parsing.

Values are matched against an exact layout first and then built with ``try_make_*``, so an
impossible day (2026-02-30) or a stray format becomes null instead of failing the job, and the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TIME_T = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DATE_TIME_SPACE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DATE_TIME_EITHER = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DATE_ONLY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
CLOCK = r"^([0-9]{1,2}):([0-9]{2})\z"


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def strict_timestamp(c: Column, pattern: str = DATE_TIME_EITHER) -> Column:
    """A timestamp_ntz for text that is exactly ``pattern`` and names a real time, else null.

    The layout check fixes the position of every field, so the fields are cut by position
    (one regex test per value rather than one regex match per field).
    """
    second = _digits(c, 18, 2)
    built = F.try_make_timestamp_ntz(_digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2),
                                     _digits(c, 12, 2), _digits(c, 15, 2),
                                     second.cast("decimal(8,6)"))
    return F.when(c.rlike(pattern) & (second < 60), built)


def strict_date(c: Column) -> Column:
    """A date for text that is exactly yyyy-MM-dd and names a real day, else null."""
    zero = F.lit(0)
    built = F.try_make_timestamp_ntz(_digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2), zero,
                                     zero, zero.cast("decimal(8,6)"))
    return F.when(c.rlike(DATE_ONLY), built.cast("date"))


def clock_minutes(c: Column) -> Column:
    """Minutes after midnight of an ``H:mm`` or ``HH:mm`` clock reading, else null."""
    h = F.substring_index(c, ":", 1).try_cast("int")
    m = F.substring_index(c, ":", -1).try_cast("int")
    return F.when(c.rlike(CLOCK) & (h < 24) & (m < 60), h * 60 + m)


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def minute_index(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a timestamp_ntz, independent of the time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)
