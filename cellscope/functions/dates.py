"""Date and time parsing that does not depend on the session time zone.

Event times in the record feeds are UTC wall-clock values.  Timestamps are
built from their parsed fields with ``try_make_timestamp_ntz`` so an
unreadable or impossible value gives NULL instead of failing the job, and
the result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

_DATE_TIME_MS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}\.[0-9]{3})$"
# Seconds with a second fraction behind the first: .ffffff.fff
_DATE_TIME_TWICE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}\.[0-9]{6})\.[0-9]{3}$"
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_date(c: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """A date read from text with ``fmt``; NULL when it is not a real calendar date."""
    return F.try_to_date(_col(c), fmt)


def text_timestamp(c: Column | str, pattern: str = _DATE_TIME_MS) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' text as a UTC wall-clock timestamp (timestamp_ntz)."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    # make_timestamp reads second 60 as the next minute; a real time stops at 59.999
    ok = c.rlike(pattern) & (part(6).try_cast("decimal(8,6)") < 60)
    ts = F.try_make_timestamp_ntz(
        part(1).try_cast("int"),
        part(2).try_cast("int"),
        part(3).try_cast("int"),
        part(4).try_cast("int"),
        part(5).try_cast("int"),
        part(6).try_cast("decimal(8,6)"),
    )
    return F.when(ok, ts)


def release_timestamp(c: Column | str) -> Column:
    """A release time: as in ``text_timestamp``, or with a second fraction behind
    the first ('12:00:00.997000.997'), of which the first counts."""
    return F.coalesce(text_timestamp(c), text_timestamp(c, _DATE_TIME_TWICE))


def arrival_hour(ds: Column | str, hs: Column | str) -> Column:
    """Start of the UTC hour given by an arrival day 'yyyyMMdd' and hour 'HH'.

    NULL when either part cannot be read as a real day and hour.
    """
    ds, hs = _col(ds), _col(hs)
    ok = ds.rlike(r"^[0-9]{8}$") & hs.rlike(r"^[0-9]{2}$")
    ts = F.try_make_timestamp_ntz(
        F.substring(ds, 1, 4).try_cast("int"),
        F.substring(ds, 5, 2).try_cast("int"),
        F.substring(ds, 7, 2).try_cast("int"),
        hs.try_cast("int"),
        F.lit(0),
        F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(ok & (hs.try_cast("int") < 24), ts)


def utc_wall_clock(c: Column | str, dtype: DataType | None = None) -> Column:
    """UTC wall-clock value of a timestamp column.

    ``timestamp_ntz`` columns already hold UTC wall-clock time; an instant
    (``timestamp``) column is converted from the session zone.
    """
    c = _col(c)
    if isinstance(dtype, TimestampType):
        return F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz"))
    return c


def utc_date(c: Column | str, dtype: DataType | None = None) -> Column:
    return F.to_date(utc_wall_clock(c, dtype))


def utc_hour(c: Column | str, dtype: DataType | None = None) -> Column:
    return F.hour(utc_wall_clock(c, dtype))


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_hours_between(start: Column, end: Column) -> Column:
    """floor((end - start) / 1 hour), rounding toward minus infinity."""
    m = micros_between(start, end)
    return F.floor(m / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def birth_date(c: Column | str) -> Column:
    """Birth date from a birthday text of mixed forms.

    '--' and NULL give NULL; text with a '-', later a space and later a ':'
    is 'yyyy-MM-dd HH:mm:ss' and its date is used; any other text is read
    as 'yyyyMMdd' from its first 8 characters.  Impossible dates are NULL.
    """
    c = _col(c)
    return (
        F.when(c.isNull() | (c == F.lit("--")), F.lit(None).cast("date"))
        .when(c.like("%-% %:%"), F.try_to_date(c, "yyyy-MM-dd HH:mm:ss"))
        .otherwise(F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd"))
    )


def age_years(birth: Column, as_of: str | _dt.date | None = None) -> Column:
    """floor(days from birth to as_of / 365) as bigint; as_of defaults to today."""
    ref = F.current_date() if as_of is None else F.lit(_dt.date.fromisoformat(str(as_of)))
    return F.floor(F.datediff(ref, birth) / F.lit(365)).cast("bigint")


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since the epoch of a UTC wall-clock (timestamp_ntz) value, fraction dropped."""
    return F.unix_timestamp(_col(c))


def ntz_from_epoch_seconds(sec: Column) -> Column:
    """UTC wall-clock timestamp_ntz for a count of seconds since the epoch."""
    return F.convert_timezone(None, F.lit("UTC"), F.timestamp_seconds(sec).cast("timestamp_ntz"))
