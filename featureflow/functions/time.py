"""UTC time helpers that never depend on the session or machine time zone.

Spark's ``year``/``hour``/``to_date`` read a timestamp in the session zone.  Feature
periods and event-table partitions are defined on UTC calendar days, so the helpers
here work on epoch microseconds instead, which stays inside whole-stage codegen and
gives the same answer under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event-time text as the feeds send it: ISO date and time, 1 to 3 fraction digits, "Z".
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}Z$"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_EPOCH = dt.date(1970, 1, 1)


def parse_event_time(text: Column) -> Column:
    """Event-time text to a timestamp; any other form, or NULL, gives NULL, never an error."""
    return F.when(text.rlike(EVENT_TIME_REGEX), F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_calendar(ts: Column, minute: bool = True) -> dict[str, Column]:
    """``fs_year`` .. ``fs_minute`` of a timestamp in UTC; all NULL when it is NULL."""
    day = utc_date(ts)
    in_day = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))
    parts = {
        "fs_year": F.year(day),
        "fs_month": F.month(day),
        "fs_day": F.dayofmonth(day),
        "fs_hour": F.floor(in_day / F.lit(_MICROS_PER_HOUR)).cast("int"),
    }
    if minute:
        parts["fs_minute"] = F.floor(
            F.pmod(in_day, F.lit(_MICROS_PER_HOUR)) / F.lit(_MICROS_PER_MINUTE)
        ).cast("int")
    return parts


def date_of(col: Column, dtype: T.DataType) -> Column:
    """The UTC date of a time column held as a timestamp, a date or text."""
    if isinstance(dtype, T.TimestampType):
        return utc_date(col)
    if isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        return F.to_date(col)
    if isinstance(dtype, T.StringType):
        return F.coalesce(utc_date(parse_event_time(col)), col.try_cast("date"))
    raise TypeError(f"not a time column: {dtype.simpleString()}")


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_start(day: dt.date) -> Column:
    """The first UTC instant of ``day`` as a timestamp literal."""
    return F.timestamp_micros(F.lit((day - _EPOCH).days * _MICROS_PER_DAY))


def instant(value: dt.datetime | str) -> Column:
    """A UTC instant as a timestamp literal; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(delta // dt.timedelta(microseconds=1)))
