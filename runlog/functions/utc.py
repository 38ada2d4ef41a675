"""UTC calendar fields of timestamps, independent of the session time zone.

Run times are instants; the store defines a run's day, hour and weekday in
UTC.  Spark's ``hour``, ``dayofweek``, ``to_date`` and ``date_trunc`` follow
the session time zone, so these helpers derive the fields from the instant's
microseconds since the epoch instead, and build literals from aware UTC
datetimes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _epoch_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(_epoch_day(ts).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0 to 23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_start(ts: Column) -> Column:
    """The instant of UTC midnight starting the instant's day."""
    return F.timestamp_micros(_epoch_day(ts) * F.lit(_MICROS_PER_DAY))


def utc_is_weekend(ts: Column) -> Column:
    """True on a UTC Saturday or Sunday (1970-01-01, epoch day 0, was a Thursday)."""
    weekday = F.pmod(_epoch_day(ts) + F.lit(3), F.lit(7))  # Monday = 0 ... Sunday = 6
    return weekday >= 5


def utc_instant(value) -> dt.datetime:
    """An aware UTC datetime for a naive (taken as UTC) or aware datetime, or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc_lit(value) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc_instant(value)).cast("timestamp")
