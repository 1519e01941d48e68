"""UTC date and time arithmetic.

Everything is computed from the Unix epoch, so results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    weekday,
    when,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
THREE_HOURS = timedelta(hours=3)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def utc(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp to UTC, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(timezone.utc)


def now() -> datetime:
    return datetime.now(timezone.utc)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def _floor_micros(timestamp: Column | str, period: timedelta) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, to_micros(period))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its period, e.g. second, hour, 3-hour bucket or day."""
    return timestamp_micros(_floor_micros(timestamp, period))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods from the epoch to ``timestamp``, negative before 1970."""
    return call_function(
        "div", _floor_micros(timestamp, period), lit(to_micros(period))
    )


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_number(timestamp, HOUR), 24).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def time_steps(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return an array of timestamps from ``start`` through ``end``, or null if ``end < start``."""
    start_us = unix_micros(start)
    end_us = unix_micros(end)
    steps = when(start_us <= end_us, sequence(start_us, end_us, lit(to_micros(step))))
    return transform(steps, lambda micros: timestamp_micros(micros))
