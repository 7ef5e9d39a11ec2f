"""Load time and validity dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: str | dt.datetime | None) -> dt.datetime:
    """A zone-less datetime from text, a datetime or ``None`` (the UTC time now)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(value)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ntz_literal(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no session or process time zone applies."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def load_clock(clock: str | dt.datetime | None = None, offset_hours: int = 0) -> Column:
    """The load time as a zone-less timestamp literal, read once per batch."""
    return ntz_literal(as_datetime(clock) + dt.timedelta(hours=offset_hours))


def write_time() -> Column:
    """The time a row is written, zone-less in UTC."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())


def change_date(ts: Column) -> Column:
    """The date a change time falls on; a row at midnight belongs to the day it starts."""
    return F.to_date(ts)


def day_before(ts_or_date: Column) -> Column:
    """The day before the date of a timestamp: the inclusive end of a closed version."""
    return F.date_sub(F.to_date(ts_or_date), 1)
