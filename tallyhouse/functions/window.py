"""Time windows over a change column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.clock import as_date, as_datetime, ntz_literal


def in_window(ts: Column, start, end, include_start: bool = True) -> Column:
    """``start <= ts < end`` or, with ``include_start=False``, ``start < ts < end``.

    The bounds are zone-less timestamp literals compared with the bare column,
    so the predicate reaches the Parquet scan and prunes row groups. NULL is
    never inside.
    """
    lo = ntz_literal(as_datetime(start))
    hi = ntz_literal(as_datetime(end))
    lower = ts >= lo if include_start else ts > lo
    return lower & (ts < hi)


def day_window(day, include_start: bool = True, ts: Column | str = "last_update") -> Column:
    """The window of one run date: ``[D 00:00, D+1 00:00)`` or ``(D 00:00, D+1 00:00)``."""
    d = as_date(day)
    start = dt.datetime.combine(d, dt.time())
    col = F.col(ts) if isinstance(ts, str) else ts
    return in_window(col, start, start + dt.timedelta(days=1), include_start)


def range_window(first_day, last_day, include_start: bool = True, ts: Column | str = "last_update") -> Column:
    """Rows a daily load run for every day of ``[first_day, last_day]`` would select.

    With the inclusive rule this is one half-open interval. With the exclusive
    rule every midnight is a window end, so rows exactly at midnight are left out.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    start = dt.datetime.combine(as_date(first_day), dt.time())
    end = dt.datetime.combine(as_date(last_day), dt.time()) + dt.timedelta(days=1)
    cond = in_window(col, start, end, include_start=True)
    if not include_start:
        cond = cond & (col != F.to_date(col).cast("timestamp_ntz"))
    return cond


def day_grid(spark, first_day, last_day, name: str = "day"):
    """One row per day of ``[first_day, last_day]``; its size is set by the range, not the data."""
    lo = as_date(first_day)
    hi = as_date(last_day)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias(name)
    )
