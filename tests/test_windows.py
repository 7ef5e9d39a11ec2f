"""Window edges of the two load rules, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.functions.window import day_window, range_window
from tallyhouse.schemas import TS, struct

EDGES = [
    (dt.datetime(2022, 1, 1, 23, 59, 59, 999999), False, False),
    (dt.datetime(2022, 1, 2, 0, 0, 0), True, False),
    (dt.datetime(2022, 1, 2, 0, 0, 0, 1), True, True),
    (dt.datetime(2022, 1, 2, 23, 59, 59, 999999), True, True),
    (dt.datetime(2022, 1, 3, 0, 0, 0), False, False),
    (None, False, False),
]


def test_day_window_edges(spark):
    df = spark.createDataFrame([(e[0],) for e in EDGES], struct(("last_update", TS)))
    got = {(r.last_update, r.inc, r.exc) for r in df.select(
        "last_update",
        F.coalesce(day_window("2022-01-02", True), F.lit(False)).alias("inc"),
        F.coalesce(day_window("2022-01-02", False), F.lit(False)).alias("exc")).collect()}
    assert got == set(EDGES)


def test_range_window_equals_union_of_days(spark):
    rows = [(dt.datetime(2022, 1, 1) + dt.timedelta(hours=6 * i),) for i in range(20)] + [(None,)]
    df = spark.createDataFrame(rows, struct(("last_update", TS)))
    for inclusive in (True, False):
        by_range = df.where(range_window("2022-01-01", "2022-01-04", inclusive)).count()
        by_days = sum(df.where(day_window(dt.date(2022, 1, d), inclusive)).count() for d in range(1, 5))
        assert by_range == by_days
