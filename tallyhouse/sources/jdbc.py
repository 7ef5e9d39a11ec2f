"""Extracts straight from the operational database over JDBC.

The read is split by key range into parallel connections, and the change
window is pushed into each partition's query, so every connection reads one
key slice of one day's changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import as_date
from tallyhouse.sources.tables import conform


def key_bounds_query(table: str, key: str) -> str:
    """SQL for the smallest and largest key, to size the key-range split."""
    return f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"


def window_query(table: str, day, include_start: bool = True, change_column: str = "last_update") -> str:
    """The pushed-down query of one run date's changed rows, as a derived table."""
    start = dt.datetime.combine(as_date(day), dt.time())
    end = start + dt.timedelta(days=1)
    lower = ">=" if include_start else ">"
    return (f"(SELECT * FROM {table} WHERE {change_column} {lower} TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}' "
            f"AND {change_column} < TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}') changed")


def read_window(spark: SparkSession, url: str, table: str, schema: StructType, day,
                include_start: bool = True, key: str = "id", num_partitions: int = 8,
                properties: dict | None = None, change_column: str = "last_update") -> DataFrame:
    """Rows of ``table`` changed on ``day``, read over ``num_partitions`` connections split by ``key``.

    The key bounds come from one small query; the window predicate is part of
    the pushed-down query, so the database filters before sending rows.
    """
    props = dict(properties or {})
    windowed = window_query(table, day, include_start, change_column)
    bounds = spark.read.jdbc(url, key_bounds_query(table, key), properties=props).first()
    lo = int(bounds[0] if bounds[0] is not None else 0)
    hi = int(bounds[1] if bounds[1] is not None else 0)
    df = spark.read.jdbc(url, windowed, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties={**props, "preferTimestampNTZ": "true"})
    return conform(df, schema, table)
