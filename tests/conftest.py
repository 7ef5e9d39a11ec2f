"""Shared fixtures: one local Spark session, the test-data folder, and DuckDB comparison helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

from tallyhouse.session import build_session

SQL_DIR = Path(__file__).resolve().parent.parent / "tallyhouse" / "plans" / "sql"
TABLES = ["shop_customers", "shop_products", "shop_currencies", "shop_orders", "shop_order_items", "product_stage", "order_stage",
          "product_catalogue", "model_scores"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="tallyhouse-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql_name: str) -> list[tuple]:
    con = duck(folder)
    return con.execute((SQL_DIR / f"{sql_name}.sql").read_text()).fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, round(value, 6))
    if isinstance(value, (int, decimal.Decimal)):
        return (1, float(value))
    if isinstance(value, (dt.datetime, dt.date)):
        return (2, value.isoformat())
    return (3, str(value))


def normalise(rows) -> list[tuple]:
    out = [tuple(r) for r in rows]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_bag(actual, expected) -> None:
    got, want = normalise(actual), normalise(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(x, y) for x, y in zip(g, w)), f"{g} != {w}"
