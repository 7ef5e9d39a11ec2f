"""The run of one date end to end, and the text of the database-side window extract."""

from __future__ import annotations

import duckdb

from tallyhouse.plans.daily import run_day
from tallyhouse.sources.jdbc import window_query
from tests.conftest import data_dir, duck


def test_rerun_of_a_date_replaces(spark, tmp_path):
    folder = data_dir("sf0.001")
    warehouse = str(tmp_path / "warehouse")
    first = {r.target: r.rows_moved for r in run_day(spark, folder, warehouse, "2024-03-15", "2024-03-16 01:00:00").collect()}
    second = {r.target: r.rows_moved for r in run_day(spark, folder, warehouse, "2024-03-15", "2024-03-16 01:00:00").collect()}
    assert first == second and len(first) == 6
    staged = spark.read.parquet(f"{warehouse}/stg.order_items")
    assert staged.count() == first["stg.order_items"]


def test_window_query_selects_the_same_rows_as_the_load(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    for include_start, table in ((True, "shop_products"), (False, "shop_orders")):
        sql = window_query(table, "2024-03-15", include_start)
        assert sql.endswith(") changed")
        got = con.execute(f"SELECT count(*) FROM {sql}").fetchall()[0][0]
        lower = ">=" if include_start else ">"
        want = con.execute(f"SELECT count(*) FROM {table} WHERE last_update {lower} TIMESTAMP '2024-03-15' "
                           "AND last_update < TIMESTAMP '2024-03-16'").fetchall()[0][0]
        assert got == want
    assert isinstance(con, duckdb.DuckDBPyConnection)
