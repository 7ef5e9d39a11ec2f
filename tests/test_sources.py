"""Declared-schema reads: missing or retyped columns stop the load, extra columns are dropped."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse import schemas
from tallyhouse.sources.tables import SchemaMismatch, read_source, schema_report


def write(spark, tmp_path, rows, ddl):
    path = str(tmp_path / "src.parquet")
    spark.createDataFrame(rows, ddl).write.parquet(path)
    return path


def test_columns_bound_by_name_and_extras_dropped(spark, tmp_path):
    t = dt.datetime(2024, 3, 1, 12)
    path = write(spark, tmp_path, [(t, "  Ann ", 7, "x")],
                 "last_update timestamp_ntz, name string, id bigint, uin string")
    got = read_source(spark, path, schemas.CUSTOMERS, "shop_customers").collect()
    assert [tuple(r) for r in got] == [(7, "  Ann ", t)]


def test_missing_column_names_it(spark, tmp_path):
    path = write(spark, tmp_path, [(7, "Ann")], "id bigint, name string")
    with pytest.raises(SchemaMismatch, match="last_update"):
        read_source(spark, path, schemas.CUSTOMERS, "shop_customers")


def test_type_mismatch_is_refused(spark, tmp_path):
    path = write(spark, tmp_path, [(7, "Ann", "2024-03-01")], "id int, name string, last_update string")
    with pytest.raises(SchemaMismatch, match="id"):
        read_source(spark, path, schemas.CUSTOMERS, "shop_customers")


def test_schema_report_statuses(spark, tmp_path):
    path = write(spark, tmp_path, [(7, "Ann", "x")], "id int, name string, uin string")
    report = schema_report(spark.read.parquet(path), schemas.CUSTOMERS, "shop_customers").collect()
    got = {(r.column_name, r.expected_type, r.actual_type, r.status) for r in report}
    assert got == {("id", "bigint", "int", "type_mismatch"), ("name", "string", "string", "ok"),
                   ("last_update", "timestamp_ntz", None, "missing"), ("uin", None, "string", "extra")}
