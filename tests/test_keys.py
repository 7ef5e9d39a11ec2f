"""Highest keys, dense new keys and surrogate key lookups on rows built here."""

from __future__ import annotations

import datetime as dt

from tallyhouse import schemas
from tallyhouse.operators.keys import allocate_keys, max_key, max_key_value, surrogate_key_lookup


def test_max_key_of_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], schemas.PRODUCTS)
    assert max_key_value(empty, "id") == 0
    assert [tuple(r) for r in max_key(empty, "id", "shop_products").collect()] == [("shop_products", 0)]


def test_allocate_keys_dense_above_base_in_key_order(spark):
    rows = spark.createDataFrame([(k,) for k in (40, 3, 17, 8)], "row_key bigint")
    got = {r.row_key: r.new_id for r in allocate_keys(rows, ["row_key"], 100).collect()}
    assert got == {3: 101, 8: 102, 17: 103, 40: 104}


def test_lookup_gives_one_key_per_staged_row(spark):
    d = dt.date(2022, 1, 1)
    dimension = spark.createDataFrame([
        (5, 1, "a", None, None, d, d, None, d),
        (5, 1, "b", None, None, d, None, None, dt.date(2022, 1, 2)),
    ], schemas.DIMENSION)
    staged = spark.createDataFrame([(1, "c"), (1, "c"), (2, "d")], "id bigint, name string")
    got = sorted((r.id, r.sk) for r in surrogate_key_lookup(staged, dimension).collect())
    assert got == [(1, 5), (1, 5), (2, None)]
