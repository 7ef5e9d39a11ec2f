"""Approximate statistics stay within their error bounds of the exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tallyhouse.plans import quality
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).execute(
        "SELECT order_date, count(DISTINCT customer_id) FROM shop_orders GROUP BY 1").fetchall())
    got = {r.order_date: r.buyers for r in quality.daily_distinct_buyers(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_rank_within_one_percent(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    got = quality.line_price_quantiles(spark, folder).collect()
    counts = dict(con.execute("SELECT currency_id, count(price) FROM shop_order_items GROUP BY 1 "
                              "HAVING count(price) > 0").fetchall())
    assert {r.currency_id for r in got} == set(counts)
    for r in got:
        n = counts[r.currency_id]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = con.execute(
                "SELECT count(*) FILTER (WHERE price < ?) + 1, count(*) FILTER (WHERE price <= ?) "
                "FROM shop_order_items WHERE currency_id = ?", [value, value, r.currency_id]).fetchall()[0]
            target = math.ceil(q * n)
            assert hi >= lo and lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_products_within_tolerance(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    total = con.execute("SELECT count(*) FROM shop_order_items").fetchall()[0][0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM shop_order_items GROUP BY 1").fetchall())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = {r.product_id: r.lines for r in quality.top_products(spark, folder).collect()}
    assert len(got) == 20
    assert all(abs(v - exact[p]) <= 0.001 * total and exact[p] >= twentieth - 0.002 * total for p, v in got.items())
    assert all(p in got for p, c in exact.items() if c > twentieth + 0.002 * total)
