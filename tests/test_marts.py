"""Analyst reports on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from tallyhouse import schemas
from tallyhouse.plans import marts
from tests.conftest import assert_same_bag
from tests.test_plans import plan_text

T = dt.datetime(2024, 3, 1)


def lines(spark, *rows):
    """Order lines from (order, product, quantity, price, discount)."""
    return spark.createDataFrame([(o, p, q, price and Decimal(price), 1, off and Decimal(off), T, T) for o, p, q, price, off in rows],
                                 schemas.ORDER_ITEMS)


def test_sales_by_category(spark):
    orders = spark.createDataFrame([(1, 1, T.date(), None, None, None), (2, 1, T.date(), None, None, None)], schemas.ORDERS)
    products = spark.createDataFrame([(1, "p", "Toys", None, None, None), (2, "q", "TOYS", None, None, None)], schemas.PRODUCTS)
    sold = lines(spark, (1, 1, 2, "1.50", "0.10"), (1, 2, 1, None, None), (2, 2, -1, "1.00", None), (2, 9, 1, "1.00", None), (7, 1, 1, "1.00", None))
    assert_same_bag(marts.sales_by_category(sold, orders, products).collect(), [
        (T.date(), "toys", 1, 2, 3, 2, Decimal("2.00"), Decimal("1.7000")),
        (T.date(), None, 1, 1, 1, 1, Decimal("1.00"), Decimal("1.0000"))])


def test_sales_are_split_by_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(marts, "LINES_PER_TASK", 10)
    orders = spark.createDataFrame([(o, 1, T.date(), None, None, None) for o in range(50)], schemas.ORDERS)
    products = spark.createDataFrame([(1, "p", "Toys", None, None, None)], schemas.PRODUCTS)
    sold = marts.sales_by_category(lines(spark, *[(n % 50, 1, 1, "1.00", None) for n in range(205)]), orders, products)
    assert len(re.findall(r"hashpartitioning\(order_id#\d+L?, 21\)", plan_text(sold))) == 2
    assert_same_bag(sold.collect(), [(T.date(), "toys", 1, 50, 205, 205, Decimal("205.00"), Decimal("205.0000"))])


def test_weeks_without_orders_count_nobody(spark):
    days = [(1, dt.date(2024, 3, 3)), (1, dt.date(2024, 3, 18)), (1, dt.date(2024, 3, 19)), (2, dt.date(2024, 3, 1))]
    orders = spark.createDataFrame([(i, c, d, None, None, None) for i, (c, d) in enumerate(days)], schemas.ORDERS)
    first = dt.date(2024, 2, 26)
    assert_same_bag(marts.weekly_retention(orders).collect(), [(first, 0, 2, 2), (first, 1, 2, 0), (first, 2, 2, 0), (first, 3, 2, 1)])
    assert marts.weekly_retention(orders.limit(0)).collect() == []


def test_bought_together_ignores_repeated_lines(spark):
    sold = lines(spark, *[(o, p, 1, None, None) for o, p in [(1, 1), (1, 2), (1, 2), (2, 2), (2, 1), (3, 3)]])
    assert_same_bag(marts.bought_together(sold).collect(), [(1, 2, 2, 2, 2, 1.5)])


def test_changes_between_versions(spark):
    def row(day, name, category):
        return (1, name, category, None, None, dt.datetime(2024, 3, day, 9), "SLS", T, dt.date(2024, 3, day))

    staged = spark.createDataFrame([row(1, "a", None), row(2, "a", None), row(4, "a ", "x")], schemas.STAGED_PRODUCTS)
    day = dt.date(2024, 3, 4)
    assert_same_bag(marts.attribute_changes(staged).collect(), [(1, day, "name", "a", "a "), (1, day, "category", None, "x")])
