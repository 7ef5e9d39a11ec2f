"""Generated orders and lines obey their ranges and keys on the small tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans import generate
from tests.conftest import data_dir


def test_sql_profile_orders_and_lines(spark):
    folder = data_dir("sf0.001")
    customers = spark.read.parquet(f"{folder}/shop_customers.parquet").select(F.col("id").alias("customer_id"))
    products = spark.read.parquet(f"{folder}/shop_products.parquet").select(F.col("id").alias("product_id"))
    top = spark.read.parquet(f"{folder}/shop_orders.parquet").agg(F.max("id")).first()[0]
    orders = generate.sql_profile_orders(spark, folder)
    stats = orders.agg(F.count("*"), F.min("id"), F.max("id"), F.countDistinct("id"),
                       F.min(F.datediff("ship_date", "order_date")), F.max(F.datediff("ship_date", "order_date"))).first()
    assert tuple(stats) == (10000, top + 1, top + 10000, 10000, 0, 64)
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    assert {r.ship_mode for r in orders.select("ship_mode").distinct().collect()} == set(generate.SHIP_MODES)
    lines = generate.sql_profile_items(spark, folder)
    assert lines.join(products, "product_id", "left_anti").count() == 0
    assert lines.count() == lines.select("order_id", "product_id").distinct().count()
    per = lines.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert per[0] >= 1 and per[1] <= 11
    r = lines.agg(F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"), F.min("discount"),
                  F.max("discount")).first()
    assert r[0] >= 1 and r[1] <= 200 and r[2] >= 0 and r[3] <= Decimal("150.00") and r[4] >= 0
    assert r[5] <= Decimal("0.20")


def test_py_profile_lines(spark):
    folder = data_dir("sf0.001")
    products = spark.read.parquet(f"{folder}/shop_products.parquet")
    cap = min(products.count(), 100)
    lines = generate.py_profile_items(spark, folder)
    assert lines.count() == lines.select("order_id", "product_id").distinct().count()
    assert lines.groupBy("order_id").count().agg(F.max("count")).first()[0] <= cap - 1
    r = lines.agg(F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"), F.max("discount")).first()
    assert r[0] >= 1 and r[1] <= 100 and r[2] >= Decimal("100.00") and r[3] <= Decimal("1000.00")
    assert r[4] <= Decimal("0.19")
    steps = lines.where((F.col("price") * 10) != F.floor(F.col("price") * 10)).count()
    assert steps == 0


def test_two_batches_into_the_same_tables(spark, tmp_path):
    folder, orders_path, items_path = data_dir("sf0.001"), str(tmp_path / "orders"), str(tmp_path / "items")
    customers, products = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("shop_customers", "shop_products"))
    for base in (0, 10):
        orders = generate.generate_orders(customers, 10, base, "2024-05-01 10:00:00", base, generate.SQL_PROFILE)
        new, lines = generate.append_orders_and_items(
            orders, lambda written: generate.generate_items(written, products, 1, "2024-05-01 10:00:00", generate.SQL_PROFILE),
            orders_path, items_path)
        assert sorted(r.id for r in new.collect()) == list(range(base + 1, base + 11))
        assert {r.order_id for r in lines.collect()} == set(range(base + 1, base + 11))
    items = spark.read.parquet(items_path)
    assert spark.read.parquet(orders_path).count() == 20
    assert items.count() == items.select("order_id", "product_id").distinct().count()


def test_children_are_copied_once_per_copy(spark, tmp_path):
    parents = spark.createDataFrame([(1, "a"), (2, "b")], "id long, note string")
    children = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (3, 9)], "order_id long, product_id long")
    paths = str(tmp_path / "parents"), str(tmp_path / "children")
    for base in (10, 12):
        got = generate.insert_parent_child(parents, children, base, *paths)
        assert sorted((r.order_id, r.old_order_id) for r in got.collect()) == [(base + 1, 1), (base + 1, 1), (base + 2, 2)]
    assert spark.read.parquet(paths[1]).count() == 6


def test_py_profile_orders(spark):
    folder = data_dir("sf0.001")
    days = F.datediff("ship_date", "order_date")
    r = generate.py_profile_orders(spark, folder).agg(F.count("*"), F.countDistinct("id"), F.min(days), F.max(days)).first()
    assert tuple(r) == (10000, 10000, 1, 100)
