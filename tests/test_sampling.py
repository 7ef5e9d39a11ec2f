"""Seeded sampling and generation: exact counts, distinct picks, ranges and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.random import uniform
from tallyhouse.operators.sampling import assign_random_key, sample_distinct_per_parent, sample_n
from tallyhouse.plans import generate
from tallyhouse.plans.release import CatalogueFile, release_products


def keys(spark, n, name="id"):
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def test_uniform_matches_md5_vector(spark):
    got = spark.range(1).select((uniform(42, "qty", F.lit(7)) * 2 ** 52).cast("long").alias("v")).first().v
    assert got == 3658265435305548


def test_sample_n_exact_distinct_and_partition_free(spark):
    df = keys(spark, 1000)
    first = {r.id for r in sample_n(df, 50, 42, "id").collect()}
    again = {r.id for r in sample_n(df.repartition(7), 50, 42, "id").collect()}
    assert len(first) == 50 and first == again
    assert len(sample_n(df, 5000, 42, "id").collect()) == 1000
    assert {r.id for r in sample_n(df, 50, 43, "id").collect()} != first


def test_sample_n_takes_the_lowest_draws(spark):
    df = keys(spark, 20_000)
    order = [r.id for r in df.select("id", uniform(5, "pick", "id").alias("u")).orderBy("u", "id").collect()]
    for n in (0, 1, 100, 1000, 1001):
        assert {r.id for r in sample_n(df, n, 5, "id").collect()} == set(order[:n])


def test_assign_random_key_uniform_and_existing(spark):
    rows = keys(spark, 20000, "order_id")
    customers = keys(spark, 10)
    got = assign_random_key(rows, "order_id", customers, "id", 42, name="customer_id")
    counts = {r.customer_id: r["count"] for r in got.groupBy("customer_id").count().collect()}
    assert got.count() == 20000 and set(counts) == set(range(1, 11))
    assert max(counts.values()) < 2300 and min(counts.values()) > 1700
    empty = assign_random_key(rows, "order_id", customers.limit(0), "id", 42, name="customer_id")
    assert empty.count() == 0


def test_distinct_per_parent_counts_and_coverage(spark):
    parents = keys(spark, 3000, "order_id").withColumn("want", (F.col("order_id") % 11 + 1))
    items = keys(spark, 7)
    got = sample_distinct_per_parent(parents, "order_id", "want", items, "id", 42, name="product_id")
    per = got.groupBy("order_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d"))
    bad = per.join(parents, "order_id").where((F.col("n") != F.least("want", F.lit(7))) | (F.col("n") != F.col("d")))
    assert bad.count() == 0
    counts = [r["count"] for r in got.groupBy("product_id").count().collect()]
    assert len(counts) == 7 and max(counts) - min(counts) < 0.15 * max(counts)


def test_generation_with_one_product(spark):
    customers = spark.createDataFrame([(1, "a", None)], schemas.CUSTOMERS)
    products = spark.createDataFrame([(5, "p", None, None, None, None)], schemas.PRODUCTS)
    orders = generate.generate_orders(customers, 50, 1, "2024-05-01 10:00:00", 100, generate.SQL_PROFILE)
    sql_items = generate.generate_items(orders, products, 1, "2024-05-01 10:00:00", generate.SQL_PROFILE)
    assert sql_items.groupBy("order_id").count().where("count != 1").count() == 0
    assert sql_items.count() == 50
    py_items = generate.generate_items(orders, products, 1, "2024-05-01 10:00:00", generate.PY_PROFILE)
    assert py_items.count() == 0
    assert [r.id for r in orders.orderBy("id").limit(2).collect()] == [101, 102]


def test_generation_without_customers(spark):
    customers = spark.createDataFrame([], schemas.CUSTOMERS)
    orders = generate.generate_orders(customers, 10, 1, "2024-05-01 10:00:00", 0, generate.SQL_PROFILE)
    assert orders.count() == 0


def test_release_more_than_pending(spark, tmp_path):
    cat = CatalogueFile(spark, str(tmp_path / "catalogue"))
    cat.publish(spark.createDataFrame([(1, "a, b", "c", "s", 0), (2, "it's", None, "s", 0), (3, "x", "c", "s", 1),
                                       (4, "y", "c", "s", None)], schemas.CATALOGUE))
    products_path = str(tmp_path / "products")
    spark.createDataFrame([(10, "old", None, None, None, None)], schemas.PRODUCTS).write.parquet(products_path)
    first = release_products(cat, products_path, 5, 42, "2024-05-01 10:00:00").collect()
    assert sorted((r.id, r.row_key) for r in first) == [(11, 1), (12, 2)]
    assert {r.row_key: r.downloaded for r in cat.read().collect()} == {1: 1, 2: 1, 3: 1, 4: None}
    assert release_products(cat, products_path, 5, 42, "2024-05-01 10:00:00").count() == 0
    assert sorted(r.name for r in spark.read.parquet(products_path).collect()) == ["a, b", "it's", "old"]
    assert first[0].created_dt == dt.datetime(2024, 5, 1, 10)


def test_release_job_flags_exactly_the_released_rows(spark):
    from tallyhouse.plans import release
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    released = release.released_products(spark, folder)
    after = release.catalogue_after_release(spark, folder)
    before = release.read_catalogue(spark, folder)
    pending = before.where(F.col("downloaded") == 0).count()
    changed = (after.join(before.select("row_key", F.col("downloaded").alias("old")), "row_key")
               .where(~F.col("downloaded").eqNullSafe(F.col("old"))))
    assert changed.where((F.col("old") != 0) | (F.col("downloaded") != 1)).count() == 0
    assert {r.row_key for r in changed.collect()} == {r.row_key for r in released.collect()}
    assert released.count() == min(release.RELEASE_N, pending) and after.count() == before.count()
    top = spark.read.parquet(f"{folder}/shop_products.parquet").agg(F.max("id")).first()[0]
    ids = sorted(r.id for r in released.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
