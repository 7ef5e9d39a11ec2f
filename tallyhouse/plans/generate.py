"""Bulk generation of orders with their lines, and insertion of parents with children.

Two generation profiles, named SQL and Python, fix the ranges of every
field. Ids are allocated above the current highest id before anything
is written; orders are appended first and their lines after them. Each batch is
also kept in a folder of its own, so the tables appended to may hold any rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.clock import as_date, load_clock
from tallyhouse.functions.random import random_choice, random_date_offset, random_decimal, random_int, uniform
from tallyhouse.operators.keys import dense_number, max_key_value
from tallyhouse.operators.sampling import assign_random_key, sample_distinct_per_parent
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_source, table_path

# Shipping modes the generators choose from, each equally likely.
SHIP_MODES = ["First Class", "Second Class", "Standard Class"]


@dataclass(frozen=True)
class Profile:
    """Ranges of one generator. Money is drawn in whole steps of ``price_unit`` / ``discount_unit``."""

    ship_days: tuple[int, int]
    quantity: tuple[int, int]
    price_steps: tuple[int, int]
    price_unit: str
    discount_steps: tuple[int, int]
    discount_unit: str
    items: str  # "sql": 1 to 11 lines; "py": nested uniform count, possibly none
    max_items: int | None = None  # most lines per order that the drawn count may reach; None for no bound


# SQL profile: ship after 0 to 64 days, 1 to 200 pieces, 0.00 to 150.00, discount 0.00 to 0.20.
SQL_PROFILE = Profile((0, 64), (1, 200), (0, 15000), "0.01", (0, 20), "0.01", "sql")
# Python profile: ship after 1 to 100 days, 1 to 100 pieces, 100.0 to 1000.0 by 0.1, discount 0.00 to 0.19.
PY_PROFILE = Profile((1, 100), (1, 100), (1000, 10000), "0.1", (0, 19), "0.01", "py", max_items=100)


def generate_orders(customers: DataFrame, n: int, seed: int, clock, base_id: int, profile: Profile) -> DataFrame:
    """``n`` orders with ids ``base_id + 1 .. base_id + n`` for customers drawn uniformly with replacement."""
    spark = customers.sparkSession
    ids = spark.range(1, n + 1).select((F.col("id") + F.lit(base_id)).alias("id"))
    drawn = assign_random_key(ids, "id", customers, "id", seed, tag="customer", name="customer_id")
    order_date = F.to_date(load_clock(clock))
    return drawn.select(
        "id", "customer_id",
        order_date.alias("order_date"),
        random_date_offset(order_date, uniform(seed, "ship", "id"), *profile.ship_days).alias("ship_date"),
        random_choice(uniform(seed, "mode", "id"), SHIP_MODES).alias("ship_mode"),
        load_clock(clock).alias("last_update"),
    )


def line_counts(orders: DataFrame, products_count: int, seed: int, profile: Profile) -> DataFrame:
    """Orders with ``_wanted``, the number of lines each gets."""
    if profile.items == "sql":
        # 1 to 11 lines: rounding a uniform on [0, 10) gives 1 and 11 half the weight of the others.
        r = (F.round(uniform(seed, "lines", "id") * 10) + 1).cast("long")
        wanted = F.least(r, F.lit(products_count))
    else:
        cap = products_count if profile.max_items is None else min(products_count, profile.max_items)
        if cap <= 0:
            wanted = F.lit(0).cast("long")
        else:
            m = random_int(uniform(seed, "lines_max", "id"), 0, cap - 1)
            wanted = random_int(uniform(seed, "lines", "id"), F.lit(0), m)
    return orders.select(F.col("id").alias("order_id"), wanted.alias("_wanted"))


def generate_items(orders: DataFrame, products: DataFrame, seed: int, clock, profile: Profile) -> DataFrame:
    """Lines of ``orders``: distinct products per order with random quantity, price and discount."""
    total = products.select("id").distinct().count()
    counts = line_counts(orders, total, seed, profile)
    pairs = sample_distinct_per_parent(counts, "order_id", "_wanted", products, "id", seed, tag="product",
                                       name="product_id")

    def u(tag: str):
        return uniform(seed, tag, "order_id", "product_id")

    return pairs.select(
        "order_id", "product_id",
        random_int(u("qty"), *profile.quantity).cast("int").alias("quantity"),
        random_decimal(u("price"), *profile.price_steps, "decimal(12,2)", profile.price_unit,
                       "decimal(10,2)").alias("price"),
        F.lit(1).alias("currency_id"),
        random_decimal(u("discount"), *profile.discount_steps, "decimal(5,2)", profile.discount_unit,
                       "decimal(3,2)").alias("discount"),
        load_clock(clock).alias("created"),
        load_clock(clock).alias("last_update"),
    )


def append_orders_and_items(orders: DataFrame, make_items, orders_path: str, items_path: str) -> tuple[DataFrame, DataFrame]:
    """Append orders, then lines made for these orders only; return both as written, without rows from before."""
    spark = orders.sparkSession
    batch = work_dir(spark, "order-batch")
    orders.write.parquet(f"{batch}/orders")
    written = spark.read.schema(schemas.ORDERS).parquet(f"{batch}/orders")
    make_items(written).write.parquet(f"{batch}/order_items")
    lines = spark.read.schema(schemas.ORDER_ITEMS).parquet(f"{batch}/order_items")
    written.write.mode("append").parquet(orders_path)
    lines.write.mode("append").parquet(items_path)
    return written, lines


def insert_parent_child(parents: DataFrame, children: DataFrame, base_id: int, parents_path: str,
                        children_path: str) -> DataFrame:
    """Copy parents under new ids ``base_id + rank of old id``, then their children carrying the new ids.

    Children keep their multiplicity; parents without children add none.
    Returns the children of this copy with ``order_id`` (new) and ``old_order_id``.
    """
    spark = parents.sparkSession
    batch = work_dir(spark, "copied-batch")
    dense_number(parents, ["id"], name="_new_id", start=base_id).write.parquet(f"{batch}/parents")
    copied = spark.read.parquet(f"{batch}/parents")
    moved = children.join(copied.select("_new_id", F.col("id").alias("_old")), F.col("order_id") == F.col("_old")).select(
        F.col("_new_id").alias("order_id"), F.col("order_id").alias("old_order_id"),
        *[c for c in children.columns if c != "order_id"])
    moved.write.parquet(f"{batch}/children")
    written = spark.read.parquet(f"{batch}/children")
    copied.withColumn("id", F.col("_new_id")).select(*parents.columns).write.mode("append").parquet(parents_path)
    written.select(*children.columns).write.mode("append").parquet(children_path)
    return written


# Example runs.
GENERATE_CLOCK = "2024-05-01 10:00:00"
GENERATE_ORDERS = 10_000
SQL_SEED = 42
PY_SEED = 7


def _src(spark, source_dir, table):
    return read_source(spark, table_path(source_dir, table), schemas.SOURCE_SCHEMAS[table], table)


def _shop_copy(spark: SparkSession, source_dir: str) -> str:
    """A folder with the shop's orders and order lines as tables that can be appended to."""
    root = work_dir(spark, "shop")
    _src(spark, source_dir, "shop_orders").write.parquet(f"{root}/orders")
    _src(spark, source_dir, "shop_order_items").write.parquet(f"{root}/order_items")
    return root


def _generate(spark: SparkSession, source_dir: str, profile: Profile, seed: int):
    customers = _src(spark, source_dir, "shop_customers")
    products = _src(spark, source_dir, "shop_products")
    base = max_key_value(_src(spark, source_dir, "shop_orders"), "id")
    orders = generate_orders(customers, GENERATE_ORDERS, seed, GENERATE_CLOCK, base, profile)
    root = _shop_copy(spark, source_dir)
    return append_orders_and_items(
        orders, lambda written: generate_items(written, products, seed, GENERATE_CLOCK, profile),
        f"{root}/orders", f"{root}/order_items")


def sql_profile_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten thousand orders with the SQL profile's ranges, ids above the current highest."""
    return _generate(spark, source_dir, SQL_PROFILE, SQL_SEED)[0]


def sql_profile_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of the SQL-profile orders: 1 to 11 distinct products each."""
    return _generate(spark, source_dir, SQL_PROFILE, SQL_SEED)[1]


def py_profile_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten thousand orders with the Python profile's ranges, ids above the current highest."""
    return _generate(spark, source_dir, PY_PROFILE, PY_SEED)[0]


def py_profile_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of the Python-profile orders: a random number of distinct products each, possibly none."""
    return _generate(spark, source_dir, PY_PROFILE, PY_SEED)[1]


PARENT_DAY = "2024-03-15"


def copied_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy one day's orders under new ids, then their lines carrying the new ids."""
    orders = _src(spark, source_dir, "shop_orders")
    base = max_key_value(orders, "id")
    parents = orders.where(F.col("order_date") == F.lit(as_date(PARENT_DAY)))
    lines = _src(spark, source_dir, "shop_order_items")
    root = _shop_copy(spark, source_dir)
    written = insert_parent_child(parents, lines, base, f"{root}/orders", f"{root}/order_items")
    return written.select("order_id", "old_order_id", "product_id", "quantity", "price", "currency_id", "discount")


BATCH_BORDER = "2024-04-01"
BATCH_CLOCKS = ("2024-05-01 10:00:00", "2024-05-02 10:00:00")


def repeat_orders(orders: DataFrame, lines: DataFrame, clock, orders_path: str, items_path: str) -> None:
    """Place the same orders again, with the same lines, under new ids above the highest in the orders table."""
    current = orders.sparkSession.read.schema(schemas.ORDERS).parquet(orders_path)
    now = load_clock(clock)
    insert_parent_child(orders.withColumn("last_update", now), lines.withColumn("created", now).withColumn("last_update", now),
                        max_key_value(current, "id"), orders_path, items_path)


def lines_after_repeated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """All order lines after two batches of repeated orders, each appended to tables in use."""
    orders, lines = _src(spark, source_dir, "shop_orders"), _src(spark, source_dir, "shop_order_items")
    root = _shop_copy(spark, source_dir)
    early = F.col("order_date") < F.lit(as_date(BATCH_BORDER))
    for batch, clock in zip((orders.where(early), orders.where(~early)), BATCH_CLOCKS):
        repeat_orders(batch, lines, clock, f"{root}/orders", f"{root}/order_items")
    return spark.read.schema(schemas.ORDER_ITEMS).parquet(f"{root}/order_items")
