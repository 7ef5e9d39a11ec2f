"""Reads, window extracts, partition maintenance, keys and sampling over the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.clock import as_date
from tallyhouse.functions.window import day_window, in_window
from tallyhouse.operators.keys import allocate_keys, max_key, max_key_value
from tallyhouse.operators.sampling import assign_random_key, cross_candidates, sample_distinct_per_parent, sample_n
from tallyhouse.plans.dimension import read_staged_products
from tallyhouse.plans.staging import stamp
from tallyhouse.session import work_dir
from tallyhouse.sources.partitions import StagingTable
from tallyhouse.sources.tables import read_source, schema_report, table_path

EXAMPLE_DAY = "2024-03-15"
WINDOW_START = dt.datetime(2024, 3, 15)
WINDOW_END = dt.datetime(2024, 3, 16)


def _src(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source(spark, table_path(source_dir, table), schemas.SOURCE_SCHEMAS[table], table)


def scanned_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders table read with its declared schema, columns bound by name."""
    return _src(spark, source_dir, "shop_orders")


def source_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source table's columns checked against the declared schema."""
    reports = [schema_report(spark.read.parquet(table_path(source_dir, name)), schema, name)
               for name, schema in schemas.SOURCE_SCHEMAS.items()]
    out = reports[0]
    for other in reports[1:]:
        out = out.unionByName(other)
    return out


def orders_changed_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders changed in a half-open window: start included, end excluded."""
    return _src(spark, source_dir, "shop_orders").where(in_window(F.col("last_update"), WINDOW_START, WINDOW_END, True))


def order_items_changed_exclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines changed strictly inside a window, both ends excluded."""
    return _src(spark, source_dir, "shop_order_items").where(
        in_window(F.col("last_update"), WINDOW_START, WINDOW_END, False))


def staged_products_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """One run date's staged product rows."""
    return read_staged_products(spark, source_dir).where(F.col("execution_date") == F.lit(as_date(EXAMPLE_DAY)))


def staged_products_loaded_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptive columns of staged products by load time rather than run date."""
    staged = read_staged_products(spark, source_dir)
    return staged.where(in_window(F.col("processed_dttm"), WINDOW_START, WINDOW_END, True)).select(
        "id", "name", "category", "sub_category")


def _staging_copy(spark: SparkSession, source_dir: str) -> StagingTable:
    table = StagingTable(spark, work_dir(spark, "stg-products"), schemas.STAGED_PRODUCTS, new=True)
    table.import_rows(read_staged_products(spark, source_dir))
    return table


def staging_without_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged products table after removing one run date."""
    table = _staging_copy(spark, source_dir)
    table.clear_day(EXAMPLE_DAY)
    return table.read()


REPLACE_CLOCK = "2024-03-16 01:00:00"


def staging_with_day_replaced(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged products table after replacing one run date with a fresh extract."""
    table = _staging_copy(spark, source_dir)
    spec = schemas.STAGE_PRODUCTS
    products = _src(spark, source_dir, "shop_products")
    batch = stamp(products.where(day_window(EXAMPLE_DAY, spec.include_start)), spec, REPLACE_CLOCK, EXAMPLE_DAY)
    table.replace_day(EXAMPLE_DAY, batch)
    return table.read()


def highest_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest key of each keyed table, 0 when empty."""
    parts = [max_key(_src(spark, source_dir, t), "id", t) for t in ("shop_customers", "shop_products", "shop_orders")]
    catalogue = read_source(spark, table_path(source_dir, "product_catalogue"), schemas.CATALOGUE)
    parts.append(max_key(catalogue, "row_key", "product_catalogue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalogue_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """New product ids for the unreleased catalogue rows, above the highest product id."""
    catalogue = read_source(spark, table_path(source_dir, "product_catalogue"), schemas.CATALOGUE)
    base = max_key_value(_src(spark, source_dir, "shop_products"), "id")
    new_rows = catalogue.where(F.col("downloaded") == 0).select("row_key")
    return allocate_keys(new_rows, ["row_key"], base, name="new_id").select("row_key", "new_id")


SAMPLE_SEED = 42
SAMPLE_N = 100


def sampled_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """A hundred customers picked uniformly without replacement."""
    return sample_n(_src(spark, source_dir, "shop_customers").select("id", "name"), SAMPLE_N, SAMPLE_SEED, "id")


def orders_with_random_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with a customer drawn uniformly with replacement."""
    orders = _src(spark, source_dir, "shop_orders").select("id")
    return assign_random_key(orders, "id", _src(spark, source_dir, "shop_customers"), "id", SAMPLE_SEED,
                             tag="customer", name="customer_id").select("id", "customer_id")


def products_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every order, 1 + (id mod 11) distinct random products."""
    orders = _src(spark, source_dir, "shop_orders").select(F.col("id").alias("order_id"))
    wanted = orders.withColumn("_wanted", (F.col("order_id") % 11 + 1).cast("long"))
    return sample_distinct_per_parent(wanted, "order_id", "_wanted", _src(spark, source_dir, "shop_products"), "id",
                                      SAMPLE_SEED, tag="product", name="product_id").select("order_id", "product_id")


CANDIDATE_ORDERS = 3


def candidate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first three orders of a day paired with every product."""
    orders = _src(spark, source_dir, "shop_orders").where(F.col("order_date") == F.lit(as_date(EXAMPLE_DAY)))
    return cross_candidates(orders, _src(spark, source_dir, "shop_products"), CANDIDATE_ORDERS)
