"""Releasing catalogue rows into the shop's products.

A release picks unreleased catalogue rows at random, appends them to the
products table under new ids, and rewrites the catalogue with the same rows
flagged as released. Both outputs come from one written pick, so they always
agree. The catalogue is a headed CSV file; its new version is written beside
the old one and published only when complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyhouse import schemas
from tallyhouse.functions.clock import load_clock
from tallyhouse.operators.keys import allocate_keys, max_key_value
from tallyhouse.operators.sampling import sample_n
from tallyhouse.session import work_dir
from tallyhouse.sources.csv import read_csv, write_csv
from tallyhouse.sources.snapshots import append_log, read_log
from tallyhouse.sources.tables import read_source, table_path

RELEASED_COLUMNS = ["id", "name", "category", "sub_category", "created_dt", "last_update", "row_key"]
# Written picks, and whether their products and flags are in place.
RUNS = schemas.struct(("path", schemas.STRING), ("done", BooleanType()))
# Written states of the catalogue file.
FILES = schemas.struct(("version", schemas.BIGINT), ("path", schemas.STRING))


def pending(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows not released yet (``downloaded = 0``; null is not pending)."""
    return catalogue.where(F.col("downloaded") == 0).select("row_key", "product_name", "category", "sub_category")


def mark_released(catalogue: DataFrame, chosen: DataFrame) -> DataFrame:
    """The catalogue with ``downloaded = 1`` on the rows whose ``row_key`` is in ``chosen``."""
    keys = chosen.select(F.col("row_key").alias("_chosen")).distinct()
    flagged = catalogue.join(keys, catalogue["row_key"] == keys["_chosen"], "left")
    return flagged.select("row_key", "product_name", "category", "sub_category",
                          F.when(F.col("_chosen").isNotNull(), F.lit(1)).otherwise(F.col("downloaded"))
                          .cast("int").alias("downloaded"))


def pick_release(catalogue: DataFrame, products: DataFrame, n: int | None, seed: int, clock) -> DataFrame:
    """``min(n, pending)`` random pending rows, or all, as new products with ids above the highest product id."""
    picked = pending(catalogue) if n is None else sample_n(pending(catalogue), n, seed, "row_key", tag="release")
    base = max_key_value(products, "id")
    return allocate_keys(picked, ["row_key"], base, name="id").select(
        "id", F.col("product_name").alias("name"), "category", "sub_category",
        load_clock(clock).alias("created_dt"), load_clock(clock).alias("last_update"), "row_key")


class CatalogueFile:
    """The catalogue as headed CSV versions published through a log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        append_log(spark, self.log_path, [])

    def current_path(self) -> str | None:
        rows = read_log(self.spark, self.log_path).orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0]["path"] if rows else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], schemas.CATALOGUE)
        return read_csv(self.spark, path, schemas.CATALOGUE)

    def publish(self, catalogue: DataFrame) -> DataFrame:
        rows = read_log(self.spark, self.log_path).agg(F.max("version")).first()[0]
        version = (rows or 0) + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}.csv"
        write_csv(catalogue.select(*[f.name for f in schemas.CATALOGUE.fields]), path)
        append_log(self.spark, self.log_path, [(version, path)], FILES)
        return read_csv(self.spark, path, schemas.CATALOGUE)


def release_products(catalogue: CatalogueFile, products_path: str, n: int | None, seed: int, clock) -> DataFrame:
    """Release ``n`` random pending rows, or all: append them as products, then publish the flagged catalogue.

    The picks are written first and recorded as an open run, so the products
    append and the catalogue flags both come from that one written pick. After
    a stop, the next call finishes the open run instead of picking again, and
    appends only those picks that are not products yet. Returns the released
    products as written.
    """
    spark = catalogue.spark
    runs = f"{products_path}_releases"
    log = read_log(spark, f"{runs}/_log", RUNS).groupBy("path").agg(F.max("done").alias("done")).where("not done")
    open_run = log.select("path").first()
    path = open_run["path"] if open_run else f"{runs}/run={uuid.uuid4().hex}"
    current, products = catalogue.read(), spark.read.schema(schemas.PRODUCTS).parquet(products_path)
    if not open_run:
        pick_release(current, products, n, seed, clock).write.mode("errorifexists").parquet(path)
        append_log(spark, f"{runs}/_log", [(path, False)], RUNS)
    picks = spark.read.parquet(path)
    missing = picks.join(products.select("id"), "id", "left_anti") if open_run else picks
    missing.select(*[c for c in RELEASED_COLUMNS if c != "row_key"]).write.mode("append").parquet(products_path)
    catalogue.publish(mark_released(current, picks.select("row_key")))
    append_log(spark, f"{runs}/_log", [(path, True)], RUNS)
    return picks


# Example runs.
RELEASE_N = 1000
RELEASE_SEED = 42
RELEASE_CLOCK = "2024-05-01 10:00:00"


def read_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, table_path(source_dir, "product_catalogue"), schemas.CATALOGUE, "product_catalogue")


def _release(spark: SparkSession, source_dir: str):
    root = work_dir(spark, "release")
    catalogue = CatalogueFile(spark, f"{root}/catalogue")
    catalogue.publish(read_catalogue(spark, source_dir))
    products_path = f"{root}/products"
    read_source(spark, table_path(source_dir, "shop_products"), schemas.PRODUCTS, "shop_products").write.parquet(
        products_path)
    released = release_products(catalogue, products_path, RELEASE_N, RELEASE_SEED, RELEASE_CLOCK)
    return released, catalogue


def released_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release a thousand random catalogue rows into the products table."""
    return _release(spark, source_dir)[0].select(*RELEASED_COLUMNS)


def catalogue_after_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue as the release job rewrites it."""
    return _release(spark, source_dir)[1].read()


def pending_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows not yet released."""
    return pending(read_catalogue(spark, source_dir))


def flagged_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue with pending rows whose key is a multiple of seven flagged as released."""
    catalogue = read_catalogue(spark, source_dir)
    chosen = catalogue.where((F.col("downloaded") == 0) & (F.col("row_key") % 7 == 0))
    return mark_released(catalogue, chosen)


def catalogue_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the catalogue as headed CSV and read it back with its declared schema."""
    path = work_dir(spark, "catalogue") + ".csv"
    write_csv(read_catalogue(spark, source_dir), path)
    return read_csv(spark, path, schemas.CATALOGUE)
