"""One run date end to end: stage the five source tables, then load the product dimension.

The dimension is loaded only after the product staging has succeeded, from
the staged partition just written. Every step reports the rows it moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.clock import as_date
from tallyhouse.plans.dimension import DIMENSION_CLOCK, ProductDimension, read_staged_products
from tallyhouse.plans.staging import read_spec_source, report_frame, stage_day, staged_schema, status_of
from tallyhouse.session import work_dir
from tallyhouse.sources.partitions import StagingTable


def run_day(spark: SparkSession, source_dir: str, warehouse: str, day, clock) -> DataFrame:
    """Stage ``day`` for all five tables under ``warehouse``, then apply staged products to the dimension."""
    reports = []
    tables = {}
    for spec in schemas.LOADS:
        table = StagingTable(spark, f"{warehouse}/{spec.target}", staged_schema(spec))
        tables[spec.name] = table
        reports.append(stage_day(read_spec_source(spark, source_dir, spec), spec, day, clock, table))
    dimension = ProductDimension(spark, f"{warehouse}/dds.products")
    staged = tables["products"].read_day(day)
    dimension.load_day(staged, day, clock)
    new_versions = dimension.read().where(F.col("execution_date") == F.lit(as_date(day))).count()
    reports.append({"target": "dds.products", "execution_date": as_date(day), "rows_moved": new_versions,
                    "status": status_of(new_versions)})
    return report_frame(spark, reports)


def load_product_day(spark: SparkSession, source_dir: str, dimension: ProductDimension, stage: StagingTable, day,
                     clock) -> DataFrame:
    """Stage one day of products, then apply that staged day to the dimension."""
    spec = schemas.STAGE_PRODUCTS
    stage_day(read_spec_source(spark, source_dir, spec), spec, day, clock, stage)
    return dimension.load_day(stage.read_day(day), day, clock)


# Example runs.
RUN_DAY = "2024-03-15"
RUN_CLOCK = "2024-03-16 01:00:00"
PRODUCT_DAY = "2024-04-30"
PRODUCT_CLOCK = "2024-05-01 01:00:00"


def daily_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run one date for all tables from empty staging and dimension; one report row per target."""
    return run_day(spark, source_dir, work_dir(spark, "warehouse"), RUN_DAY, RUN_CLOCK)


def dimension_after_product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension of earlier staged days after staging and applying one more day of products."""
    root = work_dir(spark, "warehouse")
    dimension = ProductDimension(spark, f"{root}/dds.products")
    history = read_staged_products(spark, source_dir).where(F.col("execution_date") < F.lit(as_date(PRODUCT_DAY)))
    dimension.rebuild(history, DIMENSION_CLOCK)
    stage = StagingTable(spark, f"{root}/stg.products", staged_schema(schemas.STAGE_PRODUCTS), new=True)
    return load_product_day(spark, source_dir, dimension, stage, PRODUCT_DAY, PRODUCT_CLOCK)
