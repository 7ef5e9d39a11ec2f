"""Quality reports and fact joins over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import quality
from tallyhouse.operators.metrics import approx_distinct_per_key, approx_quantiles, best_score_gate, top_counts
from tallyhouse.plans.dimension import DIMENSION_CLOCK, read_staged_products
from tallyhouse.operators import scd2
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_source, table_path


def _src(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source(spark, table_path(source_dir, table), schemas.SOURCE_SCHEMAS[table], table)


def split_order_items(checked: DataFrame, root: str) -> dict:
    """Write checked lines once, partitioned into ``outcome=clean`` and ``outcome=quarantine``.

    Returns the number of clean and quarantined lines, counted while writing.
    """
    observation = Observation("order_items_split")
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    counted = checked.withColumn("outcome", outcome).observe(
        observation, F.count(F.when(F.col("reason").isNull(), 1)).alias("clean"),
        F.count(F.col("reason")).alias("quarantined"))
    counted.write.partitionBy("outcome").parquet(root)
    metrics = observation.get
    return {"clean": int(metrics.get("clean") or 0), "quarantined": int(metrics.get("quarantined") or 0)}


def quarantined_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split order lines into a clean table and a quarantine with reasons; return the quarantine.

    Both tables are written in one pass over the lines: the checked lines are
    written once, partitioned by outcome, and the quarantine part is read back.
    """
    checked = quality.quarantine_reasons(_src(spark, source_dir, "shop_order_items"),
                                         _src(spark, source_dir, "shop_orders"),
                                         _src(spark, source_dir, "shop_products"),
                                         _src(spark, source_dir, "shop_currencies"))
    root = work_dir(spark, "order-items-checked")
    split_order_items(checked, root)
    written = spark.read.parquet(root)
    return written.where(F.col("outcome") == "quarantine").select(*quality.ORDER_LINE_COLUMNS, "reason")


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order, product) pairs of order lines whose order or product does not exist."""
    return quality.orphan_lines(_src(spark, source_dir, "shop_order_items"), _src(spark, source_dir, "shop_orders"),
                                _src(spark, source_dir, "shop_products"))


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer does not exist."""
    return quality.orphan_orders(_src(spark, source_dir, "shop_orders"), _src(spark, source_dir, "shop_customers"))


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines present more than once as identical rows, with their number of copies."""
    return quality.repeated_rows(_src(spark, source_dir, "shop_order_items"))


def late_staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged product rows whose change date differs from their run date."""
    return quality.late_rows(read_staged_products(spark, source_dir))


def latest_staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged product row per id and run date: the latest change."""
    staged = read_staged_products(spark, source_dir)
    return scd2.latest_per_id_day(staged, ["name", "category", "sub_category", "created_dt", "processed_dttm"])


def scores_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best score and accuracy label per group of candidate models."""
    scores = read_source(spark, table_path(source_dir, "model_scores"), schemas.SCORES, "model_scores")
    return best_score_gate(scores)


def daily_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order date."""
    return approx_distinct_per_key(_src(spark, source_dir, "shop_orders"), "order_date", "customer_id", "buyers")


def line_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile unit price of order lines per currency."""
    return approx_quantiles(_src(spark, source_dir, "shop_order_items"), "currency_id", "price",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products on the most order lines, with their line counts."""
    return top_counts(_src(spark, source_dir, "shop_order_items"), "product_id", 20, "lines")


def order_line_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to their order and to the product version valid on the order date.

    Each product's versions, one per run date at most, are first gathered into one row and written. The lines then meet
    that table as it is, so a join on a best-selling product can be split, and pick their version from the array.
    """
    orders = _src(spark, source_dir, "shop_orders").select(
        F.col("id").alias("order_id"), "customer_id", "order_date")
    dim = scd2.build_dimension(read_staged_products(spark, source_dir), DIMENSION_CLOCK)
    path = work_dir(spark, "product-histories")
    (dim.groupBy(F.col("id").alias("product_id"))
     .agg(F.min("sk").alias("product_sk"),
          F.collect_list(F.struct("execution_date", "name", "valid_from", "valid_to")).alias("versions"))
     .write.parquet(path))
    valid = F.filter("versions", lambda v: (v["valid_from"] <= F.col("order_date")) & (
        v["valid_to"].isNull() | (F.col("order_date") <= v["valid_to"])))
    return (_src(spark, source_dir, "shop_order_items").join(orders, "order_id")
            .join(spark.read.parquet(path), "product_id", "left")
            .select("order_id", "product_id", "customer_id", "order_date", "quantity", "price", "discount",
                    "product_sk", F.array_max(valid)["name"].alias("product_name")))
