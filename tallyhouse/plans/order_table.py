"""The warehouse's order table: each order once, in its latest staged state.

Orders are numbered as they are placed, and a day's changes mostly concern recent ones. The table therefore lies in
blocks of consecutive order ids, and merging staged rows rewrites only the blocks that they touch. For every order the
table keeps the run date and load time of the state it holds, so run dates may be merged in any order and more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.clock import ntz_literal
from tallyhouse.plans.staging import staged_schema
from tallyhouse.session import work_dir
from tallyhouse.sources.parts import PART, PartedTable
from tallyhouse.sources.tables import read_source, table_path

STATE = ["customer_id", "order_date", "ship_date", "ship_mode"]
ORDERS = schemas.struct(("source_id", schemas.BIGINT), ("customer_id", schemas.BIGINT), ("order_date", schemas.DATE),
                        ("ship_date", schemas.DATE), ("ship_mode", schemas.STRING), ("first_execution_date", schemas.DATE),
                        ("last_execution_date", schemas.DATE), ("processed_dttm", schemas.TS))
COLUMNS = [name for name in ORDERS.fieldNames() if name != "processed_dttm"]
BLOCK = 1_000_000
_START = dt.datetime(1970, 1, 1)


def latest_orders(states: DataFrame) -> DataFrame:
    """One row per order from rows of the order table's columns: the latest state, and its first and last run date.

    Of several states the one with the latest run date counts, then the latest load time, then the smallest values,
    nulls first. The minimum of a struct aggregates before the shuffle, however often an order was staged.
    """
    newest_first = [F.datediff(F.lit(_START.date()), "last_execution_date").alias("_day"), F.col("processed_dttm").isNull().alias("_unknown"),
                    (ntz_literal(_START) - F.col("processed_dttm")).alias("_time")]
    picked = states.groupBy("source_id").agg(
        F.min(F.struct(*newest_first, *STATE, "last_execution_date", "processed_dttm")).alias("_row"),
        F.min("first_execution_date").alias("first_execution_date"))
    return picked.select("source_id", *[f"_row.{c}" for c in STATE], "first_execution_date", "_row.last_execution_date", "_row.processed_dttm")


class OrderTable:
    """Orders in blocks of ``block`` consecutive ids."""

    def __init__(self, spark: SparkSession, root: str, block: int = BLOCK):
        self.table = PartedTable(spark, root, ORDERS)
        self.part = F.floor(F.col("source_id") / F.lit(block)).cast("string")

    def merge(self, staged: DataFrame) -> None:
        """Take in staged orders of any run dates. Rows without an order id are left out."""
        rows = staged.where("source_id is not null")
        touched = [r[0] for r in rows.select(self.part.alias(PART)).distinct().collect()]  # one name per million orders
        states = rows.select("source_id", *STATE, F.col("execution_date").alias("first_execution_date"),
                             F.col("execution_date").alias("last_execution_date"), "processed_dttm")
        merged = latest_orders(self.table.read(touched).unionByName(states))
        self.table.publish(merged.withColumn(PART, self.part), replaced=touched)

    def read(self) -> DataFrame:
        return self.table.read().select(*COLUMNS)


def read_staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows as the daily loads of many run dates left them."""
    return read_source(spark, table_path(source_dir, "order_stage"), staged_schema(schemas.STAGE_ORDERS), "order_stage")


def merged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all staged order days into a new order table."""
    table = OrderTable(spark, work_dir(spark, "dds-orders"))
    table.merge(read_staged_orders(spark, source_dir))
    return table.read()
