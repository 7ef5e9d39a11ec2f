"""Declared schemas of the warehouse tables and the presets of the five daily loads.

Source tables keep only each row's latest state and carry a ``last_update``
change marker. Staging tables hold each day's changed rows plus three audit
columns. Types are Spark DDL; timestamps carry no zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TS = TimestampNTZType()


def struct(*columns: tuple[str, DataType]) -> StructType:
    """A nullable schema from (name, type) pairs."""
    return StructType([StructField(name, type_, True) for name, type_ in columns])


# Source tables of the shop database.
CUSTOMERS = struct(("id", BIGINT), ("name", STRING), ("last_update", TS))
PRODUCTS = struct(("id", BIGINT), ("name", STRING), ("category", STRING), ("sub_category", STRING),
                  ("created_dt", TS), ("last_update", TS))
CURRENCIES = struct(("id", INT), ("code", STRING), ("name", STRING), ("created", TS), ("last_update", TS))
ORDERS = struct(("id", BIGINT), ("customer_id", BIGINT), ("order_date", DATE), ("ship_date", DATE),
                ("ship_mode", STRING), ("last_update", TS))
ORDER_ITEMS = struct(("order_id", BIGINT), ("product_id", BIGINT), ("quantity", INT), ("price", DecimalType(10, 2)),
                     ("currency_id", INT), ("discount", DecimalType(3, 2)), ("created", TS), ("last_update", TS))

# Audit columns every staging row carries.
AUDIT = struct(("source_db", STRING), ("processed_dttm", TS), ("execution_date", DATE))

# Staged products, as the daily product load writes them.
STAGED_PRODUCTS = StructType(PRODUCTS.fields + AUDIT.fields)

# The type-2 product dimension.
DIMENSION = struct(("sk", BIGINT), ("id", BIGINT), ("name", STRING), ("category", STRING), ("sub_category", STRING),
                   ("valid_from", DATE), ("valid_to", DATE), ("processed_dttm", TS), ("execution_date", DATE))

# The same with what daily loads go on from: the run date that closed a version, and its id's rows up to it.
VERSIONS = StructType(DIMENSION.fields + struct(("closed_by", DATE), ("id_rows", BIGINT)).fields)

# The release catalogue of products waiting to be put on sale.
CATALOGUE = struct(("row_key", BIGINT), ("product_name", STRING), ("category", STRING), ("sub_category", STRING),
                   ("downloaded", INT))

# Evaluation scores of candidate models.
SCORES = struct(("group_id", BIGINT), ("candidate", INT), ("score", INT))

SOURCE_SCHEMAS = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_currencies": CURRENCIES,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
}

SOURCE_TAG = "SLS"


@dataclass(frozen=True)
class LoadSpec:
    """How one source table is staged.

    ``columns`` maps source column to staged column, in staged order.
    ``include_start`` chooses the window rule: ``[start, end)`` when true,
    ``(start, end)`` when false. ``clock_offset_hours`` shifts the load time
    stamped on every row.
    """

    name: str
    source_table: str
    target: str
    schema: StructType
    columns: tuple[tuple[str, str], ...]
    include_start: bool = True
    clock_offset_hours: int = 0
    change_column: str = "last_update"
    source_tag: str = SOURCE_TAG


def _same(schema: StructType) -> tuple[tuple[str, str], ...]:
    return tuple((f.name, f.name) for f in schema.fields)


# The five daily loads. Products stamp the load time three hours ahead; customers,
# orders and order lines exclude both window ends.
STAGE_PRODUCTS = LoadSpec("products", "shop_products", "stg.products", PRODUCTS, _same(PRODUCTS),
                          include_start=True, clock_offset_hours=3)
STAGE_CURRENCIES = LoadSpec("currencies", "shop_currencies", "stg.currencies", CURRENCIES, _same(CURRENCIES),
                            include_start=True)
STAGE_CUSTOMERS = LoadSpec("customers", "shop_customers", "stg.customers", CUSTOMERS,
                           (("id", "source_id"), ("name", "name")), include_start=False)
STAGE_ORDERS = LoadSpec("orders", "shop_orders", "stg.orders", ORDERS,
                        (("id", "source_id"), ("customer_id", "customer_id"), ("order_date", "order_date"),
                         ("ship_date", "ship_date"), ("ship_mode", "ship_mode")), include_start=False)
STAGE_ORDER_ITEMS = LoadSpec("order_items", "shop_order_items", "stg.order_items", ORDER_ITEMS,
                             _same(ORDER_ITEMS), include_start=False)

LOADS = (STAGE_PRODUCTS, STAGE_CURRENCIES, STAGE_CUSTOMERS, STAGE_ORDERS, STAGE_ORDER_ITEMS)
