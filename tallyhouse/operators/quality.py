"""Data-quality checks on the operational tables.

Most lines may name one best-selling product, and many orders one customer. A
join can split such a key only if its other side is read as it is, without an
aggregate on top. So the product ids that have no product are found first, from
the distinct ids of the lines, and written; the lines are joined to that small
table. Orders are joined to the customers themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import work_dir

ORDER_LINE_COLUMNS = ["order_id", "product_id", "quantity", "price", "currency_id", "discount", "created",
                      "last_update"]

# Quarantine rules, checked in this order; the first that fails names the reason.
MAX_DISCOUNT = "0.20"


def _exists(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias(flag + "_key")).distinct().withColumn(flag, F.lit(True))


def _missing_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The product ids of ``lines`` that are not in ``products``, written and read back; null is not among them."""
    named = lines.select(F.col("product_id").alias("_no_product")).where("_no_product is not null").distinct()
    path = work_dir(lines.sparkSession, "missing-products")
    named.join(products, F.col("_no_product") == products["id"], "left_anti").write.parquet(path)
    return lines.sparkSession.read.schema(named.schema).parquet(path)


def quarantine_reasons(lines: DataFrame, orders: DataFrame, products: DataFrame, currencies: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first broken rule, or NULL for a valid line.

    Rules: ``bad_quantity`` (null or <= 0), ``no_price`` (null or < 0),
    ``bad_discount`` (null, < 0 or > 0.20), ``unknown_currency``,
    ``unknown_order``, ``unknown_product``.
    """
    checked = (lines
               .join(_exists(currencies, "id", "_cur"), F.col("currency_id") == F.col("_cur_key"), "left")
               .join(_exists(orders, "id", "_ord"), F.col("order_id") == F.col("_ord_key"), "left")
               .join(_missing_products(lines, products), F.col("product_id") == F.col("_no_product"), "left"))
    no_product = F.col("product_id").isNull() | F.col("_no_product").isNotNull()
    limit = F.lit(MAX_DISCOUNT).cast("decimal(3,2)")
    reason = (F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
              .when(F.col("price").isNull() | (F.col("price") < 0), F.lit("no_price"))
              .when(F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > limit),
                    F.lit("bad_discount"))
              .when(F.col("_cur").isNull(), F.lit("unknown_currency"))
              .when(F.col("_ord").isNull(), F.lit("unknown_order"))
              .when(no_product, F.lit("unknown_product")))
    return checked.select(*[F.col(c) for c in lines.columns], reason.alias("reason"))


def orphan_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs whose order or product is missing, with the number of lines."""
    pairs = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    flagged = (pairs
               .join(_exists(orders, "id", "_ord"), F.col("order_id") == F.col("_ord_key"), "left")
               .join(_missing_products(lines, products), F.col("product_id") == F.col("_no_product"), "left"))
    no_product = F.col("product_id").isNull() | F.col("_no_product").isNotNull()
    missing = (F.when(F.col("_ord").isNull() & no_product, F.lit("both"))
               .when(F.col("_ord").isNull(), F.lit("order"))
               .when(no_product, F.lit("product")))
    return (flagged.select("order_id", "product_id", missing.alias("missing"), F.col("lines").cast("long"))
            .where(F.col("missing").isNotNull()))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer is null or not a customer id."""
    known = customers.select(F.col("id").alias("_cust"))
    return orders.join(known, orders["customer_id"] == known["_cust"], "left_anti").select("id", "customer_id")


def repeated_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Groups of identical rows (nulls equal to nulls) with at least two members, and their size."""
    cols = columns or df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).withColumn("copies", F.col("copies").cast("long")))


def late_rows(staged: DataFrame) -> DataFrame:
    """Staged rows whose change date is not their run date, with the difference in days."""
    change_day = F.to_date("last_update")
    return (staged.where(change_day != F.col("execution_date"))
            .select("id", "execution_date", "last_update",
                    F.datediff("execution_date", change_day).cast("int").alias("days_late")))
