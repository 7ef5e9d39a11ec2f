"""Reports for analysts: sales by category, customer retention, products bought together, product changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.scd2 import ATTRIBUTES, latest_per_id_day
from tallyhouse.plans.dimension import read_staged_products
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_source, table_path


def _src(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source(spark, table_path(source_dir, table), schemas.SOURCE_SCHEMAS[table], table)


# Order lines that one task of the sales mart takes, about 120 MB while it sorts and sums them.
LINES_PER_TASK = 250_000


def sales_by_category(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, lines, units and exact amounts per order date, lower-case product category and currency.

    Lines of unknown orders are left out; unknown products and products without a category share the null category.
    Lines are first summed per order, so that distinct orders are a plain count afterwards. Lines and orders are split by
    order into as many parts as the number of lines asks for, so a task needs no more memory when the tables grow.
    """
    gross = F.coalesce(F.col("quantity") * F.col("price"), F.lit(0))
    net = F.coalesce(F.col("quantity") * F.col("price") * (1 - F.coalesce("discount", F.lit(0).cast("decimal(3,2)"))), F.lit(0))
    keys = ["order_date", "category", "currency_id"]
    parts = lines.count() // LINES_PER_TASK + 1
    sold = (lines.where("order_id is not null")
            .join(products.select(F.col("id").alias("product_id"), F.lower("category").alias("category")), "product_id", "left")
            .select("order_id", "category", "currency_id", "quantity", "price", "discount"))
    dated = orders.select(F.col("id").alias("order_id"), "order_date")
    per_order = (sold.repartition(parts, "order_id").join(dated.repartition(parts, "order_id"), "order_id")
                 .groupBy(*keys, "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(gross).alias("gross"), F.sum(net).alias("net")))
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.sum("gross").cast("decimal(38,2)").alias("gross_amount"), F.sum("net").cast("decimal(38,4)").alias("net_amount"))


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Per week of first order and week since then, up to the latest order: the cohort's size and how many ordered.

    A customer's weeks are gathered once, as a set that cannot outgrow the number of weeks.
    """
    last = orders.agg(F.trunc(F.max("order_date"), "week")).first()[0]
    dated = orders.where("customer_id is not null and order_date is not null").select(
        "customer_id", F.trunc("order_date", "week").alias("week"))
    customers = dated.groupBy("customer_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = (customers.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_customers")))
    every_week = F.expr("sequence(cohort_week, last_week, interval 7 days)")
    grid = (customers.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
            .withColumn("last_week", F.lit(last).cast("date"))
            .select("cohort_week", "cohort_size", F.explode(every_week).alias("week")))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_size",
        F.coalesce("active_customers", F.lit(0).cast("long")).alias("active_customers"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how often, and how much more often than by chance (lift).

    Baskets are built with one shuffle and written; pairs come from within each basket, so no join meets a best seller.
    """
    spark, path = lines.sparkSession, work_dir(lines.sparkSession, "baskets")
    baskets = lines.where("order_id is not null").groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    baskets.select("products").write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.count()
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (baskets.select(F.explode("products").alias("product_a"), "products")
             .select("product_a", F.explode(F.filter("products", lambda other: other > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs
            .join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def attribute_changes(staged: DataFrame) -> DataFrame:
    """One row per product version and attribute that differs from the version before it, with both values."""
    versions = latest_per_id_day(staged.select("id", *ATTRIBUTES, "last_update", "execution_date"))
    before = F.lag(F.struct(*ATTRIBUTES)).over(Window.partitionBy("id").orderBy("execution_date"))
    compared = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col("_before")[name].alias("old_value"), F.col(name).alias("new_value"))
                         for name in ATTRIBUTES])
    changed = F.filter(compared, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return (versions.withColumn("_before", before).where("_before is not null")
            .select("id", "execution_date", F.inline(changed)))


def open_orders(orders: DataFrame) -> DataFrame:
    """Per day up to the latest order and ship mode: orders placed that day, and orders placed so far but not shipped.

    An order opens on its order date and closes on its ship date, so the backlog is a running sum of daily changes; orders
    are first counted per mode and day, which leaves few rows to sort.
    """
    mode = F.trim(F.lower("ship_mode")).alias("ship_mode")
    opened, shipped = F.col("order_date"), F.col("ship_date")
    late = shipped.isNull() | (shipped > opened)
    changes = F.array(F.struct(opened.alias("day"), F.lit(1).alias("placed"), late.cast("int").alias("open")),
                      F.struct(F.when(shipped > opened, shipped).alias("day"), F.lit(0).alias("placed"), F.lit(-1).alias("open")))
    dated = orders.where("order_date is not null")
    daily = (dated.select(mode, F.inline(changes)).where("day is not null")
             .groupBy("ship_mode", "day").agg(F.sum("placed").alias("placed"), F.sum("open").alias("open")))
    first, last = dated.agg(F.min("order_date"), F.max("order_date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    nothing = dated.select(mode).distinct().select("ship_mode", days, F.lit(0).alias("placed"), F.lit(0).alias("open"))
    so_far = F.sum("open").over(Window.partitionBy("ship_mode").orderBy("day"))
    return (daily.unionByName(nothing).groupBy("ship_mode", "day").agg(F.sum("placed").alias("placed_orders"), F.sum("open").alias("open"))
            .withColumn("open_orders", so_far).where(F.col("day") <= F.lit(last).cast("date"))
            .select("day", "ship_mode", "placed_orders", "open_orders"))


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per order date, product category and currency."""
    return sales_by_category(_src(spark, source_dir, "shop_order_items"), _src(spark, source_dir, "shop_orders"),
                             _src(spark, source_dir, "shop_products"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the customers won in each week order again in each later week."""
    return weekly_retention(_src(spark, source_dir, "shop_orders"))


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed and orders waiting to be shipped, per day and ship mode."""
    return open_orders(_src(spark, source_dir, "shop_orders"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products on the same orders."""
    return bought_together(_src(spark, source_dir, "shop_order_items"))


def product_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed at each staged version of a product."""
    return attribute_changes(read_staged_products(spark, source_dir))
