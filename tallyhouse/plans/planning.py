"""Forecasts for purchase planning and customer segments for marketing."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_source, table_path

FORECAST_DAYS = 14
LEVELS = 200
SEGMENTS = 5
SEGMENT_STARTS = 5


def daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """product_id, day and units sold. Lines are summed per order and product before they meet their orders."""
    sold = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    dates = orders.select(F.col("id").alias("order_id"), F.col("order_date").alias("day"))
    return sold.join(dates, "order_id").groupBy("product_id", "day").agg(F.sum("units").alias("units"))


def expected_rate(rate: Column, levels: list[float], spread: float, days: int) -> Column:
    """What a product really sells per day, given the ``rate`` seen over ``days`` and the ``levels`` at which others sell.

    Few days of sales make a rate uncertain, and most products sell at much the same level, so a rate above it was
    probably luck in part. The estimate is the mean of all levels, each weighted by how likely it would show this rate
    (an empirical Bayes estimate). The own rate is one of the levels, so a product unlike all others keeps it.
    """
    def likely(level: Column) -> Column:
        variance = F.greatest(level, F.lit(0.05)) * F.lit(spread / days)
        return F.exp(-F.pow(rate - level, 2) / (2 * variance)) / F.sqrt(variance)

    own = likely(rate)
    total = F.aggregate(F.array(*map(F.lit, levels)), F.struct(own.alias("weight"), (own * rate).alias("sum")),
                        lambda t, level: F.struct((t["weight"] + likely(level)).alias("weight"), (t["sum"] + likely(level) * level).alias("sum")))
    return total["sum"] / total["weight"]


def demand_forecast(lines: DataFrame, orders: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected units per product for each of the last ``days`` days up to the latest order, from the days before them.

    Lines of unknown orders do not count. Products without a sale in the history get no forecast, and without a history
    there is none at all.
    """
    start, history = orders.agg(F.min("order_date"), F.datediff(F.max("order_date"), F.min("order_date")) + 1 - days).first()
    history = max(history or 0, 0)
    begin = F.date_add(F.lit(start).cast("date"), history)
    before = daily_units(lines, orders).where(F.col("day") < begin)
    seen = before.groupBy("product_id").agg((F.sum("units") / F.lit(history)).alias("rate"), (F.sum(F.pow("units", F.lit(2))) / F.lit(history)).alias("square"))
    path = work_dir(lines.sparkSession, "product-rates")
    seen.write.parquet(path)
    seen = lines.sparkSession.read.schema(seen.schema).parquet(path)
    # A bounded summary of all products: levels at equal shares of them, and how much units vary against their mean.
    shares = [i / (LEVELS - 1) for i in range(LEVELS)]
    variation = F.when(F.col("rate") > 0, (F.col("square") - F.pow("rate", F.lit(2))) / F.col("rate"))
    levels, spread = seen.agg(F.percentile_approx("rate", shares, 10_000), F.percentile_approx(variation, 0.5, 10_000)).first()
    units = expected_rate(F.col("rate"), levels, spread, history) if spread else F.col("rate")
    forecast_days = F.explode(F.sequence(begin, F.date_add(begin, days - 1)))
    return seen.select("product_id", forecast_days.alias("day"), units.alias("units"))


def buying_behaviour(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """customer_id, orders, units and days_since_order, up to the latest order of all."""
    units = lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    last = orders.agg(F.max("order_date")).first()[0]
    return (orders.select("customer_id", "order_date", F.col("id").alias("order_id")).join(units, "order_id", "left")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                                        F.datediff(F.lit(last).cast("date"), F.max("order_date")).alias("days_since_order")))


def segmented(customers: DataFrame, segments: int = SEGMENTS, starts: int = SEGMENT_STARTS) -> DataFrame:
    """Add segment, 1 to ``segments``, to customers with orders, units and days_since_order: groups that buy alike.

    Alike are logarithms of the three numbers, each scaled to the same spread. Customers with equal numbers are one
    weighted point, and of several k-means runs the tightest counts. Segment 1 has the most orders per customer.
    """
    features = ["orders", "units", "days_since_order"]
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in features]
    stats = customers.agg(*[F.mean(x) for x in logs], *[F.stddev_pop(x) for x in logs]).first()
    if stats[0] is None:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    scaled = [((x - F.lit(stats[i])) / F.lit(stats[i + 3]) if stats[i + 3] else F.lit(0.0)).alias(f"_{i}") for i, x in enumerate(logs)]
    points = customers.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("_weight"), F.sum("orders").alias("_orders"))
    points = VectorAssembler(inputCols=["_0", "_1", "_2"], outputCol="_point").transform(points.select("*", *scaled)).persist()
    models = [KMeans(k=segments, seed=seed, featuresCol="_point", weightCol="_weight", predictionCol="_group", maxIter=60).fit(points)
              for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    grouped = best.transform(points)
    means = grouped.groupBy("_group").agg((F.sum("_orders") / F.sum("_weight")).alias("mean")).orderBy(F.desc("mean"), "_group").collect()
    points.unpersist()
    number = F.create_map(*[F.lit(x) for i, r in enumerate(means) for x in (r["_group"], i + 1)])
    ready = VectorAssembler(inputCols=["_0", "_1", "_2"], outputCol="_point").transform(customers.select("*", *scaled))
    return best.transform(ready).select(*customers.columns, number[F.col("_group")].alias("segment"))


def _src(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source(spark, table_path(source_dir, table), schemas.SOURCE_SCHEMAS[table], table)


def forecast_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's expected daily units for two weeks."""
    return demand_forecast(_src(spark, source_dir, "shop_order_items"), _src(spark, source_dir, "shop_orders"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in five segments of similar buying behaviour."""
    customers = buying_behaviour(_src(spark, source_dir, "shop_orders"), _src(spark, source_dir, "shop_order_items"))
    path = work_dir(spark, "customer-behaviour")
    customers.write.parquet(path)
    return segmented(spark.read.schema(customers.schema).parquet(path))
