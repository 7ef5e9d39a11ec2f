"""Quality rules and the scores gate on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.operators import quality
from tallyhouse.operators.metrics import best_score_gate


def test_scores_gate(spark):
    scores = spark.createDataFrame([(1, 0, 3), (1, 1, 8), (1, 2, 5), (2, 0, 3), (2, 1, 9), (2, 2, 5), (3, 0, None)],
                                   schemas.SCORES)
    got = {r.group_id: (r.best_score, r.label) for r in best_score_gate(scores).collect()}
    assert got == {1: (8, "inaccurate"), 2: (9, "accurate"), 3: (None, "inaccurate")}


def test_quarantine_first_rule_wins(spark):
    t = dt.datetime(2024, 3, 1)
    lines = spark.createDataFrame([
        (1, 1, 0, None, 9, None, t, t),
        (1, 1, 1, None, 1, Decimal("0.10"), t, t),
        (1, 1, 1, Decimal("1.00"), 1, Decimal("0.21"), t, t),
        (1, 1, 1, Decimal("1.00"), 9, Decimal("0.20"), t, t),
        (7, 1, 1, Decimal("1.00"), 1, Decimal("0.00"), t, t),
        (1, 7, 1, Decimal("1.00"), 1, Decimal("0.00"), t, t),
        (1, 1, 1, Decimal("1.00"), 1, Decimal("0.00"), t, t),
    ], schemas.ORDER_ITEMS)
    orders = spark.createDataFrame([(1, 1, None, None, None, None)], schemas.ORDERS)
    products = spark.createDataFrame([(1, "p", None, None, None, None)], schemas.PRODUCTS)
    currencies = spark.createDataFrame([(1, "USD", None, t, None)], schemas.CURRENCIES)
    got = [r.reason for r in quality.quarantine_reasons(lines, orders, products, currencies).collect()]
    assert sorted(got, key=str) == sorted(["bad_quantity", "no_price", "bad_discount", "unknown_currency",
                                           "unknown_order", "unknown_product", None], key=str)


def test_split_reports_counts(spark, tmp_path):
    from tallyhouse.plans.quality import split_order_items

    t = dt.datetime(2024, 3, 1)
    checked = spark.createDataFrame(
        [(1, 1, 1, Decimal("1.00"), 1, Decimal("0.00"), t, t, None),
         (1, 1, 0, Decimal("1.00"), 1, Decimal("0.00"), t, t, "bad_quantity"),
         (1, 1, 0, Decimal("1.00"), 1, Decimal("0.00"), t, t, "bad_quantity")],
        StructType(schemas.ORDER_ITEMS.fields + [StructField("reason", StringType())]))
    assert split_order_items(checked, str(tmp_path / "split")) == {"clean": 1, "quarantined": 2}
    assert spark.read.parquet(str(tmp_path / "split")).where("outcome = 'quarantine'").count() == 2


def test_hot_keys_can_be_split(spark):
    """With every broadcast off, the joins on products and customers are marked as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        orders = spark.range(60_000).select("id", F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id")).alias("customer_id")).repartition(8)
        result = quality.orphan_orders(orders, spark.range(0, 60_000, 2))
        assert result.count() == 60_000 * 8 // 10 + 6_000
        executed = result.repartition(1)
        executed.collect()
        assert "skew=true" in executed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
