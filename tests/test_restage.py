"""Restaging a table without a unique key, on order lines made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans.restage import restage, stale_days
from tallyhouse.plans.staging import extract_range, staged_schema, stamp
from tallyhouse.sources.partitions import StagingTable

FIRST, LAST, CLOCK = "2024-03-01", "2024-03-05", "2024-03-06 01:00:00"


def test_only_days_with_other_rows_are_restaged(spark, tmp_path):
    spec = schemas.STAGE_ORDER_ITEMS
    rows = [(order, product, 1, Decimal("2.00"), 1, None, t := dt.datetime(2024, 3, 1 + order % 4, 12), t)
            for order in range(8) for product in (1, 1, 2)]
    source = spark.createDataFrame(rows, schemas.ORDER_ITEMS)
    table = StagingTable(spark, str(tmp_path / "lines"), staged_schema(spec))
    table.import_rows(stamp(extract_range(source, spec, FIRST, LAST), spec, CLOCK))
    assert stale_days(table.read(), source, spec, FIRST, LAST).collect() == []

    changed = (F.col("order_id") == 2) & (F.col("product_id") == 2)
    now = source.withColumn("price", F.when(changed, F.lit(None)).otherwise(F.col("price")).cast("decimal(10,2)"))
    report = restage(table, now, spec, FIRST, LAST, CLOCK).collect()
    assert [tuple(r) for r in report] == [(dt.date(2024, 3, 3), 6, 1, 1, 6)]
    assert stale_days(table.read(), now, spec, FIRST, LAST).collect() == []
    assert table.read().count() == len(rows)
