"""Daily staging: reruns, empty extracts, load clocks and the one-pass backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans import staging
from tallyhouse.sources.partitions import StagingTable
from tests.conftest import assert_same_bag, data_dir


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


ROWS = [
    (1, 10, dt.date(2022, 1, 2), None, "First Class", dt.datetime(2022, 1, 2, 0)),
    (2, 11, dt.date(2022, 1, 2), None, " first class", dt.datetime(2022, 1, 2, 8)),
    (3, 12, dt.date(2022, 1, 3), None, None, dt.datetime(2022, 1, 3, 8)),
]


def test_rerun_and_empty_extract(spark, tmp_path):
    spec = schemas.STAGE_ORDERS
    table = StagingTable(spark, str(tmp_path / "stg"), staging.staged_schema(spec))
    src = orders(spark, ROWS)
    for _ in range(2):
        report = staging.stage_day(src, spec, "2022-01-02", "2022-01-03 22:30:00", table)
    staging.stage_day(src, spec, "2022-01-03", "2022-01-04 01:00:00", table)
    assert report["rows_moved"] == 1 and report["status"] == "transferred"
    day = table.read_day("2022-01-02").collect()
    assert [(r.source_id, r.ship_mode) for r in day] == [(2, " first class")]
    assert day[0].processed_dttm == dt.datetime(2022, 1, 3, 22, 30)
    report = staging.stage_day(orders(spark, ROWS[2:]), spec, "2022-01-02", "2022-01-03 22:30:00", table)
    assert report["status"] == "no data"
    assert table.read_day("2022-01-02").count() == 0
    assert table.read_day("2022-01-03").count() == 1


def test_products_clock_is_three_hours_ahead(spark, tmp_path):
    spec = schemas.STAGE_PRODUCTS
    table = StagingTable(spark, str(tmp_path / "stg"), staging.staged_schema(spec))
    src = spark.createDataFrame([(1, "Desk", None, None, None, dt.datetime(2022, 1, 3, 12))], schemas.PRODUCTS)
    staging.stage_day(src, spec, "2022-01-03", "2022-01-03 22:30:00", table)
    assert table.read_day("2022-01-03").first().processed_dttm == dt.datetime(2022, 1, 4, 1, 30)


def test_backfill_equals_daily_loop(spark, tmp_path):
    spec = schemas.STAGE_ORDER_ITEMS
    src = staging.read_spec_source(spark, data_dir("sf0.001"), spec)
    looped = StagingTable(spark, str(tmp_path / "loop"), staging.staged_schema(spec))
    for day in ("2024-03-10", "2024-03-11", "2024-03-12"):
        staging.stage_day(src, spec, day, "2024-05-01 01:00:00", looped)
    once = StagingTable(spark, str(tmp_path / "once"), staging.staged_schema(spec))
    staging.backfill(src, spec, "2024-03-10", "2024-03-12", "2024-05-01 01:00:00", once)
    assert_same_bag(once.read().collect(), looped.read().collect())
    again = staging.backfill(src, spec, "2024-03-10", "2024-03-12", "2024-05-01 01:00:00", once)
    assert again["rows"] == once.read().count()


def test_backfill_clears_days_that_lost_their_rows(spark, tmp_path):
    spec = schemas.STAGE_ORDERS
    table = StagingTable(spark, str(tmp_path / "stg"), staging.staged_schema(spec))
    staging.backfill(orders(spark, ROWS), spec, "2022-01-01", "2022-01-05", "2022-01-06 01:00:00", table)
    assert table.read().count() == 2
    staging.backfill(orders(spark, ROWS[:2]), spec, "2022-01-01", "2022-01-05", "2022-01-06 01:00:00", table)
    assert [r.source_id for r in table.read().collect()] == [2]
    outside = StagingTable(spark, str(tmp_path / "stg"), staging.staged_schema(spec))
    staging.backfill(orders(spark, ROWS[2:]), spec, "2022-01-03", "2022-01-03", "2022-01-06 01:00:00", outside)
    assert sorted(r.source_id for r in outside.read().collect()) == [2, 3]


def test_resume_rewrites_only_unfinished_days(spark, tmp_path):
    spec = schemas.STAGE_ORDER_ITEMS
    src = staging.read_spec_source(spark, data_dir("sf0.001"), spec)
    table = StagingTable(spark, str(tmp_path / "stg"), staging.staged_schema(spec))
    progress = str(tmp_path / "progress")
    first = staging.resume_backfill(src, spec, "2024-03-01", "2024-03-03", "2024-05-01 01:00:00", table, progress,
                                    "a", chunk_days=3)
    assert len(first) == 3
    table.replace_day("2024-03-04", table.read_day("2024-03-01").limit(1))
    rest = staging.resume_backfill(src, spec, "2024-03-01", "2024-03-10", "2024-05-01 01:00:00", table, progress,
                                   "b", chunk_days=3)
    assert rest[0] == dt.date(2024, 3, 4) and len(rest) == 7
    once = StagingTable(spark, str(tmp_path / "once"), staging.staged_schema(spec))
    staging.backfill(src, spec, "2024-03-01", "2024-03-10", "2024-05-01 01:00:00", once)
    assert_same_bag(table.read().collect(), once.read().collect())
    assert table.read().where(F.col("execution_date") == "2024-03-04").count() == once.read_day("2024-03-04").count()
