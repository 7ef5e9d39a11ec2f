"""Loads replace only what they name, and a failed one changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans.dimension import OPEN, ProductDimension
from tallyhouse.sources.partitions import StagingTable
from tallyhouse.streaming.dimension import StreamingDimension
from tests.conftest import assert_same_bag
from tests.test_scd2 import CLOCK, DAYS, HISTORY, staged


def files(folder: str) -> dict[str, float]:
    """Every Parquet file below a folder with its time of change."""
    found = [os.path.join(place, name) for place, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.path.getmtime(path) for path in found}


def test_daily_load_writes_the_open_part_and_the_days_closed_part_only(spark, tmp_path):
    dim = ProductDimension(spark, str(tmp_path / "dim"))
    rows = staged(spark, HISTORY)
    dim.rebuild(rows.where(F.col("execution_date") < F.lit(DAYS[2])), CLOCK)
    before, folders = files(str(tmp_path)), dict(dim.table.state.folders)
    dim.load_day(rows, DAYS[2], CLOCK)
    after = files(str(tmp_path))
    assert before.items() <= after.items()
    written = {path.split("part=")[1].split("/")[0] for path in after.keys() - before.keys()}
    assert written == {OPEN, DAYS[2].isoformat()}
    assert dim.table.superseded() == [folders[OPEN]]
    assert all(dim.table.state.folders[part] == folder for part, folder in folders.items() if part != OPEN)


def test_refilled_day_after_an_empty_rerun_and_a_new_reader(spark, tmp_path):
    dim = ProductDimension(spark, str(tmp_path / "dim"))
    rows = staged(spark, HISTORY)
    for day in DAYS:
        dim.load_day(rows, day, CLOCK)
    full = dim.read().collect()
    dim.load_day(staged(spark, HISTORY[:4]), DAYS[2], CLOCK)
    assert_same_bag(dim.load_day(rows, DAYS[2], CLOCK).collect(), full)
    assert_same_bag(ProductDimension(spark, str(tmp_path / "dim")).read().collect(), full)


def test_failed_check_keeps_the_previous_state(spark, tmp_path):
    dim = ProductDimension(spark, str(tmp_path / "dim"))
    good = dim.rebuild(staged(spark, HISTORY), CLOCK).collect()

    def refuse(_):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        dim.table.publish(dim.table.read().withColumn("part", F.lit(OPEN)), validate=refuse)
    assert_same_bag(dim.read().collect(), good)
    assert_same_bag(ProductDimension(spark, str(tmp_path / "dim")).read().collect(), good)


def test_micro_batch_rewrites_only_the_buckets_of_its_products(spark, tmp_path):
    dim = StreamingDimension(spark, str(tmp_path / "dim"), buckets=8)
    many = [(dt.date(2022, 1, 1), i, f"p{i}", dt.datetime(2022, 1, 1, 9)) for i in range(1, 60)]
    dim.merge(staged(spark, many), 0)
    before = dict(dim.table.state.folders)
    change = staged(spark, [(dt.date(2022, 1, 2), 7, "new name", dt.datetime(2022, 1, 2, 9))])
    dim.merge(change, 1)
    dim.merge(change, 1)
    assert len(before) == 8 and sum(dim.table.state.folders[part] != folder for part, folder in before.items()) == 1
    assert dim.read().count() == 60 and dim.read().where("valid_to is null").count() == 59


def test_failed_daily_load_keeps_the_days_rows(spark, tmp_path):
    stage = StagingTable(spark, str(tmp_path / "stage"), schemas.STAGED_PRODUCTS, new=True)
    rows = staged(spark, HISTORY)
    stage.replace_day(DAYS[0], rows.where(F.col("execution_date") == F.lit(DAYS[0])))
    before = stage.read().collect()
    failing = rows.withColumn("name", F.when(F.col("id") == 3, F.raise_error(F.lit("broken row")).cast("string")).otherwise(F.col("name")))
    with pytest.raises(PySparkException, match="broken row"):
        stage.replace_day(DAYS[0], failing)
    assert len(before) == 2
    assert_same_bag(stage.read().collect(), before)
    assert stage.replace_day(DAYS[0], rows.limit(0)) == 0 and stage.read().count() == 0
