"""A checked dimension snapshot carries the problems found in it."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse import schemas
from tallyhouse.plans.dimension import IntegrityError, ProductDimension, checked_problems

CLOCK = "2024-05-01 02:00:00"


def staged(spark, *changes):
    """Staged rows of product 1 from (run date, day of the change) in March 2024."""
    rows = [(1, f"name {run}", None, None, None, dt.datetime(2024, 3, change, 9), "SLS", dt.datetime(2024, 3, run + 1), dt.date(2024, 3, run))
            for run, change in changes]
    return spark.createDataFrame(rows, schemas.STAGED_PRODUCTS)


def test_late_change_flags_the_snapshot(spark, tmp_path):
    late = ProductDimension(spark, str(tmp_path / "late"))
    late.rebuild(staged(spark, (5, 5), (6, 3)), CLOCK, check=True)
    assert late.table.log().first()["problems"] == {"inverted_range": 1}


def test_clean_and_unchecked_snapshots_are_told_apart(spark, tmp_path):
    dim = ProductDimension(spark, str(tmp_path / "clean"))
    dim.rebuild(staged(spark, (5, 5)), CLOCK, check=True)
    dim.load_day(staged(spark, (5, 5), (6, 6)), "2024-03-06", CLOCK)
    assert [r["problems"] for r in dim.table.log().orderBy("version").collect()] == [{}, None]


def test_two_open_versions_fail(spark):
    row = (1, 1, "a", None, None, dt.date(2024, 3, 1), None, None, dt.date(2024, 3, 1))
    with pytest.raises(IntegrityError, match="several_open"):
        checked_problems(spark.createDataFrame([row, row], schemas.DIMENSION))
