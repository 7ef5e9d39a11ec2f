"""Physical plans: window filters reach the Parquet scan, no Python functions, no unbounded pairing."""

from __future__ import annotations

import pytest

from tallyhouse import schemas
from tallyhouse.operators import scd2
from tallyhouse.plans import dimension, quality, staging, tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spec", schemas.LOADS, ids=[s.name for s in schemas.LOADS])
def test_window_filter_is_pushed_to_the_scan(spark, spec):
    source = staging.read_spec_source(spark, data_dir("sf0.001"), spec)
    plan = plan_text(staging.extract_day(source, spec, "2024-03-15"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "last_update" in pushed[0] and ("GreaterThan" in pushed[0])


def test_backfill_scan_reads_only_needed_columns(spark):
    spec = schemas.STAGE_CUSTOMERS
    source = staging.read_spec_source(spark, data_dir("sf0.001"), spec)
    plan = plan_text(staging.stamp(staging.extract_range(source, spec, "2024-03-01", "2024-04-30"), spec, None))
    assert "uin" not in plan and "ReadSchema: struct<id:bigint,name:string,last_update:timestamp_ntz>" in plan


JOBS = [quality.order_line_facts, quality.orphan_order_lines, quality.repeated_order_lines, tables.products_per_order,
        tables.orders_with_random_customer, dimension.products_as_of, dimension.dimension_problems,
        staging.change_volume_by_day]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_dimension_build_has_no_unpartitioned_window_on_rows(spark):
    staged = dimension.read_staged_products(spark, data_dir("sf0.001"))
    plan = plan_text(scd2.build_dimension(staged, "2024-05-01 02:00:00"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Row windows are partitioned by product id; the only global window runs over
    # one count per partition of the key numbering.
    assert windows and all("], [id#" in line or "_dn_part" in line for line in windows)
