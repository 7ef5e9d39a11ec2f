"""Properties on random small histories: daily loads equal the one-pass build, reruns change nothing,
and the build does not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse import schemas
from tallyhouse.operators import scd2
from tallyhouse.plans.dimension import ProductDimension
from tests.conftest import assert_same_bag

CLOCK = "2022-02-01 00:00:00"
BASE = dt.date(2022, 1, 1)

# One staged row: (day offset, id, name, hours after midnight of its day, shifted back a day or not).
row = st.tuples(st.integers(0, 3), st.integers(1, 4), st.sampled_from(["a", "b", None]), st.integers(0, 23),
                st.booleans())


def frame(spark, rows):
    data = []
    for day, pid, name, hour, late in rows:
        run = BASE + dt.timedelta(days=day)
        change = dt.datetime.combine(run - dt.timedelta(days=1 if late else 0), dt.time(hour))
        data.append((pid, name, "c", None, None, change, "SLS", None, run))
    return spark.createDataFrame(data, schemas.STAGED_PRODUCTS)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=12))
def test_daily_loads_equal_one_pass(spark, tmp_path_factory, rows):
    staged = frame(spark, rows)
    dim = ProductDimension(spark, str(tmp_path_factory.mktemp("dim") / uuid.uuid4().hex))
    days = sorted({BASE + dt.timedelta(days=r[0]) for r in rows})
    for day in days:
        dim.load_day(staged, day, CLOCK)
    once = scd2.build_dimension(staged, CLOCK)
    assert_same_bag(dim.read().collect(), once.collect())
    assert_same_bag(dim.load_day(staged, days[-1], CLOCK).collect(), once.collect())
    assert_same_bag(scd2.build_dimension(staged.repartition(3), CLOCK).collect(), once.collect())
