"""The product dimension on a small hand-made history, in both modes, with reruns."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import scd2
from tallyhouse.operators.keys import dense_number
from tallyhouse.plans.dimension import ProductDimension

CLOCK = "2022-01-10 00:00:00"

# Staged rows: (execution_date, id, name, last_update).
HISTORY = [
    (dt.date(2022, 1, 1), 1, "Desk", dt.datetime(2022, 1, 1, 9)),
    (dt.date(2022, 1, 1), 2, "Pen", dt.datetime(2022, 1, 1, 10)),
    (dt.date(2022, 1, 2), 1, "Desk L", dt.datetime(2022, 1, 2, 0)),
    (dt.date(2022, 1, 2), 3, "Phone", dt.datetime(2022, 1, 2, 23, 59)),
    (dt.date(2022, 1, 5), 1, "Desk XL", dt.datetime(2022, 1, 5, 12)),
]

EXPECTED = {
    (1, 1, "Desk", dt.date(2022, 1, 1), dt.date(2022, 1, 1)),
    (1, 1, "Desk L", dt.date(2022, 1, 2), dt.date(2022, 1, 4)),
    (1, 1, "Desk XL", dt.date(2022, 1, 5), None),
    (2, 2, "Pen", dt.date(2022, 1, 1), None),
    (3, 3, "Phone", dt.date(2022, 1, 2), None),
}


def staged(spark, rows):
    data = [(i, n, "cat", "sub", None, lu, "SLS", None, d) for d, i, n, lu in rows]
    return spark.createDataFrame(data, schemas.STAGED_PRODUCTS)


def versions(df):
    return [(r.sk, r.id, r.name, r.valid_from, r.valid_to) for r in df.collect()]


@pytest.fixture()
def dim(spark, tmp_path):
    return ProductDimension(spark, str(tmp_path / f"dim-{uuid.uuid4().hex[:6]}"))


def load_all(dim, st, days, fanout=False):
    for day in days:
        dim.load_day(st, day, CLOCK, fanout=fanout)
    return dim.read()


DAYS = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 5)]


def test_daily_loads_build_the_history(spark, dim):
    got = versions(load_all(dim, staged(spark, HISTORY), DAYS))
    assert len(got) == 5 and set(got) == EXPECTED


def test_one_pass_equals_daily_loads(spark):
    assert set(versions(scd2.build_dimension(staged(spark, HISTORY), CLOCK))) == EXPECTED


def test_fanout_duplicates_third_version(spark, dim):
    got = versions(load_all(dim, staged(spark, HISTORY), DAYS, fanout=True))
    assert sorted(got).count((1, 1, "Desk XL", dt.date(2022, 1, 5), None)) == 2
    assert set(got) == EXPECTED and len(got) == 6


def test_rerun_changes_nothing(spark, dim):
    st = staged(spark, HISTORY)
    load_all(dim, st, DAYS)
    assert set(versions(dim.load_day(st, DAYS[-1], CLOCK))) == EXPECTED
    assert len(versions(dim.read())) == 5


def test_empty_rerun_reopens_predecessor(spark, dim):
    st = staged(spark, HISTORY)
    load_all(dim, st, DAYS)
    got = set(versions(dim.load_day(staged(spark, HISTORY[:4]), DAYS[-1], CLOCK)))
    assert (1, 1, "Desk L", dt.date(2022, 1, 2), None) in got
    assert all(v[2] != "Desk XL" for v in got) and len(got) == 4


def test_rerun_keeps_keys_of_new_ids(spark, dim):
    st = staged(spark, HISTORY)
    load_all(dim, st, DAYS[:2])
    again = versions(dim.load_day(st, DAYS[1], CLOCK))
    assert {(v[0], v[1]) for v in again} == {(1, 1), (2, 2), (3, 3)}


def test_older_run_date_is_refused(spark, dim):
    st = staged(spark, HISTORY)
    load_all(dim, st, DAYS)
    with pytest.raises(ValueError):
        dim.load_day(st, DAYS[1], CLOCK)


def test_unchanged_row_makes_a_version_with_the_same_key(spark, dim):
    st = staged(spark, HISTORY + [(dt.date(2022, 1, 6), 2, "Pen", dt.datetime(2022, 1, 6, 8))])
    got = versions(load_all(dim, st, DAYS + [dt.date(2022, 1, 6)]))
    assert (2, 2, "Pen", dt.date(2022, 1, 1), dt.date(2022, 1, 5)) in got
    assert (2, 2, "Pen", dt.date(2022, 1, 6), None) in got


def test_ties_pick_latest_then_smallest_name(spark):
    rows = [(dt.date(2022, 1, 1), 9, "b", dt.datetime(2022, 1, 1, 5)),
            (dt.date(2022, 1, 1), 9, "a", dt.datetime(2022, 1, 1, 5)),
            (dt.date(2022, 1, 1), 9, "z", dt.datetime(2022, 1, 1, 4)),
            (dt.date(2022, 1, 1), 9, None, dt.datetime(2022, 1, 1, 5))]
    got = scd2.latest_per_id_day(staged(spark, rows)).collect()
    assert len(got) == 1 and got[0].name is None


def test_integrity_flags(spark):
    dim = spark.createDataFrame([
        (1, 1, "a", None, None, dt.date(2022, 1, 1), None, None, dt.date(2022, 1, 1)),
        (1, 1, "b", None, None, dt.date(2022, 1, 2), None, None, dt.date(2022, 1, 2)),
        (2, 2, "c", None, None, dt.date(2022, 1, 5), dt.date(2022, 1, 3), None, dt.date(2022, 1, 1)),
        (3, 2, "d", None, None, dt.date(2022, 1, 6), dt.date(2022, 1, 7), None, dt.date(2022, 1, 2)),
    ], schemas.DIMENSION)
    got = {(r.id, r.problem) for r in scd2.integrity_problems(dim).collect()}
    assert got == {(1, "several_open"), (1, "overlap"), (2, "no_open"), (2, "several_sk"), (2, "inverted_range")}


def test_dense_number_equals_row_number_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    expected = {(r.g, r.k): i + 1 for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.g, r.k)))}
    for parts in (1, 3, 16):
        got = dense_number(df.repartition(parts), ["g", "k"], name="n", num_partitions=parts).collect()
        assert {(r.g, r.k): r.n for r in got} == expected


def test_few_rows_are_numbered_in_one_task(spark):
    got = dense_number(spark.range(100).repartition(8), [F.col("id").desc()], name="n", start=5)
    assert got.rdd.getNumPartitions() == 1
    assert {(r.id, r.n) for r in got.collect()} == {(99 - i, i + 6) for i in range(100)}
