"""The order table, restaged order days, demand forecasts and customer segments."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans import planning, restage
from tallyhouse.plans.order_table import OrderTable, merged_orders, read_staged_orders
from tallyhouse.plans.staging import backfill, read_spec_source, staged_schema
from tallyhouse.sources.partitions import StagingTable
from tests.conftest import assert_same_bag, data_dir, duck


def test_run_dates_merge_in_any_order_and_touch_few_blocks(spark, tmp_path):
    folder = data_dir("odd")
    staged, table = read_staged_orders(spark, folder), OrderTable(spark, str(tmp_path / "orders"), block=1000)
    day = F.dayofmonth("execution_date")
    for part in (day > 20, day <= 9, day.between(7, 20), day > 25):
        table.merge(staged.where(part))
    assert_same_bag(table.read().collect(), merged_orders(spark, folder).collect())
    before = dict(table.table.state.folders)
    table.merge(staged.where("source_id = 1500"))
    assert len(before) > 3 and {part for part, at in table.table.state.folders.items() if before.get(part) != at} <= {"1"}


def test_restaged_orders_equal_a_fresh_backfill(spark, tmp_path):
    folder, spec = data_dir("sf0.001"), schemas.STAGE_ORDERS
    source = read_spec_source(spark, folder, spec)
    fresh, table = (StagingTable(spark, str(tmp_path / name), staged_schema(spec), new=True) for name in ("fresh", "staged"))
    table.import_rows(read_staged_orders(spark, folder))
    report = restage.restage(table, source, spec, restage.STAGED_FIRST, restage.STAGED_LAST, restage.RESTAGE_CLOCK).collect()
    assert report and all(r.rows_after == r.rows_before - r.changed_rows + r.missing_rows for r in report)
    backfill(source, spec, restage.STAGED_FIRST, restage.STAGED_LAST, restage.RESTAGE_CLOCK, fresh)
    loaded = [r[0] for r in table.read().select("execution_date").distinct().collect()]
    same = fresh.read().where(F.col("execution_date").isin(loaded)).drop("processed_dttm")
    assert_same_bag(table.read().drop("processed_dttm").collect(), same.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_plain_average(spark, scale):
    folder = data_dir(scale)
    rows = planning.forecast_product_demand(spark, folder).collect()
    sold = duck(folder).execute("""SELECT product_id, order_date, sum(quantity) FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.id
                                   GROUP BY ALL""").fetchall()
    first, last = min(r[1] for r in sold), max(r[1] for r in sold)
    days = sorted({r.day for r in rows})
    history = (days[0] - first).days
    assert len(days) == 14 and days[-1] == last and len(rows) == 14 * len({r.product_id for r in rows})
    real, total = {}, {}
    for product, day, units in sold:
        real[product, day] = float(units)
        if day < days[0]:
            total[product] = total.get(product, 0) + float(units)
    assert {r.product_id for r in rows} == set(total)
    mean = {p: t / history for p, t in total.items()}

    def error(guess):
        return sum((guess(r) - real.get((r.product_id, r.day), 0)) ** 2 / (1 + abs(mean[r.product_id])) for r in rows)

    assert error(lambda r: r.units) < 0.995 * error(lambda r: mean[r.product_id])


def test_segments_are_tight_and_numbered_by_orders(spark):
    folder = data_dir("sf0.01")
    rows = planning.customer_segments(spark, folder).collect()
    x = np.log1p(np.maximum([[r.orders, r.units, r.days_since_order] for r in rows], 0).astype(float))
    x = (x - x.mean(0)) / x.std(0)

    def spread(group):
        return sum(((x[group == g] - x[group == g].mean(0)) ** 2).sum() for g in np.unique(group))

    best, rng = np.inf, np.random.default_rng(0)
    for _ in range(20):
        centres = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(60):
            group = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[group == g].mean(0) if (group == g).any() else centres[g] for g in range(5)])
        best = min(best, spread(group))
    segment, orders = np.array([r.segment for r in rows]), np.array([r.orders for r in rows])
    assert spread(segment) <= 1.05 * best
    means = [orders[segment == s].mean() for s in range(1, 6)]
    assert means == sorted(means, reverse=True)
    want = duck(folder).execute("""WITH u AS (SELECT order_id, sum(quantity) AS units FROM shop_order_items GROUP BY ALL)
        SELECT customer_id, count(*), coalesce(sum(units), 0), (SELECT max(order_date) FROM shop_orders) - max(order_date)
        FROM shop_orders LEFT JOIN u ON order_id = id GROUP BY ALL""").fetchall()
    assert_same_bag([tuple(r)[:4] for r in rows], want)
