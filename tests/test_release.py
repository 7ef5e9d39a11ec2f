"""A release that stops part way and is called again releases every catalogue row at most once."""

from __future__ import annotations

import pytest

from tallyhouse import schemas
from tallyhouse.plans import release

CLOCK = "2024-05-01 10:00:00"


def test_stopped_release_is_finished_by_the_next_call(spark, tmp_path, monkeypatch):
    catalogue = release.CatalogueFile(spark, str(tmp_path / "catalogue"))
    catalogue.publish(spark.createDataFrame([(i, f"p{i}", "c", None, 0) for i in range(8)], schemas.CATALOGUE))
    products = str(tmp_path / "products")
    spark.createDataFrame([], schemas.PRODUCTS).write.parquet(products)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(release, "mark_released", stop)
        with pytest.raises(RuntimeError):
            release.release_products(catalogue, products, 3, 1, CLOCK)
    assert spark.read.parquet(products).count() == 3
    finished = release.release_products(catalogue, products, 3, 1, CLOCK).collect()
    assert len(finished) == 3 and spark.read.parquet(products).count() == 3
    assert {r.row_key for r in catalogue.read().where("downloaded = 1").collect()} == {r.row_key for r in finished}
    release.release_products(catalogue, products, 3, 2, CLOCK)
    rows = spark.read.parquet(products).collect()
    assert len(rows) == len({r.name for r in rows}) == len({r.id for r in rows}) == 6
