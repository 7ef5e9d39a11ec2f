"""Streams stop and restart from their checkpoint without losing or doubling rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import scd2
from tallyhouse.plans.dimension import read_staged_products
from tallyhouse.plans.staging import backfill, read_spec_source, staged_schema
from tallyhouse.sources.partitions import StagingTable
from tallyhouse.streaming.dimension import StreamingDimension, start_dimension_stream
from tallyhouse.streaming.staging import read_staged, start_staging
from tests.conftest import assert_same_bag, data_dir


def split_into_files(df, folder, key, parts):
    for i in range(parts):
        df.where(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_staging_stream_restart(spark, tmp_path):
    spec = schemas.STAGE_ORDER_ITEMS
    source = read_spec_source(spark, data_dir("sf0.001"), spec)
    incoming = str(tmp_path / "incoming")
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    split_into_files(source.where(F.col("order_id") % 2 == 0), incoming, "order_id", 3)
    start_staging(spark, incoming, spec, target, checkpoint, files_per_batch=1).awaitTermination()
    split_into_files(source.where(F.col("order_id") % 2 == 1), incoming, "order_id", 2)
    start_staging(spark, incoming, spec, target, checkpoint, files_per_batch=1).awaitTermination()
    start_staging(spark, incoming, spec, target, checkpoint).awaitTermination()
    got = read_staged(spark, target, spec).drop("processed_dttm")
    batch = StagingTable(spark, str(tmp_path / "batch"), staged_schema(spec))
    backfill(source, spec, "2023-01-01", "2025-12-31", "2024-05-01 01:00:00", batch)
    assert_same_bag(got.collect(), batch.read().drop("processed_dttm").collect())


def test_a_batch_writes_few_files_per_day(spark, tmp_path):
    spec = schemas.STAGE_ORDERS
    incoming, target = str(tmp_path / "incoming"), str(tmp_path / "table")
    split_into_files(read_spec_source(spark, data_dir("sf0.001"), spec), incoming, "id", 6)
    start_staging(spark, incoming, spec, target, str(tmp_path / "checkpoint"), files_per_day=2).awaitTermination()
    files = read_staged(spark, target, spec).select("execution_date", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("execution_date").count().agg(F.max("count")).first()[0] <= 2


def test_dimension_stream_out_of_order_with_restart(spark, tmp_path):
    staged = read_staged_products(spark, data_dir("sf0.001"))
    incoming = str(tmp_path / "incoming")
    late_days = F.col("execution_date") >= F.lit("2024-04-01").cast("date")
    staged.where(late_days).coalesce(1).write.parquet(incoming)
    dim = StreamingDimension(spark, str(tmp_path / "dim"))
    checkpoint = str(tmp_path / "checkpoint")
    start_dimension_stream(spark, incoming, dim, checkpoint).awaitTermination()
    staged.where(~late_days).coalesce(1).write.mode("append").parquet(incoming)
    restarted = StreamingDimension(spark, str(tmp_path / "dim"))
    start_dimension_stream(spark, incoming, restarted, checkpoint).awaitTermination()
    cols = [c for c in schemas.DIMENSION.fieldNames() if c != "processed_dttm"]
    assert_same_bag(restarted.read().select(cols).collect(),
                    scd2.build_dimension(staged, "2024-05-01 02:00:00").select(cols).collect())


def test_each_staging_stream_equals_the_batch_load(spark, tmp_path):
    from tallyhouse.streaming import staging as streams

    folder = data_dir("odd")
    for job, spec in ((streams.streamed_products, schemas.STAGE_PRODUCTS),
                      (streams.streamed_orders, schemas.STAGE_ORDERS),
                      (streams.streamed_order_items, schemas.STAGE_ORDER_ITEMS)):
        got = job(spark, folder).drop("processed_dttm")
        batch = StagingTable(spark, str(tmp_path / spec.name), staged_schema(spec))
        backfill(read_spec_source(spark, folder, spec), spec, "2023-01-01", "2025-12-31", "2024-05-01 01:00:00", batch)
        assert_same_bag(got.collect(), batch.read().drop("processed_dttm").collect())
