"""Stage source rows continuously into day partitions by change date.

The stream reads arriving Parquet files, keeps the rows a daily load would
select (the window rule decides whether rows exactly at midnight count),
stamps the write time and the change date, and appends to a Parquet file sink
partitioned by ``execution_date``. The sink's commit log and the query's
checkpoint make every file visible exactly once, so a stopped and restarted
stream neither loses nor doubles rows. A row arriving weeks late lands in the
partition of its own day. No aggregation is involved, so no state grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.clock import write_time
from tallyhouse.schemas import LoadSpec
from tallyhouse.session import work_dir


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, for stream sources that otherwise need a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def staged_stream(stream: DataFrame, spec: LoadSpec) -> DataFrame:
    """Rows the daily load would stage, with audit columns; the run date is the change date."""
    ts = F.col(spec.change_column)
    kept = ts.isNotNull()
    if not spec.include_start:
        kept = kept & (ts != F.to_date(ts).cast("timestamp_ntz"))
    return stream.where(kept).select(
        *[F.col(source).alias(target) for source, target in spec.columns],
        F.lit(spec.source_tag).alias("source_db"),
        write_time().alias("processed_dttm"),
        F.to_date(ts).alias("execution_date"),
    )


def start_staging(spark: SparkSession, source: str, spec: LoadSpec, target: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None,
                  files_per_day: int = 4) -> StreamingQuery:
    """Start the staging stream from ``source`` (a folder or glob of Parquet files) into ``target``.

    Each micro-batch writes at most ``files_per_day`` files for a day: rows are dealt out by day and a hash, so a day
    with most of the rows is still written by that many tasks.
    """
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = staged_stream(reader.parquet(source), spec)
    slot = F.pmod(F.xxhash64(*[target for _, target in spec.columns]), F.lit(files_per_day))
    writer = (rows.repartition("execution_date", slot).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("execution_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def read_staged(spark: SparkSession, target: str, spec: LoadSpec) -> DataFrame:
    """The committed rows of a staging sink, read through its commit log."""
    from tallyhouse.plans.staging import staged_schema

    return spark.read.schema(staged_schema(spec)).parquet(target)


def _stream_table(spark: SparkSession, source_dir: str, spec: LoadSpec) -> DataFrame:
    root = work_dir(spark, f"stream-{spec.name}")
    query = start_staging(spark, single_file_glob(f"{source_dir.rstrip('/')}/{spec.source_table}.parquet"), spec,
                          f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_staged(spark, f"{root}/table", spec)


def streamed_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines staged by a stream into day partitions by change date."""
    return _stream_table(spark, source_dir, schemas.STAGE_ORDER_ITEMS)


def streamed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers staged by a stream into day partitions by change date."""
    return _stream_table(spark, source_dir, schemas.STAGE_ORDERS)


def streamed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product changes staged by a stream, rows at midnight included in the day they start."""
    return _stream_table(spark, source_dir, schemas.STAGE_PRODUCTS)
