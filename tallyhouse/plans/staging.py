"""Staging loads: changed rows of a source table, stamped with audit columns, into day partitions.

A daily load selects the rows changed in one run date's window, renames
columns to the staging names, adds the source tag, one load time for the
whole batch and the run date, and replaces that day's partition. A backfill
does the same for a range of days in one job: each row's run date is the date
of its change, which is the day whose window selects it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas
from tallyhouse.functions.clock import as_date, change_date, load_clock
from tallyhouse.functions.window import day_grid, day_window, range_window
from tallyhouse.schemas import LoadSpec
from tallyhouse.session import work_dir
from tallyhouse.sources.partitions import StagingTable, days_between
from tallyhouse.sources.snapshots import append_log, read_log
from tallyhouse.sources.tables import read_source, table_path

REPORT_SCHEMA = "target STRING, execution_date DATE, rows_moved BIGINT, status STRING"


def staged_schema(spec: LoadSpec) -> StructType:
    """Schema of the staging table a load writes."""
    types = {f.name: f for f in spec.schema.fields}
    fields = [StructField(target, types[source].dataType, True) for source, target in spec.columns]
    return StructType(fields + schemas.AUDIT.fields)


def read_spec_source(spark: SparkSession, source_dir: str, spec: LoadSpec) -> DataFrame:
    return read_source(spark, table_path(source_dir, spec.source_table), spec.schema, spec.source_table)


def stamp(rows: DataFrame, spec: LoadSpec, clock, execution_date=None) -> DataFrame:
    """Staging columns plus the source tag, the batch's load time and the run date.

    Without ``execution_date`` each row's run date is the date of its change.
    """
    run_date = (F.lit(as_date(execution_date)) if execution_date is not None
                else change_date(F.col(spec.change_column)))
    return rows.select(
        *[F.col(source).alias(target) for source, target in spec.columns],
        F.lit(spec.source_tag).alias("source_db"),
        load_clock(clock, spec.clock_offset_hours).alias("processed_dttm"),
        run_date.alias("execution_date"),
    )


def extract_day(source: DataFrame, spec: LoadSpec, day) -> DataFrame:
    """Rows changed in one run date's window, by the load's window rule."""
    return source.where(day_window(day, spec.include_start, spec.change_column))


def extract_range(source: DataFrame, spec: LoadSpec, first_day, last_day) -> DataFrame:
    """Rows the daily load would select on some day of ``[first_day, last_day]``."""
    return source.where(range_window(first_day, last_day, spec.include_start, spec.change_column))


def status_of(rows: int) -> str:
    return "transferred" if rows > 0 else "no data"


def stage_day(source: DataFrame, spec: LoadSpec, day, clock, table: StagingTable) -> dict:
    """Stage one run date: replace partition ``day`` with the day's changed rows.

    An empty extract clears the day. The row count is observed while writing.
    Returns ``{"target", "execution_date", "rows_moved", "status"}``.
    """
    batch = stamp(extract_day(source, spec, day), spec, clock, execution_date=day)
    rows = table.replace_day(day, batch)
    return {"target": spec.target, "execution_date": as_date(day), "rows_moved": rows, "status": status_of(rows)}


def backfill(source: DataFrame, spec: LoadSpec, first_day, last_day, clock, table: StagingTable) -> dict:
    """Stage every day of ``[first_day, last_day]`` in one job.

    Equal to running the daily load for each day: days that receive rows are
    replaced, days of the range without rows are cleared, days outside the
    range are untouched.
    """
    rows = stamp(extract_range(source, spec, first_day, last_day), spec, clock)
    return table.replace_days(rows, days_between(first_day, last_day))


def report_frame(spark: SparkSession, reports: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["target"], r["execution_date"], r["rows_moved"], r["status"]) for r in reports], REPORT_SCHEMA)


def load_report(staged: DataFrame, first_day, last_day) -> DataFrame:
    """Rows moved per run date of ``[first_day, last_day]``, ``'no data'`` for empty days."""
    spark = staged.sparkSession
    grid = day_grid(spark, first_day, last_day, "execution_date")
    counts = staged.groupBy("execution_date").agg(F.count(F.lit(1)).alias("rows_moved"))
    moved = F.coalesce(F.col("rows_moved"), F.lit(0)).cast("long")
    return (grid.join(counts, "execution_date", "left")
            .select("execution_date", moved.alias("rows_moved"),
                    F.when(moved > 0, F.lit("transferred")).otherwise(F.lit("no data")).alias("status")))


def change_volume(sources: dict[str, DataFrame], first_day, last_day, change_column: str = "last_update") -> DataFrame:
    """Changed rows per source table and day under both window rules, zero days included.

    Each table is aggregated on its own (partial aggregation before the
    shuffle); only the small per-day counts are unioned and joined to the grid.
    """
    spark = next(iter(sources.values())).sparkSession
    per_table = []
    for name, df in sources.items():
        ts = F.col(change_column)
        at_midnight = ts == F.to_date(ts).cast("timestamp_ntz")
        counts = (df.where(range_window(first_day, last_day, True, change_column))
                  .groupBy(F.to_date(ts).alias("change_date"))
                  .agg(F.count(F.lit(1)).alias("rows_inclusive"),
                       F.count(F.when(~at_midnight, 1)).alias("rows_exclusive"))
                  .withColumn("table_name", F.lit(name)))
        per_table.append(counts)
    counts = per_table[0]
    for other in per_table[1:]:
        counts = counts.unionByName(other)
    days = F.sequence(F.lit(as_date(first_day)), F.lit(as_date(last_day)), F.expr("INTERVAL 1 DAY"))
    grid = spark.createDataFrame([(n,) for n in sources], "table_name STRING").select(
        "table_name", F.explode(days).alias("change_date"))
    return (grid.join(counts, ["table_name", "change_date"], "left")
            .select("table_name", "change_date",
                    F.coalesce("rows_inclusive", F.lit(0)).cast("long").alias("rows_inclusive"),
                    F.coalesce("rows_exclusive", F.lit(0)).cast("long").alias("rows_exclusive")))


# Progress of a resumable backfill: one row per day whose partition is complete.
PROGRESS_SCHEMA = schemas.struct(("execution_date", schemas.DATE), ("rows", schemas.BIGINT), ("run_id", schemas.STRING),
                                 ("committed_at", schemas.TS))


def completed_days(spark: SparkSession, progress_path: str) -> set:
    """Days a resumable backfill has recorded as complete."""
    log = read_log(spark, progress_path, PROGRESS_SCHEMA)
    return {r[0] for r in log.select("execution_date").distinct().collect()}


def resume_backfill(source: DataFrame, spec: LoadSpec, first_day, last_day, clock, table: StagingTable,
                    progress_path: str, run_id: str, chunk_days: int = 7) -> list:
    """Backfill ``[first_day, last_day]`` in chunks of days, recording each finished chunk.

    Days already recorded in the progress log are kept; every other day is
    rewritten, so a day left half-written by a stopped run is replaced whole.
    A day becomes complete only after its chunk's job has committed, and the
    log is appended after that. Returns the days written.
    """
    spark = source.sparkSession
    done = completed_days(spark, progress_path)
    todo = [d for d in days_between(first_day, last_day) if d not in done]
    written = []
    chunks = [todo[i:i + chunk_days] for i in range(0, len(todo), chunk_days)]
    for chunk in chunks:
        rows = stamp(extract_range(source, spec, chunk[0], chunk[-1]), spec, clock)
        rows = rows.where(F.col("execution_date").isin(chunk))
        table.replace_days(rows, chunk)
        counts = table.read().where(F.col("execution_date").isin(chunk)).groupBy("execution_date").count()
        per_day = {r[0]: r[1] for r in counts.collect()}
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_log(spark, progress_path, [(d, int(per_day.get(d, 0)), run_id, now) for d in chunk], PROGRESS_SCHEMA)
        written.extend(chunk)
    return written


# Example runs over a folder of source tables.
EXAMPLE_DAY = "2024-03-15"
EXAMPLE_CLOCK = "2024-03-16 01:00:00"
RANGE_FIRST = "2024-03-01"
RANGE_LAST = "2024-04-30"
RANGE_CLOCK = "2024-05-01 01:00:00"


def _stage_one(spark: SparkSession, source_dir: str, spec: LoadSpec, day=EXAMPLE_DAY, clock=EXAMPLE_CLOCK) -> DataFrame:
    table = StagingTable(spark, work_dir(spark, f"stg-{spec.name}"), staged_schema(spec), new=True)
    stage_day(read_spec_source(spark, source_dir, spec), spec, day, clock, table)
    return table.read_day(day)


def staged_products_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one day of changed products (start included, load time three hours ahead)."""
    return _stage_one(spark, source_dir, schemas.STAGE_PRODUCTS)


def staged_currencies_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one day of changed currencies (start included)."""
    return _stage_one(spark, source_dir, schemas.STAGE_CURRENCIES)


def staged_customers_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one day of changed customers (both window ends excluded, ``id`` as ``source_id``)."""
    return _stage_one(spark, source_dir, schemas.STAGE_CUSTOMERS)


def staged_orders_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one day of changed orders (both window ends excluded, ``id`` as ``source_id``)."""
    return _stage_one(spark, source_dir, schemas.STAGE_ORDERS)


def staged_order_items_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one day of changed order lines (both window ends excluded, repeated lines kept)."""
    return _stage_one(spark, source_dir, schemas.STAGE_ORDER_ITEMS)


def _backfill_range(spark: SparkSession, source_dir: str, spec: LoadSpec) -> DataFrame:
    table = StagingTable(spark, work_dir(spark, f"stg-{spec.name}"), staged_schema(spec), new=True)
    backfill(read_spec_source(spark, source_dir, spec), spec, RANGE_FIRST, RANGE_LAST, RANGE_CLOCK, table)
    return table.read()


def backfilled_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage two months of product changes in one pass."""
    return _backfill_range(spark, source_dir, schemas.STAGE_PRODUCTS)


def backfilled_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage two months of currency changes in one pass."""
    return _backfill_range(spark, source_dir, schemas.STAGE_CURRENCIES)


def backfilled_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage two months of customer changes in one pass, midnight rows left out."""
    return _backfill_range(spark, source_dir, schemas.STAGE_CUSTOMERS)


def backfilled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage two months of order changes in one pass, midnight rows left out."""
    return _backfill_range(spark, source_dir, schemas.STAGE_ORDERS)


def backfilled_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage two months of order-line changes in one pass, repeated lines kept."""
    return _backfill_range(spark, source_dir, schemas.STAGE_ORDER_ITEMS)


def order_items_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage two months of order lines and report rows moved per day, 'no data' for empty days."""
    spec = schemas.STAGE_ORDER_ITEMS
    table = StagingTable(spark, work_dir(spark, f"stg-{spec.name}"), staged_schema(spec), new=True)
    backfill(read_spec_source(spark, source_dir, spec), spec, RANGE_FIRST, RANGE_LAST, RANGE_CLOCK, table)
    return load_report(table.read(), RANGE_FIRST, RANGE_LAST)


def change_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed rows per source table and day of two months, under both window rules."""
    sources = {spec.source_table: read_spec_source(spark, source_dir, spec).select(spec.change_column)
               for spec in (schemas.STAGE_CUSTOMERS, schemas.STAGE_PRODUCTS, schemas.STAGE_CURRENCIES,
                            schemas.STAGE_ORDERS, schemas.STAGE_ORDER_ITEMS)}
    return change_volume(sources, RANGE_FIRST, RANGE_LAST)
