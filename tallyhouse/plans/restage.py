"""Restaging days whose source rows changed after the day was loaded.

A source table keeps only each row's latest state. When a row changes after
its day was staged, that day still holds the superseded version, and a row
that arrives after its day's load is missing from it. ``stale_days`` compares
each staged day with what its window selects from the source now, and
``restage`` reruns the load of exactly the days that differ in one job, so the
staging table again equals what each day's window selects now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans.order_table import read_staged_orders
from tallyhouse.plans.staging import extract_range, read_spec_source, staged_schema, stamp
from tallyhouse.schemas import LoadSpec
from tallyhouse.session import work_dir
from tallyhouse.sources.partitions import StagingTable

REPORT_COLUMNS = ["execution_date", "rows_before", "changed_rows", "missing_rows"]


def stale_days(staged: DataFrame, source: DataFrame, spec: LoadSpec, first_day, last_day) -> DataFrame:
    """Per staged day of ``[first_day, last_day]`` with a difference: rows before, changed rows, missing rows.

    Whole rows are compared by a hash of all columns but the load time, with the number of times each occurs, so the
    table needs no unique key. Changed rows are staged but no longer selected; missing rows are selected but not staged.
    Only days that were staged are checked; days never loaded are not stale but simply not loaded yet.
    """
    columns = [c for c in staged.columns if c not in ("processed_dttm", "execution_date")]
    types = dict(staged.dtypes)
    # Hashes skip nulls, so which columns are null is hashed too.
    row = F.xxhash64(*[F.col(c).cast(types[c]) for c in columns], *[F.col(c).isNull() for c in columns]).alias("_row")
    in_range = F.col("execution_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    before = staged.where(in_range).select("execution_date", row, F.lit(1).alias("_before"), F.lit(0).alias("_now"))
    now = stamp(extract_range(source, spec, first_day, last_day), spec, None).select(
        "execution_date", row, F.lit(0).alias("_before"), F.lit(1).alias("_now"))
    counted = before.unionByName(now).groupBy("execution_date", "_row").agg(
        F.sum("_before").alias("_before"), F.sum("_now").alias("_now"))
    return (counted.groupBy("execution_date")
            .agg(F.sum("_before").alias("rows_before"),
                 F.sum(F.greatest(F.col("_before") - F.col("_now"), F.lit(0))).alias("changed_rows"),
                 F.sum(F.greatest(F.col("_now") - F.col("_before"), F.lit(0))).alias("missing_rows"))
            .where("rows_before > 0 and changed_rows + missing_rows > 0"))


def restage(table: StagingTable, source: DataFrame, spec: LoadSpec, first_day, last_day, clock) -> DataFrame:
    """Find the stale days of the range and rerun their load; report each restaged day with its new row count."""
    spark = source.sparkSession
    report = stale_days(table.read(), source, spec, first_day, last_day)
    stale = report.collect()
    days = sorted(r["execution_date"] for r in stale)
    found = spark.createDataFrame(stale, report.schema)
    if days:
        rows = stamp(extract_range(source, spec, days[0], days[-1]), spec, clock)
        table.replace_days(rows.where(F.col("execution_date").isin(days)), days)
    after = table.read().where(F.col("execution_date").isin(days)).groupBy("execution_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows_after"))
    return found.join(after, "execution_date", "left").select(
        *REPORT_COLUMNS, F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))


# Run dates that the example restages, and its load time.
STAGED_FIRST, STAGED_LAST = "2024-03-01", "2024-05-20"
RESTAGE_CLOCK = "2024-05-22 01:00:00"


def restaged_order_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restage the order days whose orders changed after their load; one row per restaged day."""
    spec = schemas.STAGE_ORDERS
    table = StagingTable(spark, work_dir(spark, "stg-orders"), staged_schema(spec), new=True)
    table.import_rows(read_staged_orders(spark, source_dir))
    return restage(table, read_spec_source(spark, source_dir, spec), spec, STAGED_FIRST, STAGED_LAST, RESTAGE_CLOCK)
