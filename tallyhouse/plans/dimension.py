"""Loads of the type-2 product dimension.

``ProductDimension`` keeps the open versions, one per product, apart from the closed ones, which lie in one part per run
date that closed them. A daily load reads and rewrites the open part and writes the day's closed part; all other files
stay as they are. Each load is published only when it is completely written, and the log of loads names the run date of
each, so a stopped daily replay resumes at the first day not applied.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.clock import as_date
from tallyhouse.operators import scd2
from tallyhouse.session import work_dir
from tallyhouse.sources.partitions import StagingTable
from tallyhouse.sources.parts import PART, PartedTable
from tallyhouse.sources.tables import read_source, table_path

# Load time stamped on dimension rows by the example runs.
DIMENSION_CLOCK = "2024-05-01 02:00:00"
EXAMPLE_DAY = "2024-03-15"


class IntegrityError(ValueError):
    """The dimension breaks a structural type-2 rule."""


# Problems that make a dimension unusable. Range problems only flag the snapshot in its
# log, because late-staged changes legitimately produce inverted ranges.
FATAL_PROBLEMS = ("several_open", "no_open", "several_sk")


OPEN = "open"


class ProductDimension:
    """The published product dimension."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = PartedTable(spark, root, schemas.VERSIONS, key="sk", day="execution_date")

    def read(self) -> DataFrame:
        """The published dimension; an empty typed table if none was published (the table is created on first use)."""
        return self.table.read().select(*scd2.DIMENSION_COLUMNS)

    def applied_days(self) -> list:
        return sorted(r[0] for r in self.table.log().where(F.col("run_date").isNotNull())
                      .select("run_date").distinct().collect())

    def _publish(self, versions: DataFrame, **options) -> None:
        part = F.coalesce(F.col("closed_by").cast("string"), F.lit(OPEN))
        self.table.publish(versions.withColumn(PART, part), **options)

    def rebuild(self, staged: DataFrame, clock, check: bool = False, problems_path: str | None = None) -> DataFrame:
        """Replace the dimension by the one-pass build of all ``staged`` days; problems found may be kept in a new folder."""
        last = staged.agg(F.max("execution_date")).first()[0]
        validate = partial(checked_problems, path=problems_path) if check or problems_path else None
        self._publish(scd2.build_versions(staged, clock), run_date=last, validate=validate)
        return self.read()

    def load_day(self, staged: DataFrame, run_date, clock, fanout: bool = False, check: bool = False) -> DataFrame:
        """Apply one run date of ``staged`` to the published dimension, publish the result and return it."""
        self._apply(staged, run_date, clock, fanout, check)
        return self.read()

    def _apply(self, staged: DataFrame, run_date, clock, fanout: bool = False, check: bool = False) -> None:
        day, entry = as_date(run_date), self.table.latest() or {"newest_day": None, "high_key": None}
        changed = scd2.apply_day(self.table.read([OPEN]), self.table.read([day.isoformat()]), staged, day, clock, fanout,
                                 entry["newest_day"], entry["high_key"] or 0)
        self._publish(changed, replaced=[OPEN, day.isoformat()], run_date=day, validate=checked_problems if check else None)

    def replay(self, staged: DataFrame, clock, days: list | None = None) -> DataFrame:
        """Apply every run date of ``staged`` in order, one load per day, resuming after the last applied day."""
        if days is None:
            days = sorted(r[0] for r in staged.select("execution_date").distinct().collect())
        done = self.applied_days()
        last_done = done[-1] if done else None
        for day in days:
            if last_done is not None and as_date(day) <= last_done:
                continue
            self._apply(staged, day, clock)
        return self.read()


def checked_problems(dimension: DataFrame, path: str | None = None) -> dict[str, int]:
    """Number of products per type-2 problem; fails when an id has several open versions, none, or several keys.

    With ``path``, the problems themselves are written there.
    """
    problems = scd2.integrity_problems(dimension)
    if path:
        problems.write.parquet(path)
        problems = dimension.sparkSession.read.schema(problems.schema).parquet(path)
    counts = {r["problem"]: r["count"] for r in problems.groupBy("problem").count().collect()}
    fatal = {name: counts[name] for name in FATAL_PROBLEMS if name in counts}
    if fatal:
        raise IntegrityError(f"dimension breaks type-2 rules, products by problem: {fatal}")
    return counts


def read_staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged product changes of many run dates."""
    return read_source(spark, table_path(source_dir, "product_stage"), schemas.STAGED_PRODUCTS, "product_stage")


def _before(staged: DataFrame, day) -> DataFrame:
    return staged.where(F.col("execution_date") < F.lit(as_date(day)))


def _dimension(spark: SparkSession) -> ProductDimension:
    return ProductDimension(spark, work_dir(spark, "dds-products"))


def backfilled_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dimension from all staged days in one pass and publish it."""
    return _dimension(spark).rebuild(read_staged_products(spark, source_dir), DIMENSION_CLOCK, check=True)


def dimension_after_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the days before the run date in one pass, then apply the run date as a daily load."""
    staged = read_staged_products(spark, source_dir)
    dim = _dimension(spark)
    dim.rebuild(_before(staged, EXAMPLE_DAY), DIMENSION_CLOCK)
    return dim.load_day(staged, EXAMPLE_DAY, DIMENSION_CLOCK)


def dimension_after_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the run date twice; the second run must change nothing."""
    staged = read_staged_products(spark, source_dir)
    dim = _dimension(spark)
    dim.rebuild(_before(staged, EXAMPLE_DAY), DIMENSION_CLOCK)
    dim.load_day(staged, EXAMPLE_DAY, DIMENSION_CLOCK)
    return dim.load_day(staged, EXAMPLE_DAY, DIMENSION_CLOCK)


def dimension_after_empty_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the run date, empty its staged partition, apply it again: its versions go, predecessors reopen."""
    stage = StagingTable(spark, work_dir(spark, "stg-products"), schemas.STAGED_PRODUCTS, new=True)
    stage.import_rows(read_staged_products(spark, source_dir).where(
        F.col("execution_date") <= F.lit(as_date(EXAMPLE_DAY))))
    dim = _dimension(spark)
    dim.rebuild(_before(stage.read(), EXAMPLE_DAY), DIMENSION_CLOCK)
    dim.load_day(stage.read(), EXAMPLE_DAY, DIMENSION_CLOCK)
    stage.clear_day(EXAMPLE_DAY)
    return dim.load_day(stage.read(), EXAMPLE_DAY, DIMENSION_CLOCK)


FANOUT_FIRST = "2024-03-01"
FANOUT_LAST = "2024-03-05"


def dimension_with_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load five days one at a time in fan-out mode: each change inserted once per existing row of its id."""
    staged = read_staged_products(spark, source_dir).where(
        F.col("execution_date").between(F.lit(as_date(FANOUT_FIRST)), F.lit(as_date(FANOUT_LAST))))
    dim = _dimension(spark)
    days = sorted(r[0] for r in staged.select("execution_date").distinct().collect())
    for day in days:
        dim.load_day(staged, day, DIMENSION_CLOCK, fanout=True)
    return dim.read()


def replayed_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every staged day in order, one daily load and one published snapshot per day."""
    staged = read_staged_products(spark, source_dir)
    stage = StagingTable(spark, work_dir(spark, "stg-products"), schemas.STAGED_PRODUCTS, new=True)
    stage.import_rows(staged)
    return _dimension(spark).replay(stage.read(), DIMENSION_CLOCK)


def one_pass_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-pass dimension of all staged days, as a view (not written)."""
    return scd2.build_dimension(read_staged_products(spark, source_dir), DIMENSION_CLOCK)


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of each product."""
    return scd2.current_versions(one_pass_dimension(spark, source_dir)).select(
        "sk", "id", "name", "category", "sub_category", "valid_from")


AS_OF_DAY = "2024-04-01"


def products_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's version valid on a given date."""
    return scd2.versions_as_of(one_pass_dimension(spark, source_dir), AS_OF_DAY).select(
        "sk", "id", "name", "category", "sub_category", "valid_from", "valid_to")


def dimension_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose history breaks a type-2 rule, one row per problem; the published snapshot is flagged with their counts."""
    path = work_dir(spark, "dimension-problems")
    _dimension(spark).rebuild(read_staged_products(spark, source_dir), DIMENSION_CLOCK, problems_path=path)
    return spark.read.schema("id long, problem string").parquet(path)


def dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of dimension rows, all versions."""
    versions = read_staged_products(spark, source_dir).select("id", "execution_date").distinct()
    return versions.agg(F.count(F.lit(1)).alias("dimension_rows"))


def closed_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension before the run date with open versions of the day's staged ids closed."""
    staged = read_staged_products(spark, source_dir)
    before = scd2.version_rows(scd2.latest_per_id_day(_before(staged, EXAMPLE_DAY).select(
        "id", *scd2.ATTRIBUTES, "last_update", "execution_date")))
    return scd2.close_open_versions(before, staged, EXAMPLE_DAY).select("id", "valid_from", "valid_to", "execution_date")


def staged_with_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run date's staged rows with the surrogate key their id already has."""
    from tallyhouse.operators.keys import surrogate_key_lookup

    staged = read_staged_products(spark, source_dir)
    before = scd2.build_dimension(_before(staged, EXAMPLE_DAY), DIMENSION_CLOCK)
    day_rows = staged.where(F.col("execution_date") == F.lit(as_date(EXAMPLE_DAY))).select("id", "name", "last_update")
    return surrogate_key_lookup(day_rows, before).select("id", "name", "last_update", "sk")
