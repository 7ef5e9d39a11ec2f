"""Staging tables: Parquet folders partitioned by run date.

Loads of one day and of many write with a dynamic overwrite: new files are moved
into place when all of them are written, so a rerun never duplicates and a
failed load leaves the old rows as they were. Such a write keeps the old rows of
a day that receives none; those days are cleared afterwards, in the same call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from tallyhouse.functions.clock import as_date
from tallyhouse.sources.tables import NOTHING_THERE

PARTITION = "execution_date"


def cluster_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows by run date before a multi-day write.

    Written straight from the scan, every task would open a file in every day
    it meets: tasks x days small files. A rebalance on the run date lets
    adaptive execution give each output task one day's rows, coalescing small
    days and splitting a day that holds a large share of the rows over many
    tasks.
    """
    return rows.hint("rebalance", PARTITION)


def partition_path(root: str, day) -> str:
    return f"{root.rstrip('/')}/{PARTITION}={as_date(day).isoformat()}"


class StagingTable:
    """A Parquet table partitioned by ``execution_date`` with a declared schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, new: bool = False):
        """``new=True`` states that ``root`` is a folder created for this table in this run, still empty."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._empty = new

    @property
    def data_schema(self) -> StructType:
        return StructType([f for f in self.schema.fields if f.name != PARTITION])

    def read(self) -> DataFrame:
        """All rows; an empty typed table when nothing was written yet."""
        try:
            return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() not in NOTHING_THERE:
                raise
            return self.spark.createDataFrame([], self.schema)

    def read_day(self, day) -> DataFrame:
        """One run date's rows; the partition filter prunes every other folder."""
        return self.read().where(F.col(PARTITION) == F.lit(as_date(day)))

    def replace_day(self, day, batch: DataFrame) -> int:
        """Overwrite exactly partition ``day`` with ``batch``; an empty batch clears the day.

        If the load fails, the day keeps its old rows. Returns the number of rows written, counted in the writing stage
        itself.
        """
        # A day's changed rows are scattered over the whole source; a rebalance
        # lets adaptive execution write them as a few files of sensible size.
        observation = Observation(f"replace_{as_date(day).isoformat()}")
        rows = (batch.select(*[f.name for f in self.data_schema.fields]).hint("rebalance")
                .observe(observation, F.count(F.lit(1)).alias("rows")).withColumn(PARTITION, F.lit(as_date(day))))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.root))
        count = int(observation.get.get("rows") or 0)
        if not count:
            self.clear_day(day)
        self._empty = False
        return count

    def clear_day(self, day) -> None:
        """Remove one run date's rows, leaving every other partition as it was."""
        self.spark.createDataFrame([], self.data_schema).write.mode("overwrite").parquet(partition_path(self.root, day))
        self._empty = False

    def days_with_rows(self, days: list) -> set:
        """The days of ``days`` whose partitions currently hold rows (a small, range-bounded set)."""
        if self._empty:
            return set()
        wanted = {as_date(d) for d in days}
        if not wanted:
            return set()
        in_range = F.col(PARTITION).between(F.lit(min(wanted)), F.lit(max(wanted)))
        present = self.read().where(in_range).select(PARTITION).distinct().collect()
        return {r[0] for r in present} & wanted

    def replace_days(self, rows: DataFrame, days: list) -> dict:
        """Write rows of many days in one job; days of ``days`` without rows end empty.

        Rows must carry ``execution_date``. The dynamic overwrite replaces only
        the partitions that receive rows. Days of the range that held rows
        before but receive none now are then cleared, touching only those
        folders. The days written are observed during the write itself, so the
        input is read once. Returns the rows and days written.
        """
        before = self.days_with_rows(days)
        observation = Observation("replace_days")
        ordered = cluster_by_day(rows.select(*[f.name for f in self.schema.fields])).observe(
            observation, F.count(F.lit(1)).alias("rows"), F.collect_set(PARTITION).alias("days"))
        (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.root))
        metrics = observation.get
        self._empty = False
        written = {as_date(d) for d in (metrics.get("days") or [])}
        for day in sorted(before - written):
            self.clear_day(day)
        return {"rows": int(metrics.get("rows") or 0), "days": sorted(written)}

    def import_rows(self, rows: DataFrame) -> None:
        """Write an existing extract (rows with ``execution_date``) as this table, one partition per day."""
        (cluster_by_day(rows.select(*[f.name for f in self.schema.fields]))
         .write.mode("overwrite").partitionBy(PARTITION).parquet(self.root))
        self._empty = False


def days_between(first_day, last_day) -> list[dt.date]:
    lo, hi = as_date(first_day), as_date(last_day)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
