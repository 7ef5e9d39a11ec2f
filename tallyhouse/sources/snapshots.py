"""Tables replaced as a whole and published only on success.

Plain Parquet cannot be updated in place, and Spark cannot safely overwrite a
folder it is reading. A snapshot table therefore writes every new state into a
new folder and then appends one row to its log. Readers take the newest logged
folder, so a failed or half-written state is never seen. The log also records
the run date or stream batch each state came from, which lets a stopped loop
resume where it ended.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType
from pyspark.errors import AnalysisException

from tallyhouse.schemas import BIGINT, DATE, STRING, TS, struct
from tallyhouse.sources.tables import NOTHING_THERE

# One row per published state. ``high_key`` and ``newest_day`` summarise the state
# (highest key, latest run date) for tables that name such columns, so a following
# load need not scan the state for them. ``problems`` counts what a check of the state
# found, by kind: empty for a clean state, null for one that was not checked.
LOG_SCHEMA = struct(("version", BIGINT), ("path", STRING), ("run_date", DATE), ("batch_id", BIGINT), ("rows", BIGINT),
                    ("committed_at", TS), ("high_key", BIGINT), ("newest_day", DATE),
                    ("problems", MapType(STRING, BIGINT)))


def read_log(spark: SparkSession, log_path: str, schema: StructType = LOG_SCHEMA) -> DataFrame:
    """A JSON log written by appends, or an empty frame when nothing was logged yet."""
    try:
        return spark.read.schema(schema).json(log_path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_THERE:
            raise
        return spark.createDataFrame([], schema)


def append_log(spark: SparkSession, log_path: str, rows: list[tuple], schema: StructType = LOG_SCHEMA) -> None:
    """Append small records; each append is one new file, committed whole or not at all.

    The records go into the plan as one JSON text, so that frequent appends start no Python workers.
    """
    text = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    records = F.from_json(F.lit(text), ArrayType(schema), {"mode": "FAILFAST"})
    spark.range(0, 1, numPartitions=1).select(F.inline(records)).write.mode("append").json(log_path)


class SnapshotTable:
    """A table whose states are written as new folders and published through a log.

    One writer at a time is assumed; the newest log entry is read once and then
    tracked by this object, so a loop of loads does not reread the log.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str | None = None,
                 day: str | None = None):
        """``key`` and ``day`` name columns whose maximum is recorded with every published state."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.day = day
        self.log_path = f"{self.root}/_log"
        self._latest = None
        self._read_log = False
        self.create_if_missing()

    def create_if_missing(self) -> None:
        """Create the table: an append of no log rows makes the log readable and changes nothing."""
        append_log(self.spark, self.log_path, [])

    def log(self) -> DataFrame:
        return read_log(self.spark, self.log_path)

    def latest(self):
        """The newest published log row, or None before the first publish."""
        if not self._read_log:
            rows = self.log().orderBy(F.col("version").desc()).limit(1).collect()
            self._latest = rows[0].asDict() if rows else None
            self._read_log = True
        return self._latest

    def read(self) -> DataFrame:
        """The published state; an empty typed table before the first publish."""
        entry = self.latest()
        if entry is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(entry["path"])

    def publish(self, df: DataFrame, run_date=None, batch_id: int | None = None, validate=None) -> DataFrame:
        """Write ``df`` as the next state and publish it; return the published state.

        ``validate``, if given, is called with the written state before it is
        published; if it raises, the log is not touched and readers keep the
        previous state. The counts of problems that it returns are logged
        with the state.
        """
        entry = self.latest()
        version = 1 if entry is None else entry["version"] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"publish_{version}")
        metrics = [F.count(F.lit(1)).alias("rows"),
                   (F.max(self.key) if self.key else F.lit(None)).cast("long").alias("high_key"),
                   (F.max(self.day) if self.day else F.lit(None)).cast("date").alias("newest_day")]
        rows = df.select(*[f.name for f in self.schema.fields]).observe(observation, *metrics)
        rows.write.mode("errorifexists").parquet(path)
        observed = observation.get
        count = int(observed.get("rows") or 0)
        high_key, newest = observed.get("high_key"), observed.get("newest_day")
        written = self.spark.read.schema(self.schema).parquet(path)
        problems = validate(written) if validate is not None else None
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_log(self.spark, self.log_path, [(version, path, run_date, batch_id, count, now, high_key, newest, problems)])
        self._latest = {"version": version, "path": path, "run_date": run_date, "batch_id": batch_id,
                        "rows": count, "committed_at": now, "high_key": high_key, "newest_day": newest,
                        "problems": problems}
        self._read_log = True
        return written
