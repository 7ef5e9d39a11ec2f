"""Tables in parts, of which a load replaces only those it names.

Each load writes its parts into a new folder and then appends one row to the table's log, which says where they lie and
which earlier parts they replace. Readers put the newest folder of every part together, so a failed load is never seen,
and the files of all other parts stay as they are. Nothing is deleted; folders that no part uses any more are listed by
:meth:`PartedTable.superseded`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StructType

from tallyhouse.schemas import BIGINT, DATE, STRING, TS, struct
from tallyhouse.sources.snapshots import append_log, read_log
from tallyhouse.sources.tables import no_rows

PART = "part"
LOG = struct(("version", BIGINT), ("path", STRING), ("whole", BooleanType()), ("written", ArrayType(STRING)), ("replaced", ArrayType(STRING)),
             ("run_date", DATE), ("batch_id", BIGINT), ("rows", BIGINT), ("committed_at", TS), ("high_key", BIGINT), ("newest_day", DATE),
             ("problems", MapType(STRING, BIGINT)))


@dataclass
class State:
    """Where each part lies, and the newest row of the log."""

    folders: dict[str, str] = field(default_factory=dict)
    entry: dict | None = None

    def after(self, entry: dict) -> State:
        gone = set(self.folders) if entry["whole"] else set(entry["replaced"])
        kept = {part: folder for part, folder in self.folders.items() if part not in gone}
        return State(kept | {part: f"{entry['path']}/{PART}={part}" for part in entry["written"]}, entry)


class PartedTable:
    """A table whose rows carry a part name while they are written. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str | None = None, day: str | None = None):
        """``key`` and ``day`` name columns whose maximum over a load's rows is logged."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.day = day
        self.log_path = f"{self.root}/_log"
        append_log(spark, self.log_path, [], LOG)
        self._state: State | None = None

    def log(self) -> DataFrame:
        return read_log(self.spark, self.log_path, LOG)

    @property
    def state(self) -> State:
        """Read from the log once, one row per load, and then kept up to date by this object's own loads."""
        if self._state is None:
            self._state = State()
            for row in self.log().orderBy("version").collect():
                self._state = self._state.after(row.asDict())
        return self._state

    def latest(self) -> dict | None:
        """The newest log row, or None before the first load."""
        return self.state.entry

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of some parts; an empty typed table where nothing was written."""
        return self._read(self.state, parts)

    def _read(self, state: State, parts: Iterable[str] | None = None) -> DataFrame:
        wanted = state.folders if parts is None else [p for p in parts if p in state.folders]
        if not wanted:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*[state.folders[p] for p in wanted])

    def publish(self, rows: DataFrame, replaced: Iterable[str] | None = None, run_date=None, batch_id: int | None = None,
                validate=None) -> None:
        """Write ``rows``, which carry their part, and put them in the place of the ``replaced`` parts, or of all.

        ``validate``, if given, is called with the table as it would be; if it raises, readers keep the previous state.
        The counts of problems that it returns are logged.
        """
        version = 1 if self.latest() is None else self.latest()["version"] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"publish_{version}")
        metrics = [F.count(F.lit(1)).alias("rows"), F.collect_set(PART).alias("parts"),
                   (F.max(self.key) if self.key else F.lit(None)).cast("long").alias("high_key"),
                   (F.max(self.day) if self.day else F.lit(None)).cast("date").alias("newest_day")]
        columns = [f.name for f in self.schema.fields]
        # Adaptive execution gives small parts a file each and splits large ones over many tasks.
        (rows.select(*columns, PART).hint("rebalance", PART).observe(observation, *metrics)
         .write.mode("errorifexists").partitionBy(PART).parquet(path))
        seen = observation.get
        entry = {"version": version, "path": path, "whole": replaced is None, "written": sorted(seen.get("parts") or []),
                 "replaced": sorted(replaced or []), "run_date": run_date, "batch_id": batch_id, "rows": int(seen.get("rows") or 0),
                 "committed_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                 "high_key": seen.get("high_key"), "newest_day": seen.get("newest_day"), "problems": None}
        state = self.state.after(entry)
        if validate is not None:
            entry["problems"] = validate(self._read(state))
        append_log(self.spark, self.log_path, [tuple(entry[f.name] for f in LOG.fields)], LOG)
        self._state = state

    def superseded(self) -> list[str]:
        """Folders of parts that were replaced, for whoever cleans up; readers that started earlier may still use them."""
        written = {f"{r['path']}/{PART}={p}" for r in self.log().select("path", "written").collect() for p in r["written"]}
        return sorted(written - set(self.state.folders.values()))
