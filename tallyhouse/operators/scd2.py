"""The type-2 product dimension.

Rules of the daily product load:

- per product id and run date one staged row counts: the greatest
  ``last_update``, ties broken by the smallest name, category, sub-category
  (nulls first, code-point order);
- each counted row is a version valid from the date of its change; the
  previous open version is closed on the day before (``valid_to`` inclusive);
- the surrogate key ``sk`` identifies the product, not the version: all
  versions of an id share it, and new ids are numbered in order of
  (first run date, id);
- attributes are not compared, so an unchanged row still makes a version.

``build_dimension`` computes the whole history in one pass; ``apply_day``
applies one run date to the open versions. Both give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.clock import as_date, day_before, load_clock, ntz_literal
from tallyhouse.operators.keys import dense_number

ATTRIBUTES = ["name", "category", "sub_category"]
DIMENSION_COLUMNS = ["sk", "id", "name", "category", "sub_category", "valid_from", "valid_to",
                     "processed_dttm", "execution_date"]
# What loads need to know besides: the run date whose load closed a version (null while it is open), and how many rows
# its product had up to this version.
VERSION_COLUMNS = [*DIMENSION_COLUMNS, "closed_by", "id_rows"]
_EPOCH = dt.datetime(1970, 1, 1)


def latest_per_id_day(staged: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """One staged row per (id, execution_date): the greatest ``last_update``.

    Ties go to the smallest values of ``tiebreak`` (default name, category,
    sub-category), nulls first, strings by code point. Done as a grouped
    ``min`` over a struct, so partial aggregation runs before the shuffle and a
    product with many rows never lands whole in one task.
    """
    tiebreak = list(tiebreak or ATTRIBUTES)
    keys = ["id", "execution_date"]
    rest = [c for c in staged.columns if c not in keys + tiebreak + ["last_update"]]
    # Later changes give smaller (more negative) intervals, so min() takes the latest; a row without one comes last.
    undated = F.col("last_update").isNull().alias("_undated")
    newest_first = (ntz_literal(_EPOCH) - F.col("last_update")).alias("_newest_first")
    packed = F.struct(undated, newest_first, *[F.col(c) for c in tiebreak], *[F.col(c) for c in rest], F.col("last_update"))
    picked = staged.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return picked.select(*keys, "_row.*").drop("_undated", "_newest_first").select(*staged.columns)


def version_rows(counted: DataFrame) -> DataFrame:
    """Versions of counted rows: ``valid_from``, and ``valid_to`` and ``closed_by`` from the next version of the id.

    The window holds one id's run dates, which are few per product, so no
    window partition grows with the table.
    """
    by_day = Window.partitionBy("id").orderBy("execution_date")
    return (counted
            .withColumn("valid_from", F.to_date("last_update"))
            .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
            .withColumn("closed_by", F.lead("execution_date").over(by_day))
            .withColumn("id_rows", F.row_number().over(by_day).cast("long")))


def number_products(counted: DataFrame, start: int = 0) -> DataFrame:
    """``id`` and ``sk``: ids numbered ``start + 1, ...`` in order of (first run date, id)."""
    firsts = counted.groupBy("id").agg(F.min("execution_date").alias("_first"))
    return dense_number(firsts, ["_first", "id"], name="sk", start=start).select("id", "sk")


def build_dimension(staged: DataFrame, clock=None) -> DataFrame:
    """The whole dimension from all staged days in one pass, equal to loading each day in order."""
    return build_versions(staged, clock).select(*DIMENSION_COLUMNS)


def build_versions(staged: DataFrame, clock=None) -> DataFrame:
    """The one-pass dimension with the columns that daily loads go on from."""
    counted = latest_per_id_day(staged.select("id", *ATTRIBUTES, "last_update", "execution_date"))
    versions = version_rows(counted)
    keys = number_products(counted)
    return (versions.join(keys, "id")
            .withColumn("processed_dttm", load_clock(clock))
            .select(*VERSION_COLUMNS))


def apply_day(opened: DataFrame, closed: DataFrame, staged: DataFrame, run_date, clock=None, fanout: bool = False,
              newest=None, high_key: int = 0) -> DataFrame:
    """Apply the staged rows of ``run_date`` to the open versions of a dimension.

    ``opened`` holds all open versions and ``closed`` those that a load of this same run date closed before; there are
    some only if the day is loaded again. Versions closed on other days cannot change and are not read. Returns the
    open versions afterwards and those that this load closes, told apart by ``closed_by``.

    A rerun takes back the day's earlier versions and reopens what it had closed. Keys are read before that, so every id
    keeps its own. A run date older than ``newest``, the newest applied day, is refused: rebuild the history in one pass
    instead. New ids get keys above ``high_key``. With ``fanout=True`` each new version is inserted once per remaining
    row of its id (fan-out mode, kept for histories loaded that way).

    Every id with versions has an open one, so there is one open row per product. They meet only the ids staged on the
    day; while those are few enough to broadcast, open versions are not shuffled.
    """
    day = as_date(run_date)
    if newest is not None and day < newest:
        raise ValueError(f"run date {day} is older than the newest applied day {newest}; rebuild the dimension")
    counted = latest_per_id_day(
        staged.where(F.col("execution_date") == F.lit(day)).select("id", *ATTRIBUTES, "last_update", "execution_date"))
    no_date = F.lit(None).cast("date")
    before = (opened.where(F.col("execution_date") != F.lit(day)).select(*VERSION_COLUMNS)
              .unionByName(closed.select(*VERSION_COLUMNS)).withColumn("valid_to", no_date).withColumn("closed_by", no_date))

    other_rows = F.when(F.col("execution_date") != F.lit(day), F.col("id_rows")).otherwise(F.lit(0).cast("long")).alias("id_rows")
    known = (opened.select("id", "sk", other_rows).unionByName(closed.select("id", "sk", "id_rows"))
             .join(counted.select("id"), "id", "left_semi").groupBy("id").agg(F.min("sk").alias("sk"), F.max("id_rows").alias("_rows")))
    # New ids come first and so get the next keys. Numbering writes the day's rows once; all that follows reads those.
    added = dense_number(counted.join(known, "id", "left").withColumn("_known", F.col("sk").isNotNull()), ["_known", "id"],
                         name="_new_sk", start=high_key)

    changes = added.select("id", F.lit(day).alias("_closed_by"), day_before(F.col("last_update")).alias("_valid_to"))
    kept = (before.join(changes, "id", "left").withColumn("valid_to", F.col("_valid_to"))
            .withColumn("closed_by", F.col("_closed_by")).select(*VERSION_COLUMNS))

    rows = F.coalesce("_rows", F.lit(0).cast("long"))
    copies = F.greatest(F.lit(1).cast("long"), rows) if fanout else F.lit(1).cast("long")
    new_key = F.when(F.col("id").isNotNull(), F.col("_new_sk"))
    added = (added.withColumn("sk", F.coalesce(F.col("sk"), new_key))
             .withColumn("valid_from", F.to_date("last_update")).withColumn("valid_to", no_date)
             .withColumn("processed_dttm", load_clock(clock)).withColumn("closed_by", no_date).withColumn("id_rows", rows + copies))
    if fanout:
        added = added.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return kept.unionByName(added.select(*VERSION_COLUMNS))


def close_open_versions(dimension: DataFrame, staged: DataFrame, run_date) -> DataFrame:
    """End each open version whose id is staged on ``run_date``, on the day before its change; add nothing."""
    day = as_date(run_date)
    counted = latest_per_id_day(
        staged.where(F.col("execution_date") == F.lit(day)).select("id", *ATTRIBUTES, "last_update", "execution_date"))
    closing = counted.select("id", day_before(F.col("last_update")).alias("_close"))
    joined = dimension.join(closing, "id", "left")
    return joined.withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("_close").isNotNull(),
                                                F.col("_close")).otherwise(F.col("valid_to"))).select(*dimension.columns)


def current_versions(dimension: DataFrame) -> DataFrame:
    """Open versions only."""
    return dimension.where(F.col("valid_to").isNull())


def versions_as_of(dimension: DataFrame, as_of) -> DataFrame:
    """Per id the version valid on ``as_of``; with several, the one of the latest run date."""
    day = F.lit(as_date(as_of))
    valid = dimension.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
    cols = [c for c in dimension.columns if c not in ("id", "execution_date")]
    best = valid.groupBy("id").agg(F.max(F.struct("execution_date", *cols)).alias("_v"))
    return best.select("id", "_v.*")


def integrity_problems(dimension: DataFrame) -> DataFrame:
    """``(id, problem)`` for each type-2 rule an id's history breaks.

    Problems: ``several_open``, ``no_open``, ``several_sk``, ``inverted_range``
    and ``overlap`` (two non-inverted ranges sharing a day). Overlap is found by
    sorting an id's ranges by start: some range overlaps another exactly when a
    range starts on or before the latest end seen so far.
    """
    far = F.lit(dt.date(9999, 12, 31))
    inverted = F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))
    per_id = dimension.groupBy("id").agg(
        F.count(F.when(F.col("valid_to").isNull(), 1)).alias("open_rows"),
        F.countDistinct("sk").alias("sks"),
        F.max(F.when(inverted, 1).otherwise(0)).alias("inverted"),
    )
    ranges = dimension.where(~inverted).select("id", "valid_from", F.coalesce("valid_to", far).alias("_end"))
    by_start = Window.partitionBy("id").orderBy("valid_from", "_end").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (ranges.withColumn("_prev_end", F.max("_end").over(by_start))
                .where(F.col("_prev_end") >= F.col("valid_from"))
                .select("id").distinct().select("id", F.lit("overlap").alias("problem")))
    flags = per_id.select("id", F.explode(F.array(
        F.when(F.col("open_rows") > 1, F.lit("several_open")),
        F.when(F.col("open_rows") == 0, F.lit("no_open")),
        F.when(F.col("sks") > 1, F.lit("several_sk")),
        F.when(F.col("inverted") == 1, F.lit("inverted_range")),
    )).alias("problem")).where(F.col("problem").isNotNull())
    return flags.unionByName(overlaps)
