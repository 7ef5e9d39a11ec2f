"""Key allocation: highest key, dense numbering, surrogate key lookup.

Dense numbering must not funnel a table through one task, which a global
``row_number()`` window does. ``dense_number`` range-partitions rows on the
ordering key, checkpoints them, counts each partition, prefix-sums those
counts (one row per partition, so the table is small whatever the data size)
and adds the offset to each row's position inside its sorted partition. The
result equals a global ``row_number()`` over the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root

_PART = "_dn_part"
_LOCAL = "_dn_local"
_OFFSET = "_dn_offset"


def dense_number(df: DataFrame, order_by: list[str | Column], name: str = "rank",
                 start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, 3, ... in ascending order of ``order_by``.

    ``order_by`` must identify rows uniquely, so the numbering is the same on
    every run and after any task retry. A hot value of a leading column does not
    matter: the range split works on the whole composite key. Without ``num_partitions``, adaptive execution merges small
    neighbouring ranges, so a few rows need one task.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranges = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    ordered = ranges.sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    tagged = (ordered.withColumn("_dn_mid", mid)
              .withColumn(_PART, F.shiftrightunsigned("_dn_mid", 33))
              .withColumn(_LOCAL, F.col("_dn_mid") - F.shiftleft(F.col(_PART), 33))
              .drop("_dn_mid"))
    # The range bounds are sampled from the input, whose row order after a
    # shuffle is not fixed. Positions and counts must come from one split, so
    # the tagged rows are checkpointed once into the shared checkpoint folder
    # and both branches read them.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    if tagged.rdd.getNumPartitions() == 1:
        return tagged.withColumn(name, (F.lit(start) + F.col(_LOCAL) + 1).cast("long")).drop(_PART, _LOCAL)
    # One row per partition: small by construction, so it is broadcast.
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_dn_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_dn_n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = tagged.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(name, (F.lit(start) + F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long")).drop(
        _PART, _LOCAL, _OFFSET)


def max_key_value(df: DataFrame, column: str) -> int:
    """Highest value of ``column``, 0 for an empty table: the base for new keys."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def max_key(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """One row: ``table_name`` and ``max_key``, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column).cast("long"), F.lit(0).cast("long")).alias("max_key")).select(
        F.lit(table_name).alias("table_name"), "max_key")


def allocate_keys(new_rows: DataFrame, order_by: list[str], base: int, name: str = "new_id") -> DataFrame:
    """Give new rows keys ``base + 1, base + 2, ...`` in order of ``order_by``: unique, dense and above ``base``."""
    return dense_number(new_rows, order_by, name=name, start=base)


def surrogate_keys(dimension: DataFrame) -> DataFrame:
    """One row per product id of the dimension with its surrogate key."""
    return dimension.groupBy("id").agg(F.min("sk").alias("sk"))


def surrogate_key_lookup(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each staged row with the key its id already has in the dimension, NULL for a new id.

    The dimension is reduced to one row per id first, so a staged row appears
    once however many versions its id has.
    """
    return staged.join(surrogate_keys(dimension), "id", "left")
