"""Seeded sampling without a driver-side list of keys.

Every draw comes from ``functions.random.uniform``, so results depend on the
seed and the keys only, never on partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.random import uniform
from tallyhouse.operators.keys import dense_number

# Fixed slices of the draw; only the slice that holds the last pick is ordered.
SLICES = 4096


def sample_n(df: DataFrame, n: int, seed: int, key: str, tag: str = "pick") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, every subset of that size equally likely.

    Rows are ordered by an independent uniform draw per key (a random
    permutation) and the first ``n`` kept. ``key`` must be unique. Rows are
    counted per slice of the draw; slices below the last pick are kept whole.
    """
    drawn = df.withColumn("_u", uniform(seed, tag, key)).withColumn("_slice", F.floor(F.col("_u") * SLICES))
    cut, left = SLICES, n
    for part in drawn.groupBy("_slice").count().orderBy("_slice").collect():  # at most SLICES rows
        if part["count"] > left:
            cut = part["_slice"]
            break
        left -= part["count"]
    place = F.row_number().over(Window.partitionBy("_slice").orderBy("_u", key))
    last = drawn.where(F.col("_slice") == cut).withColumn("_place", place).where(F.col("_place") <= left)
    return drawn.where(F.col("_slice") < cut).unionByName(last.drop("_place")).drop("_u", "_slice")


def numbered_keys(keys: DataFrame, key: str, slot: str = "_slot") -> DataFrame:
    """Distinct key values numbered ``0 .. count-1`` in key order."""
    return dense_number(keys.select(key).where(F.col(key).isNotNull()).distinct(), [key], name=slot, start=-1)


def assign_random_key(rows: DataFrame, row_key: str, keys: DataFrame, key: str, seed: int,
                      tag: str = "key", name: str | None = None) -> DataFrame:
    """Each row with a key drawn uniformly, with replacement, from ``keys``.

    The keys are numbered once; each row draws a number and is equi-joined to
    it, so a key that is frequent elsewhere (a hot customer) is no more likely
    here, and no row list passes through the driver. No keys gives no rows.
    """
    name = name or key
    numbered = numbered_keys(keys, key)
    total = numbered.count()
    if total == 0:
        return rows.withColumn(name, F.lit(None).cast(keys.schema[key].dataType)).limit(0)
    draws = rows.withColumn("_slot", F.floor(uniform(seed, tag, row_key) * total).cast("long"))
    return draws.join(numbered.withColumnRenamed(key, name), "_slot").drop("_slot")


def sample_distinct_per_parent(parents: DataFrame, parent_key: str, wanted: str, items: DataFrame, item_key: str,
                               seed: int, tag: str = "item", name: str | None = None) -> DataFrame:
    """For each parent, ``min(wanted, P)`` distinct items drawn from the ``P`` items.

    Items are numbered ``0 .. P-1``. A parent wanting ``k`` items splits that
    range into ``k`` strata starting at ``floor(j*P/k)``, draws one position in
    each and rotates all of them by a random offset modulo ``P``. Positions
    never repeat, every item has probability ``k/P``, and the cost is ``k``
    rows per parent: no parent is paired with every item.
    """
    name = name or item_key
    numbered = numbered_keys(items, item_key)
    total = numbered.count()
    if total == 0:
        return parents.select(parent_key).withColumn(name, F.lit(None).cast("long")).limit(0)
    p = F.lit(total).cast("long")
    k = F.least(F.col(wanted).cast("long"), p)
    base = (parents.select(parent_key, k.alias("_k"),
                           F.floor(uniform(seed, tag + "/rotate", parent_key) * total).cast("long").alias("_rot"))
            .where(F.col("_k") > 0)
            .withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1))))
    lo = F.floor(F.col("_j") * p / F.col("_k")).cast("long")
    hi = F.floor((F.col("_j") + 1) * p / F.col("_k")).cast("long")
    pos = lo + F.floor(uniform(seed, tag, parent_key, "_j") * (hi - lo)).cast("long")
    slots = base.select(parent_key, F.pmod(pos + F.col("_rot"), p).alias("_slot"))
    return slots.join(numbered.withColumnRenamed(item_key, name), "_slot").drop("_slot")


def cross_candidates(orders: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The ``k`` orders with the smallest ids, each paired with every product.

    The order side is bounded by ``k`` through the limit, so it is broadcast and
    the products are streamed once; the output is ``k`` rows per product.
    """
    few = orders.select(F.col("id").alias("order_id")).orderBy("order_id").limit(k)
    return products.select(F.col("id").alias("product_id")).crossJoin(F.broadcast(few)).select(
        "order_id", "product_id")
