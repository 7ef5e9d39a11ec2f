"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies of its documents are certain; the rest of the target is a sample
without replacement in which each document has its own probability, higher for longer ones. Each document gets a random
draw, and its rank is the odds of the draw over the odds of being included. The lowest ranks are taken until the target is
full; a document larger than what is left is passed over, and the next ones are tried. Draws are hashes of the document,
so a rerun or a retried task takes the same documents.

No source is sorted as a whole. Words are summed per source and slice of the ranks, the slice that holds the first
document too large is found from those sums, and only its rows are ordered. The same is then done behind that document
with those that still fit, until none does. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import quoted, stored, word_count

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3.0
#: Probabilities grow with this power of a document's length: at 0.25, by a fifth with each doubling.
LENGTH_POWER = 0.25
SLICES = 4096
MADE = ["size", "source_size", "target", "copies", "taken"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES) -> DataFrame:
    """Columns source, source_size -> source, position, source_size, target.

    ``sizes`` has one row per source. Sources in code-point order, null last, take ``weights`` in turn. Targets share
    the sum of all sizes by weight; none is above ``most_copies`` times its source, and what that leaves goes to the
    others by weight. With r the size limit per unit of weight, the level of the sources below their limit is the
    highest of the levels found by taking the sources with the lowest r as limited, one after the other.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") - 1) % len(weights) + 1)
    by_limit = Window.orderBy("_r", "position").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most_copies))
    return (sizes.withColumn("position", place).withColumn("_w", weight).withColumn("_r", limit / F.col("_w"))
            .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(by_limit), F.lit(0.0)))
            .withColumn("_share", F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(by_limit), F.lit(0.0)))
            .withColumn("_level", F.max(F.col("_left") / F.col("_share")).over(everything))
            .select("source", "position", "source_size", F.least(limit, F.col("_level") * F.col("_w")).alias("target")))


def _draw(seed: str, *columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the seed and the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**52))


def _length_class(size: Column) -> Column:
    """Documents of one class differ in length by less than a factor of two; those without words have their own."""
    return F.when(size > 0, F.length(F.bin(size))).otherwise(F.lit(0))


def _inclusion(classes: DataFrame, length_power: float) -> DataFrame:
    """How often a document of each source and length class is taken for certain, and the odds of one copy more.

    ``classes`` has source, position, class, words, and the source's _whole and _gap: the copies that every document gets,
    and the words still missing then. Adds _certain and _odds, which is null where there is no draw. Probabilities are in
    proportion to the class weight, and where that would pass 1, the copy is certain and the other classes share the rest.
    """
    source = Window.partitionBy("position")
    heavier = source.orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    others = source.orderBy(F.desc("class")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    chance = F.col("_level") * F.col("_w")
    sure = chance >= 1 - 1e-9
    return (classes.withColumn("_w", F.pow(F.lit(2.0), F.col("class") * F.lit(float(length_power))))
            .withColumn("_left", F.col("_gap") - F.coalesce(F.sum("words").over(heavier), F.lit(0)))
            .withColumn("_share", F.sum(F.col("words") * F.col("_w")).over(others))
            .withColumn("_level", F.max(F.col("_left") / F.col("_share")).over(source))
            .select("source", "position", "class", "words", (F.col("_whole") + sure.cast("int")).alias("_certain"),
                    F.when(~sure & (chance > 0), chance).alias("_chance"))
            .withColumn("_odds", F.col("_chance") / (1 - F.col("_chance"))))


def _rank() -> Column:
    """Odds of the draw over the odds of inclusion, brought between 0 and 1 in the same order."""
    ratio = F.col("_u") / (1 - F.col("_u")) / F.col("_odds")
    return ratio / (1 + ratio)


def _down_to_misfit(ahead: DataFrame) -> DataFrame:
    """Per source, how far its ranks in ``ahead`` can be taken in order until one is larger than what is left.

    ``ahead`` has position, _rank, size, and per source _after and _gap, the words to take. Adds _cut, the last rank
    taken, _left, the words still missing, and _misfit, the rank that was too large, or null if all were taken.
    """
    ahead = ahead.withColumn("_slice", F.floor(F.col("_rank") * SLICES))
    words = ahead.groupBy("position", "_slice").agg(F.sum("size").alias("_words"), F.first("_after").alias("_after"), F.first("_gap").alias("_gap"))
    upto = F.sum("_words").over(Window.partitionBy("position").orderBy("_slice"))
    full = F.when(F.col("_upto") > F.col("_gap"), F.struct("_slice", (F.col("_upto") - F.col("_words")).alias("before")))
    sources = stored(words.withColumn("_upto", upto).groupBy("position")
                     .agg(F.first("_after").alias("_after"), F.first("_gap").alias("_gap"), F.sum("_words").alias("_all"), F.min(full).alias("_full"))
                     .select("position", "_after", "_gap", "_all", F.col("_full._slice").alias("_slice"), F.col("_full.before").alias("_before")), "mix-slices")
    inside = ahead.select("position", "_slice", "_rank", "size").join(sources.select("position", "_slice", "_before", "_gap"), ["position", "_slice"])
    running = F.col("_before") + F.sum("size").over(Window.partitionBy("position", "_slice").orderBy("_rank"))
    fits = F.col("_upto") <= F.col("_gap")
    ends = (inside.withColumn("_upto", running).groupBy("position")
            .agg(F.max(F.when(fits, F.struct("_upto", "_rank"))).alias("_last"), F.min(F.when(~fits, F.col("_rank"))).alias("_misfit")))
    return sources.join(ends, "position", "left").select(
        "position", "_after", "_gap", F.coalesce("_last._rank", F.col("_slice") / F.lit(float(SLICES)), F.lit(1.0)).alias("_cut"),
        (F.col("_gap") - F.coalesce("_last._upto", "_before", "_all")).alias("_left"), "_misfit")


def copies_per_document(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES,
                        seed: str = "mix", length_power: float = LENGTH_POWER) -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken: how often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns pass through, but for any of those five names, which are
    replaced. Null and empty texts have size 0 and no effect on the words taken. Rows that agree in doc_id and text
    share one draw and are taken together. An empty table gives an empty result. Within a source, no document is taken
    more than once more often than another. With ``length_power`` 0 all its documents are equally likely.

    When no document fits any more, one that is too large is added if that brings its source nearer to the target. So a
    source misses its target by at most half of the smallest document that it could still take.
    """
    drawn = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("_row"), "source", word_count(F.col("text")).alias("size"),
                        _draw(seed, F.col("doc_id"), F.col("text")).alias("_u")).withColumn("class", _length_class(F.col("size")))
    narrow = stored(drawn.groupBy("source", "class", "_u").agg(F.sum("size").alias("size")), "mix-sizes")
    words = stored(narrow.groupBy("source", "class").agg(F.sum("size").alias("words")), "mix-classes")
    sources = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    part = F.greatest(rate - F.col("_whole"), F.lit(0.0))
    sources = stored(sources.withColumn("_whole", F.floor(rate + F.lit(1e-9))).withColumn("_gap", part * F.col("source_size"))
                     .withColumnRenamed("source", "_source"), "mix-sources")
    classes = stored(_inclusion(words.where("words > 0").join(sources, F.col("source").eqNullSafe(F.col("_source"))), length_power)
                     .select(F.col("source").alias("_source"), "position", F.col("class").alias("_class"), "words", "_certain", "_chance", "_odds"),
                     "mix-chances")
    same_class = F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class"))

    draws = stored(narrow.join(classes.where("_odds is not null"), same_class).select("position", _rank().alias("_rank"), "size"), "mix-ranks")
    start = classes.groupBy("position").agg(F.lit(-1.0).alias("_after"), F.sum(F.col("_chance") * F.col("words")).alias("_gap"))
    passes = [stored(_down_to_misfit(draws.join(start, "position")), "mix-cuts")]
    while not (stopped := passes[-1].where("_misfit is not null and _left >= 1")).isEmpty():
        behind = stopped.select("position", F.col("_misfit").alias("_after"), F.col("_left").alias("_gap"))
        ahead = draws.join(behind, "position").where("_rank > _after and size <= _gap")
        passes.append(stored(_down_to_misfit(ahead), "mix-cuts"))

    # All ranks up to the first cut are taken; those taken behind it hold fewer words than the first one passed over.
    every = reduce(DataFrame.unionByName, passes)
    cuts = stored(every.groupBy("position").agg(F.max(F.when(F.col("_after") < 0, F.col("_cut"))).alias("_cut"), F.min("_left").alias("_left")), "mix-cuts")
    later = stored(draws.join(every.where("_after >= 0").select("position", "_after", "_gap", "_cut"), "position")
                   .where("_rank > _after and _rank <= _cut and size <= _gap").select("position", "_rank"), "mix-later")
    closing = (draws.join(cuts, "position").where("_rank > _cut and size < 2 * _left").join(later, ["position", "_rank"], "left_anti")
               .groupBy("position").agg(F.min(F.struct("size", "_rank")).alias("_best")).select("position", F.col("_best._rank").alias("_rank")))
    later = stored(later.union(closing).distinct().select(F.col("position").alias("_position"), F.col("_rank").alias("_later")), "mix-later")
    plan = stored(classes.join(cuts, "position", "left").select("_source", "_class", "_certain", "_odds", "_cut"), "mix-plan")
    targets = sources.select(F.col("_source").alias("_of"), "position", "source_size", "target", "_whole")
    sampled = F.coalesce(_rank() <= F.col("_cut"), F.lit(False)) | F.col("_later").isNotNull()
    return (drawn.join(targets, F.col("source").eqNullSafe(F.col("_of")), "left").join(plan, same_class, "left")
            .join(later, (F.col("position") == F.col("_position")) & (_rank() == F.col("_later")), "left")
            .withColumn("copies", (F.coalesce("_certain", "_whole") + sampled.cast("int")).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*[F.col(f"_row.{quoted(c)}") for c in docs.columns if c not in MADE], *MADE))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``."""
    packed = docs.select("doc_id", "text", "source", F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"))
    return (copies_per_document(packed, **options).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select("row.*"))
