"""Aggregate reports: scores gate, approximate statistics of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group of candidate models is accurate when its best score is strictly above this.
ACCURACY_THRESHOLD = 8


def best_score_gate(scores: DataFrame, threshold: int = ACCURACY_THRESHOLD) -> DataFrame:
    """Per group the best non-null score, labelled ``accurate`` when strictly above ``threshold``."""
    best = scores.groupBy("group_id").agg(F.max("score").alias("best_score"))
    label = F.when(F.col("best_score") > threshold, F.lit("accurate")).otherwise(F.lit("inaccurate"))
    return best.select("group_id", "best_score", label.alias("label"))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key`` with HyperLogLog++ (relative error ``rsd``).

    Sketches merge map-side, so a hot value or key costs one sketch, not its rows.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``: returned values occur in the data and
    their rank is within ``n / accuracy`` of the exact one."""
    probs = list(quantiles.values())
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q"))
    value_type = df.schema[value].dataType.simpleString()
    return agg.select(key, *[F.col("_q")[i].cast(value_type).alias(name) for i, name in enumerate(quantiles)])


def top_counts(df: DataFrame, key: str, k: int, name: str = "count") -> DataFrame:
    """The ``k`` keys with the most rows and their counts (ties by smaller key).

    Counting is a grouped aggregate with map-side partial counts, so a key on a
    third of all rows is summed in every task before the shuffle; the top-k
    step keeps only ``k`` rows per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(key)).limit(k)
