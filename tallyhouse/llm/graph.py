"""Connected components of a distributed graph, and groups of rows inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored

#: Members that all blocks of a large group share.
PIVOTS = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Columns a and b, two long ids -> node and component, the smallest id in reach, for each node with a link.

    Each round hangs all neighbours of a node on the smallest of them, first the larger and then the smaller ones, until
    every node hangs on its component's smallest. No list of neighbours is ever gathered: a node with very many links
    only enters minima and joins against stored tables, which adaptive execution can split.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = pairs.union(pairs.select("b", "a"))
        near = stored(both.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("links")), "links")
        least = near.select("a", F.least("low", "a").alias("least"))
        # Done when each node has only larger neighbours, or a single one that is smaller.
        if near.where("low < a and links > 1").isEmpty():
            return least.select(F.col("a").alias("node"), F.col("least").alias("component"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "links")
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(small.union(least).distinct(), "links")


def links_within(members: DataFrame, group: str, weight: str, most: int, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links a and b that join the members of each group as far as ``search`` finds them alike, directly or over others.

    ``members`` has the long ids ``group`` and node, a ``weight``, and any other columns. ``search`` gets them with two
    more, tile and pivot. It compares the members of each tile and returns a, b and ``group``, as :func:`cluster_links`.

    Groups with a summed ``weight`` over ``most`` are split into blocks. First each block is searched by itself, together
    with a few pivots that all blocks of its group share. What hangs on the same pivot is joined already. Only the rest
    then meets all other blocks, so a group of near copies costs little more than its size.
    """
    split = members.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(most)).cast("int").alias("_blocks")).where("_blocks > 1")
    split = stored(split, "blocks")
    if split.isEmpty():
        return search(members.withColumn("tile", F.col(group)).withColumn("pivot", F.lit(0))).select("a", "b")

    drawn = [F.min(F.struct(F.xxhash64(F.lit(i), "node").alias("draw"), "node"))["node"] for i in range(PIVOTS)]
    split = stored(members.select(group, "node").join(split, group).groupBy(group)
                   .agg(F.first("_blocks").alias("_blocks"), F.array_distinct(F.array(*drawn)).alias("_pivots")), "pivots")
    place = F.coalesce(F.array_position("_pivots", F.col("node")), F.lit(0)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.coalesce("_blocks", F.lit(1))).cast("int")
    blocks = F.when(F.col("pivot") <= PIVOTS, F.sequence(F.lit(0), F.col("_blocks") - 1)).otherwise(F.array(own))
    dealt = (members.join(split, group, "left").withColumn("pivot", F.when(place > 0, place).otherwise(F.lit(PIVOTS + 1)))
             .withColumn("_block", F.explode(blocks)).withColumn("tile", F.xxhash64(group, "_block")))
    links = stored(search(dealt.drop("_blocks", "_pivots", "_block")), "block-links")

    on_pivot = links.join(split, group).where(F.array_contains("_pivots", F.col("b"))).groupBy(group, "b").count()
    lead = stored(on_pivot.groupBy(group).agg(F.max_by("b", F.struct("count", "b")).alias("_lead")), "leads")
    joined = links.join(lead, group).where("b = _lead").select(group, F.col("a").alias("node")).union(lead).distinct()
    marked = (members.join(split.select(group), group, "left_semi").join(stored(joined.withColumn("_joined", F.lit(True)), "joined"), [group, "node"], "left")
              .withColumn("_joined", F.coalesce("_joined", F.lit(False))))

    def count(which: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(which, F.col(weight))), F.lit(0)) / F.lit(most)).cast("int")

    left = stored(marked.groupBy(group).agg(count(~F.col("_joined")).alias("_rest"), count(F.col("_joined")).alias("_done")).where("_rest > 0"), "blocks")
    number = F.xxhash64(F.lit("rest"), "node")
    block = F.when(F.col("_joined"), F.col("_rest") + F.pmod(number, F.greatest("_done", F.lit(1)))).otherwise(F.pmod(number, F.col("_rest")))
    others = F.sequence(F.lit(0), F.col("_rest") - 1 + F.when(F.col("_joined"), F.lit(0)).otherwise(F.col("_done")))
    again = (marked.join(left, group).withColumn("_block", block.cast("int")).withColumn("_other", F.explode(others))
             .withColumn("tile", F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other"))).withColumn("pivot", F.lit(0)))
    return links.select("a", "b").union(search(again.drop("_joined", "_rest", "_done", "_block", "_other")).select("a", "b"))


def tiles(members: DataFrame, group: str, node: str, weight: str, most: int) -> DataFrame:
    """Split groups whose summed ``weight`` is over ``most`` into blocks, and pair up the blocks.

    Adds tile, the row's own block, and the tile's first_block and last_block. Every two members of a group meet in
    exactly one tile if their blocks differ, and in the tile of their block alone if not. A tile holds about twice
    ``most``.
    """
    blocks = stored(members.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(most)).cast("int").alias("_blocks")).where("_blocks > 1"), "blocks")
    split = members.join(blocks, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    split = split.withColumn("block", F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int"))
    split = split.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    split = split.withColumn("first_block", F.least("block", "_other")).withColumn("last_block", F.greatest("block", "_other"))
    return split.withColumn("tile", F.xxhash64(group, "first_block", "last_block")).drop("_blocks", "_other")


def gathered(rows: DataFrame, key: str) -> DataFrame:
    """Rows of a key together and in order, for :func:`groups`."""
    return rows.repartition(key).sortWithinPartitions(key)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as a table, from batches in which they stand together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if waiting and waiting[-1].column(waiting[-1].schema.get_field_index(key))[-1].as_py() != keys[a]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)


class Clusters:
    """Labels of a small set of items that are joined step by step."""

    def __init__(self, count: int):
        self.label = np.arange(count)
        self.count = count

    def join(self, item: int, others: np.ndarray) -> None:
        labels = np.unique(self.label[others])
        labels = labels[labels != self.label[item]]
        if labels.size:
            self.count -= labels.size
            self.label[np.isin(self.label, labels)] = self.label[item]


def cluster_links(table: pa.Table, group: str, label: np.ndarray) -> pa.RecordBatch:
    """A link from each row of a tile to the first of its cluster, in the order of pivot and node."""
    node = table["node"].to_numpy()
    order = np.lexsort((node, table["pivot"].to_numpy(), label))
    new = np.diff(label[order], prepend=-1) != 0
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    linked = node[order] != node[first]
    return pa.RecordBatch.from_arrays([pa.array(node[order][linked]), pa.array(node[first][linked]),
                                       pa.array(table[group].to_numpy()[order][linked])], names=["a", "b", group])
