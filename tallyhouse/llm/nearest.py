"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of hash bits and keeps the strings sorted, so the vectors that share a prefix
with a query stand together. A search descends each tree to the longest prefix that the query shares with any vector,
then ascends all trees together, one bit at a time, until the shared prefixes hold enough candidates, which are then
compared exactly. Trees differ in their random directions.

Vectors and queries are dealt into blocks; every block of queries searches every block of vectors, and the best of all
blocks are kept. The inner product is searched as an angle: vectors get one more component that makes them equally long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.graph import gathered, groups
from tallyhouse.llm.tables import arrow_batch, stored
from tallyhouse.llm.vectors import hash_strings, is_valid, matrix

TREES = 64
BITS = 32
#: Candidates to reach, with repeats between trees, as a share of the vectors searched.
CANDIDATES = 1.25
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096


class PrefixForest:
    """Sorted hash strings of the rows of a matrix, in several trees."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.center, self.trees, self.bits = rows.mean(0), trees, bits
        length = np.sqrt((rows * rows).sum(1))
        longest = length.max()
        self.extra = np.sqrt(np.maximum(longest**2 - length**2, 0))
        strings = self._strings(rows, self.extra)
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def _strings(self, rows: np.ndarray, extra: np.ndarray) -> list[np.ndarray]:
        placed = np.column_stack([rows - self.center, extra - self.extra.mean()])
        return [hash_strings(placed, tree, self.bits) for tree in range(self.trees)]

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query a mask of the rows that share the longest prefixes with it, at least ``least`` with repeats."""
        strings = self._strings(queries, np.zeros(len(queries)))
        count = len(self.extra)
        low, high = (np.zeros((self.trees, len(queries)), np.int64) for _ in range(2))
        done = np.zeros(len(queries), bool)
        for shared in range(self.bits, -1, -1):  # ascend all trees together
            left = np.flatnonzero(~done)
            if not left.size:
                break
            rest = np.uint64((1 << (self.bits - shared)) - 1)
            for tree in range(self.trees):
                own = strings[tree][left]
                low[tree, left] = np.searchsorted(self.sorted[tree], own & ~rest, side="left")
                high[tree, left] = np.searchsorted(self.sorted[tree], own | rest, side="right")
            done[left] = (high - low)[:, left].sum(0) >= least
        for query in range(len(queries)):
            mask = np.zeros(count, bool)
            for tree in range(self.trees):
                mask[self.order[tree][low[tree, query]:high[tree, query]]] = True
            yield mask


def best(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the rows and inner products of its ``count`` best candidates, ties to the smaller id."""
    forest = PrefixForest(rows)
    for query, own, mask in zip(queries, query_ids, forest.candidates(queries, int(CANDIDATES * len(rows)) + count)):
        found = np.flatnonzero(mask & (ids != own))
        rough = rows[found] @ query
        if found.size > count:  # keep all that could tie with the last place, whatever the rounding
            last = np.partition(rough, -count)[-count]
            found = found[rough >= last - 1e-9 * max(1.0, abs(last))]
        exact = (rows[found] * query).sum(1)
        order = np.lexsort((ids[found], -exact))[:count]
        yield found[order], exact[order]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: the ``count`` vectors with the largest inner product found for each query.

    Both tables have vec_id and embedding; other columns are ignored. A query is not compared with rows of its own id.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows without an id or with
    another number of components than the query. Repeated rows count once.
    """
    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
        return rows.where(is_valid(F.col("vector")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id", "vector"])

    rows, asked = stored(valid(vectors), "searched"), stored(valid(queries), "queries")
    row_blocks, query_blocks = rows.count() // BLOCK_VECTORS + 1, asked.count() // BLOCK_QUERIES + 1

    def dealt(table: DataFrame, own: int, others: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        table = table.select("*", block.alias("own"), other.alias("other"), F.lit(is_query).alias("is_query"))
        pair = ("other", "own") if is_query else ("own", "other")
        return table.select(F.xxhash64(F.size("vector"), *[F.col(c).cast("long") for c in pair]).alias("tile"), "is_query", "vec_id", "vector")

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "tile"):
            is_query = table["is_query"].to_numpy()
            ids, points = table["vec_id"].to_numpy(), matrix(table["vector"])
            if is_query.all() or not is_query.any():
                continue
            own, asking = ids[~is_query], ids[is_query]
            found, scores = zip(*best(points[~is_query], own, points[is_query], asking, count))
            query = np.repeat(asking, [rows.size for rows in found])
            yield arrow_batch(schema, query_id=query, vec_id=own[np.concatenate(found)], score=np.concatenate(scores))

    both = dealt(rows, row_blocks, query_blocks, False).union(dealt(asked, query_blocks, row_blocks, True))
    found = gathered(both, "tile").mapInArrow(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
