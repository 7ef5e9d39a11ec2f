"""Packing documents into as few fixed-length token sequences as possible, by bulk-synchronous best fit.

Documents and gaps are kept in order of length as runs: all pieces of one length are a run, and so are all sequences
with the same gap. Going from the longest pieces to the shortest, a run of pieces is matched with the smallest gap that
holds it, the pieces of a run share out the gaps by their rank, the gaps are updated, and the sweep repeats until the
run is placed; what fits nowhere opens new sequences. There are at most as many lengths as a sequence has tokens, so
the sweep sees a table of bounded size at any number of documents. The documents themselves stay distributed: each
finds its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import arrow_batch, slices, stored, texts_of
from tallyhouse.llm.tokens import encoder

RANKED_TOGETHER = 20_000
RANK_BITS = 44


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every document's ids and an end id, cut only where they are longer than ``capacity``.

    The first piece of a cut document takes the odd length and all others are full. Null and empty texts give the end
    id alone. Columns: doc_id, piece, start, length, ids_crc32, and with ``keep_ids`` also ids, an array.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), texts_of(part, "text")):
                    ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                    first = (ids.size - 1) % capacity + 1
                    stops = range(first, ids.size + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - capacity) if piece else 0
                        own = ids[start:stop]
                        rows.append((doc_id, piece, start, own.size, zlib.crc32(own), *[own.astype(np.int32)] * keep_ids))
                yield arrow_batch(schema, **dict(zip(schema.names, zip(*rows))))

    declared = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, declared)


@dataclass
class Placement:
    """For pieces keyed by length and rank: from ``keys[i]`` on, ``each[i]`` pieces go into each sequence from ``first[i]``."""

    keys: np.ndarray
    first: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << RANK_BITS) + rank
        run = np.searchsorted(self.keys, key, side="right") - 1
        nth = key - self.keys[run]
        return self.first[run] + nth // self.each[run], self.offset[run] + nth % self.each[run] * length


def best_fit(counts: dict[int, int], capacity: int) -> Placement:
    """Place ``counts[length]`` pieces of every length into sequences of ``capacity``."""
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    placed, opened = [], 0

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            taken = min(left, each * count)
            full, some = divmod(taken, each)
            placed.append(((length << RANK_BITS) + rank, first, each, capacity - gap))
            add(gap - each * length, first, full)
            add(gap - some * length, first + full, 1 if some else 0)
            add(gap, first + full + bool(some), count - full - bool(some))
            rank, left = rank + taken, left - taken
    columns = np.array(sorted(placed), np.int64).reshape(-1, 4).T
    return Placement(*columns)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The pieces of :func:`token_pieces` with the sequence each goes into and its offset there.

    Uses doc_id and text and ignores other columns. Sequences are filled without gaps from offset 0 and hold at most
    ``capacity`` ids. Repeated rows are packed as often as they occur. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id, keep_ids), "pieces")
    by_length = pieces.groupBy("length").count().collect()  # one row per length: never more than capacity
    placement = best_fit({r["length"]: r["count"] for r in by_length}, capacity)
    parts = sum(r["count"] for r in by_length) // RANKED_TOGETHER + 1
    # A length may hold most pieces, so ranks are counted within parts of a length and shifted by the parts before.
    split = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    upto = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (split.groupBy("length", "_part").count()
              .select("length", "_part", F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("_before")))
    own = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (split.withColumn("_own", F.row_number().over(own)).join(before, ["length", "_part"])
              .withColumn("rank", F.col("_before") + F.col("_own") - 1).select(*pieces.columns, "rank"))

    def assign(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = placement.place(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    # Only lengths and ranks go through Python; the ids stay where they are.
    place = F.arrow_udf(assign, "sequence_id long, offset long")
    return ranked.withColumn("place", place("length", F.col("rank").cast("long"))).select(*pieces.columns, "place.sequence_id", "place.offset")
