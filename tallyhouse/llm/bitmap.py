"""A set of keys as a bitmap that tasks can ask: keys of the set are always found, and few others are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.graph import gathered, groups

BITS_PER_KEY = 32
LEAST_BITS, MOST_BITS = 16, 30
PART_BITS = 16


class Bitmap:
    """One bit per hash of a key.

    The size grows with the number of keys up to 2 ** MOST_BITS bits (128 MB), the most that is ever sent to a task.
    Beyond some hundred million keys more and more others are found as well, so callers must check what is found.
    """

    def __init__(self, bits: int, shared: Broadcast):
        self.bits = bits
        self.shared = shared

    @classmethod
    def of(cls, keys: DataFrame, key: Column) -> Bitmap:
        """Of all values of ``key``, a 64-bit hash."""
        bits = min(MOST_BITS, max(LEAST_BITS, (BITS_PER_KEY * keys.count()).bit_length()))
        place = key.bitwiseAND(F.lit((1 << bits) - 1))

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in groups(batches, "part"):
                part = np.zeros(1 << PART_BITS, bool)
                part[table["place"].to_numpy() & ((1 << PART_BITS) - 1)] = True
                yield pa.RecordBatch.from_arrays([table["part"].combine_chunks()[:1], pa.array([np.packbits(part).tobytes()])], names=["part", "bytes"])

        places = keys.select(place.alias("place")).distinct().withColumn("part", F.shiftright("place", PART_BITS))
        parts = gathered(places, "part").mapInArrow(fill, "part long, bytes binary").toArrow()
        filled = np.zeros((1 << bits - PART_BITS, 1 << PART_BITS - 3), np.uint8)
        for number, data in zip(parts["part"].to_pylist(), parts["bytes"]):
            filled[number] = np.frombuffer(data.as_buffer(), np.uint8)
        return cls(bits, keys.sparkSession.sparkContext.broadcast(filled.ravel()))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether its bit is set; to be called in tasks."""
        place = hashes & ((1 << self.bits) - 1)
        return (self.shared.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
