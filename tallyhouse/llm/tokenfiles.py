"""Files of token ids in fixed-width bits.

Layout, all numbers little-endian: ``TOKBITS1``; then blocks of BLOCK ids, each id in ``bits`` bits, lowest bit first,
every block padded to whole bytes; then the index: for each document its id, whether that is null, and its number of
ids; then for each block its place in the file; then six 8-byte numbers: bits, ids per block, documents, blocks, ids,
and the place of the index. A reader gets any id range by reading only its blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.files import new_file, one_task_each, opened, this_part, written
from tallyhouse.llm.tables import arrow_batch, slices, stored, texts_of
from tallyhouse.llm.tokens import encoder
from tallyhouse.session import work_dir

MAGIC = b"TOKBITS1"
BLOCK = 1 << 16
READ_BLOCKS = 16


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, one after the other in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    wide = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(wide, axis=1, bitorder="little")[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class Writer:
    """Writes documents one after the other into an open file."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.docs: list[tuple[int, bool, int]] = []
        self.blocks: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.ids = 0
        self.at = out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id or 0, doc_id is None, ids.size))
        self.waiting.append(ids)
        self.n_waiting += ids.size
        self.ids += ids.size
        if self.n_waiting >= BLOCK:
            self._write(BLOCK)

    def _write(self, least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        stop = ids.size // BLOCK * BLOCK if least == BLOCK else ids.size
        for a in range(0, stop, BLOCK):
            self.blocks.append(self.at)
            self.at += self.out.write(pack_bits(ids[a:min(a + BLOCK, stop)], self.bits))
        self.waiting, self.n_waiting = [ids[stop:]], ids.size - stop

    def close(self) -> None:
        self._write(1)
        doc_id, null, size = (np.array([d[i] for d in self.docs]) for i in range(3))
        for column, kind in ((doc_id, "<i8"), (null, "u1"), (size, "<i8"), (np.array(self.blocks), "<i8")):
            self.out.write(column.astype(kind).tobytes())
        self.out.write(np.array([self.bits, BLOCK, len(self.docs), len(self.blocks), self.ids, self.at], "<i8").tobytes())


class Reader:
    """Index of a file, and any range of its ids."""

    def __init__(self, file):
        self.file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a file of token ids")
        tail = np.frombuffer(file.read_at(48, file.size() - 48), "<i8").tolist()
        self.bits, self.block, docs, blocks, self.ids, place = tail
        index = file.read_at(file.size() - 48 - place, place)
        self.doc_ids = np.frombuffer(index, "<i8", docs)
        self.null = np.frombuffer(index, "u1", docs, 8 * docs).astype(bool)
        self.sizes = np.frombuffer(index, "<i8", docs, 9 * docs)
        self.places = np.append(np.frombuffer(index, "<i8", blocks, 17 * docs), place)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``, counted over the whole file."""
        if stop <= start:
            return np.zeros(0, "<u4")
        a, b = start // self.block, (stop - 1) // self.block + 1
        data = self.file.read_at(int(self.places[b] - self.places[a]), int(self.places[a]))
        count = min(b * self.block, self.ids) - a * self.block
        return unpack_bits(data, self.bits, count)[start - a * self.block:stop - a * self.block]


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, to files in ascending order of doc_id.

    Uses doc_id and text and ignores other columns. Null ids come first; a null text is empty and gives the end id
    alone. Returns one row per file: part (files in order), path, documents, ids, and start (ids in files before it).
    """
    bits = max(1, int(max(encoder(vocabulary).size - 1, end_id)).bit_length())
    schema = pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, path = encoder(vocabulary).encode, new_file(folder, "tok")
        writer = None
        with written(path) as out:
            writer = Writer(out, bits)
            for batch in batches:
                for part in slices(batch, "text"):
                    for doc_id, text in zip(part.column(0).to_pylist(), texts_of(part, "text")):
                        writer.add(doc_id, np.append(encode(text), np.uint32(end_id)))
            writer.close()
        if writer.docs:
            yield arrow_batch(schema, part=[this_part()], path=[path], documents=[len(writer.docs)], ids=[writer.ids])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The second key splits a doc_id that very many rows share.
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "part int, path string, documents long, ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files that :func:`write_token_files` lists: doc_id, start, n_tokens, ids_crc32."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with opened(row["path"]) as file:
                    reader = Reader(file)
                    stops = np.cumsum(reader.sizes)
                    first = 0
                    while first < stops.size:  # some blocks' worth of documents at a time, or one longer document
                        start = int(stops[first] - reader.sizes[first])
                        last = max(first + 1, int(np.searchsorted(stops, start + READ_BLOCKS * BLOCK, side="right")))
                        ids = reader.read(start, int(stops[last - 1]))
                        ends = (stops[first:last] - start).tolist()
                        crc = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
                        sizes = reader.sizes[first:last]
                        yield arrow_batch(schema, doc_id=pa.array(reader.doc_ids[first:last], mask=reader.null[first:last]),
                                          start=row["start"] + stops[first:last] - sizes, n_tokens=sizes, ids_crc32=crc)
                        first = last

    return one_task_each(files, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Write token files into the shared folder and read every document back from them."""
    return read_token_files(write_token_files(docs, vocabulary, end_id, work_dir(spark, "tokens")))
