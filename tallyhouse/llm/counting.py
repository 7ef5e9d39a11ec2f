"""Token counts of whole texts by the whole-token shortcut.

Most pieces that a byte-level vocabulary splits a text into are vocabulary strings themselves. Once per job, every
vocabulary string is encoded alone; those that give one token form the set of proven strings. In a text, a piece from
that set counts as one token by a set lookup, and only the others are merged, each distinct one once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import arrow_batch, slices, texts_of
from tallyhouse.llm.tokens import encoder, has_rare

#: The split of byte-level vocabularies, in the standard library's syntax; right for texts without rare characters.
PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]++| ?\d++| ?(?:[^\s\w]|_)++|\s++\Z|\s+(?!\S)|\s")
MOST_KNOWN = 200_000


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that are one piece and encode alone as one token."""
    library = encoder(path).library
    strings = [library.decode([i], skip_special_tokens=False) for i in range(library.get_vocab_size())]
    strings = [s for s in strings if "�" not in s and not has_rare(s) and PIECE.fullmatch(s)]
    found = library.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, found) if len(e.ids) == 1)


class Counter:
    """Counts tokens of texts; ``whole`` is the set of proven strings."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.encoder, self.whole = encoder(path), whole
        self.more: dict[str, int] = {}

    def count(self, text: str) -> int:
        if has_rare(text):
            return self.encoder.encode(text).size
        parts = self.encoder.special_in.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        pieces = PIECE.findall(text)
        rest = [*filterfalse(self.whole.__contains__, pieces)]
        new = [*set(rest).difference(self.more)]
        if new:
            if len(self.more) > MOST_KNOWN:
                self.more.clear()
                new = [*set(rest)]
            self.more.update((piece, self.encoder.fast.encode_to_numpy(piece, disallowed_special=()).size - 1) for piece in new)
        return len(pieces) + sum(map(self.more.__getitem__, rest))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) of every row of ``docs``.

    Uses doc_id and text and ignores other columns. A null text counts as empty: 0 bytes, 0 tokens. Repeated rows give
    repeated results. ``vocabulary`` is the path of a byte-level vocabulary file, readable on every executor.
    """
    proven = docs.sparkSession.sparkContext.broadcast(whole_tokens(vocabulary))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary, proven.value)
        for batch in batches:
            for part in slices(batch, "text"):
                yield arrow_batch(schema, doc_id=part.column(0), n_bytes=part.column(2),
                                  n_tokens=[counter.count(text) for text in texts_of(part, "text")])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), size)
    return (rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
