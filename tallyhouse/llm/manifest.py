"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Every row is a leaf. Leaves of a language stand in order of doc_id and are hashed in twos, level by level, down to one
subroot; the subroots, in order of language, are hashed to the root in the same way. What is stored are records from a
digest to the digests below it, so equal content is stored once and anyone who trusts the root can check a path.

Records of eight levels form a segment, found by its own digest. A request for a leaf descends from the root by the
digits of the leaf's rank in base 256, one segment for each, notes the children that it passes by, and reverses them to a
proof that leads from the leaf upwards. Requests with the same leading digits share that part of the way, so no segment
is read once per leaf, and rounds grow with the logarithm of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import arrow_batch, stored
from tallyhouse.operators.keys import dense_number

LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"  # how a step of a proof is written: no sibling, or one on that side
RECORDS = "array<struct<digest: binary, children: array<binary>>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over all values, each with its length in bytes before it, and a dash for null."""
    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(written, columns)).cast("binary"), 256))


def parent(children: list[bytes]) -> bytes:
    """Digest over the hexadecimal digests of one or two children."""
    return hashlib.sha256("".join(c.hex() for c in children).encode()).digest()


def siblings(steps: bytes) -> list[bytes]:
    """The digests of a proof, from the leaf upwards."""
    found, at = [], 0
    while at < len(steps):
        alone = steps[at:at + 1] == ALONE
        if not alone:
            found.append(steps[at + 1:at + 33])
        at += 1 if alone else 33
    return found


def folded(leaf: bytes, steps: bytes) -> bytes:
    """The root that a leaf and a proof lead to."""
    at = 0
    while at < len(steps):
        side, other = steps[at:at + 1], steps[at + 1:at + 33]
        leaf = parent([leaf] if side == ALONE else [other, leaf] if side == LEFT else [leaf, other])
        at += 1 if side == ALONE else 33
    return leaf


def descended(root: bytes, records: dict[bytes, list[bytes]], digit: int, levels: int) -> tuple[bytes, bytes]:
    """The digest at place ``digit`` below ``root``, and the steps back up from there."""
    steps = []
    for level in range(levels - 1, -1, -1):
        children, turn = records[root], digit >> level & 1
        steps.append(ALONE if len(children) == 1 else LEFT + children[0] if turn else RIGHT + children[1])
        root = children[turn]
    return root, b"".join(reversed(steps))


@dataclass
class Trees:
    """``roots`` has tree and digest; ``segments`` the records of eight levels each, from the leaves upwards."""

    roots: DataFrame
    segments: list[DataFrame]


def grown(nodes: DataFrame) -> Trees:
    """Hash the nodes of each tree to one root. ``nodes`` has tree, size (the tree's number of leaves), rank and digest."""
    schema = pa.schema([("tree", pa.int64()), ("size", pa.int64()), ("rank", pa.int64()), ("digest", pa.binary()), ("levels", pa.int32()),
                        ("records", pa.list_(pa.struct([("digest", pa.binary()), ("children", pa.list_(pa.binary()))])))])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, size, rank, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                level, records = [leaf["digest"] for leaf in leaves], []
                levels = min(LEVELS, (size - 1).bit_length())
                for _ in range(levels):
                    pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
                    level = [parent(pair) for pair in pairs]
                    records += [{"digest": d, "children": pair} for d, pair in zip(level, pairs)]
                yield arrow_batch(schema, tree=[tree], size=[-(-size >> LEVELS)], rank=[rank], digest=level, levels=[levels], records=[records])

    segments = []
    while not segments or not nodes.where("size > 1").isEmpty():
        # A group is never above 256 nodes.
        together = (nodes.groupBy("tree", "size", F.shiftright("rank", LEVELS).alias("rank"))
                    .agg(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))).alias("leaves")))
        segments.append(stored(together.mapInArrow(hashed, f"tree long, size long, rank long, digest binary, levels int, records {RECORDS}"), "manifest"))
        nodes = segments[-1].select("tree", "size", "rank", "digest")
    return Trees(nodes.select("tree", "digest"), segments)


def _ways(above: DataFrame, trees: Trees, asked: DataFrame) -> DataFrame:
    """The way to each asked leaf: tree, rank, digest and steps, by descending one segment after the other.

    ``above`` has tree, digest (its root) and steps (from there on upwards), ``asked`` tree and rank.
    """
    schema = pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("digest", pa.binary()), ("steps", pa.binary())])

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, place, digest, steps, digits, levels, records in zip(*(c.to_pylist() for c in batch.columns)):
                below = {r["digest"]: r["children"] for r in records}
                found = [descended(digest, below, digit, levels) for digit in digits]
                yield arrow_batch(schema, tree=[tree] * len(digits), rank=[(place << LEVELS) + d for d in digits],
                                  digest=[d for d, _ in found], steps=[own + steps for _, own in found])

    ways = above.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "steps")
    for height in range(len(trees.segments) - 1, -1, -1):
        place = F.shiftright("rank", LEVELS * height)
        digits = (asked.select("tree", F.shiftright(place, LEVELS).alias("rank"), place.bitwiseAND((1 << LEVELS) - 1).alias("digit"))
                  .groupBy("tree", "rank").agg(F.collect_set("digit").alias("digits")))
        known = trees.segments[height].select("digest", "levels", "records").dropDuplicates(["digest"])
        ways = (ways.join(digits, ["tree", "rank"]).join(known, "digest").select("tree", "rank", "digest", "steps", "digits", "levels", "records")
                .mapInArrow(descend, "tree long, rank long, digest binary, steps binary"))
    return ways


def audited(docs: DataFrame, presented: str | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against its root.

    ``docs`` has the columns of FIELDS; others are ignored. ``presented`` may name a struct column with the same fields
    as somebody shows them now; without it, rows are checked as they are. Columns: doc_id, leaf, subroot, root,
    proof_sha256 (over all siblings from the leaf to the root), folded_root (what the presented row and the proof lead
    to) and verified (whether that is the root). Digests are in lower-case hexadecimal.

    Null values have a digest of their own kind, null languages and ids come first, repeated rows are leaves of their
    own, and an empty table gives an empty result.
    """
    shown = [F.col(f"{presented}.{c}" if presented else c) for c in FIELDS]
    leaves = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), row_digest([F.col(c) for c in FIELDS]).alias("leaf"),
                         row_digest(shown).alias("shown"))
    # Texts are read and hashed once; only digests are sorted.
    placed = stored(dense_number(stored(leaves, "manifest-digests"), ["lang", "doc_id", "leaf", "shown"], name="place"), "manifest-leaves")
    langs = placed.groupBy("lang").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    langs = stored(dense_number(langs, ["lang"], name="tree").withColumnRenamed("lang", "own"), "manifest-languages")
    placed = placed.join(langs, F.col("lang").eqNullSafe(F.col("own"))).withColumn("rank", F.col("place") - F.col("first"))

    parts = grown(placed.select("tree", "size", "rank", F.col("leaf").alias("digest")))
    subroots = parts.roots.select(F.lit(0).cast("long").alias("tree"), F.lit(langs.count()).cast("long").alias("size"),
                                  (F.col("tree") - 1).alias("rank"), "digest")
    whole = grown(subroots)
    top = whole.roots.select("tree", "digest", F.lit(b"").alias("steps"))
    above = stored(_ways(top, whole, subroots.select("tree", "rank"))
                   .select((F.col("rank") + 1).alias("tree"), "digest", "steps"), "manifest-subroots")
    ways = _ways(above, parts, placed.select("tree", "rank")).select("tree", "rank", "steps")
    roots = above.select("tree", F.col("digest").alias("subroot")).crossJoin(F.broadcast(top.select(F.col("digest").alias("root"))))
    claims = placed.select("doc_id", "tree", "rank", "leaf", "shown").join(ways, ["tree", "rank"]).join(roots, "tree")
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                        ("verified", pa.bool_())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, leaf, shown, steps, subroot, root = (c.to_pylist() for c in batch.columns)
            reached = [folded(own, way) for own, way in zip(shown, steps)]
            yield arrow_batch(schema, doc_id=doc_id, leaf=[x.hex() for x in leaf], subroot=[x.hex() for x in subroot], root=[x.hex() for x in root],
                              proof_sha256=[parent(siblings(way)).hex() for way in steps], folded_root=[x.hex() for x in reached],
                              verified=[a == b for a, b in zip(reached, root)])

    return claims.select("doc_id", "leaf", "shown", "steps", "subroot", "root").mapInArrow(
        check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
