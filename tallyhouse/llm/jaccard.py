"""N-gram Jaccard join: documents whose sets of five-word shingles overlap by at least 80 %.

Shingles are hashed into groups, and the number of a document's shingles in each group makes a point. The overlap of
two documents is at most the sum of the smaller coordinates, so an R-tree over the points, whose boxes keep the largest
coordinate and the sizes below them, finds all documents that may overlap enough. Those pairs are then verified on the
shingles themselves.

A search of every document against all others would not scale, so documents first meet only where they share one of
their rarest shingles: with all shingles in one fixed order, documents that overlap by 80 % share one among the first
20 % of each. Frequent shingles come last in that order. Which shingles count as frequent affects only the speed.

Documents with equal sets are one node throughout. A document's set travels once, to the documents it may match, and
groups too large for a task are split into blocks. Blocks share a few documents, and only what these do not join is compared
across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bitmap import Bitmap
from tallyhouse.llm.graph import Clusters, cluster_links, connected_components, gathered, groups, links_within
from tallyhouse.llm.tables import arrow_batch, quoted, slices, stored
from tallyhouse.llm.wordhash import NOT_BLANK, mixed, text_of, utf8, words

WORDS = 5
PERCENT = 80
FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
FREQUENT = 64
MOST_FREQUENT = 1_000_000
BUCKET_BYTES = 64_000_000
LIST_NODES = 4_096
TILE_SHINGLES = 2_000_000
FANOUT = 16


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes ordered by text, the text of each, and per text the size and a hash of the whole set.

    A text of fewer than five words has its whole sequence as one shingle, and one without words has none.
    """
    data, starts = utf8(column)
    at, hashes = words(data, starts, NOT_BLANK)
    text = text_of(starts, at)
    stop = np.searchsorted(text, text, side="right")
    begin = np.searchsorted(text, text, side="left")
    place = np.arange(at.size)
    total = np.zeros(at.size, np.uint64)
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        total += np.where(place + k < stop, padded[k:k + at.size], np.uint64(0)) * FACTORS[k]
    whole = (place + WORDS <= stop) | ((place == begin) & (stop - begin < WORDS))
    found, text = mixed(total[whole]), text[whole]
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(found.size, bool)
    new[1:] = (np.diff(text) > 0) | (found[1:] != found[:-1])
    found, text = found[new], text[new]
    size = np.bincount(text, minlength=len(column))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found ^ FACTORS[0]))])
    ends = np.cumsum(size)
    return found, text, size, mixed(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64)


def count_vector(found: np.ndarray) -> bytes:
    """Shingles per group, about four in each; the number of groups is a power of two and no count is over 254."""
    width = 1 << max(4, int(found.size // 4).bit_length())
    while (counts := np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width)).max() > 254:
        width *= 2
    return counts.astype(np.uint8).tobytes()


def needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least overlap that links sets of sizes a and b."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


class CountTree:
    """R-tree over count vectors of one width; boxes keep the largest coordinates and the range of sizes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points[:, :4].T, sizes))
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while self.levels[-1][0].shape[0] > FANOUT:
            top, low, high = self.levels[-1]
            cuts = np.arange(0, top.shape[0], FANOUT)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """All points whose overlap bound with ``point`` is enough for a link."""
        boxes = np.arange(self.levels[-1][0].shape[0])
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            boxes = boxes[boxes < top.shape[0]]
            boxes = boxes[(100 * high[boxes] >= PERCENT * size) & (PERCENT * low[boxes] <= 100 * size)]
            bound = np.minimum(top[boxes], point).sum(1, dtype=np.int64)
            boxes = boxes[bound >= needed(size, low[boxes])]
            if depth:
                boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return self.order[boxes]


def possible_clusters(sizes: np.ndarray, vectors: list[bytes]) -> np.ndarray:
    """A label for each set; those that may be similar by their count vectors, directly or over others, share it."""
    clusters = Clusters(sizes.size)
    widths = np.array([len(v) for v in vectors])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        others = np.flatnonzero((widths >= width) & (PERCENT * sizes <= 100 * sizes[own].max()))
        folded = [np.frombuffer(vectors[i], np.uint8).reshape(-1, width).sum(0, dtype=np.uint16) for i in others]
        tree = CountTree(np.stack(folded), sizes[others])
        row = dict(zip(others.tolist(), range(others.size)))
        for i in own.tolist():
            if clusters.count == 1:
                break
            clusters.join(i, others[tree.search(folded[row[i]], int(sizes[i]))])
    return clusters.label


def verified_clusters(sizes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """A label for each set; those with enough overlap, directly or over others, share it."""
    owner = np.repeat(np.arange(sizes.size), sizes)
    _, shingle, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    owners, stops = owner[order], np.cumsum(shared)
    ends = np.cumsum(sizes)
    clusters = Clusters(sizes.size)
    for i in range(sizes.size):
        if clusters.count == 1:
            break
        own = shingle[ends[i] - sizes[i]:ends[i]]
        own = own[shared[own] > 1]
        if own.size:
            overlap = np.bincount(np.concatenate([owners[a:b] for a, b in zip(stops[own] - shared[own], stops[own])]), minlength=sizes.size)
            clusters.join(i, np.flatnonzero(100 * overlap >= PERCENT * (sizes + sizes[i] - overlap)))
    return clusters.label


def _most_frequent(counted: DataFrame, times: str) -> DataFrame:
    """The rows with the largest counts, MOST_FREQUENT or somewhat fewer, by a limit taken from a histogram of the counts."""
    level = F.floor(F.log2(times) * 16)
    limit, total = None, 0
    for found, rows in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 1,024 levels
        total += rows
        if total > MOST_FREQUENT:
            break
        limit = found
    return counted.where(F.lit(False) if limit is None else level >= limit)


def _nodes(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, size of the set, a hash of it as node, and its count vector."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("size", pa.int64()), ("node", pa.int64()), ("vector", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, _, size, node = shingles(part.column(1))
                ends = np.cumsum(size)
                vectors = [count_vector(found[b - n:b]) if n else b"" for b, n in zip(ends, size)]
                yield arrow_batch(schema, doc_id=part.column(0), text_hash=part.column(2), size=size, node=node, vector=vectors)

    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(read, "doc_id long, text_hash long, size long, node long, vector binary")


def _frequent(docs: DataFrame, buckets: int) -> np.ndarray:
    """Keys of the most frequent shingles among those with an even hash, up to MOST_FREQUENT."""
    schema = pa.schema([("bucket", pa.int64()), ("hashes", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shingles(part.column(1))[0]
                key = np.sort(_key(found[found & np.uint64(1) == 0], buckets))
                bucket, cuts = np.unique(key >> np.uint64(32), return_index=True)
                low = key.astype(np.uint32)
                yield arrow_batch(schema, bucket=bucket.astype(np.int64), hashes=[low[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], key.size])])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "bucket"):
            low, times = np.unique(np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32), return_counts=True)
            often = times >= FREQUENT
            key = low[often].astype(np.int64) + (table["bucket"][0].as_py() << 32)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(times[often].astype(np.int64))], names=["key", "times"])

    counted = gathered(docs.mapInArrow(read, "bucket long, hashes binary"), "bucket").mapInArrow(count, "key long, times long")
    most = _most_frequent(stored(counted, "frequent"), "times")
    return np.sort(most.select("key").toArrow()["key"].to_numpy().astype(np.uint64))


def _key(found: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each shingle in the upper half of the bits and 32 other bits of its hash in the lower."""
    return ((found >> np.uint64(1)) % np.uint64(buckets) << np.uint64(32)) | (found >> np.uint64(32))


def _meetings(docs: DataFrame, copies: np.ndarray, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Lists of nodes that share one of their first shingles; equal lists once."""
    shared = docs.sparkSession.sparkContext.broadcast((copies, frequent))
    schema = pa.schema([("bucket", pa.int64()), ("found", pa.binary()), ("nodes", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies, frequent = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found, text, size, node = shingles(part.column(1))
                at = np.minimum(np.searchsorted(copies[0], node), copies.shape[1] - 1)
                known = copies[0][at] == node if copies.shape[1] else np.zeros(node.size, bool)
                first = ~known | (copies[1][at] == part.column(0).to_numpy()) if copies.shape[1] else ~known
                key = _key(found, buckets)
                late = (found & np.uint64(1) == 0) & np.isin(key, frequent)
                order = np.lexsort((found, late, text))
                ends = np.cumsum(size)
                rank = np.arange(found.size) - (ends - size)[text]
                chosen = order[(rank <= (size - -(-PERCENT * size // 100))[text]) & first[text]]
                chosen = chosen[np.argsort(key[chosen] >> np.uint64(32), kind="stable")]
                bucket, cuts = np.unique(key[chosen] >> np.uint64(32), return_index=True)
                ranges = list(zip(cuts, [*cuts[1:], chosen.size]))
                own, nodes = found[chosen], node[text[chosen]]
                yield arrow_batch(schema, bucket=bucket.astype(np.int64), found=[own[a:b].tobytes() for a, b in ranges],
                                  nodes=[nodes[a:b].tobytes() for a, b in ranges])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "bucket"):
            found, nodes = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("found", "nodes"))
            order = np.lexsort((nodes, found))
            found, nodes = found[order], nodes[order]
            new = np.ones(found.size, bool)
            new[1:] = (found[1:] != found[:-1]) | (nodes[1:] != nodes[:-1])
            found, nodes = found[new], nodes[new]
            cuts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
            sizes = np.diff(np.append(cuts, found.size))
            name = mixed(np.add.reduceat(mixed(nodes.view(np.uint64)), cuts)).view(np.int64) if cuts.size else cuts
            _, once = np.unique(name, return_index=True)
            shared = once[sizes[once] > 1]
            times = sizes[shared]
            row = np.arange(times.sum()) + np.repeat(cuts[shared] - np.cumsum(times) + times, times)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(name[shared], times)), pa.array(nodes[row])], names=["list", "node"])

    posted = gathered(docs.mapInArrow(read, "bucket long, found binary, nodes binary"), "bucket")
    return posted.mapInArrow(meet, "list long, node long").distinct()


def _sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """doc_id, node, size and shingles of the chosen documents, and of few others.

    The texts stay where they are: a bitmap of the chosen ids tells each task which texts to read.
    """
    marked = Bitmap.of(chosen, F.xxhash64("doc_id"))
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("size", pa.int64()), ("found", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.flatnonzero(marked.holds(batch.column(2).to_numpy()))
            for part in slices(batch.take(pa.array(wanted)), "text"):
                found, _, size, node = shingles(part.column(1))
                ends = np.cumsum(size)
                yield arrow_batch(schema, doc_id=part.column(0), node=node, size=size, found=[found[b - n:b].tobytes() for b, n in zip(ends, size)])

    return docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(read, "doc_id long, node long, size long, found binary")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every row of ``docs``.

    Uses doc_id and text and ignores other columns. Null and empty texts have no shingles and no links. Rows without a
    doc_id have no links either, and a null component. Repeated rows are linked like any equal texts.
    """
    return _grouped(docs).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, size and component_id for every row of ``docs``."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with_id = rows.where("doc_id is not null")
    nodes = stored(_nodes(rows), "sets")
    length = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 64 + length // BUCKET_BYTES
    full = nodes.where("size > 0 and doc_id is not null")
    by_node = stored(full.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
    # One document stands for each of the largest groups of copies; the others need not be posted at all.
    large = _most_frequent(by_node.where("copies > 1"), "copies").select("node", "doc_id").toArrow()
    copies = np.stack([large["node"].to_numpy(), large["doc_id"].to_numpy()])
    meetings = stored(_meetings(with_id, copies[:, np.argsort(copies[0])], _frequent(with_id, buckets), buckets), "meetings")

    wanted = stored(meetings.select("node").distinct().join(by_node, "node").select("node", "doc_id"), "meeting-sets")
    vectors = full.join(wanted, ["node", "doc_id"], "left_semi").dropDuplicates(["node"]).select("node", "size", "vector")
    vectors = stored(vectors, "vectors")

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "tile"):
            yield cluster_links(table, "list", possible_clusters(table["size"].to_numpy(), table["vector"].to_pylist()))

    def by_vectors(tiled: DataFrame) -> DataFrame:
        points = tiled.select("tile", "pivot", "list", "node").join(vectors, "node")
        return gathered(points, "tile").mapInArrow(bounded, "a long, b long, list long")

    families = connected_components(links_within(meetings.withColumn("one", F.lit(1)), "list", "one", LIST_NODES, by_vectors))
    chosen = stored(families.join(wanted, "node").select("doc_id", "node", F.col("component").alias("family")), "families")
    found = stored(_sets(with_id, chosen).join(chosen, ["doc_id", "node"]).dropDuplicates(["node"]), "family-sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "tile"):
            sets = [np.frombuffer(x, np.uint64) for x in table["found"].to_pylist()]
            yield cluster_links(table, "family", verified_clusters(table["size"].to_numpy(), sets))

    def by_shingles(tiled: DataFrame) -> DataFrame:
        return gathered(tiled.select("tile", "pivot", "family", "node", "size", "found"), "tile").mapInArrow(verify, "a long, b long, family long")

    linked = connected_components(links_within(found, "family", "size", TILE_SHINGLES, by_shingles))
    return with_components(nodes.select("doc_id", "text_hash", "size", "node"), by_node, linked)


def with_components(rows: DataFrame, by_node: DataFrame, linked: DataFrame) -> DataFrame:
    """Add component_id, the smallest doc_id over all nodes of a component; rows without a node there keep their own."""
    group = F.coalesce("component", "node")
    grouped = by_node.join(linked, "node", "left").select("node", "doc_id", group.alias("group"))
    least = stored(grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")), "components")
    by_doc = stored(grouped.join(least, "group").select("node", "component_id"), "node-components")
    found = F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
    return rows.join(by_doc, "node", "left").withColumn("component_id", F.coalesce(found, F.col("doc_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group those with its smallest doc_id, once.

    Rows without links or without a doc_id all stay, except that rows with the same doc_id and text count once. Other
    columns may have any names.

    Most texts never move: a bitmap of the ids that have a near-duplicate to remove, or that occur more than once, lets
    all other rows pass where they are, and only the rest meets the list of what to remove.
    """
    # Different texts may share a doc_id, and only some of them be near-duplicates.
    near = stored(_grouped(docs).where("component_id <> doc_id").select("doc_id", "text_hash").distinct(), "near-duplicates")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    repeated = stored(ids.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    marked = Bitmap.of(near.select("doc_id").union(repeated), F.xxhash64("doc_id"))
    doubtful = F.arrow_udf(lambda keys: pa.array(marked.holds(keys.to_numpy())), "boolean")

    # The row travels as one value, so that its own column names can clash with nothing.
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    rows = rows.withColumn("doubtful", doubtful(F.xxhash64("doc_id")))
    kept = rows.where("doubtful").join(near, ["doc_id", "text_hash"], "left_anti")
    if not repeated.isEmpty():
        twice = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_hash"])
        kept = kept.join(repeated, "doc_id", "left_anti").select("row").union(twice.select("row"))
    return rows.where("not doubtful").select("row").union(kept.select("row")).select("row.*")
