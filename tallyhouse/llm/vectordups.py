"""Near-duplicate vectors by sorted projection passes.

In each pass the vectors of a label are put in the order of one long random hash string, so that close vectors tend to
stand near each other, and every vector is compared with those in a bounded window behind it. Pairs that reach the
similarity link their vectors; the links of all passes together form groups. Each task has a stretch of that order, and
a second step compares the vectors on both sides of every border between stretches. Within a group every vector is then
compared with all others in blocks, so that its number of links does not depend on the window.

Equal vectors of a label are one node with a number of copies throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.graph import connected_components, gathered, groups, tiles
from tallyhouse.llm.tables import stored
from tallyhouse.llm.vectors import hash_strings, is_valid, matrix, unit

PASSES = 16
WINDOW = 48
TILE_VECTORS = 4_096


def _window_links(batches: Iterator[pa.RecordBatch], least: float, window: int) -> Iterator[pa.RecordBatch]:
    """Links between rows at most ``window`` apart, in batches that are sorted by run and hash."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        run, node = table["run"].to_numpy(), table["node"].to_numpy()
        found = []
        edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), run.size]
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                rows = unit(matrix(table["vector"].slice(a, b - a)))
                for step in range(1, min(window, b - a - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= least) + a
                    found.append(np.stack([node[near], node[near + step]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])
        kept = table.slice(max(0, run.size - window))


def _links_and_ends(batches: Iterator[pa.RecordBatch], least: float, window: int) -> Iterator[pa.RecordBatch]:
    """Links inside a partition, and after them its first and last ``window`` rows, which have no b."""
    count, head, tail = 0, [], None

    def watched() -> Iterator[pa.RecordBatch]:
        nonlocal count, tail
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.append_column("place", pa.array(np.arange(count, count + batch.num_rows)))
            if count < window:
                head.append(table.slice(0, window - count))
            tail = table if tail is None else pa.concat_tables([tail, table])
            tail = tail.slice(max(0, tail.num_rows - window))
            count += batch.num_rows
            yield batch

    names = ["a", "b", "part", "rows", "place", "run", "vector"]
    for links in _window_links(watched(), least, window):
        empty = [pa.nulls(links.num_rows, kind) for kind in (pa.int32(), pa.int64(), pa.int64(), pa.int64(), tail["vector"].type)]
        yield pa.RecordBatch.from_arrays([*links.columns, *empty], names=names)
    if count:
        ends = pa.concat_tables([*head, tail.filter(pa.compute.greater_equal(tail["place"], window))])
        part = pa.array(np.full(ends.num_rows, TaskContext.get().partitionId(), np.int32))
        rows = pa.array(np.full(ends.num_rows, count))
        yield from pa.table([ends["node"], pa.nulls(ends.num_rows, pa.int64()), part, rows, ends["place"], ends["run"], ends["vector"]],
                            names=names).combine_chunks().to_batches()


def _border_links(ends: DataFrame, least: float, window: int) -> DataFrame:
    """Links between rows at most ``window`` apart in different partitions, from the ends of all partitions."""
    parts = ends.groupBy("part").agg(F.max("rows").alias("rows")).orderBy("part").toArrow()
    part, stops = parts["part"].to_numpy(), np.cumsum(parts["rows"].to_numpy())
    starts, borders = np.concatenate([[0], stops[:-1]]), stops[:-1]

    def near_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for every border that has it among the ``window`` rows on either side."""
        for batch in batches:
            position = starts[np.searchsorted(part, batch.column(1).to_numpy())] + batch.column(2).to_numpy()
            first = np.searchsorted(borders, position - window, side="right")
            times = np.searchsorted(borders, position + window, side="right") - first
            row = np.repeat(np.arange(position.size), times)
            border = np.arange(row.size) + np.repeat(first - np.cumsum(times) + times, times)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(border), pa.array(position[row]), taken.column(0), taken.column(3), taken.column(4)],
                                             names=["border", "position", "node", "run", "vector"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "border"):
            yield from _window_links(table.sort_by("position").combine_chunks().to_batches(), least, window)

    kind = ends.schema["vector"].dataType.simpleString()
    rows = ends.select("a", "part", "place", "run", "vector").mapInArrow(near_borders, f"border long, position long, node long, run long, vector {kind}")
    return gathered(rows, "border").mapInArrow(across, "a long, b long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Only vectors with the same label and the same number of components are compared, by cosine in double precision.
    Vectors without a label, null and zero vectors and those with null or non-finite components have no links. A group's
    id is its smallest vec_id, and that vector is the one kept. Rows without a vec_id take no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").alias("vector"))
    takes_part = is_valid(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Adding zero turns a negative zero into a positive one.
    node = F.when(takes_part, F.xxhash64("label", F.size("vector"), F.transform("vector", lambda x: x + F.lit(0).cast("float"))))
    rows = rows.withColumn("node", node)
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"),
                        F.first(F.struct("vector", F.xxhash64("label", F.size("vector")).alias("run"))).alias("v"))
                   .select("node", "first", "copies", "v.*"), "distinct-vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                scaled = unit(matrix(part.column(2)))
                run = part.column(1).to_numpy()
                for number in range(passes):
                    key = (hash_strings(scaled, number) ^ np.uint64(1 << 63)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(run ^ np.int64(number)), pa.array(key), part.column(2)],
                                                     names=["node", "run", "key", "vector"])

    kind = nodes.schema["vector"].dataType.simpleString()
    strings = nodes.select("node", "run", "vector").mapInArrow(hashed, f"node long, run long, key long, vector {kind}")
    ordered = strings.repartitionByRange("run", "key", "node").sortWithinPartitions("run", "key", "node")
    found = stored(ordered.mapInArrow(lambda batches: _links_and_ends(batches, least, window),
                                      f"a long, b long, part int, rows long, place long, run long, vector {kind}"), "window-links")
    links = found.where("b is not null").select("a", "b")
    linked = connected_components(links.union(_border_links(found.where("b is null"), least, window)))

    members = stored(linked.join(nodes, "node").select("node", "component", "copies", "vector"), "linked-vectors")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "tile"):
            scaled, copies = unit(matrix(table["vector"])), table["copies"].to_numpy()
            block, first = table["block"].to_numpy(), table["first_block"].to_numpy()[0]
            one = block == first
            other = ~one if (~one).any() or table["last_block"].to_numpy()[0] != first else one
            near = scaled[one] @ scaled[other].T >= least
            node = table["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[one]), pa.array(near @ copies[other])], names=["node", "links"])
            if other is not one:
                yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(copies[one] @ near)], names=["node", "links"])

    tiled = tiles(members.withColumn("one", F.lit(1)), "component", "node", "one", TILE_VECTORS)
    counted = (gathered(tiled.select("tile", "block", "first_block", "last_block", "node", "copies", "vector"), "tile")
               .mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))
    least_id = stored(linked.join(nodes, "node").groupBy("component").agg(F.min("first").alias("component_id")), "vector-groups")
    found = stored(nodes.select("node", "first", "copies").join(linked.join(least_id, "component"), "node", "left").join(counted, "node", "left")
                   .select("node", (F.coalesce("links", "copies") - 1).alias("links"), F.coalesce("component_id", "first").alias("group")), "vector-links")
    component = F.coalesce("group", "vec_id")
    return (rows.join(found, "node", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
