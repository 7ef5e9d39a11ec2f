"""Components and links within groups, on small made-up graphs, against plain searches."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.graph import cluster_links, connected_components, gathered, groups, links_within


def smallest_in_reach(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@pytest.mark.parametrize("shape", ["random", "path", "star", "none"])
def test_components(spark, shape):
    rng = random.Random(3)
    links = {"random": [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)],
             "path": [(i, i + 1) for i in range(40)], "star": [(0, i) for i in range(1, 30)] * 2, "none": []}[shape]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if a != b]
    assert sorted(map(tuple, got)) == sorted(smallest_in_reach({x for link in real for x in link}, real).items())


def searched(members, most):
    """Links between members of the same kind, and how many rows were searched for them."""
    rows = []

    def search(tiled):
        def find(batches):
            for table in groups(batches, "tile"):
                yield cluster_links(table, "family", np.unique(table["kind"].to_numpy(), return_inverse=True)[1])

        rows.append(tiled.count())
        return gathered(tiled.select("tile", "pivot", "family", "node", "kind"), "tile").mapInArrow(find, "a long, b long, family long")

    return links_within(members.withColumn("one", F.lit(1)), "family", "one", most, search).collect(), sum(rows)


def test_split_groups_lose_no_link(spark):
    rng = random.Random(4)
    sizes = {1: 90, 2: 5, 3: 60, 4: 1}
    kinds = {1: [0] * 5 + list(range(20)), 2: [0, 1], 3: list(range(60)), 4: [0]}  # group 3 has hardly any links
    rows = [(family, 1000 * family + i, rng.choice(kinds[family])) for family, size in sizes.items() for i in range(size)]
    links, _ = searched(spark.createDataFrame(rows, "family long, node long, kind long"), most=10)
    nodes = [node for _, node, _ in rows]
    want = [(a, b) for f, a, k in rows for g, b, j in rows if (f, k) == (g, j)]
    assert smallest_in_reach(nodes, [(r.a, r.b) for r in links]) == smallest_in_reach(nodes, want)


def test_large_group_of_near_copies_is_searched_in_proportion(spark):
    rows = [(1, i, 1 if i % 500 else 2 + i) for i in range(2000)]
    links, count = searched(spark.createDataFrame(rows, "family long, node long, kind long"), most=50)
    assert len({r.a for r in links} | {r.b for r in links}) == 1996
    assert count < 3 * len(rows)
