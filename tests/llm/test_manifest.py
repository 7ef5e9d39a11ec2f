"""The Merkle manifest against a plain recursive one on made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import manifest


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def hashed(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over all nodes, and the siblings of each from itself upwards."""
    ways, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(own):
            other = nodes[i ^ 1:(i ^ 1) + 1]
            for m in members:
                ways[m] += other
        nodes = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        own = [sum(own[i:i + 2], []) for i in range(0, len(own), 2)]
    return nodes[0], ways


def expected(rows: list[tuple]) -> Counter:
    """doc_id, source, lang, n_chars, text -> the rows of an audit in which every third id is shown with a changed length."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    by_lang = {g: sorted(((r[0] is not None, r[0] or 0, leaf(r), r) for r in rows if r[2] == g), key=lambda x: x[:3]) for g in langs}
    trees = {g: hashed([x[2] for x in own]) for g, own in by_lang.items()}
    root, tops = hashed([trees[g][0] for g in langs])
    found = Counter()
    for g, top in zip(langs, tops):
        for (*_, digest, r), way in zip(by_lang[g], trees[g][1]):
            good = r[3] is None or (r[0] or 1) % 3 != 0
            found[(r[0], digest, trees[g][0], root, H(*way, *top), good)] += 1
    return found


@pytest.mark.parametrize("levels", [2, 8])
def test_audit_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 3, "en": 300, "fr": 17, "é": 5}
    rows = [(100 * k + i, "s" if i % 5 else None, lang, None if i % 7 == 0 else i, "é" * i if i % 4 else None)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[5], rows[5], (None, None, None, None, None), (None, "x", "en", 3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("rank", F.lit("x"))
    changed = F.col("n_chars") + F.when(F.coalesce("doc_id", F.lit(1)) % 3 == 0, 1).otherwise(0)
    shown = docs.withColumn("shown", F.struct("doc_id", "source", "lang", changed.alias("n_chars"), "text"))
    got = manifest.audited(shown, "shown").collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == expected(rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_unchanged_single_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 2, "hi")], "doc_id long, source string, lang string, n_chars long, text string")
    only = manifest.audited(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf((1, "a", "en", 2, "hi")) and only.verified
    assert only.proof_sha256 == H()
    assert manifest.audited(docs.limit(0)).count() == 0
