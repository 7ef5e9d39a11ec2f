"""Collocations against plain counts of every phrase of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import collocations


def made_rows() -> list[tuple]:
    """Made-up texts in four languages and none, with set phrases, odd blanks and cuts, nulls, copies and one long text."""
    rng = random.Random(8)
    words = ["New", "york", "city", "of", "the", "é", "x\x1cy", "İ", "a-b", "n\xa0b"] + [f"w{i}" for i in range(8)]
    rows = []
    for i in range(1500):
        text = ""
        for _ in range(rng.choice([2, 10, 60])):
            text += rng.choice([*words, "new york city", "Kind OF", "kind of"]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! ", "\r"])
        rows.append((i, text, ["en", "de", None, "und", "zz"][i % 5 if i % 3 else 0]))
    long = "alpha beta gamma delta " * 30_000
    return [*rows, (900, long, "en"), (901, None, "en"), (902, "", "fr"), (903, " . ", "fr"), rows[7], rows[7], (None, "alpha beta", "en")]


def expected(rows: list[tuple], longest: int, least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, _, left, right = min((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:most])]
    return sorted(result)


def test_equals_plain_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, "x", 1) for r in made_rows()], "doc_id long, text string, lang string, w1 string, n int").repartition(3)
    want = expected(made_rows(), 3, 10, 2000)
    assert len(want) > 60 and sorted(map(tuple, collocations.collocations(docs).collect())) == want
    monkeypatch.setattr(collocations, "HELD_ROWS", 50)
    assert sorted(map(tuple, collocations.collocations(docs, longest=4, least=4, most=40).collect())) == expected(made_rows(), 4, 4, 40)


def test_empty_table_and_exact_scores_of_huge_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    assert collocations.collocations(docs.limit(0)).count() == 0
    a, left, right = 10**14 + 7, 10**14 + 12345, 3 * 10**14 + 1
    counts = spark.createDataFrame([("en", "", 0, 10**15), ("en", "a", 1, left), ("en", "b", 1, right), ("en", "a b", 2, a)], "lang string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    assert collocations.collocations(docs).select(F.col("score")).first()[0] == 1000000 * a * a // (left * right)
