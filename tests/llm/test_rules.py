"""Quality rules against plain counts on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tallyhouse.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts() -> list[str | None]:
    """Made-up texts: few and many repeats, odd blanks and symbols, repeated lines, empty, null and one very long."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a", "a a a", "a a a a", "a b a b a b a", "one\ntwo\none\n \n \none ", "x\x1cy   é😀 <b>&amp;</b>|#", "\r\na\r\na\n"]
    for size in (3, 6, 30, 300):
        texts += ["".join(f"w{rng.randint(0, size)}{rng.choice([' ', ' ', '  ', chr(10), chr(9)])}" for _ in range(n)) for n in (4, 20, 60, 200)]
    return [*texts, "tick tock " * 20_000, " ".join(map(str, range(60))), texts[5]]


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def noted(spark):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(made_texts())], "doc_id long, text string, n_words int, failures string")
    return rules.ledger(docs)


def test_measurements(noted):
    got = {r.doc_id: tuple(r)[1:-1] for r in noted.collect()}
    assert got == {i: expected(t) for i, t in enumerate(made_texts())}


def test_policies_and_ablations_from_the_ledger(noted):
    rows = noted.withColumn("kept", rules.passes(rules.STANDARD)).collect()
    by_name = {rule.name: 1 << rule.bit for rule in rules.RULES}
    for r in rows:
        assert bool(r.failures & by_name["few_words"]) == (r.n_words < 50)
        assert bool(r.failures & by_name["repeated_words"]) == (100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not any(r.failures & by_name[name] for name in rules.STANDARD.rules))
    assert any(r.kept for r in rows)
    for cost in rules.ablations(noted, [rules.BASE, rules.STANDARD]).collect():
        policy = {"base": rules.BASE, "standard": rules.STANDARD}[cost.version]
        failed = [{name for name in policy.rules if r.failures & by_name[name]} for r in rows]
        assert cost.failing == sum(cost.rule in f for f in failed) and cost.only_this == sum(f == {cost.rule} for f in failed)
        assert cost.dropped == sum(map(bool, failed)) and cost.documents == len(rows)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert rules.ledger(docs.limit(0)).count() == 0
    assert [tuple(r)[:2] for r in rules.ledger(docs).collect()] == [(None, 3)]
