"""Quality rules as a ledger: every document is measured once, and policies are applied to what was noted.

Each rule owns one bit. The ledger keeps, per document, the measurements and the bits of the rules it fails. A policy is
a set of rules, so a new version of it, or the question what a rule costs, needs no text: it is a bitwise test on the
ledger. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import WORD

SYMBOLS = "[#*$%&|<>]"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A document fails if ``fails``, an SQL condition on the measurements, is true. ``bit`` must never be reused."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of what is kept: documents that fail none of ``rules``."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "short_words", "word_chars < 2 * n_words"),
    Rule(3, "long_words", "word_chars > 15 * n_words"),
    Rule(4, "symbols", "10 * n_symbols > n_words"),
    Rule(5, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(6, "many_words", "n_words > 100000"),
)
BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", ("few_words", "repeated_words", "short_words", "long_words", "symbols", "repeated_lines"))


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once, however often ``use`` names it inside other lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words which the text holds more than once.

    Windows are hashed and sorted with their places, so that equal ones are neighbours and the work stays in proportion
    to the text, whatever repeats in it. Two different windows of one text share a 64-bit hash with a chance that is
    negligible (1 in 10 ** 10 for a text of 60,000 words).
    """
    count = F.size(words) - (WINDOW - 1)
    windows = F.arrays_zip(*[F.slice(words, F.lit(k + 1), count).alias(f"w{k}") for k in range(WINDOW)])
    hashes = F.transform(windows, lambda w: F.xxhash64(w))

    def covered(own: Column) -> Column:
        placed = F.sort_array(F.arrays_zip(own.alias("hash"), F.sequence(F.lit(1), F.size(own)).alias("at")))
        return _bound(placed, lambda p: _bound(
            F.filter(F.arrays_zip(F.slice(p, F.lit(1), F.size(p) - 1).alias("a"), F.slice(p, F.lit(2), F.size(p) - 1).alias("b")),
                     lambda pair: pair["a"]["hash"] == pair["b"]["hash"]),
            lambda equal: _bound(F.array_union(equal["a"]["at"], equal["b"]["at"]), lambda at: F.size(
                F.array_union(F.array_union(at, F.transform(at, lambda x: x + 1)), F.transform(at, lambda x: x + 2))))))

    # Most texts repeat no window; a hash set tells, and only the others are sorted.
    found = _bound(hashes, lambda own: F.when(F.size(F.array_distinct(own)) < F.size(own), covered(own)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the measurements of each text.

    n_words and word_chars count words and their code points, n_symbols the characters ``#*$%&|<>``, n_lines the lines
    with a word, n_dup_lines those equal to an earlier one, and n_repeat_words as :func:`repeated_words`. Null and empty
    texts measure 0 throughout.
    """
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select("doc_id", plain.alias("text"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))
    found = rows.select(
        "doc_id",
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _bound(lines, lambda own: F.struct(F.size(own).cast("long").alias("n_lines"), F.size(F.array_distinct(own)).cast("long").alias("distinct"))).alias("lines"),
        _bound(words, lambda own: F.struct(
            F.size(own).cast("long").alias("n_words"), F.char_length(F.array_join(own, "")).cast("long").alias("word_chars"),
            repeated_words(own).alias("n_repeat_words"))).alias("words"))
    return found.select("doc_id", "words.n_words", "words.word_chars", "n_symbols", "lines.n_lines",
                        (F.col("lines.n_lines") - F.col("lines.distinct")).alias("n_dup_lines"), "words.n_repeat_words")


def ledger(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """doc_id, the measurements, and failures: the bits of all rules that a document fails.

    One row per row of ``docs``; repeated rows give equal rows, and columns other than doc_id and text are ignored.
    """
    failures = F.lit(0).cast("long")
    for rule in rules:
        failures = failures.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return measured(docs).withColumn("failures", failures)


def mask(policy: Policy, rules: Iterable[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in set(policy.rules))


def passes(policy: Policy, rules: Iterable[Rule] = RULES) -> Column:
    """Whether a row of the ledger fails none of the rules of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablations(noted: DataFrame, policies: Iterable[Policy], rules: Iterable[Rule] = RULES) -> DataFrame:
    """What each rule of each policy costs: version, rule, failing, only_this, dropped, documents.

    ``failing`` documents fail the rule, and ``only_this`` fail no other rule of the policy, so they would come back
    without it; ``dropped`` fail any. The ledger is first counted by its failure bits, which leaves at most one row per
    combination of rules; everything else is bitwise work on those.
    """
    rules = tuple(rules)
    counts = noted.groupBy("failures").agg(F.count(F.lit(1)).alias("rows"))
    asked = [F.struct(F.lit(p.version).alias("version"), F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"),
                      F.lit(mask(p, rules)).cast("long").alias("mask")) for p in policies for r in rules if r.name in p.rules]
    own = F.col("failures").bitwiseAND(F.col("mask"))

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return (counts.select("failures", "rows", F.inline(F.array(*asked))).groupBy("version", "rule")
            .agg(rows(own.bitwiseAND(F.col("bit")) != 0).alias("failing"), rows(own == F.col("bit")).alias("only_this"),
                 rows(own != 0).alias("dropped"), F.sum("rows").alias("documents")))
