"""Phrases whose words stand together more often than by chance, mined per language.

Every word opens one window: itself and the words that follow it in its piece of text, up to the longest phrase, padded
at the end of the piece. Only these longest windows are counted. The count of a shorter phrase is the sum over all
windows that begin with it, so one ROLLUP over the window's columns gives the counts of all phrases, of all words and of
the language.

Most windows occur once, and their words would make up nearly all that is shuffled. So windows are first counted by a
hash of 64 bits, pairs before longer ones and only where both shorter parts are frequent, and every window is padded
where it becomes rare. That leaves the counts of all phrases with enough support as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.bitmap import Bitmap
from tallyhouse.llm.tables import slices, stored
from tallyhouse.llm.wordhash import mixed, runs, text_of, utf8, words

NO_LANGUAGE = "und"
CUTS = np.zeros(256, bool)
CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~CUTS
IN_WORD[[0x20, 0x09]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
TURN = np.uint64(0xD6E8FEB86659FD93)
HELD_ROWS = 1_000_000
SLICE_BYTES = 1_000_000


def _frequent_runs(part: pa.RecordBatch, frequent: list[Bitmap]) -> tuple[np.ndarray, ...]:
    """The words of a batch of texts, and how far each one's window is frequent.

    ``frequent`` holds the hashes of frequent pairs, of frequent triples and so on. Returns the bytes and the texts'
    starts, each word's hash, text and number of words up to where its window becomes rare, and the hashes of the windows
    one word longer than ``frequent`` tells about, of those that can still be frequent.
    """
    data, starts = utf8(part.column(0))
    at, hashes = words(data, starts, IN_WORD)
    text = text_of(starts, at)
    piece = np.cumsum(CUTS[data], dtype=np.int32)[at]
    length, run = np.ones(at.size, np.int64), hashes + part.column(2).to_numpy().view(np.uint64)[text]
    possible = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)[:at.size]
    for known in [*frequent, None]:
        run = mixed(run * TURN + np.append(run[1:], np.uint64(0))[:at.size])
        if known is None:
            return data, starts, hashes, text, length, run[possible]
        possible &= known.holds(run.view(np.int64))
        length += possible
        possible &= np.append(possible[1:], False)[:at.size]


def _merged(held: list[pa.Table], keys: list[str]) -> pa.Table:
    """Rows with equal keys as one, with the sum of n."""
    return pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})


def _summed(parts: Iterator[pa.Table], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Add up n per key over all parts of a task, in bounded memory, so that frequent keys leave it seldom."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows > HELD_ROWS:
            held = [_merged(held, keys)]
            rows = held[0].num_rows
            if rows > HELD_ROWS // 2:
                yield from held[0].select([*keys, "n"]).to_batches(max_chunksize=50_000)
                held, rows = [], 0
    if held:
        yield from _merged(held, keys).select([*keys, "n"]).to_batches(max_chunksize=50_000)


def _frequent(texts: DataFrame, frequent: list[Bitmap], least: int) -> Bitmap:
    """Hashes of windows, one word longer than ``frequent`` tells about, that may occur ``least`` times."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.Table]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    found, times = np.unique(_frequent_runs(part, frequent)[-1], return_counts=True)
                    yield pa.table({"run": found.view(np.int64), "n": times})
        return _summed(counted(), ["run"])

    counts = texts.mapInArrow(read, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return Bitmap.of(stored(counts.where(F.col("n") >= least).select("run"), "frequent-windows"), F.col("run"))


def windows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """Columns lang, w1 to w``longest`` and n: how often each window occurs; an empty string pads it."""
    frequent: list[Bitmap] = []
    for _ in range(longest - 1):
        frequent.append(_frequent(texts, frequent, least))
    names = [f"w{k + 1}" for k in range(longest)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.Table]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    data, starts, hashes, text, length, _ = _frequent_runs(part, frequent)
                    if not hashes.size:
                        continue
                    a, b = runs(data, starts, IN_WORD)
                    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
                    lower = LOWER[data].tobytes()
                    known = pa.array([b"", *[lower[x:y] for x, y in zip(a[first].tolist(), b[first].tolist())]], pa.binary()).cast(pa.string())
                    following = np.append(number + 1, np.zeros(longest, np.int64)).astype(np.int32)
                    lead = {name: np.where(length > k, following[k:k + number.size], np.int32(0)) for k, name in enumerate(names)}
                    lang = part.column(1).dictionary_encode()
                    own = lang.indices.to_numpy()[text]
                    rows = pa.table({"lang": own, **lead, "n": np.ones(own.size, np.int64)})
                    rows = _merged([rows], ["lang", *names])
                    yield pa.table({"lang": lang.dictionary.take(rows["lang"]), **{n: known.take(rows[n]) for n in names}, "n": rows["n"]})
        return _summed(counted(), ["lang", *names])

    counted = texts.mapInArrow(read, ", ".join(["lang string", *[f"{n} string" for n in names], "n long"]))
    return counted.groupBy("lang", *names).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """lang, phrase, size and n of all words and phrases that occur ``least`` times, and with size 0 each language's words."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("hash"))
    names = [f"w{k + 1}" for k in range(longest)]
    sums = stored(windows(texts, longest, least), "phrase-windows").rollup("lang", *names).agg(F.sum("n").alias("n")).where("lang is not null")
    # Columns summed over are null; a padded window is no phrase of that length.
    padded = F.coalesce(F.array_contains(F.array(*names), ""), F.lit(False))
    size = sum((F.col(n).isNotNull().cast("int") for n in names), F.lit(0))
    counts = sums.where(~padded).select("lang", F.concat_ws(" ", *names).alias("phrase"), size.alias("size"), "n")
    return counts.where((F.col("size") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased from A to Z and cut at punctuation and line ends; words lie between blanks and tabs. A phrase of
    2 to ``longest`` words that occurs a >= ``least`` times is scored by the cut into two parts, occurring l and r times,
    that explains it best: the lowest floor(1000000 * a * a / (l * r)), of equal ones the earliest. Phrases inside a longer
    one that makes up ``covered`` percent of their occurrences are left out. Ranks go by score, then by a, then by phrase.

    Numbers are exact as long as no phrase occurs over 10 ** 15 times. Null texts have no words, a null language is
    ``und``, doc_id and other columns are ignored, repeated rows count each, and an empty table gives an empty result.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    known = counts.where("size > 0").select("lang", "phrase", "n")
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)")))
    halves = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = F.expr("""flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),
                      i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")
    longer = (found.where("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select("lang", "n")
    return (own.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
