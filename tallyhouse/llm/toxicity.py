"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but toxicity sits in single sentences. Each sentence gets a probability from its
words and parts of words, and a document is toxic if at least one of its sentences is: the sentence probabilities are combined by
noisy-or. The word weights are learnt from document labels through that combination, after which the same weights point
to the offending sentence. A sentence ends at a full stop, an exclamation or question mark or a line feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.tables import arrow_batch, quoted, slices, stored
from tallyhouse.llm.wordhash import LETTERS, text_of, utf8, words

FEATURE_BITS = 20
PART_BYTES = 5
LEAST_DOCUMENTS, LEAST_SIGNIFICANCE = 3, 14.0
SENTENCE_ENDS = np.isin(np.arange(256), [*b".!?\n"])
SAMPLE_PER_LABEL = 4_000
STEPS = 200
MADE = ["score", "worst_sentence", "worst_score"]


def _sentences(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Features, sentence of each feature, text of each sentence, first byte of each sentence, all bytes, text starts.

    Features are hashes of words and of word parts. Sentences without letters do not count.
    """
    data, starts = utf8(column)
    at, hashes, part_at, part_hashes = words(data, starts, LETTERS, grams=PART_BYTES)
    ends = np.cumsum(SENTENCE_ENDS[data], dtype=np.int32)
    text = text_of(starts, at)
    new = np.ones(at.size, bool)
    new[1:] = (np.diff(ends[at]) > 0) | (np.diff(text) > 0)
    first = at[new]
    features = (np.concatenate([hashes, part_hashes]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    sentence = np.concatenate([np.cumsum(new) - 1, np.searchsorted(first, part_at, side="right") - 1]).astype(np.int32)
    return features, sentence, text[new], first, data, starts


def _log_clean(features: np.ndarray, sentence: np.ndarray, weights: np.ndarray, bias: float, count: int) -> np.ndarray:
    """Logarithm of the probability that each sentence is clean."""
    return -np.logaddexp(0, bias + np.bincount(sentence, weights[features], count))


def telling(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Which features occur in clean and toxic documents at clearly different rates, by the likelihood ratio.

    ``counts`` has a row per label with the documents that hold each feature, ``totals`` the documents of each label.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        rate = counts.sum(0) / totals.sum()
        held, free = counts / (totals[:, None] * rate), (totals[:, None] - counts) / (totals[:, None] * (1 - rate))
        parts = np.where(counts > 0, counts * np.log(held), 0) + np.where(free > 0, (totals[:, None] - counts) * np.log(free), 0)
    return (counts.sum(0) >= LEAST_DOCUMENTS) & (2 * np.nan_to_num(parts).sum(0) >= LEAST_SIGNIFICANCE)


def fit(features: np.ndarray, sentence: np.ndarray, text: np.ndarray, label: np.ndarray, importance: np.ndarray, size: int,
        steps: int = STEPS, rate: float = 0.15, decay: float = 2e-5) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and a bias that make noisy-or over sentences fit the document labels.

    ``text`` tells the document of each sentence and ``importance`` weighs the documents.
    """
    values = np.zeros(size + 1)  # the last is the bias
    values[-1] = -4.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        clean = _log_clean(features, sentence, values[:-1], values[-1], text.size)
        toxic = 1 - np.exp(clean)
        whole = np.minimum(np.bincount(text, clean, label.size), -1e-9)
        odds = np.exp(whole) / -np.expm1(whole)
        slope = toxic * (importance * np.where(label == 1, -odds, 1.0))[text]
        gradient = np.append(np.bincount(features, slope[sentence], size), slope.sum()) / importance.sum()
        gradient[:-1] += decay * values[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return values[:-1], float(values[-1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[np.ndarray, float]:
    """Learn from up to ``per_label`` labelled documents of either kind, picked by a hash of their id.

    Sampled documents count by the share of their label among all labelled ones. Labels other than 0 and 1 are left out.
    Without documents of both labels the weights are 0.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("toxic").cast("int").alias("toxic")))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for y in (0, 1)]
    sample = stored(picked[0].unionByName(picked[1]), "toxicity-sample")
    schema = pa.schema([("toxic", pa.int32()), ("features", pa.binary()), ("sentences", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, sentence, text, *_ = _sentences(part.column(0))
                order = np.argsort(sentence, kind="stable")
                features, sentence = features[order], sentence[order]
                stops = np.searchsorted(text[sentence], np.arange(part.num_rows + 1))
                cut = [(features[a:b].tobytes(), (sentence[a:b] - sentence[a]).tobytes() if b > a else b"")
                       for a, b in zip(stops[:-1], stops[1:])]
                yield arrow_batch(schema, toxic=part.column(1), features=[x for x, _ in cut], sentences=[x for _, x in cut])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            for y, f in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[y, np.unique(np.frombuffer(f.as_buffer(), np.int32))] += 1
        toxic, feature = np.nonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(toxic), pa.array(feature), pa.array(held[toxic, feature])], names=["toxic", "feature", "n"])

    found = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id").select("text", "toxic")
                   .mapInArrow(read, "toxic int, features binary, sentences binary"), "toxicity-features")
    taken = np.zeros(2, np.int64)
    for r in found.groupBy("toxic").count().collect():
        taken[r["toxic"]] = r["count"]
    weights = np.zeros(1 << FEATURE_BITS)
    if not taken.all():
        return weights, -4.0
    counts = np.zeros((2, weights.size))
    held = (found.mapInArrow(count, "toxic long, feature long, n long").groupBy("toxic", "feature").agg(F.sum("n").alias("n"))
            .groupBy("feature").agg(*[F.sum(F.when(F.col("toxic") == y, F.col("n")).otherwise(0)).alias(str(y)) for y in (0, 1)])
            .where(f"`0` + `1` >= {LEAST_DOCUMENTS}").toArrow())
    counts[:, held["feature"].to_numpy()] = held["0"].to_numpy(), held["1"].to_numpy()
    used = telling(counts, taken)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = []
            for f, s in zip(batch.column(1), batch.column(2)):
                own, at = np.frombuffer(f.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.int32)
                kept.append((own[used[own]].tobytes(), at[used[own]].tobytes(), int(at[-1]) + 1 if at.size else 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*kept))], names=["toxic", "features", "sentences", "count"])

    # Only the features that tell labels apart leave the cluster.
    rows = found.mapInArrow(keep, "toxic int, features binary, sentences binary, count long").toArrow()
    label = rows["toxic"].to_numpy()
    number = np.cumsum(used) - 1
    features, sentence, text, first = [], [], [], 0
    for doc, (f, s, size) in enumerate(zip(rows["features"], rows["sentences"], rows["count"].to_pylist())):
        features.append(number[np.frombuffer(f.as_buffer(), np.int32)])
        sentence.append(np.frombuffer(s.as_buffer(), np.int32) + first)
        text.append(np.full(size, doc))
        first += size
    importance = np.array([shares.get(y, 0) / taken[y] for y in (0, 1)])[label]
    weights[used], bias = fit(np.concatenate(features), np.concatenate(sentence), np.concatenate(text), label, importance, int(used.sum()))
    return weights, bias


def _with_scores(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``docs``, whose column text is a string, with the columns score, worst_sentence and worst_score at the end."""
    weights, bias = train(docs, labels, per_label)
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        nothing = -np.logaddexp(0, bias)
        for batch in batches:
            for part in slices(batch, "text"):
                features, sentence, text, first, data, starts = _sentences(part.column(place))
                clean = _log_clean(features, sentence, weights, bias, text.size)
                whole = np.bincount(text, clean, part.num_rows)
                whole[np.bincount(text, minlength=part.num_rows) == 0] = nothing
                order = np.lexsort((first, clean, text))
                lead = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
                stops = np.append(first, data.size)
                worst, worst_score = [None] * part.num_rows, [None] * part.num_rows
                for i, doc in zip(lead.tolist(), text[lead].tolist()):
                    own = data[first[i]:min(stops[i + 1], starts[doc + 1])].tobytes()
                    worst[doc], worst_score[doc] = own.decode("utf-8", "replace").strip(), -np.expm1(clean[i])
                made = [pa.array(-np.expm1(whole)), pa.array(worst, pa.string()), pa.array(worst_score, pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *MADE])

    made = StructType().add("score", "double").add("worst_sentence", "string").add("worst_score", "double")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *made.fields]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """doc_id, score, predicted (1 if score >= threshold, else 0), worst_sentence and worst_score of every document.

    Learns from ``labels`` (doc_id, toxic); the score depends on nothing but the text. Null and empty texts and texts
    without letters get the score of one sentence without known words, and no worst sentence.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (_with_scores(rows, labels, per_label)
            .select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "worst_sentence", "worst_score"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """The rows of ``docs`` with a score below ``threshold``, with all their columns, whatever these are called."""
    rows = docs.select("doc_id", F.col("text").cast("string"), F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"))
    return _with_scores(rows, labels, per_label).where(F.col("score") < threshold).select("row.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
