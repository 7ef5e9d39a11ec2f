"""Each operator applied to its whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import collocations, counting, jaccard, mixing, nearest, packing, rules, tokenfiles, toxicity, vectordups, warc
from tallyhouse.llm.tables import table
from tallyhouse.llm.tokens import tokenizer_path


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.copies_per_document(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 1,024 tokens."""
    return counting.token_counts(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=1024)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=2048, end_id=0)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from bit-packed token files."""
    return tokenfiles.token_file_round_trip(spark, table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids; the rest is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.toxicity_scores(docs, labels.where(~toxicity.held_out(F.col("doc_id"))), threshold=0.7)
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "worst_sentence")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives in which equal payloads are stored once."""
    records = warc.archive_round_trip(spark, table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to, within its label."""
    return vectordups.near_duplicate_vectors(table(spark, folder, "embeddings"), least=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    embeddings = table(spark, folder, "embeddings")
    return nearest.nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"), count=20)


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the standard policy keeps it."""
    noted = rules.ledger(table(spark, folder, "documents"))
    return noted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures",
                        (~rules.passes(rules.BASE)).alias("base_failed"), rules.passes(rules.STANDARD).alias("kept"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language."""
    found = collocations.collocations(table(spark, folder, "documents"), longest=3, least=10, covered=50, most=2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
