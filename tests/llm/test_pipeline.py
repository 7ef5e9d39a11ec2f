"""The corpus pipeline on small made-up documents: what each stage keeps, and columns of any name."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import jaccard

NAMES = ["content-type", "my col", "_id", "_hash", "row", "a.b", "size", "score"]
BAD = "zorglequim"


def made_rows() -> list[tuple]:
    """Made-up texts: every tenth is toxic by a bad word, and ids from 200 on are near copies of those 200 below."""
    rng = random.Random(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) + "." for _ in range(200)]
    texts = [f"{t} {BAD} wa." if i % 10 == 0 else t for i, t in enumerate(texts)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate([*texts, *[t + " more" for t in texts[:50]]])]
    return [(*r, *["kept"] * len(NAMES)) for r in [*rows, rows[1], (None, None, None)]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(made_rows(), "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in NAMES))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_of_any_name_and_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = corpus_pipeline.stored(stages["toxicity"](spark, docs, folder), "clean")
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in made_rows() if BAD not in (r[1] or "")}
    unique = corpus_pipeline.stored(stages["n-gram Jaccard join"](spark, clean, folder), "unique")
    assert unique.columns == docs.columns
    assert sorted(r.doc_id for r in unique.where("doc_id is not null").collect()) == [i for i in range(200) if i % 10]
    assert unique.where("`content-type` = 'kept' and `my col` = 'kept' and `_id` = 'kept' and `a.b` = 'kept'").count() == unique.count()
    mixed = corpus_pipeline.stored(stages["mixing sources to target weights"](spark, unique, folder), "mixed")
    assert mixed.columns == docs.columns
    packed = stages["best-fit packing"](spark, mixed, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in mixed.collect()}


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    taken = {r.doc_id for r in packed.collect()}
    assert taken <= {i for i in range(200) if i % 10} | {None}
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    assert fill.where("length > 2048").isEmpty()


def test_removing_near_duplicates_does_not_shuffle_all_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jaccard.one_of_each(docs)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    _, passing, *others = re.split(r"\n[:+]- ", plan)
    assert "Join" not in passing and all("Join" in part for part in others)
