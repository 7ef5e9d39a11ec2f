"""Text operators on small made-up documents, against the tokenizers library, exact counts and round trips."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import counting, jaccard, mixing, packing, tokenfiles, toxicity
from tallyhouse.llm.tokens import Encoder, tokenizer_path

SCHEMA = "doc_id long, text string, source string, size string, row int, score string"
RARE = ["", " ", "a\x1cb", "İstanbul aİ!", "x²½ Ⅳ ٣", "<|endoftext|>hi<|endoftext|>", "ΑΣ ΣΑΣ.", "a\x00b", "日本 😀 'ſ 'S we'RE", "á _b_", "\n\n x  "]


def made_documents() -> list[tuple]:
    """Made-up documents with copies, near copies, nulls, repeated rows, rare characters and one very long text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé ", k=6)).strip() or "x" for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 40, 200]))) for _ in range(60)]
    near = texts[:20] + [" ".join([*t.split(" ")[:-1], "other"]) for t in texts[:20]] + [texts[3].upper()] * 5
    long = " ".join(rng.choices(words, k=30_000))
    rows = [(i, t, f"s{i % 4}" if i % 7 else None) for i, t in enumerate([*texts, *near, *RARE, long, None, None])]
    rows += [rows[5], rows[5], (None, texts[0], "s1"), (None, None, None)]
    return [(*r, "kept", 1, "kept") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA)


def bag(rows):
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    encoder = Encoder(tokenizer_path(name))
    rng = random.Random(1)
    letters = "aAbé É́ßΣσ'sdtT\n\t\r  ١²_-.!?09😀‍日\x1f\x85 İıſ"
    texts = RARE + ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(3000)]
    for text, want in zip(texts, encoder.library.encode_batch(texts, add_special_tokens=False)):
        assert encoder.encode(text).tolist() == want.ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_knows_every_character(name):
    encoder = Encoder(tokenizer_path(name))
    known = [c for c in map(chr, [*range(0x34000), *range(0xE0000, 0xE0200), 0x10FFFF]) if not "\ud800" <= c <= "\udfff"]
    texts = [f"a{c}b" for c in known]
    for text, want in zip(texts, encoder.library.encode_batch_fast(texts, add_special_tokens=False)):
        assert encoder.encode(text).tolist() == want.ids, ascii(text)


def test_token_counts(docs):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got = counting.token_counts(docs, tokenizer_path("byte_bpe_50k.json"), limit=100).collect()
    want = [(r[0], r[1] or "") for r in made_documents()]
    sizes = [len(library.encode(t, add_special_tokens=False).ids) for _, t in want]
    assert bag(got) == bag((i, len(t.encode()), n, n > 100) for (i, t), n in zip(want, sizes))
    assert counting.token_counts(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_packing(docs):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), capacity=256, keep_ids=True).collect()
    sequences, texts = {}, Counter()
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts[r.doc_id] += r.length
        assert r.length == 256 or r.piece == 0
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    want = Counter()
    for r in made_documents():
        want[r[0]] += len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1
    assert texts == want
    pieces = Counter()
    for r in made_documents():
        ids = library.encode(r[1] or "", add_special_tokens=False).ids + [0]
        stops = range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)
        pieces.update((r[0], start, tuple(ids[start:stop])) for start, stop in zip([0, *stops], stops))
    assert Counter((r.doc_id, r.start, tuple(r.ids)) for r in rows) == pieces
    assert len(sequences) <= -(-sum(want.values()) // 256) * 1.02 + 1
    assert packing.pack(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_packing_equals_plain_best_fit():
    rng = random.Random(5)
    for capacity in (7, 64, 300):
        lengths = sorted((min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(800)), reverse=True)
        gaps = []
        for length in lengths:  # the longest first, each into the smallest gap that holds it
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append(min(fitting, default=capacity) - length)
        counts = Counter(lengths)
        length, rank = np.array([(n, i) for n, count in counts.items() for i in range(count)]).T
        sequence, _ = packing.best_fit(counts, capacity).place(length, rank)
        assert sorted(capacity - np.bincount(sequence, length)) == sorted(gaps)


def test_bits_round_trip():
    rng = np.random.default_rng(3)
    for bits in (1, 5, 15, 16, 17, 31):
        ids = rng.integers(0, 2**bits, 1000).astype(np.uint32)
        data = tokenfiles.pack_bits(ids, bits)
        assert len(data) == -(-1000 * bits // 8) and (tokenfiles.unpack_bits(data, bits, 1000) == ids).all()


def test_token_files(spark, docs):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    got = sorted(tokenfiles.token_file_round_trip(spark, docs, tokenizer_path("word_bpe_49k.json"), 2).collect(), key=lambda r: r.start)
    ids = [library.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in made_documents()]
    assert bag((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == bag((r[0], len(x), zlib.crc32(np.array(x, "<u4"))) for r, x in zip(made_documents(), ids))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known) and got[0].doc_id is None
    assert tokenfiles.token_file_round_trip(spark, docs.limit(0), tokenizer_path("word_bpe_49k.json"), 2).count() == 0


def shingle_set(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_join(docs):
    rows = [(r[0], shingle_set(r[1])) for r in made_documents() if r[0] is not None]
    group = [i for i, _ in rows]
    for _ in rows:
        before = list(group)
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = jaccard.similar_documents(docs)
    assert bag(got.where("doc_id is not null").collect()) == bag((i, len(s), g) for (i, s), g in zip(rows, group))
    assert got.where("doc_id is null and component_id is null").count() == 2
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({i for (i, _), g in zip(rows, group) if i == g})
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_unique_text_stays_beside_a_near_duplicate_with_its_id(spark):
    base = " ".join(map(str, range(100)))
    rows = [(1, base), (2, base + " more"), (2, "a text of its own with other words"), (3, "one more text that stands alone")]
    kept = jaccard.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert bag(kept) == bag([rows[0], rows[2], rows[3]])


def test_very_large_groups_are_split(monkeypatch, spark):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 200)
    monkeypatch.setattr(jaccard, "LIST_NODES", 8)
    rng = random.Random(5)
    base = [str(i) for i in range(100)]
    near = [(i, " ".join([*base[:-2], str(rng.random()), str(i)])) for i in range(40)]
    assert {r.component_id for r in jaccard.similar_documents(spark.createDataFrame(near, "doc_id long, text string")).collect()} == {0}


def test_mix(docs):
    rows = mixing.copies_per_document(docs).collect()
    again = mixing.copies_per_document(docs.repartition(3)).collect()
    assert bag((r.doc_id, r.taken) for r in rows) == bag((r.doc_id, r.taken) for r in again)
    words = Counter()
    for r in made_documents():
        words[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, [5, 2, 1, 5, 2]))
    target, free, left = {}, set(order), sum(words.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * words[s]}
        target |= {s: 3.0 * words[s] for s in over} if over else {s: level * weight[s] for s in free}
        free, left = (free - over, left - sum(3 * words[s] for s in over)) if over else (set(), 0)
    for r in rows:
        assert r.source_size == words[r.source] and r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 3 * r.size
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.copies_per_document(docs.limit(0)).count() == 0


@pytest.mark.parametrize("times", [1, 2])
def test_mix_meets_targets_beside_a_very_long_document(spark, times):
    # Made-up texts: one document of each source is far longer than the others; with times = 2 every row is there twice.
    rows = [(100 * s + i, "w " * (20 + i % 7 if i else 600), f"s{s:02}") for s in range(24) for i in range(60)] * times
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.copies_per_document(docs, weights=(3, 2, 4)).select("source", "taken", "target").collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(target) == 24
    assert all(abs(taken[s] - target[s]) <= times * 26 / 2 for s in target)


@pytest.mark.parametrize("power", [0.0, 0.5])
def test_mix_equals_plain_pareto_sampling(spark, power):
    rng = random.Random(11)
    rows = [(i, "w " * int(2 ** rng.uniform(0, 9)), f"s{i % 5}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = {r.doc_id: r.u for r in docs.select("doc_id", mixing._draw("mix", F.col("doc_id"), F.col("text")).alias("u")).collect()}
    got = mixing.copies_per_document(docs, length_power=power).collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        whole, part = divmod(own[0].target / own[0].source_size, 1)
        low, high = 0.0, 1.0
        for _ in range(100):  # the level at which the chances add up to the missing words
            level = (low + high) / 2
            chance = {r.doc_id: min(1.0, level * 2 ** (power * r.size.bit_length())) for r in own}
            low, high = (level, high) if sum(chance[r.doc_id] * r.size for r in own) < part * own[0].source_size else (low, level)
        sure = {i for i, c in chance.items() if c > 1 - 1e-9}
        odds = {r.doc_id: drawn[r.doc_id] / (1 - drawn[r.doc_id]) * (1 - chance[r.doc_id]) / chance[r.doc_id] for r in own if r.doc_id not in sure}
        size = {r.doc_id: r.size for r in own}
        left, taken = sum(chance[i] * size[i] for i in odds), set()
        for i in sorted(odds, key=odds.get):
            if size[i] <= left:
                taken.add(i)
                left -= size[i]
        taken |= set(sorted((i for i in odds if i not in taken and size[i] < 2 * left), key=lambda i: (size[i], odds[i]))[:1])
        assert {r.doc_id: r.copies for r in own} == {i: whole + (i in sure or i in taken) for i in size}


def test_toxicity(spark):
    # Made-up words: a document is toxic if one of its sentences holds a bad one.
    rng = random.Random(2)
    good, bad = [f"word{chr(97 + i)}" for i in range(26)], ["zorgle", "blixnak", "quimfo"]
    rows, toxic = [], []
    for i in range(600):
        sentences = [" ".join(rng.choices(good, k=8)) for _ in range(rng.randint(1, 12))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(bad)
        rows.append((i, ". ".join(sentences) + ".", "x"))
        toxic.append((i, int(i % 4 == 0)))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "12 !", "x")]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame([*toxic, (None, 1), (5, None)], "doc_id long, toxic int")
    trained = labels.where(~toxicity.held_out(F.col("doc_id")))
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, trained).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted == y for i, y in toxic) >= 0.97 * len(toxic)
    assert all(any(b in found[i].worst_sentence for b in bad) for i, y in toxic if found[i].predicted and y)
    assert found[1000].worst_sentence is None and found[1000].score == found[1001].score < 0.7
    clean = toxicity.without_toxic(docs, trained)
    assert clean.columns == docs.columns and clean.count() == sum(not r.predicted for r in found.values())
    assert toxicity.toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0


def test_toxicity_is_noisy_or_of_sentences(spark):
    # Made-up words. Every sentence is also a document of its own, and repeated rows get the same score.
    rng = random.Random(9)
    words = [f"word{chr(97 + i)}" for i in range(20)]
    parts = [[" ".join(rng.choices(words, k=6)) + rng.choice(["", "", "", " zorgle"]) for _ in range(rng.randint(1, 6))] for _ in range(200)]
    parts.append([" ".join(rng.choices(words, k=6)) for _ in range(20_000)])
    docs = [(i, ". ".join(p)) for i, p in enumerate(parts)]
    alone = [(1000 + 100_000 * i + k, x) for i, p in enumerate(parts) for k, x in enumerate(p)]
    labels = spark.createDataFrame([(i, int("zorgle" in text)) for i, text in docs], "doc_id long, toxic int")
    table = spark.createDataFrame([*docs, docs[3], *alone], "doc_id long, text string")
    rows = toxicity.toxicity_scores(table, labels).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(docs) + 1 + len(alone) and len({r.score for r in rows if r.doc_id == 3}) == 1
    assert max(score.values()) > 0.9
    for i, p in enumerate(parts):
        clean = np.prod([1 - score[1000 + 100_000 * i + k] for k in range(len(p))])
        assert score[i] == pytest.approx(1 - clean, abs=1e-6)
