"""Web archives, near-duplicate vectors and nearest neighbours on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections import Counter

import numpy as np
import pytest
import zstandard

from tallyhouse.llm import nearest, vectordups, warc


def test_archive_round_trip(spark):
    big, other = "<p>é</p>" * 200, "<b>x</b>" * 200
    rows = [(1, "http://a/ b", big), (2, None, big), (9, "http://c", big), (3, "u\r\nv", "small"), (4, "u", "small"), (5, "u", None),
            (6, "u", ""), (None, "u", other), (-7, "u", other), (8, "u", "y" * 3_000_000), (4, "u", "small")]
    got = warc.archive_round_trip(spark, spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, record_type int"))
    refers = {1: 9, 2: 9, None: -7}
    want = Counter((i, len(h := (html or "").encode()), hashlib.sha1(h).hexdigest(), "revisit" if i in refers else "response", refers.get(i)) for i, _, html in rows)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got.collect()) == want
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(spark, empty).count() == 0


def test_damaged_record_is_refused():
    # A deliberately shortened record.
    record = warc.record(1, "u", b"text", hashlib.sha1(b"text").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse(record)["payload"] == b"text"
    with pytest.raises(ValueError):
        warc.parse(record[:-1])
    with pytest.raises(ValueError):
        warc.parse(record.replace(b"text\r\n", b"tent\r\n"))


def made_vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    near = base[:10].repeat(5, 0) + 0.03 * rng.standard_normal((50, 16))
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(np.concatenate([base, near, near[:10]]))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0] * 4, rows[0][1]]
    return rows + [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None), rows[1]]


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def test_near_duplicate_vectors(spark):
    rows = made_vectors()
    got = vectordups.near_duplicate_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, kept int"))
    count = Counter()
    group = [r[0] for r in rows]
    vectors = [np.float32(r[1]).astype(float) if usable(r[1]) else None for r in rows]
    near = [[a != b and vectors[a] is not None and vectors[b] is not None and rows[a][2] is not None and rows[a][2] == rows[b][2]
             and vectors[a].size == vectors[b].size
             and vectors[a] @ vectors[b] >= 0.98 * np.linalg.norm(vectors[a]) * np.linalg.norm(vectors[b]) for b in range(len(rows))] for a in range(len(rows))]
    for _ in range(8):
        for a in range(len(rows)):
            group[a] = min([group[a], *(group[b] for b in range(len(rows)) if near[a][b])])
    count = Counter((r[0], sum(near[a]), group[a], r[0] == group[a]) for a, r in enumerate(rows))
    assert Counter(map(tuple, got.collect())) == count


@pytest.mark.parametrize("count", [12, 400])
def test_near_vectors_in_different_partitions_are_linked(spark, count):
    vectors = np.ones(16) + 0.01 * np.random.default_rng(6).standard_normal((count, 16))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = vectordups.near_duplicate_vectors(table, passes=1).collect()
    finally:
        spark.conf.set(name, before)
    assert {(r.n_links, r.component_id) for r in got} == {(count - 1, 0)}


def test_nearest_vectors(spark):
    rows = [r for r in made_vectors() if r[0] != 1]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), count=5).collect()
    hits = total = 0
    for query in [r for r in rows if r[0] % 20 == 0 and usable(r[1])]:
        own = np.float32(query[1]).astype(float)
        scores = sorted((-float(np.float32(r[1]).astype(float) @ own), r[0]) for r in rows if usable(r[1]) and len(r[1]) == own.size and r[0] != query[0])
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query[0])
        assert [r for r, _, _ in found] == list(range(1, 6))
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        hits += len({i for _, i, _ in found} & {i for _, i in scores[:5]})
        total += 5
    assert hits >= 0.9 * total
    assert nearest.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_archive_made_elsewhere(tmp_path):
    # Made up for the test: no dictionary, no payload length, a digest in base 32, and a record that is no page.
    digest = base64.b32encode(hashlib.sha1(b"<p>hi").digest()).decode()
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi"
    records = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
               f"{more}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
               for kind, more, body in [("warcinfo", "Content-Type: application/warc-fields\r\n", b"software: x\r\n"),
                                        ("response", f"Content-Type: application/http\r\nWARC-Payload-Digest: sha1:{digest}\r\n", page)]]
    path = tmp_path / "other.warc.zst"
    path.write_bytes(b"".join(zstandard.ZstdCompressor().compress(r) for r in records))
    with open(path, "rb") as file:
        info, response = [warc.parse(content) for content in warc.frames(file)]
    assert info["record_type"] == "warcinfo" and info["page_id"] is None
    assert response["payload"] == b"<p>hi" and response["payload_bytes"] == 5 and response["payload_digest"] == hashlib.sha1(b"<p>hi").hexdigest()
