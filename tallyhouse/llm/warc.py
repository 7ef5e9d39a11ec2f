"""Web archives: WARC records in Zstandard frames, one frame per record, with a shared dictionary in front.

An archive file starts with a skippable frame that holds the dictionary; every record is a frame of its own, so a
reader can start at any record. Pages with equal payloads are stored once: the page with the largest id is a response
record and the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.files import new_file, one_task_each, opened, written
from tallyhouse.llm.tables import arrow_batch, slices, stored
from tallyhouse.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
PAGE, NO_PAGE = 0x7061676500004000, 0x6E756C6C00004000
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 8_000, 32_768


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, payload, digest (SHA-1 in hex) and refers_to, null for responses.

    Of the pages with equal payloads of at least ``least_bytes``, all but those with the largest page_id refer to it.
    Rows that repeat that very page_id are responses too. A null id ranks below all others; a null html is empty.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= least_bytes)
    latest = stored(large.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", "latest"), "repeated-payloads")
    older = F.col("page_id").isNull() | (F.col("page_id") < F.col("latest"))
    return (rows.join(latest, "digest", "left")
            .select("page_id", "url", "payload", "digest", F.when(older, F.col("latest")).alias("refers_to")))


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from the starts of SAMPLE_PAGES pages; empty if there is too little text.

    The pages are picked by a hash of their names alone, so no more than their starts ever reach the driver.
    """
    name = F.xxhash64("page_id", "url")
    filled = pages.where("length(html) > 0")
    picked = [r[0] for r in filled.select(name.alias("h")).orderBy("h").limit(SAMPLE_PAGES).collect()]
    some = (filled.where(name.isin(picked)).groupBy(name.alias("h")).agg(F.min(F.substring("html", 1, SAMPLE_CHARS)).alias("t"))
            .orderBy("h").collect() if picked else [])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["t"].encode() for r in some]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_id(page_id: int | None) -> str:
    """A record name that holds the page's id."""
    high, low = (NO_PAGE, 0) if page_id is None else (PAGE, page_id & (2**64 - 1))
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | low)}>"


def page_of(name: str) -> int | None:
    """The page id that a record name holds, or null if it holds none, as in archives made elsewhere."""
    try:
        value = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    except ValueError:
        return None
    low = value & (2**64 - 1)
    return low - (low >> 63 << 64) if value >> 64 == PAGE else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, whose length field tells the size of the full payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to archive files in ``folder``, one per task; returns one row per file: path, records."""
    dictionary = train_dictionary(pages)
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compress = zstandard.ZstdCompressor(level=3, write_checksum=True, **shared).compress
        path, records = new_file(folder, "warc.zst"), 0
        with written(path) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for part in slices(batch, "payload"):
                    for row in part.to_pylist():
                        out.write(compress(record(**row, date=date)))
                        records += 1
        if records:
            yield arrow_batch(schema, path=[path], records=[records])

    return stored(with_revisits(pages).mapInArrow(write, "path string, records long"), "archives")


def frames(file) -> Iterator[bytes]:
    """The content of each frame, read with the dictionary if a frame in front holds one."""
    magic, size = struct.unpack("<II", file.read(8).ljust(8, b"\0"))
    dictionary = file.read(size) if magic == DICTIONARY_FRAME else b""
    if magic != DICTIONARY_FRAME:
        file.seek(0)
    if dictionary.startswith(FRAME):  # the dictionary itself may be compressed
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    decompressor = zstandard.ZstdDecompressor(**shared)
    data = file.read(READ_BYTES)
    while data:
        frame, content = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            content.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield b"".join(content)
        data = data or file.read(READ_BYTES)


def parse(content: bytes) -> dict:
    """Headers and payload of one record; raises ValueError if a length, a header or the digest is wrong.

    The payload of an HTTP record is what follows the HTTP header. Its length and digest are checked where the record
    states them; without a stated digest, that of the payload is given.
    """
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not found or not re.fullmatch(r"WARC/1\.\d", version) or missing:
        raise ValueError(f"not a WARC record: {version[:20]!r}, missing {sorted(missing)}")
    name, kind, length = fields["warc-record-id"], fields["warc-type"], int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the record's length is wrong")
    payload, size = rest[:length], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
        size = int(stated[1]) if stated else None
    own = hashlib.sha1(payload).digest()
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or own.hex()
    if len(digest) == 32:  # the usual base 32 instead of hexadecimal digits
        digest = base64.b32decode(digest.upper()).hex()
    if kind == "response" and (size not in (None, len(payload)) or len(digest) == 40 and digest != own.hex()):
        raise ValueError(f"{name}: the payload does not match its length or digest")
    refers = fields.get("warc-refers-to")
    return {"page_id": page_of(name), "payload_bytes": len(payload) if size is None else size, "payload_digest": digest,
            "record_type": kind, "refers_to": page_of(refers) if refers else None,
            "url": fields.get("warc-target-uri"), "payload": payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed in column path; ``payloads`` adds the page itself, empty for revisits."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        *[("payload", pa.binary())] * payloads])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as file:
                    rows, size = [], 0
                    for content in frames(file):
                        rows.append(parse(content))
                        size += len(content)
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    declared = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return one_task_each(archives.select("path"), "path").mapInArrow(read, declared + ", payload binary" * payloads)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder and read their records back, without the payloads."""
    return read_archives(write_archives(pages, work_dir(spark, "warc")), payloads=False)
