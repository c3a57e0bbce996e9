"""Zstandard-compressed WARC archives: writing pages as records and reading records back.

An archive starts with a skippable frame that holds the compression dictionary; each
record is a frame of its own, so a damaged one spoils no other.  The reader loads the
dictionary, decodes one frame for each record and checks the record's version line, header
fields, lengths and payload digest.

Archives are written by Spark's own file writer and read as binary files, so they may lie
in any store that Spark reaches, and a lost task leaves no half-written archive.  A task
reads an archive whole: keep archives to about a gigabyte, as is usual for WARC.

Of pages with equal content the one with the smallest id is stored as response and the
others as revisits that refer to it.

Defined results: a null text is an empty payload; a null URL leaves its header out; of
repeated rows one is the response; null ids count as larger than all others; an empty
table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sources.files import read_table

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
# An empty skippable frame; readers pass over it, so it can stand between records.
BETWEEN_FRAMES = struct.pack("<II", SKIPPABLE[0], 0)
# The dictionary is fitted on this many pages' first characters.
SAMPLED_PAGES, SAMPLED_CHARS, DICTIONARY_BYTES = 400, 8192, 65536
READ_BYTES = 16384

RECORD_FIELDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary, error string"


def payload_digest(sha1: bytes) -> str:
    """A SHA-1 digest as WARC headers write it, without the algorithm's name."""
    return base64.b32encode(sha1).decode()


def train_dictionary(samples: list[str]) -> bytes:
    """A compression dictionary for texts like the samples; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [text.encode() for text in samples if text]).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_record(record_id: str, kind: str, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record with an HTTP response; a revisit keeps the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)))
    if kind == "revisit":
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{refers_to}>")]
    fields += [
        ("WARC-Payload-Digest", f"sha1:{payload_digest(hashlib.sha1(payload).digest())}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's fields and payload; raises ValueError where headers or lengths are wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"broken header line {line[:60]!r}")
        fields[name.strip().lower()] = value.strip()
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if name not in fields]
    if missing:
        raise ValueError(f"missing {', '.join(missing)}")
    if rest[-4:] != b"\r\n\r\n" or not fields["content-length"].isdigit() or int(fields["content-length"]) != len(rest) - 4:
        raise ValueError(f"Content-Length {fields['content-length']} for {len(rest) - 4} bytes")
    # Only HTTP messages have headers of their own; any other block is all payload.
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n") if is_http else (b"", b"", rest[:-4])
    revisit = fields["warc-type"] == "revisit"
    size = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)", http)
    if size and not revisit and int(size[1]) != len(payload):
        raise ValueError(f"HTTP Content-Length {int(size[1])} for {len(payload)} bytes")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if not revisit:
        own = payload_digest(hashlib.sha1(payload).digest())
        if digest and digest != own:
            raise ValueError("the payload's digest differs")
        digest = own
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": int(size[1]) if revisit and size else len(payload),
        "payload_digest": digest,
        "payload": None if revisit else payload,
        "error": None,
    }


def read_frames(data: memoryview) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary of its leading frame."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack("<II", data[at : at + 8]) if len(data) - at >= 8 else (0, 0)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(data[8 : 8 + size])
                if content[:4] == struct.pack("<I", 0xFD2FB528):  # the dictionary itself may be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            piece = data[at : at + READ_BYTES]
            if not len(piece):
                raise zstandard.ZstdError("the archive ends within a frame")
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, dictionary: bytes, date: str) -> None:
    """Write (``record_id``, ``record_type``, ``url``, ``refers_to``, ``html``) rows, one archive for each task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=trained)
        head = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            frames = head + [
                compressor.compress(make_record(row["record_id"], row["record_type"], row["url"], row["refers_to"], (row["html"] or "").encode(), date))
                for row in batch.to_pylist()
            ]
            head = head if not batch.num_rows else []
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = pages.select("record_id", "record_type", "url", "refers_to", "html").mapInArrow(run, "frame binary")
    # A task must not start a second file, which would lack the dictionary.
    frames.select(F.col("frame").cast("string")).write.option("lineSep", BETWEEN_FRAMES.decode()).option("maxRecordsPerFile", 0).text(path)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Every record of the archives in a folder.

    A record with wrong headers, lengths or digest fails the read if ``strict``; otherwise
    it becomes a row with nothing but an ``error``.  A frame that cannot be decoded ends
    its archive in the same way.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = dict.fromkeys(name.split()[0] for name in RECORD_FIELDS.split(", "))
        kinds = pa.schema([(name, {"bigint": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                           for name, kind in map(str.split, RECORD_FIELDS.split(", "))])
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                try:
                    for data in read_frames(memoryview(content.as_buffer())):
                        try:
                            rows.append(parse_record(data))
                        except ValueError as error:
                            if strict:
                                raise ValueError(f"{file}: {error}") from error
                            rows.append(empty | {"error": str(error)})
                        held += len(data)
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                except zstandard.ZstdError as error:
                    if strict:
                        raise ValueError(f"{file}: {error}") from error
                    rows.append(empty | {"error": str(error)})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD_FIELDS)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages as records: equal texts refer to the one with the smallest ``page_id``.

    Repeated texts are found on ids and digests alone; the texts move once, by row number,
    so a text that many pages share does not gather them in one task.
    """
    spark = pages.sparkSession
    path = new_work_dir(spark, "page-rows")
    pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.sha1("html")).write.parquet(path)
    rows = spark.read.parquet(path)
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "row")
    first = rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    first_path = new_work_dir(spark, "first-pages")
    first.select("digest", "first").write.parquet(first_path)
    revisits = rows.select("digest", "row").join(spark.read.parquet(first_path), "digest").where("row != first.row").select("row", "first")

    def record_id(page, row):
        return F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("")), row)

    return rows.join(revisits, "row", "left").select(
        record_id(F.col("page_id"), F.col("row")).alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        "url",
        F.when(F.col("first").isNotNull(), record_id(F.col("first.page_id"), F.col("first.row"))).alias("refers_to"),
        "html",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives and list the records that reading them gives."""
    pages = read_table(spark, data_dir, "pages")
    sample = pages.where("html != ''").select(F.substring("html", 1, SAMPLED_CHARS).alias("html")).limit(SAMPLED_PAGES).collect()
    path = new_work_dir(spark, "archives")
    write_archives(mark_revisits(pages), path, train_dictionary([row["html"] for row in sample]), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def page_of(record):
        return F.regexp_extract(record, "^urn:page:(-?[0-9]*):", 1).try_cast("bigint")

    return read_archives(spark, path).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of(F.col("refers_to")).alias("refers_to"))
