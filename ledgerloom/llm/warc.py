"""Web pages in WARC archives with an index, and reading selected records through coalesced ranges.

Every task writes one archive of separately compressed records and returns an index row for each:
its file, offset, length, address and payload digest. A payload that an earlier page has already is
stored once; the others are revisit records. Readers take any part of the index, sort it by place
and fetch neighbouring records with one read. An archive of a task that failed has no index rows.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import saved, slices
from ledgerloom.session import new_work_dir

GAP = 64 << 10  # bytes between two records that are read rather than skipped
MOST_AT_ONCE = 8 << 20
INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload binary"
)


def with_first_page(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, refers_to): refers_to is the smallest page with an equal payload, NULL on
    that page itself."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(saved(first.select("digest", "first"), "archives"), "digest", "left")
    return rows.select("page_id", "url", "payload", F.expr("if(page_id <=> first, NULL, first)").alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str) -> bytes:
    """One WARC record; page ids serve as record ids."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$&'()*+,/:;=?@[]~%")
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return f"WARC/1.1\r\n{''.join(f'{k}: {v}\r\n' for k, v in head.items())}\r\n".encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their saved index.

    A NULL page is an empty payload. ``folder`` must be on storage that every executor can write.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, at, out = None, 0, None
        for batch in slices(batches, "payload"):
            rows = []
            if out is None and batch.num_rows:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path, recursive=True)
                file = f"{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(f"{path}/{file}", compression=None)
            for row in batch.to_pylist():
                digest = b32encode(hashlib.sha1(row["payload"]).digest()).decode()
                data = gzip.compress(record(row["page_id"], row["url"], row["payload"], row["refers_to"], digest), 6)
                out.write(data)
                rows.append((row["page_id"], row["url"], f"{folder}/{file}", at, len(data), digest))
                at += len(data)
            if rows:
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch(columns, ["page_id", "url", "file", "offset", "length", "payload_digest"])
        if out is not None:
            out.close()

    return saved(with_first_page(pages).mapInArrow(write, INDEX), "archive-index")


def parse(data: bytes) -> dict:
    """The fields of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    stored = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": len(payload) if stored else int(declared["Content-Length"]),
        "payload": payload if stored else None,
    }


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows. A revisit record has no payload of its own."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip([c.split()[0] for c in RECORD.split(", ")], kinds, strict=True)))

    def fetch(group: list[tuple[str, int, int]]) -> pa.RecordBatch:
        store, path = fs.FileSystem.from_uri(group[0][0])
        start, end = group[0][1], group[-1][1] + group[-1][2]
        with store.open_input_file(path) as source:
            data = source.read_at(end - start, start)
        parts = (data[at - start : at - start + n] for _, at, n in group)
        return pa.RecordBatch.from_pylist([parse(zlib.decompress(p, 31)) for p in parts], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[str, int, int]] = []
        for batch in batches:
            for file, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                if group and (
                    file != group[0][0] or at > sum(group[-1][1:]) + GAP or at + n > group[0][1] + MOST_AT_ONCE
                ):
                    yield fetch(group)
                    group = []
                group.append((file, at, n))
        if group:
            yield fetch(group)

    places = index.select("file", "offset", "length").repartitionByRange("file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's record."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_work_dir(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
