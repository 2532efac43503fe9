"""WARC archives of web pages, written by many tasks and read back as chunks.

A page's payload is written once; other pages with an equal payload become
revisit records that refer to it. Readers turn a record into rows of bounded
size, numbered from 0, each with the digest of the payload up to its end. So no
record has to fit into memory, however large it is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpline.llm.storage import discard, saved

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema(
    [(n, pa.string()) for n in ("archive", "record_id", "record_type", "refers_to", "uri")]
    + [("offset", pa.int64()), ("payload_bytes", pa.int64()), ("chunk", pa.int64()), ("digest", pa.string()), ("data", pa.binary())]
)


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _header_value(text: str) -> str:
    """Keep a value on its line."""
    return text.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") if "\n" in text or "\r" in text else text


def _record(page: dict, date: str) -> Iterator[bytes]:
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page['page'] is None else page['page']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_value(page['uri'] or '')}",
        f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}",
        *([f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {_REVISIT}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(payload))}",
    ]
    yield "\r\n".join(lines).encode() + b"\r\n\r\n" + http
    if not revisit:
        yield payload
    yield b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, dedup_from: int = 0, archive_bytes: int = 1 << 29,
    id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Write one record per page into gzipped archives in a shared folder.

    Of pages with equal payloads of ``dedup_from`` bytes or more, the one with
    the largest identifier holds the payload; if several rows are that page,
    each does. A page without an identifier refers to it like others, or holds
    the payload where no page with that payload has one. Its record is named
    ``<urn:page:>``. An identifier may stand for several payloads. A null
    payload is empty. Returns
    the ``archive`` paths that finished tasks wrote; files that lost tasks leave
    behind are not among them. ``folder`` is a URI that pyarrow can open.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("page"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"))
    prints = pages.select("page", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size")).where(F.col("size") >= dedup_from)
    # Written, so that the join can split the rows of a very common payload.
    holders = saved(prints.groupBy("sha1", "size").agg(F.max("page").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n"))
    later = prints.join(holders, ["sha1", "size"]).where(~F.equal_null("page", "refers_to"))
    revisits = later.select(F.col("page").alias("later"), F.col("sha1").alias("digest"), "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = out = None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
                    for part in _record(batch.slice(i, 1).to_pylist()[0], date):
                        member.write(part)
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.record_batch([[f"{folder}/{name}"]], names=["archive"])
        if out is not None:
            out.close()
            yield pa.record_batch([[f"{folder}/{name}"]], names=["archive"])

    same = F.equal_null("page", "later") & (F.sha1("payload") == F.col("digest"))
    joined = pages.join(revisits, same, "left").select("page", "uri", "payload", "refers_to")
    archives = saved(joined.mapInArrow(write, "archive string"))
    discard(holders)
    return archives


def _headers(stream) -> dict[str, str]:
    """The lines up to an empty one, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _chunks(archive: str, stream, chunk_bytes: int, with_data: bool) -> Iterator[dict]:
    while stream.readline():
        offset = stream.tell()
        head = _headers(stream)
        left, before = int(head.get("content-length", 0)), stream.tell()
        if "application/http" in head.get("content-type", ""):
            http = _headers(stream)
            left -= stream.tell() - before
        else:
            http = {"content-length": str(left)}
        row = {
            "archive": archive, "record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"), "uri": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"), "offset": offset, "payload_bytes": int(http.get("content-length", left)),
        }
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "digest": head.get("warc-payload-digest", "").removeprefix("sha1:"), "data": b""}
        else:
            sha1, number = hashlib.sha1(), 0
            while left or not number:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"{archive} ends within {row['record_id']}")
                sha1.update(data)
                left -= len(data)
                yield row | {"chunk": number, "digest": _digest(sha1), "data": data if with_data else b""}
                number += 1
        stream.read(left + 4)


def read_chunks(archives: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """Read archives (``archive`` paths) as a table of chunks.

    Each record gives one row per ``chunk_bytes`` of its payload, and at least
    one: ``archive`` and ``offset`` (in the unpacked archive) name the record,
    ``chunk`` counts from 0, ``digest`` is the SHA-1 of the payload up to the
    chunk's end and ``data`` its bytes, left empty without ``with_data``. A
    revisit has one row with the length and digest of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as file, gzip.GzipFile(fileobj=file) as stream:
                    rows, size = [], 0
                    for row in _chunks(archive, stream, chunk_bytes, with_data):
                        rows.append(row)
                        size += len(row["data"])
                        if size >= 8 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)

    strings = ", ".join(f"{n} string" for n in ("archive", "record_id", "record_type", "refers_to", "uri"))
    each = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return each.mapInArrow(read, f"{strings}, offset long, payload_bytes long, chunk long, digest string, data binary")
