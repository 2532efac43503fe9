"""Archives: an exact round trip of payloads, and of what refers to what."""

import base64
import gzip
import hashlib
import os

from chirpline.llm.warc import read_chunks, write_archives


def test_round_trip(spark, scratch):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x\r\n\r\nWARC/1.1\r\n" * 5000, "<p>é</p>", "tail\r\n"]
    rows = [(i, "http://a.example/\r\nX: 1" if i == 3 else None if i == 4 else f"http://a.example/{i}", t, "x") for i, t in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    archives = write_archives(pages, f"file://{scratch}/warc", archive_bytes=100)
    found = {}
    for r in sorted(read_chunks(archives, chunk_bytes=1000).collect(), key=lambda r: (r.record_id, r.chunk)):
        found.setdefault(r.record_id, []).append(r)
    assert set(found) == {f"<urn:page:{i}>" for i in range(len(html))}
    for i, text in enumerate(html):
        payload, chunks = (text or "").encode(), found[f"<urn:page:{i}>"]
        keeper = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
        assert chunks[-1].digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert chunks[0].payload_bytes == len(payload) and [c.chunk for c in chunks] == list(range(len(chunks)))
        if keeper == i:
            assert chunks[0].record_type == "response" and b"".join(bytes(c.data) for c in chunks) == payload
        else:
            assert chunks[0].record_type == "revisit" and chunks[0].refers_to == f"<urn:page:{keeper}>"
    names = os.listdir(f"{scratch}/warc")
    assert len(names) > 1 and gzip.open(f"{scratch}/warc/{names[0]}").read(8) == b"WARC/1.1"
    small = read_chunks(write_archives(pages, f"file://{scratch}/b", dedup_from=10)).collect()
    assert not [r for r in small if r.record_type == "revisit"]
    assert read_chunks(write_archives(pages.limit(0), f"file://{scratch}/c")).count() == 0


def test_null_and_repeated_pages(spark, scratch):
    """No payload is lost when pages share an identifier or have none."""
    rows = [(5, "own"), (5, "common"), (9, "common"), (9, "common"), (None, "common"), (None, "alone"), (None, "twice"), (None, "twice"), (7, "alone 7")]
    pages = spark.createDataFrame([(i, None, t) for i, t in rows], "page_id long, url string, html string")
    found = read_chunks(write_archives(pages, f"file://{scratch}/odd")).collect()
    payloads = sorted(((r.record_id, bytes(r.data).decode(), r.refers_to) for r in found), key=lambda r: r[:2])
    name = lambda i: f"<urn:page:{i}>"
    assert payloads == sorted(
        [(name(5), "own", None), (name(5), "", name(9)), (name(9), "common", None), (name(9), "common", None), (name(""), "", name(9))]
        + [(name(""), "alone", None), (name(""), "twice", None), (name(""), "twice", None), (name(7), "alone 7", None)], key=lambda r: r[:2]
    )
