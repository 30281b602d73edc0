"""Archives: what is written reads back, and other writers' archives are read too."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections import Counter

import pytest

from tidewater.llm.warc import assemble_captures, page_captures, read_records, write_archives

PAGES = "page_id long, url string, html string, payload string"


def read_back(spark, rows: list[tuple], folder: str, **options):
    write_archives(spark.createDataFrame(rows, PAGES), folder, **options)
    return assemble_captures(read_records(spark, folder))


def expected(rows: list[tuple], least: int = 0) -> Counter:
    pages, top = [(r[0], (r[2] or "").encode()) for r in rows], {}
    for page, html in pages:
        top[html] = max(top.get(html, page), page)
    out = Counter()
    for page, html in pages:
        first = len(html) < least or top[html] == page
        out[page, len(html), b32encode(hashlib.sha1(html).digest()).decode(), "response" if first else "revisit", None if first else top[html]] += 1
    return out


@pytest.mark.parametrize("least", [0, 5])
def test_pages_read_back_from_their_archives(spark, tmp_path, least):
    # made-up pages: text that looks like records, odd addresses, copies, repeated and empty rows
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n"
    rows = [(i, f"http://example.org/{i}?q=é", html, "x") for i, html in enumerate(
        [tricky, "<p>é🙂</p>", "", None, "same", "same", "longer one", "longer one", "\r\n", "\n"])]
    rows += [(50 + i, "http://example.org/copy", "copied text", "x") for i in range(40)]
    rows += [(90, None, tricky, None), (91, "no address", "b" * 100_000, None), (92, "a://b\r\nc", "d", None), rows[1], rows[1]]
    captures = read_back(spark, rows, str(tmp_path / "a"), least_bytes=least, pages_per_file=7).checkpoint()
    assert Counter(tuple(r) for r in page_captures(captures).collect()) == expected(rows, least)
    shown = {bytes(r.response.payload).decode(): r for r in captures.collect() if r.response.type == "response"}
    assert shown[tricky].request.http_headers.startswith("GET /") and shown[tricky].further_records == 0


def test_no_pages(spark, tmp_path):
    assert page_captures(read_back(spark, [], str(tmp_path / "none"))).count() == 0


def record(kind: str, name: str, block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *headers, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_reads_archives_with_one_compressed_member_per_record(spark, tmp_path):
    # made-up records: binary payload, two metadata records, a request whose response is missing
    http = "Content-Type: application/http"
    records = [record("warcinfo", "<i>", b"software: x"), record("response", "<r>", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00", http),
               record("metadata", "<m2>", b"b: 2", "WARC-Concurrent-To: <r>"), record("metadata", "<m1>", b"a: 1", "WARC-Concurrent-To: <r>"),
               record("request", "<q>", b"GET / HTTP/1.1\r\n\r\n", http, "WARC-Concurrent-To: <lost>")]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "two.warc").write_bytes(record("revisit", "<v>", b"", "WARC-Payload-Digest: sha1:NOWHERE"))
    rows = assemble_captures(read_records(spark, str(tmp_path)))
    found = {r.capture_id: r for r in rows.collect()}
    assert set(found) == {"<i>", "<r>", "<lost>", "<v>"}
    assert bytes(found["<r>"].response.payload) == b"\xff\x00" and found["<r>"].further_records == 1
    assert bytes(found["<r>"].metadata.payload) == b"a: 1" and found["<lost>"].response is None
    assert [tuple(r) for r in page_captures(rows).where("record_type = 'revisit'").collect()] == [(None, None, "NOWHERE", "revisit", None)]


def test_truncated_archive_stops_the_read(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("response", "<r>", b"0123456789")[:-10])
    with pytest.raises(Exception, match="truncated WARC record"):
        read_records(spark, str(tmp_path)).collect()
