"""Web archives (WARC 1.1): write pages as archives, and read archives back as captures.

A capture is a transaction of up to three records: the response, the request that led to it and
metadata.  The latter two name the response as concurrent to them.  Of equal payloads, only one
is stored; the other captures are "revisit" records that carry its digest.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import join_hot
from tidewater.session import shared_folder

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: groups of equal payloads that are broadcast at most, at about 200 bytes each
BROADCAST_GROUPS = 100_000
#: payload bytes in one Arrow batch of records, at which it is closed
_BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, block: Column, content_type: str, headers: dict[str, Column]) -> Column:
    """A record as text; headers that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(END)) for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1{END}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind, F.lit(END),
                    *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit(f"Content-Type: {content_type}{END}Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block)


def _with_original(rows: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``original``, the row with the largest id, to rows whose payload others have too."""
    repeated = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "url")).alias("original"), F.first(F.xxhash64("digest")).alias("_check")) \
        .where("n > 1").drop("n").checkpoint()
    if repeated.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(repeated.drop("_check")), "digest", "left")
    return join_hot(rows, repeated, "digest", F.xxhash64("digest"), "left")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, pages_per_file: int = 5000) -> None:
    """Write every row of ``pages`` as a capture, in compressed archives in a new folder.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is
    the response and the others revisit it; rows that repeat its id are responses too.  A NULL
    payload is empty, and a NULL id or address is left out of the records.  An empty table gives
    archives without records.
    """
    shared_folder(pages.sparkSession)
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload")) \
        .withColumns({"digest": payload_digest(F.col("payload")), "size": F.octet_length("payload")})
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original.id"))
    named = _with_original(rows, least_bytes).withColumns({
        "name": F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")), "request_name": F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")),
        "metadata_name": F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")), "revisit": revisit})
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    about = {"WARC-Target-URI": F.col("url"), "WARC-Date": now}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(END + END), F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    response = _record(F.when(F.col("revisit"), "revisit").otherwise("response"), http, "application/http; msgtype=response", {
        "WARC-Record-ID": F.col("name"), **about, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(F.col("revisit"), REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(F.col("revisit"), F.col("original.url"))})
    parts = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#\s]*)([^#\s]*)", 1), F.regexp_extract(
        F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#\s]*)([^#\s]*)", 2)
    asked = F.concat(F.lit("GET "), F.when(parts[1].startswith("/"), parts[1]).otherwise(F.concat(F.lit("/"), parts[1])),
                     F.lit(f" HTTP/1.1{END}Host: "), parts[0], F.lit(END + END))
    request = _record("request", asked, "application/http; msgtype=request", {
        "WARC-Record-ID": F.col("request_name"), "WARC-Concurrent-To": F.col("name"), **about})
    fields = F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit(END)), F.lit(""))
    metadata = _record("metadata", fields, "application/warc-fields", {
        "WARC-Record-ID": F.col("metadata_name"), "WARC-Concurrent-To": F.col("name"), **about})
    named.select(F.explode(F.array(request, response, metadata))).write \
        .option("maxRecordsPerFile", 3 * pages_per_file).text(folder, compression="gzip", lineSep=END + END)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, with lower-case names, and the block of each record.

    A record that ends early, or that doesn't start as one, raises an error.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers, name = {}, ""
        while (line := stream.readline()).strip():
            text = line.decode("utf-8", "replace")
            if text[0] in " \t" and name:  # continues the line before
                headers[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                headers[name] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"truncated WARC record {headers.get('warc-record-id')}")
        yield headers, block


_RECORD = pa.schema([("record_id", pa.string()), ("concurrent_to", pa.string()), ("type", pa.string()), ("target_uri", pa.string()),
                     ("date", pa.string()), ("http_headers", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string())])


def _describe(headers: dict[str, str], block: bytes) -> tuple:
    head = None
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        head = head.decode("utf-8", "replace")
    kind = headers.get("warc-type")
    if kind == "revisit":  # its payload is elsewhere
        size, digest = None, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(block), b32encode(hashlib.sha1(block).digest()).decode()
    return (headers.get("warc-record-id"), headers.get("warc-concurrent-to"), kind, headers.get("warc-target-uri"),
            headers.get("warc-date"), head, block, size, digest)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record of the archives in a folder, compressed or not.

    Digests are computed from the payloads, but for revisits, which have none.  A file is read
    by one task, which holds it as stored (two gigabytes at most) and unpacks record by record.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_py()
                stream = gzip.open(BytesIO(raw)) if raw[:2] == b"\x1f\x8b" else BytesIO(raw)
                rows, size = [], 0
                for headers, block in parse_records(stream):
                    rows.append(_describe(headers, block))
                    size += len(block)
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)

    types = {pa.int64(): "long", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(each, ", ".join(f"{f.name} {types.get(f.type, 'string')}" for f in _RECORD))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: capture_id, response, request, metadata, further_records.

    A record belongs to the capture it is concurrent to, or else to its own.  Each of the three
    columns is a record as a struct, NULL if the archives lack it.  ``response`` may be a revisit.
    Where a capture has several records of a type, that with the smallest id is shown and
    ``further_records`` counts the others.  Records without an id are left out, as nothing can
    refer to them.
    """
    record = F.struct(*records.columns)
    capture = F.coalesce("concurrent_to", "record_id")
    part = F.when(F.col("type").isin("request", "metadata"), F.col("type")).otherwise("response")
    named = records.where("record_id is not null").select(capture.alias("capture_id"), part.alias("part"), record.alias("record"))
    kinds = ("response", "request", "metadata")
    shown = [F.min_by(F.when(F.col("part") == k, F.col("record")), F.when(F.col("part") == k, F.col("record.record_id"))).alias(k)
             for k in kinds]
    several = sum((F.greatest(F.count_if(F.col("part") == k) - 1, F.lit(0)) for k in kinds), F.lit(0))
    return named.groupBy("capture_id").agg(*shown, several.alias("further_records"))


def page_captures(captures: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for archives of pages.

    ``page_id`` is the id in the capture's metadata.  A revisit refers to the page that has its
    payload, and has that payload's size; if the archives don't hold it, both are NULL.  Of
    several responses with one payload, it refers to the one with the largest id.
    """
    shared_folder(captures.sparkSession)
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), r"(?m)^page-id: (-?\d+)", 1).try_cast("long")
    rows = captures.where("response is not null").select(page.alias("page_id"), *[
        F.col(f"response.{c}") for c in ("type", "payload_bytes", "payload_digest")]).checkpoint()
    stored, revisits = rows.where("type <> 'revisit'"), rows.where("type = 'revisit'")
    check = F.xxhash64("payload_digest")
    wanted = revisits.select("payload_digest").distinct()
    originals = stored.join(wanted, "payload_digest", "left_semi").groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"), F.first("payload_bytes").alias("size"), F.first(check).alias("_check"))
    found = join_hot(revisits, originals, "payload_digest", check, "left").withColumn("payload_bytes", F.col("size"))
    both = stored.withColumn("refers_to", F.lit(None).cast("long")).unionByName(found.drop("size"))
    return both.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
