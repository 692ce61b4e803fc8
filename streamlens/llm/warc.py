"""Web archives (WARC 1.1): writing pages, and reading any archive back.

Pages are written as HTTP responses in chunked transfer framing; long ones
are cut into a first segment and continuation records.  A page whose body
equals that of an earlier page is a revisit record without body.

Reading streams each compressed file's lines through a parser that holds one
record at a time, so archives of any size can be read.  Continuation records
may stand anywhere: all segments are grouped by the record they continue, put
in order of their number and checked against the stated total length before
the transfer framing is undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import text_of, written

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
LEAST_REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
HTTP_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
DATE = "2026-01-01T00:00:00Z"


def cut_text(data: bytes, size: int) -> list[bytes]:
    """Pieces of about ``size`` bytes that do not split a UTF-8 character; none for no data."""
    pieces, at = [], 0
    while at < len(data):
        end = min(len(data), at + size)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        pieces.append(data[at:end])
        at = end
    return pieces


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cut_text(body, size)) + b"0\r\n\r\n"


def unchunked(message: bytes) -> bytes | None:
    """The body of an HTTP message, its chunked framing undone if it has any; None if it is broken off."""
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap:
        return None
    if not re.search(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b", head):
        return body
    pieces, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:end]) if end > 0 else None
        if not size:
            return None
        n = int(size[0], 16)
        if n == 0:
            return b"".join(pieces)
        if len(body) < end + 4 + n:
            return None
        pieces.append(body[end + 2:end + 2 + n])
        at = end + 4 + n


def record(kind: str, own: str, uri: str, block: bytes, *more: str) -> bytes:
    """One record without the two line ends that close it."""
    head = ("WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{own}>", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {uri}", *more, f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block


def page_records(name: str, own: str, uri: str, body: bytes, revisits: str | None, segment: int) -> Iterator[bytes]:
    """The records of one page; ``own`` is the record's URN, ``revisits`` that of the page with the same body."""
    if revisits:
        yield record("revisit", own, uri, b"", f"WARC-Refers-To: <{revisits}>", f"WARC-Page-Name: {name}",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    message = HTTP_OK + chunked(body)
    parts = cut_text(message, segment)
    if len(parts) == 1:
        yield record("response", own, uri, message, f"WARC-Page-Name: {name}", "Content-Type: application/http;msgtype=response")
        return
    yield record("response", own, uri, parts[0], f"WARC-Page-Name: {name}", "WARC-Segment-Number: 1",
                 "Content-Type: application/http;msgtype=response")
    for n, part in enumerate(parts[1:], 2):
        last = (f"WARC-Segment-Total-Length: {len(message)}",) if n == len(parts) else ()
        yield record("continuation", f"{own}:{n}", uri, part, f"WARC-Segment-Origin-ID: <{own}>", f"WARC-Segment-Number: {n}", *last)


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed archives below ``path``, one file per task.

    Of pages with equal bodies of at least 100 bytes, that with the least
    page_id is a response and the others revisit it; rows that repeat this
    page_id are responses too.  A record's id is ``urn:page:`` and the page_id,
    which revisits name; only rows that share a page_id have more in their ids,
    to tell them apart.  A null html is an empty body, a null url an
    empty one, line ends in a url are left out; a null page_id is written as
    an empty name, and a page without id is only revisited by none.
    """
    body = F.encode(text_of("html"), "UTF-8")
    own = pages.select("page_id", F.regexp_replace(text_of("url"), r"[\r\n]", "").alias("uri"), body.alias("body"),
                       F.when(F.octet_length(text_of("html")) >= LEAST_REVISIT_BYTES, F.unhex(F.sha2(body, 256))).alias("digest"))
    repeated = written(own.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1 and first is not null").select("digest", "first"), "repeated_pages")
    shared = written(own.where("page_id is not null").groupBy("page_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select(F.col("page_id").alias("of")), "shared_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                name = "" if row["page_id"] is None else str(row["page_id"])
                revisits = None if row["first"] in (None, row["page_id"]) else f"urn:page:{row['first']}"
                own_id = f"urn:page:{name}" if row["row"] is None else f"urn:page:{name}:{row['row']}"
                out += page_records(name, own_id, row["uri"], row["body"], revisits, segment)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (own.join(repeated, "digest", "left").join(shared, F.col("page_id") == F.col("of"), "left")
     .select("page_id", "uri", "body", "first", F.when(F.col("of").isNotNull() | F.col("page_id").isNull(), F.monotonically_increasing_id()).alias("row"))
     .mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


RECORD = "kind string, id string, origin string, segment int, total long, refers string, name string, uri string, block binary"


def parse_lines(lines: Iterator[bytes]) -> Iterator[tuple]:
    """Records of one archive from its lines (without their line feeds)."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        for line in lines:
            if line in (b"\r", b""):
                break
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        left = int(head.get("content-length", 0))
        block = []
        while left > 0:
            line = next(lines, None)
            if line is None:
                break
            block.append(line[:left] if left <= len(line) else line + b"\n")
            left -= len(block[-1])
        number = lambda key: int(head[key]) if key in head else None
        own = head.get("warc-record-id", "").strip("<>")
        yield (head.get("warc-type"), own, head.get("warc-segment-origin-id", own).strip("<>"),
               number("warc-segment-number"), number("warc-segment-total-length"),
               head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               head.get("warc-page-name"), head.get("warc-target-uri"), b"".join(block))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the compressed archives below ``path``, segments still apart."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    schema = pa.schema(list(zip(names, [pa.string()] * 3 + [pa.int32(), pa.int64()] + [pa.string()] * 3 + [pa.binary()])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        # A record that is broken off at a file's end must not take lines of the next file.
        records = (row for _, own in groupby(lines, key=itemgetter(1)) for row in parse_lines(map(itemgetter(0), own)))
        rows, size = [], 0
        for row in records:
            rows.append(row)
            size += len(row[-1])
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"), F.xxhash64("_metadata.file_path").alias("file"))
            .mapInArrow(run, RECORD))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages and revisits of the archives below ``path``, put together from their segments.

    Returns id, kind (response or revisit), name, uri, refers (the URN that a
    revisit names) and payload: the HTTP body with chunked framing undone.
    The payload is null for revisits, and where a segment is missing, the
    total length differs from the one stated, or the framing is broken.
    """
    @F.arrow_udf("binary")
    def body(messages: pa.Array) -> pa.Array:
        return pa.array([unchunked(m.as_py()) if m.is_valid else None for m in messages], pa.binary())

    records = read_records(spark, path).where("kind in ('response', 'revisit', 'continuation')")
    parts = F.sort_array(F.collect_list(F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block")))
    first = lambda c: F.max(F.when(F.col("kind") != "continuation", F.col(c))).alias(c)
    whole = records.groupBy("origin").agg(first("kind"), first("name"), first("uri"), first("refers"), parts.alias("parts"),
                                          F.max("total").alias("total"), F.max(F.coalesce("segment", F.lit(0))).alias("last"))
    message = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    sound = ((F.size("parts") == F.greatest("last", F.lit(1))) & (F.col("last") == F.element_at("parts", -1)["segment"] * (F.col("last") > 0).cast("int"))
             & ((F.col("last") == 0) | (F.octet_length(message) == F.col("total"))))
    return whole.select(F.col("origin").alias("id"), "kind", "name", "uri", "refers",
                        body(F.when(sound & (F.col("kind") == "response"), message)).alias("payload"))
