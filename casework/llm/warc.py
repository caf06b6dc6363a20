"""Write web captures as WARC archives, and assemble archives back into one row per capture.

A capture is a transaction of three records: the request, the response, and
metadata about both. The request and the metadata name the response in
``WARC-Concurrent-To``. A response whose payload an earlier page already has is
a short ``revisit`` record that refers to that page's response.

Spark's own text writer and file reader move the archives, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.common import salted_left_join

#: Payloads below this size are always stored; a revisit record would not be smaller.
LEAST_REVISIT_BYTES = 100
#: Most pages, and about the most bytes before compression, in one archive file, which one task reads.
PAGES_PER_ARCHIVE, ARCHIVE_BYTES = 2000, 256_000_000
#: Bytes unpacked at once.
UNPACKED_BYTES = 1 << 22

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, part: str) -> Column:
    """An id made of page and payload, so that a page captured again with another payload has one of its own."""
    h = F.md5(F.concat_ws("/", page_id.cast("string"), F.lit(part), F.col("payload_digest")).cast("binary"))
    groups = [F.substring(h, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _record(fields: list[tuple[str, Column | str]], content: Column) -> Column:
    """A record of WARC format 1.1; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v, F.lit(CRLF)) for name, v in fields]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit(CRLF + CRLF))
    return F.concat(F.lit("WARC/1.1" + CRLF), *[F.coalesce(line, F.lit("")) for line in lines], length, content)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, payload_digest`` and ``refers_to``: the smallest page with the same payload, if that is another."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumn("payload_digest", F.sha2(F.col("html").cast("binary"), 256))
    first = (
        rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    joined = salted_left_join(rows, first, ["payload_digest"], "page_id")
    return joined.withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, path: str, captured_at: str = "2025-01-01T00:00:00Z") -> None:
    """Write three records for every page into gzip archives under the new folder ``path``.

    A null html is an empty payload. Control characters and blanks of a url are percent-encoded; a null url gives no target.
    Files hold fewer pages where some are long.
    """
    longest = pages.agg(F.max(F.octet_length(F.col("html").cast("string")))).first()[0] or 0
    per_file = min(PAGES_PER_ARCHIVE, ARCHIVE_BYTES // (longest + 1) + 1)
    page, digest = F.col("page_id"), F.concat(F.lit("sha256:"), F.col("payload_digest"))
    encoded = F.transform(F.split("url", ""), lambda c: F.when(c <= " ", F.concat(F.lit("%"), F.lpad(F.hex(c), 2, "0"))).otherwise(c))
    url = F.when(F.col("url").rlike("[\\x00-\\x20]"), F.array_join(encoded, "")).otherwise(F.col("url"))
    target = F.regexp_extract(url, "://[^/?#]*(/[^#]*)", 1)
    asked = F.concat(F.lit("GET "), F.when(target != "", target).otherwise("/"), F.lit(" HTTP/1.1" + CRLF * 2))
    response, revisit = _record_id(page, "response"), F.col("refers_to").isNotNull()
    common = [("WARC-Date", captured_at), ("WARC-Target-URI", url)]
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    records = F.array(
        _record([("WARC-Type", "request"), ("WARC-Record-ID", _record_id(page, "request")), ("WARC-Concurrent-To", response), *common, ("Content-Type", "application/http; msgtype=request")], asked),
        _record(
            [
                ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", response), *common, ("WARC-Payload-Digest", digest),
                ("WARC-Profile", F.when(revisit, PROFILE)), ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), "response"))), ("Content-Type", "application/http; msgtype=response"),
            ],
            F.when(revisit, head).otherwise(F.concat(head, F.col("html"))),
        ),
        _record(
            [("WARC-Type", "metadata"), ("WARC-Record-ID", _record_id(page, "metadata")), ("WARC-Concurrent-To", response), *common, ("Content-Type", "application/warc-fields")],
            F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit(CRLF)), F.lit("")) for name, c in (("page-id", "page_id"), ("first-page-id", "refers_to"))]),
        ),
    )
    (
        with_revisits(pages).select(F.explode(records).alias("value")).write
        .option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", 3 * per_file).text(path)
    )


_LENGTH = re.compile(rb"(?i)\r\nContent-Length:\s*([0-9]+)")
RECORD_COLUMNS = "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, payload_digest string, content binary"
_FIELDS = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]


def parse_records(parts: Iterable[bytes]) -> Iterator[tuple]:
    """The records of an unpacked archive in order, as RECORD_COLUMNS. Raises ValueError where a record is malformed.

    The archive comes in parts of any size; only the record at hand and one part are kept.
    """
    data, at, parts = bytearray(), 0, iter(parts)

    def more() -> bool:
        nonlocal at
        part = next(parts, None)
        if part is not None:
            del data[:at]
            at = 0
            data.extend(part)
        return part is not None

    while True:
        while len(data) <= at:
            if not more():
                return
        searched = at
        while (head := data.find(b"\r\n\r\n", searched)) < 0:
            seen = len(data) - at
            if not more():
                raise ValueError("the archive ends within a record's header")
            searched = max(at, at + seen - 3)
        length = _LENGTH.search(data, at, head + 2)
        if not data.startswith(b"WARC/", at) or not length:
            raise ValueError(f"no WARC record at {bytes(data[at : at + 40])!r}")
        lines, size = data[at:head].decode("utf-8", "replace").split("\r\n")[1:], int(length[1])
        body = head + 4 - at
        while len(data) < at + body + size:
            if not more():
                raise ValueError("the archive ends within a record")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        yield (*[fields.get(f) for f in _FIELDS], bytes(data[at + body : at + body + size]))
        while len(data) < at + body + size + 4 and more():
            pass
        at += body + size + 4


def unpacked(archive: bytes) -> Iterator[bytes]:
    """The content of a gzip file, which may have many members, in parts of bounded size."""
    while archive:
        member, data = zlib.decompressobj(31), archive
        while data:
            yield member.decompress(data, UNPACKED_BYTES)
            data = member.unconsumed_tail
        archive = member.unused_data


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ``.gz`` archives under ``path`` (each up to 2 GB, Spark's limit for a file read whole)."""
    types = [pa.string()] * 6 + [pa.binary()]
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]

    def run(batches):
        for batch in batches:
            for data in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(unpacked(data.as_py())):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD_COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with nested ``request``, ``response`` and ``metadata``, joined through the concurrent-to ids.

    A response without a request or metadata keeps null there. Records that name a missing response give no row.
    """
    def part(kind: str) -> DataFrame:
        own = records.where(F.col("record_type") == kind).where(F.col("concurrent_to").isNotNull())
        return own.groupBy(F.col("concurrent_to").alias("capture_id")).agg(F.min(F.struct("record_id", F.col("content").cast("string").alias("content"))).alias(kind))

    responses = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "target_uri",
        F.struct("record_type", "refers_to", "payload_digest", "content").alias("response"),
    )
    return responses.join(part("request"), "capture_id", "left").join(part("metadata"), "capture_id", "left")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("metadata.content", rf"(?m)^{name}: (-?[0-9]+)", 1), F.lit("")).cast("long")


def capture_summary(captures: DataFrame) -> DataFrame:
    """Page id, size and digest of the full payload, record type, and the page a revisit refers to.

    The digest of a response is taken from the payload read; a revisit carries size and digest of its payload in its headers.
    """
    content, kind = F.col("response.content"), F.col("response.record_type")
    head = F.instr(F.decode(content, "ISO-8859-1"), CRLF * 2)
    payload = F.substr(content, head + 4)
    stated = F.regexp_extract(F.decode(content, "ISO-8859-1"), "(?i)Content-Length: ([0-9]+)", 1).cast("long")
    return captures.select(
        _field("page-id").alias("page_id"),
        F.when(kind == "revisit", stated).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(kind == "revisit", F.substring_index("response.payload_digest", ":", -1)).otherwise(F.sha2(payload, 256)).alias("payload_digest"),
        kind.alias("record_type"),
        _field("first-page-id").alias("refers_to"),
    )
