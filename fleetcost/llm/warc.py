"""WARC archives: writing page captures with revisit records, and assembling captures from archives.

An archive holds several records per capture: the request, the response (or a
revisit pointing at an equal response), and metadata. They name each other by
record id. ``read_captures`` joins them into one nested row per capture.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.sources.snapshots import cut_lineage

#: Smaller payloads are stored again: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 3000
_END = "\r\n\r\n"
_FIELDS = {
    "WARC-Type": "type",
    "WARC-Record-ID": "record_id",
    "WARC-Concurrent-To": "concurrent_to",
    "WARC-Refers-To": "refers_to",
    "WARC-Target-URI": "url",
    "WARC-Date": "date",
    "WARC-Payload-Digest": "payload_digest",
}


def _record_id(kind: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{kind}:"), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: list[tuple[str, Column | None]], block: Column) -> Column:
    lines = [F.lit("WARC/1.1")]
    for name, value in [*headers, ("Content-Length", F.octet_length(block).cast("string"))]:
        lines.append(F.concat(F.lit(f"{name}: "), value))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)


def write_captures(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write request, response or revisit, and metadata records for each row of ``page_id``, ``url`` and ``html``.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the
    largest id is stored; the others become revisits of it. A null ``html`` is
    an empty payload; line breaks in a url become blanks.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    digest, size = F.sha1("html"), F.octet_length("html")
    large = pages.filter(size >= MIN_REVISIT_BYTES).select("page_id", digest.alias("digest"))
    repeated = cut_lineage(large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").select("digest", "stored"))
    known = pages.withColumn("digest", digest).join(repeated, "digest", "left")
    revisit = (size >= MIN_REVISIT_BYTES) & F.col("stored").isNotNull() & (F.col("stored") != F.col("page_id"))
    key, date, url = F.col("page_id"), F.lit(captured_at), F.col("url")
    response_id = _record_id("response", key)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(_END))
    common = [("WARC-Date", date), ("WARC-Target-URI", url)]
    capture = _record(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", response_id),
            *common,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("stored")))),
            ("Content-Type", F.lit("application/http;msgtype=response")),
        ],
        F.when(revisit, http).otherwise(F.concat(http, "html")),
    )
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request", key)), *common, ("WARC-Concurrent-To", response_id), ("Content-Type", F.lit("application/http;msgtype=request"))],
        F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{_END}")),
    )
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata", key)), *common, ("WARC-Concurrent-To", response_id), ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), key.cast("string"), F.lit("\r\n")),
    )
    # Every record ends with two line breaks, which the text writer puts after each row.
    records = known.select(F.explode(F.array(request, capture, metadata)).alias("value"))
    records.write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)


def parse_records(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, plain or gzipped; stops at a damaged or cut-off record."""
    data, at = bytes(content), 0
    if data.startswith(b"\x1f\x8b"):
        unpacked = []
        while data.startswith(b"\x1f\x8b"):  # archives may compress every record by itself
            member = zlib.decompressobj(wbits=31)
            unpacked.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(unpacked)
    while (split := data.find(_END.encode(), at)) >= 0:
        lines = data[at:split].decode("utf-8", "replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        start = split + len(_END)
        length = headers.get("Content-Length", "")
        if not lines[0].startswith("WARC/") or not length.isdigit() or start + int(length) > len(data):
            return
        yield headers, data[start : start + int(length)]
        at = start + int(length) + len(_END)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: the fields named in their headers, HTTP head and payload.

    Each archive file is parsed whole, in one task; writers keep files small.
    """
    names = [*_FIELDS.values(), "head", "payload"]
    schema = ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in parse_records(content.as_buffer()):
                    head, _, payload = block.partition(_END.encode()) if "http" in headers.get("Content-Type", "") else (b"", b"", block)
                    rows.append([*(headers.get(f) for f in _FIELDS), head.decode("utf-8", "replace"), payload])
                    size += len(block)
                    if size > 1 << 23:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(parse, schema)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata recorded with it.

    Request and metadata records find their capture by its record id; a
    capture without them has nulls there, and records that belong to no
    capture are left out. Of several requests or metadata records of one
    capture the one with the largest record id is taken.
    """
    records = read_records(spark, folder)
    captures = records.filter(F.col("type").isin("response", "revisit"))
    attached = records.filter(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())

    def one(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("type") == kind, F.struct("record_id", value))).alias(kind)

    beside = attached.groupBy(F.col("concurrent_to").alias("record_id")).agg(one("request", F.col("head")), one("metadata", F.col("payload").cast("string").alias("fields")))
    response = F.struct("head", "payload").alias("response")
    return captures.join(beside, "record_id", "left").select("record_id", "type", "url", "date", "payload_digest", "refers_to", "request", response, "metadata")
