"""Writing captures to WARC archives, and assembling them again from the records.

A capture is three records: a request, a response or revisit, and metadata. Requests and metadata
name their response in WARC-Concurrent-To. Records are text in UTF-8 that ends in two line breaks,
so Spark's own text writer lays down the archives, on any storage that Spark can write.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import batch_of

_BREAK = "\r\n"
_HTTP_HEAD = f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}{_BREAK}"
_RECORD = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload binary"
_SCHEMA = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.string()) for c in _RECORD.split(", ")])
_HEADERS = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest")


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """The text of a record; a header whose value is null is left out."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_BREAK, *lines), F.lit(_BREAK * 2), block)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000, records_per_file: int = 60_000) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a capture into gzipped WARC files under ``path``.

    The payload is the html in UTF-8; null counts as empty. Of the captures with one payload of
    ``revisit_bytes`` or more, the one with the largest page_id is a response and the others are
    revisits, which refer to it and hold no payload. Rows equal in page_id, url and html share their
    record ids and are read back as one capture. Record ids of pages without a page_id say "none" in its
    place. Other columns of ``pages`` are ignored.
    """
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace("url", r"\s", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).select("*", F.sha1(F.col("payload").cast("binary")).alias("digest"), F.octet_length("payload").alias("size"), F.hex(F.xxhash64("url", "payload")).alias("mark"))
    name = F.struct("page_id", "mark")
    repeated = (
        captures.where(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max(name).alias("first"), F.min(name).alias("last"))
        .where("first != last")
        .select("digest", "first")
        .checkpoint()
    )
    urn = lambda row, kind: F.concat(F.lit("<urn:capture:"), F.coalesce(row["page_id"].cast("string"), F.lit("none")), F.lit(":"), row["mark"], F.lit(f":{kind}>"))
    own, uri, digest = urn(name, "response"), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    request = _record("request", urn(name, "request"), [("WARC-Concurrent-To", own), uri], "application/http;msgtype=request", F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{_BREAK}{_BREAK}")))
    response = _record("response", own, [uri, digest], "application/http;msgtype=response", F.concat(F.lit(_HTTP_HEAD), "payload"))
    revisit = _record("revisit", own, [uri, digest, ("WARC-Refers-To", urn(F.col("first"), "response"))], "application/http;msgtype=response", F.lit(_HTTP_HEAD))
    metadata = _record("metadata", urn(name, "metadata"), [("WARC-Concurrent-To", own), uri], "application/warc-fields", F.concat(F.coalesce(F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit(_BREAK)), F.lit("")), F.lit("payloadLength: "), F.col("size").cast("string"), F.lit(_BREAK)))
    is_revisit = F.col("first").isNotNull() & (F.col("first") != name)
    (
        captures.join(repeated, "digest", "left")
        .select(F.explode(F.array(request, F.when(is_revisit, revisit).otherwise(response), metadata)).alias("value"))
        .write.option("lineSep", _BREAK * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one unpacked WARC file. An HTTP message's payload is its body, else the whole block."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split(_BREAK)[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            start = archive.index(b"\r\n\r\n", start, at) + 4
        yield *(headers.get(name) for name in _HEADERS), archive[start:at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files under ``path``: ids, type, target, digest header and payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_records(gzip.decompress(content.as_py())):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 4 << 20 or len(rows) == 5000:
                        yield batch_of(rows, _SCHEMA)
                        rows, size = [], 0
                yield batch_of(rows, _SCHEMA)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, _RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture, with its response (or revisit), request and metadata records nested.

    Records that share a record id count once. A response without request or metadata has null there;
    requests and metadata whose response is missing are left out. All columns of ``records`` are
    kept in the nested records, so drop or digest payloads that aren't needed before the call.
    """

    def of(kind: str) -> DataFrame:
        return records.where(F.col("type") == kind).groupBy("concurrent_to").agg(F.min(F.struct(*records.columns)).alias(kind))

    responses = records.where(F.col("type").isin("response", "revisit")).groupBy("record_id").agg(F.min(F.struct(*records.columns)).alias("response"))
    return (
        responses.join(of("request").withColumnRenamed("concurrent_to", "record_id"), "record_id", "left")
        .join(of("metadata").withColumnRenamed("concurrent_to", "record_id"), "record_id", "left")
    )
