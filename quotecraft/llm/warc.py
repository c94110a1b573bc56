"""Web archives: write pages as WARC records and read archives back, also damaged ones.

The reader checks every record it meets. Where a check fails it looks for the
next version line or gzip member that holds a valid record, goes on there, and
reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from quotecraft.llm.storage import stored

CRLF = "\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
NEXT_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 1000
PAGES_PER_FILE = 5000
BATCH_BYTES = 16 << 20
FIRST_CHUNK = 4096


def _record(kind: Column, page: Column, url: Column, digest: Column, original: Column, size: Column, html: Column) -> Column:
    """One archive record as text, without the blank lines that close it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    urn = lambda id_: F.concat(F.lit("<urn:page:"), F.coalesce(id_.cast("string"), F.concat(F.lit("unnamed-"), digest)), F.lit(">"))
    # Control characters would end a header early.
    target = F.regexp_replace(F.coalesce(url, F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    revisit = kind == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    line("Content-Length", size.cast("string")), F.lit(CRLF))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(html))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", kind), line("WARC-Record-ID", urn(page)),
        line("WARC-Target-URI", target), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", urn(original)),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(CRLF), block)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per row of ``page_id, url, html`` to WARC files in a new folder.

    Of pages with equal payloads of at least ``revisit_bytes`` the one with
    the largest ``page_id`` holds the payload and the others refer to it. Null
    html is an empty payload. A page without an id is recorded under its payload's
    digest. An empty table gives an empty folder.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha1("html")).withColumn(
        "size", F.octet_length("html"))
    # Only digests that occur twice are joined back: few on most crawls, and counted before Spark picks the join.
    repeated = stored(rows.where(F.col("size") >= revisit_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
                      .select("digest", "original"), "repeated-payloads")
    linked = rows.join(repeated, "digest", "left")
    kind = F.when(F.col("original") != F.col("page_id"), "revisit").otherwise("response")
    record = _record(kind, F.col("page_id"), F.col("url"), F.col("digest"), F.col("original"), F.col("size"), F.col("html"))
    (linked.select(record.alias("value")).write.option("lineSep", RECORD_END.decode())
     .option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split(CRLF)[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_record(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at a byte and the byte behind it, or None if any check fails."""
    if not VERSION.match(data, at) or (head := data.find(RECORD_END, at)) < 0:
        return None
    warc = _headers(data[at:head])
    length = warc.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 16 and warc.get("warc-type")):
        return None
    start, end = head + 4, head + 4 + int(length)
    if data[end:end + 4] != RECORD_END:
        return None
    payload, size = data[start:end], int(length)
    if warc.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(RECORD_END)
        size = len(payload)
        if warc["warc-type"] == "revisit":
            told = _headers(http).get("content-length", "")
            size = int(told) if told.isascii() and told.isdigit() and len(told) < 16 else size
    digest = hashlib.sha1(payload).hexdigest()
    told = warc.get("warc-payload-digest", "").removeprefix("sha1:")
    if warc["warc-type"] == "revisit":
        digest = told or digest
    elif len(told) == 40 and told.lower() != digest:
        return None
    return {"record_type": warc["warc-type"], "record_id": warc.get("warc-record-id"),
            "refers_to": warc.get("warc-refers-to"), "target": warc.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest, "payload": payload}, end + 4


def _member(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record in the gzip member that starts at a byte."""
    unzip, parts, size, rest = zlib.decompressobj(31), [], FIRST_CHUNK, memoryview(data)
    try:
        # What a chunk holds beyond the member is copied, so chunks start small and grow with the member.
        while not unzip.eof and at < len(data):
            parts.append(unzip.decompress(rest[at:at + size]))
            at, size = min(at + size, len(data)), size * 2
    except zlib.error:
        return None
    plain = b"".join(parts)
    found = parse_record(plain, 0) if unzip.eof else None
    return (found[0], at - len(unzip.unused_data)) if found and found[1] == len(plain) else None


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive in order, and every gap between them as a ``quarantined`` row."""
    at = gap = 0
    while at < len(data):
        found = _member(data, at) if data.startswith(GZIP_MAGIC, at) else parse_record(data, at)
        if found:
            if gap < at:
                yield {"record_type": "quarantined", "start": gap, "end": at}
            yield found[0] | {"start": at, "end": found[1]}
            at = gap = found[1]
        else:
            again = NEXT_START.search(data, at + 1)
            at = again.start() if again else len(data)
    if gap < len(data):
        yield {"record_type": "quarantined", "start": gap, "end": len(data)}


RECORDS = StructType([
    StructField("path", StringType()), StructField("start", LongType()), StructField("end", LongType()),
    StructField("record_type", StringType()), StructField("record_id", StringType()),
    StructField("refers_to", StringType()), StructField("target", StringType()),
    StructField("payload_bytes", LongType()), StructField("payload_digest", StringType()),
    StructField("payload", BinaryType())])


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and quarantined gaps of archives given as ``path, content`` (Spark's ``binaryFile`` source).

    An archive is one row, so it must fit in a task's memory; crawls keep
    their files near 1 GB for that reason. ``payloads=False`` leaves the
    payload column null after it was checked. An empty file has no rows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for row in salvage(content or b""):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append(row | {"path": path})
                    held += len(row.get("payload") or b"") + 500
                    if held > BATCH_BYTES:
                        yield _frame(rows)
                        rows, held = [], 0
                if rows:
                    yield _frame(rows)

    return files.select("path", "content").mapInPandas(read, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=RECORDS.names)
    return out.astype({"payload_bytes": "Int64"})
