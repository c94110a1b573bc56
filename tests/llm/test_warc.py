"""Web archives: exact round trips and recovery from damage. The damaged bytes are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import os
import time

from quotecraft.llm.warc import RECORD_END, parse_record, read_archives, salvage, write_archives


def record(payload: bytes, kind: str = "response") -> bytes:
    http = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n").encode() + http + RECORD_END


def test_round_trip_with_revisits_and_odd_rows(spark, scratch_dir):
    long, trap = "ü" * 600, "x" * 990 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(1, "http://a.example/ b\r\nX: y", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "short"),
            (6, "u", "short"), (7, "u", trap), (8, "u", long)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    path = os.path.join(scratch_dir, "warc")
    write_archives(pages.repartition(3), path)
    got = {r.record_id: r for r in read_archives(spark.read.format("binaryFile").load(path)).collect()}
    assert len(got) == len(rows) and not any(r.record_type == "quarantined" for r in got.values())
    for page, _, html in rows:
        r, data = got[f"<urn:page:{page}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert r.refers_to == ("<urn:page:8>" if page in (1, 2) else None)
        assert bytes(r.payload) == (b"" if r.record_type == "revisit" else data)
    write_archives(pages.limit(0), path + "-empty")


def test_many_small_members_and_pages_without_an_id(spark, scratch_dir):
    member = gzip.compress(record(os.urandom(1200)))
    data = member * (50_000_000 // len(member))
    started = time.monotonic()
    assert sum("payload" in r for r in salvage(data)) == len(data) // len(member)
    assert time.monotonic() - started < 60
    pages = spark.createDataFrame([(None, "u", "a"), (5, "u", "x" * 2000), (None, "u", "x" * 2000)], "page_id long, url string, html string")
    write_archives(pages, f"{scratch_dir}/warc")
    rows = read_archives(spark.read.format("binaryFile").load(f"{scratch_dir}/warc")).collect()
    assert sorted(r.payload_bytes for r in rows) == [1, 2000, 2000]


def test_salvage_skips_damage_and_reports_every_byte():
    a, b, c = record(b"one"), record(b"two"), record(b"three")
    for damage in (b"junk", b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n", a.replace(b"one", b"0ne"), gzip.compress(b)[:-9],
                   b"\x1f\x8b\x08", b"WARC/1.0\r\nContent-Length: \xc2\xb2\r\n\r\n"):
        data = a + damage + gzip.compress(b) + damage + c + damage
        rows = list(salvage(data))
        assert [r["payload"] for r in rows if "payload" in r] == [b"one", b"two", b"three"]
        assert [r["start"] for r in rows] == [0] + [r["end"] for r in rows[:-1]] and rows[-1]["end"] == len(data)
        assert b"".join(data[r["start"]:r["end"]] for r in rows if "payload" not in r) == damage * 3
    assert list(salvage(b"")) == [] and parse_record(b"", 0) is None
