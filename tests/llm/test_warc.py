"""Round trips through WARC archives; all pages are made up for the tests."""

import base64
import hashlib
import io
import zlib

import pytest
from pyspark.sql import functions as F

from starloom.llm.warc import read_archives, read_records, with_payloads, write_archives
from starloom.session import new_run_dir

LONG = "<p>long page</p>" * 200_000
PAGES = [
    (1, "http://a.example/x y", "<p>a</p>"), (2, None, "<p>a</p>"), (3, "http://c.example/\r\nX: 1", "é"), (4, "u", None), (5, "u", ""),
    (6, "u", LONG), (7, "u", LONG), (7, "u", LONG), (None, "u", "<p>a</p>"), (None, "u", "alone"), (8, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"),
]
SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archive(spark):
    folder = new_run_dir(spark, "archives")
    pages = spark.createDataFrame(PAGES, SCHEMA).withColumn("sha1", F.lit("own")).withColumn("payload", F.lit(1))
    written = write_archives(pages.repartition(3), folder).collect()
    assert sum(w.records for w in written) == len(PAGES)
    return folder


def test_every_page_comes_back(spark, archive):
    records = read_archives(spark, archive)
    assert records.where("fault IS NOT NULL").count() == 0
    got = sorted((r.record_id, r.payload.decode()) for r in with_payloads(records).collect())
    assert got == sorted((f"urn:page:{'' if i is None else i}", html or "") for i, _, html in PAGES)


def test_revisits_name_the_largest_page(spark, archive):
    rows = read_archives(spark, archive, with_payload=False).collect()
    held = {}
    for i, _, html in PAGES:
        held[html or ""] = max(held.get(html or "", -1), -1 if i is None else i)
    contents = {(i, len((html or "").encode())): html or "" for i, _, html in PAGES}
    for r in rows:
        own = int(r.record_id.removeprefix("urn:page:") or -1)
        html = contents[None if own < 0 else own, r.payload_bytes]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        revisit = own < held[html]
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{held[html]}") if revisit else ("response", None))


def test_short_content_is_never_a_revisit(spark):
    folder = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], SCHEMA), folder, least_bytes=3)
    assert {r.record_id for r in read_archives(spark, folder).where("record_type = 'revisit'").collect()} == {"urn:page:3"}


def test_no_pages_give_no_records(spark):
    folder = new_run_dir(spark, "archives")
    assert write_archives(spark.createDataFrame([], SCHEMA), folder).agg(F.sum("records")).first()[0] in (None, 0)
    assert read_archives(spark, folder).count() == 0


def _member(text: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(text) + packer.flush()


def test_damage_is_named():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    record = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: 3\r\n\r\n".encode()
    whole = _member(record + b"abc\r\n\r\n")
    # Deliberately corrupted archives, made up for the test.
    cases = [
        (whole + whole, [None, None]), (_member(record + b"abd\r\n\r\n") + whole, ["block digest", None]),
        (whole + whole[:-20], [None, "truncated"]), (whole + b"plain text", [None, "compression"]),
        (_member(record + b"abcd\r\n\r\n"), ["length"]), (_member(b"HTTP/1.1 200 OK\r\n\r\n"), ["header"]), (b"", []),
    ]
    for archive, faults in cases:
        assert [r["fault"] for r in read_records(io.BytesIO(archive))] == faults
    assert next(read_records(io.BytesIO(whole)))["payload"] == b"abc"
