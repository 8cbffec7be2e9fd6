"""Web pages as WARC archives, written and read record by record.

An archive is a row of gzip members with one record each (WARC 1.1).  A page
whose content another page already holds becomes a short ``revisit`` record that
names that page.  Every task writes one archive; the reader streams an archive
through a decompressor in small pieces, cuts it into records by their content
length and checks their digests, so it needs the memory of one record whatever
the size of an archive.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import stored

SUFFIX = ".warc.gz"
PIECE = 1 << 16  # bytes read and decompressed at a time
BATCH_BYTES = 8 << 20  # payload bytes in a batch of records, at least one record
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, fault string"
)


# -- writing -----------------------------------------------------------------------------
def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(first: str, fields: dict[str, str | None]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _record(page: dict, date: str) -> bytes:
    """The WARC record of one page; a revisit holds the answer's headers without its payload."""
    revisit, payload = page["refers_to"] is not None, page["payload"] or b""
    block = _headers("HTTP/1.1 200 OK", {
        "Content-Type": "text/html; charset=utf-8", "Content-Length": str(page["payload_bytes"]),
    }) + payload
    uri = page["target_uri"]
    head = _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri) if uri else None,
        "WARC-Refers-To": f"<{page['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    })
    return head + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(level=6, wbits=31)
    return packer.compress(record) + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
    date: dt.datetime | None = None, least_bytes: int = 0,
) -> DataFrame:
    """Write one record for each row of ``pages`` to archives in ``folder``; returns ``archive, records, bytes``.

    Of the pages with equal content of at least ``least_bytes`` bytes, that with
    the largest id keeps the content and the others refer to it; shorter content
    is always kept.  Rows that repeat the largest id keep it as well.  A NULL
    content is empty.  A row without an id gets the id ``urn:page:`` and refers to
    a page with an id where one has its content.  Other columns are not used.

    An archive appears under its name only when it is complete, and a task that
    is repeated after an executor is lost replaces its own archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "sha1": F.unhex(F.sha1("payload"))})
    shared = (
        rows.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("sha1").agg(F.max("id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1 AND holder IS NOT NULL").select("sha1", "holder")
    )
    revisit = F.coalesce(F.col("id") < F.col("holder"), F.col("holder").isNotNull())

    def urn(column: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))

    records = rows.join(shared, "sha1", "left").select(
        urn("id").alias("record_id"), "target_uri", F.when(revisit, urn("holder")).alias("refers_to"),
        "sha1", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
    )
    store, base = FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, base = FileSystem.from_uri(folder)
        name = f"{base}/pages-{task.partitionId():06d}{SUFFIX}"
        unfinished, records, size = f"{name}.{task.taskAttemptId()}", 0, 0
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    data = _member(_record(batch.slice(i, 1).to_pylist()[0], stamp))
                    out.write(data)
                    records, size = records + 1, size + len(data)
        store.move(unfinished, name)
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records], "bytes": [size]})

    return stored(records.mapInArrow(write, "archive string, records long, bytes long"), "archives")


# -- reading -----------------------------------------------------------------------------
class _Text:
    """The decompressed bytes of an archive, read as far as they are needed."""

    def __init__(self, archive: BinaryIO):
        self.archive, self.packed, self.ahead = archive, b"", bytearray()
        self.unpacker = None  # of the member being read

    def _more(self) -> bool:
        """Decompress one more piece; False at the end of the archive."""
        packed = self.packed or self.archive.read(PIECE)
        if self.unpacker is None or self.unpacker.eof:
            if not packed:
                return False
            self.unpacker = zlib.decompressobj(wbits=31)
        self.ahead += self.unpacker.decompress(packed, PIECE) if packed else self.unpacker.flush()
        if not packed and not self.unpacker.eof:
            raise EOFError
        self.packed = self.unpacker.unconsumed_tail or self.unpacker.unused_data
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to and with ``mark``; None if nothing is left."""
        seen = 0
        while (at := self.ahead.find(mark, seen)) < 0:
            seen = max(0, len(self.ahead) - len(mark) + 1)
            if not self._more():
                if self.ahead:
                    raise EOFError
                return None
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ahead) < size:
            if not self._more():
                raise EOFError
        data = bytes(self.ahead[:size])
        del self.ahead[:size]
        return data


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _digest_fault(stated: str | None, data: bytes, what: str) -> str | None:
    """Whether ``data`` differs from its stated SHA-1; digests of other kinds aren't checked."""
    kind, _, value = (stated or "").partition(":")
    return f"{what} digest" if kind.lower() == "sha1" and value.upper() != base32_sha1(data) else None


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of one archive in order, as ``RECORD`` describes them."""
    text = _Text(archive)
    try:
        while (head := text.until(b"\r\n\r\n")) is not None:
            fields = _fields(head)
            if not head.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
                yield {"fault": "header"}
                return
            block = text.take(int(fields["content-length"]))
            if text.take(4) != b"\r\n\r\n":
                yield {"fault": "length"}
                return
            kind, payload, answer = fields.get("warc-type"), block, {}
            if fields.get("content-type", "").startswith("application/http"):
                top, _, payload = block.partition(b"\r\n\r\n")
                answer = _fields(top)
            fault, size = _digest_fault(fields.get("warc-block-digest"), block, "block"), len(payload)
            if kind == "revisit":  # the payload is in the record that it refers to
                payload, stated = None, answer.get("content-length", "")
                size = int(stated) if stated.isdigit() else None
            else:
                fault = fault or _digest_fault(fields.get("warc-payload-digest"), payload, "payload")
            yield {
                "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
                "target_uri": fields.get("warc-target-uri"),
                "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2] or None,
                "payload_bytes": size, "payload": payload, "fault": fault,
            }
    except (EOFError, zlib.error) as broken:
        yield {"fault": "truncated" if isinstance(broken, EOFError) else "compression"}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` describe the whole payload, also for
    a revisit, whose ``payload`` is NULL.  ``fault`` says what is wrong with a
    record: a digest that doesn't match its bytes, or a header, length or
    compression that can't be read.  What follows the latter in an archive can't
    be told apart, so such a record is the archive's last one.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder).select("path")
    schema = StructType.fromDDL(RECORD)
    if not with_payload:
        schema = StructType([f for f in schema if f.name != "payload"])
    types = pa.schema([
        (f.name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.dataType.simpleString()]) for f in schema
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as archive:
                for record in read_records(archive):
                    rows.append(record)
                    size += 200 + (len(record.get("payload") or b"") if with_payload else 0)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)

    return archives.mapInArrow(read, schema)


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` with the payload of each revisit, taken from the record that it refers to."""
    held = records.where("record_type = 'response' AND record_id <> 'urn:page:'").dropDuplicates(["record_id"])
    held = held.select(F.col("record_id").alias("refers_to"), F.col("payload").alias("held"))
    return records.join(held, "refers_to", "left").withColumn("payload", F.coalesce("payload", "held")).select(records.columns)
