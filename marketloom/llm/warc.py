"""Writing pages as WARC 1.1 archives, and reading records back by byte range.

Each record is a separate gzip member, which allows random access. Identical payloads are
deduplicated: one page is stored in full and the others become revisit records that refer to it.
Use :mod:`.capture_index` to look up records by URL.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    make_valid_utf8,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import stored, text_bytes
from marketloom.llm.member_files import MemberReader, MemberWriter
from marketloom.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field, permitted by the standard, that holds the page's id in the source table.
PAGE_ID_FIELD = "Page-ID"

CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
# A read task emits a batch once it has buffered this many bytes.
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to new files in ``archive_dir``.

    Returns each record's location as ``url, page_id, file, offset, length``. The payload is the
    full HTML in UTF-8, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest ``page_id`` is written as a response and the
    others as revisits. Null ids sort lowest, and rows tied for the largest id are all responses.
    Null URLs are written as empty strings, and whitespace and control characters in URLs are
    percent-encoded. Other columns are ignored.
    """
    archive_dir = files.qualified_path(pages.sparkSession, archive_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("sha1", unhex(F.sha1("payload")))
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            *alias_columns(original=F.max(struct("page_id", "url")), copies=count("*"))
        )
        .filter(col("copies") > 1)
        .select("sha1", "original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberWriter(archive_dir, ".warc.gz", compression_level) as writer:
            for batch in batches:
                captures = [
                    (page["url"], page["page_id"], *writer.append(_record(page, date)))
                    for page in batch.to_pylist()
                ]
                yield to_record_batch(captures, CAPTURE_SCHEMA)

    with_originals = hashed_pages.join(stored(originals), "sha1", "left")
    return stored(
        with_originals.mapInArrow(write_partition, from_arrow_schema(CAPTURE_SCHEMA))
    )


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Read the record at each ``file, offset, length`` into a row of :data:`RECORD_SCHEMA`.

    The size and base32 SHA-1 digest describe the full payload. Responses include their ``payload``,
    and a digest mismatch fails the job. Revisits have a null payload and identify the page and URL
    they refer to.
    """
    archive_dir = files.qualified_path(captures.sparkSession, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        with closing(MemberReader(archive_dir)) as reader:
            for batch in batches:
                for location in zip(*batch.to_pydict().values()):
                    record = reader.read(*location)
                    records.append(_parse(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(records, RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield to_record_batch(records, RECORD_SCHEMA)

    # Colocate adjacent records for sequential reads. Set the partition count explicitly because
    # Spark would size partitions by these small index rows, not by the records they point to.
    n_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        captures.select("file", "offset", "length")
        .repartition(n_partitions, "file", expr(f"offset DIV {_BATCH_BYTES}"))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples in ``schema`` field order to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    sha1 = page["sha1"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1, date),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            f"Refers-To-{PAGE_ID_FIELD}": original["page_id"],
        }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse(record: bytes) -> tuple:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = fields.get(PAGE_ID_FIELD)
    refers_to = fields.get(f"Refers-To-{PAGE_ID_FIELD}")
    return (
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        len(payload) if is_response else int(http_headers["Content-Length"]),
        digest,
        refers_to and int(refers_to),
        fields.get("WARC-Refers-To-Target-URI"),
        payload if is_response else None,
    )


def _record_id(page: dict, sha1: bytes, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {page['url']} {date} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "")


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    _, *lines = header.decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), body
