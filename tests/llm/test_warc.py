"""Tests for WARC archives and the capture index. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from contextlib import closing
from datetime import datetime, timezone

import pytest

from marketloom.llm import queries
from marketloom.llm.capture_index import CaptureIndex
from marketloom.llm.member_files import MemberReader, MemberWriter
from marketloom.llm.warc import read_records, write_archives
from tests.llm.support import rows_by_id, with_clashing_columns
from tests.support import assert_same_rows, data_folder, create_df, collect_rows

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def read_warc_records(folder):
    """Yield each record's header fields and block, reading sequentially like a standard WARC reader."""
    for path in folder.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                lines = iter(archive.readline, b"\r\n")
                fields = dict(line.decode()[:-2].split(": ", 1) for line in lines)
                block = archive.read(int(fields["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                yield fields, block


def lookup_page_ids(index, method, column, values):
    keys_df = create_df(index.spark, [(value,) for value in values], {column: "string"})
    return sorted(row.page_id for row in getattr(index, method)(keys_df).collect())


@pytest.fixture
def index(unmerged, tmp_path):
    """An index with seven captures per block. Pages 0 to 99 share a URL; all other URLs are unique."""
    urls = ["http://busy.example.org/"] * 100
    urls += [f"http://h{n}.example.com/" for n in range(100, 300)]
    urls += [
        "ftp://me@example.org:21/é?q",
        "x://example.organic/",
        "x://notexample.org/",
        None,
    ]
    pages = create_df(
        unmerged, [(n, url, str(n)) for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    captures = write_archives(pages, f"{tmp_path}/archives")
    return CaptureIndex.build(captures, f"{tmp_path}/index", block_size=7)


def test_archives_are_valid_warc_with_deduplicated_payloads(spark, tmp_path):
    html = "é\r\n\r\nWARC/1.1\r\n"
    pages = [
        (1, "http://a.example/ x\r\nWARC-Type: forged", html),
        (2, "http://b.example/", html),
    ]
    folder = tmp_path / "a b%20c"
    captured_at = datetime(2024, 1, 2, tzinfo=timezone.utc)
    captures = write_archives(
        create_df(spark, pages, PAGES_SCHEMA), str(folder), captured_at=captured_at
    )

    records = {
        fields["WARC-Type"]: (fields, block)
        for fields, block in read_warc_records(folder)
    }
    (response, response_block), (revisit, http_headers) = (
        records["response"],
        records["revisit"],
    )
    assert response_block == http_headers + html.encode()
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Target-URI"] == "http://a.example/%20x%0D%0AWARC-Type:%20forged"
    )
    assert response["WARC-Date"] == "2024-01-02T00:00:00Z"
    actual = rows_by_id(read_records(captures, str(folder)), "page_id")
    assert (actual[2].payload, actual[1].payload) == (html.encode(), None)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_df(
        spark,
        [(n, "u", html) for n, html in enumerate(["a", "a", "é", "é"])],
        PAGES_SCHEMA,
    )
    captures = write_archives(pages, str(tmp_path), min_revisit_bytes=2)
    actual = read_records(captures, str(tmp_path)).select("page_id", "refers_to")
    assert dict(collect_rows(actual)) == {0: None, 1: None, 2: 3, 3: None}


def test_reading_corrupt_record_raises(spark, tmp_path):
    captures = write_archives(
        create_df(spark, [(1, "u", "page")], PAGES_SCHEMA), str(tmp_path)
    )
    # Deliberately corrupt the record by zeroing its gzip trailer.
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(Exception, match="incorrect data check"):
        read_records(captures, str(tmp_path)).collect()


def test_writer_rotates_files_and_marks_incomplete_file(tmp_path):
    with pytest.raises(InterruptedError), MemberWriter(
        str(tmp_path), ".gz", 1, 30
    ) as writer:
        locations = [writer.append(bytes([n])) for n in range(5)]
        raise InterruptedError
    assert sorted(path.suffix for path in tmp_path.iterdir()) == [".gz", ".gz", ".open"]
    with closing(MemberReader(str(tmp_path))) as reader:
        assert [reader.read(*location)[0] for location in locations[:4]] == [0, 1, 2, 3]


def test_lookups_by_url_and_by_domain(index):
    assert lookup_page_ids(
        index, "lookup", "url", ["https://BUSY.example.org/#top"] * 2
    ) == [*range(100)]
    urls = [
        "http://h100.example.com/",
        "http://example.org:21/é?q",
        None,
        "http://a.a/",
        "~",
    ]
    assert lookup_page_ids(index, "lookup", "url", urls) == [100, 300, 303]
    assert lookup_page_ids(
        index, "lookup_domains", "domain", ["Example.org", None]
    ) == [*range(100), 300]


def test_lookup_prunes_blocks_by_key(index, tmp_path):
    # Zero out all blocks that do not contain the key, so reading any of them would fail.
    segments = index.spark.read.parquet(f"{index.folder}/segments").collect()
    for segment in segments:
        path = tmp_path / "index" / "blocks" / segment.file
        content = bytearray(path.read_bytes())
        block_directory = gzip.decompress(content[segment.offset :]).decode()
        for offset, length in re.findall(r"(\d+), (\d+)\]", block_directory):
            block = slice(int(offset), int(offset) + int(length))
            if b"h177." not in gzip.decompress(content[block]):
                content[block] = bytes(int(length))
        path.write_bytes(content)
    assert len(segments) > 1
    assert lookup_page_ids(index, "lookup", "url", ["http://h177.example.com/"]) == [
        177
    ]


def test_sample_and_edge_case_pages_round_trip_through_archives(unmerged, tmp_path):
    sample = collect_rows(queries.read_table(unmerged, data_folder("sf0.01"), "pages"))
    edge_cases = [(-1, None, None), (-2, "", ""), (None, "no scheme", None)]
    edge_cases += [(-3, "a://\n📦", "x" * 10**7)]
    edge_cases += [(-4, "http://twice.example/", "twice")] * 2 + [
        (None, None, "only one")
    ]
    pages = (
        sample
        + edge_cases
        + [(1000 + n, sample[n][1], sample[0][2]) for n in range(120)]
    )
    pages_df = with_clashing_columns(
        create_df(unmerged, pages, PAGES_SCHEMA), "payload", "sha1", "offset", "low"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in pages
            if n is not None and (other_html or "") == (html or "")
        ]
        canonical_id = max(matching_ids, default=None)
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, len(payload), digest, *type_and_ref

    actual = collect_rows(queries.archived_pages(unmerged, str(tmp_path)))
    assert_same_rows(actual, [build_expected_row(*page) for page in pages])


def test_empty_input(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
