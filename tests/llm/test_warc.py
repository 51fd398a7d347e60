"""Tests for writing WARC archives and reading them by byte range. All pages and corrupt files are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from driftload.llm.warc import read_warc, resolve_revisits, write_warc
from driftload.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveFile,
    CorruptArchiveError,
    gzip_member,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import assert_rows, assert_same_rows, collect_tuples

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def build_archive(blocks, level):
    return b"".join(
        gzip_member({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(data, split_size):
    archive = ArchiveFile(pa.BufferReader(data), "test")
    return [
        record.block
        for start in range(0, len(data), split_size)
        for record in archive.records(start, start + split_size)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 97, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(size):
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        build_archive([b"inner"], 6),
        b"\r\n\r\nWARC/1.1\r\n",
    ]
    assert read_in_ranges(build_archive(blocks, level=0), size) == blocks


@pytest.mark.parametrize("size", [9_999, 70_000])
def test_large_nested_archive_is_not_parsed_as_records(size):
    rng = random.Random(0)
    blocks = [
        b"first",
        build_archive([rng.randbytes(3000) for _ in range(100)], 6),
        rng.randbytes(3_000_000),
        b"last",
    ]
    assert read_in_ranges(build_archive(blocks, level=6), size) == blocks


@pytest.mark.parametrize("size", [150, 10**6])
@pytest.mark.parametrize("place", [0, 500, -1])
def test_corrupt_archive_raises_instead_of_dropping_records(size, place):
    data = bytearray(build_archive([bytes([i]) * 20 for i in range(10)], 6))
    del data[place]
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(bytes(data), size)


def test_parses_headers_from_third_party_writers():
    header = (
        b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: two\r\n lines\r\nCONTENT-LENGTH: 2"
    )
    member = gzip.compress(header + b"\r\n\r\nhi\r\n\r\n")
    (record,) = ArchiveFile(pa.BufferReader(member), "test").records(0, 1)
    assert (record.headers["warc-type"], record.headers["note"], record.payload) == (
        "warcinfo",
        "two lines",
        b"hi",
    )


def test_round_trip_preserves_pages_and_writes_large_duplicates_as_revisits(
    spark, tmp_path
):
    large_html, small_html, output_dir = "é" * 500, "e" * 999, str(tmp_path / "a b%20#")
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        "\r\n\r\n<p>\x00</p>",
        "<b>long</b>" * 500_000,
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    assert write_warc(
        with_conflicting_columns(
            create_df(spark, pages, PAGE_SCHEMA), "digest", "payload"
        ),
        output_dir,
    ) == len(pages)

    records_df = read_warc(spark, output_dir, split_bytes=200)
    assert_rows(
        records_df.where("record_type = 'revisit'"),
        "page_id, length(payload)",
        [(0, 0), (1, 0)],
    )
    expected = [
        (page_id, url, html or "", 2 if page_id < 2 else None)
        for page_id, url, html in pages
    ]
    assert_rows(
        resolve_revisits(records_df, "payload"),
        "page_id, url, string(payload), refers_to",
        expected,
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(pages)
        and decompressed.count(large_html.encode()) == 1
    )


def test_handles_nulls_duplicate_rows_and_unsafe_urls(spark, tmp_path):
    large_html = "x" * 1000
    pages = [
        (None, None, large_html),
        (1, "a\r\nWARC-Type: b", large_html),
        (2, "", large_html),
        (2, "", large_html),
    ]
    write_warc(create_df(spark, pages, PAGE_SCHEMA), f"{tmp_path}/warc")
    records_df = resolve_revisits(read_warc(spark, f"{tmp_path}/warc"), "payload")
    expected = [
        (None, "about:blank", 2),
        (1, "a%0D%0AWARC-Type:%20b", 2),
        *[(2, "about:blank", None)] * 2,
    ]
    assert_same_rows(
        collect_tuples(records_df, "page_id", "url", "refers_to"), expected
    )


def test_empty_input_writes_no_records_and_existing_directory_raises(spark, tmp_path):
    assert write_warc(create_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc") == 0
    (tmp_path / "warc/empty.warc.gz").touch()
    assert read_warc(spark, f"{tmp_path}/warc").isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc")


def test_corrupt_file_fails_job_with_file_name_in_error(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(build_archive([b"one", b"two"], 6)[:-3])
    with pytest.raises(PythonException, match="cut.warc.gz has no valid record"):
        read_warc(spark, str(tmp_path)).count()
