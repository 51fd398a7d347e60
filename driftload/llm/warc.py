"""Write web pages as WARC archives and read archives of any size in parallel.

Tasks open files through ``pyarrow.fs``, so directories must be paths or URIs supported by both PyArrow
and Spark, such as locations on a shared file system or HDFS.
"""

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, struct, when

from driftload.files import Location
from driftload.llm.batches import PIECE_BYTES, map_batches, split_batches
from driftload.llm.warc_format import ArchiveFile, gzip_member
from driftload.session import materialize

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20

# Record constants: the revisit profile, the HTTP header template, and the placeholder for a missing URL.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:blank"

_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_SCHEMA = (
    "path STRING, offset BIGINT, headers MAP<STRING, STRING>, payload BINARY"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ``page_id`` becomes a response record, and the others become
    revisit records that reference it and have no payload. Smaller payloads are always responses. The ID is
    stored in the ``WARC-Page-ID`` header, which is omitted if null; null IDs sort lowest. Duplicate rows
    produce duplicate records. A null or empty URL is written as ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Other columns are ignored. Empty input produces no archive files.

    Each task writes one ``.warc.gz`` file under a hidden temporary name and then renames it. A retried
    task overwrites the file with the same records. A ``_SUCCESS`` file marks the output as complete.
    """
    location = Location(pages.sparkSession, output_dir)
    if location.exists():
        raise FileExistsError(f"{output_dir} exists already")
    location.make_folder()
    uri = quote(location.absolute(), safe="/:@")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        if first_row := next(rows, None):
            fs, path = FileSystem.from_uri(uri)
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            count = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=PIECE_BYTES
            ) as file:
                for row in chain([first_row], rows):
                    file.write(_serialize_page(row, date, compression_level))
                    count += 1
            fs.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            )
            yield [[count]]

    counts = map_batches(
        _deduplicate_payloads(pages, min_revisit_bytes),
        write_partition,
        "records BIGINT",
    )
    records_written = counts.agg(F.sum("records")).first()[0] or 0
    (location / "_SUCCESS").write_text("")
    return records_written


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Recursively read the ``.warc.gz`` files at ``path``, returning one row per record.

    Files must have one gzip member per record. The columns are ``path``, ``offset``, ``headers`` (with
    lowercase names), ``payload`` (without HTTP headers), and the header values ``record_type``, ``record_id``,
    ``refers_to_id``, ``url`` and ``page_id``, which are null if absent. Empty files and directories produce no
    rows. A corrupt file fails the job with its name and the byte offset rather than silently losing records.

    Files are split into ranges of ``split_bytes``. Each task scans its range for the gzip magic bytes, validates
    candidates by decompressing them and parsing the WARC headers, and reads the records that start in the range.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    starts_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = files.where("length > 0").selectExpr(
        "_metadata.file_path AS path", starts_expr
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // split_bytes, spark.sparkContext.defaultParallelism
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[zip]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_range(
                row["path"], row["start"], row["start"] + split_bytes
            )

    return map_batches(
        splits.repartition(num_partitions), read_partition, _RECORDS_SCHEMA
    ).selectExpr(
        "*",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to_id",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit record's ``columns`` from the response it references, adding that page's ID as ``refers_to``.

    These columns are null if the response is not in ``records``. The input is materialized once, so
    reduce payloads to the data you need before calling this function.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    original = first(struct(col("page_id").alias("refers_to"), *columns)).alias(
        "original"
    )
    responses = (
        records.where("record_type = 'response'").groupBy("record_id").agg(original)
    )
    # Materialize first: Spark only applies skew join optimization if neither side ends in an aggregate.
    responses = materialize(
        responses.selectExpr("record_id AS refers_to_id", "original.*")
    )
    revisits = (
        records.where(is_revisit).drop(*columns).join(responses, "refers_to_id", "left")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload's ``size`` and ``digest``, and either ``payload`` or its ``original`` page."""
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "octet_length(payload) AS size", "unhex(sha1(payload)) AS digest")
    by_digest = hashed.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("copies")
    )
    joined = hashed.join(
        materialize(originals.where("copies > 1").drop("copies")), "digest", "left"
    )
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return joined.withColumns(
        {
            "payload": when(~is_revisit, col("payload")),
            "original": when(is_revisit, col("original")),
        }
    )


def _serialize_page(page: dict, date: str, compression_level: int) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return gzip_member(
        headers, _HTTP_HEAD % page["size"] + (page["payload"] or b""), compression_level
    )


def _record_id(page: dict, digest: bytes, date: str) -> str:
    """Build a deterministic record ID so that a revisit can reference a response written by another task."""
    capture_key = f"{page['page_id']} {page['url']} {digest.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or _NO_URL
    )


def _read_range(uri: str, start: int, stop: int) -> Iterator[zip]:
    """Yield the records in a byte range as columnar batches of a few megabytes each."""
    fs, path = FileSystem.from_uri(uri)
    rows, batch_bytes = [], 0
    with fs.open_input_file(path) as file:
        for record in ArchiveFile(file, uri).records(start, stop):
            rows.append((uri, record.offset, record.headers, record.payload))
            batch_bytes += len(record.block) + record.end - record.offset
            if batch_bytes >= PIECE_BYTES:
                yield zip(*rows)
                rows, batch_bytes = [], 0
    if rows:
        yield zip(*rows)
