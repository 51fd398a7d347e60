"""Helpers for building small test inputs and comparing rows. All test messages are synthetic."""

import json
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from driftload.functions.columns import constant_frame
from driftload.operators.payloads import parse_texts
from driftload.schema import TableSchema
from driftload.sources.messages import Feed

MIDNIGHT = datetime(2024, 3, 4, tzinfo=UTC)

_MESSAGE_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "publish_time": pa.timestamp("us", "UTC"),
        "arrival_time": pa.timestamp("us", "UTC"),
        "ordering_key": pa.string(),
        "data": pa.binary(),
        "attributes": pa.map_(pa.string(), pa.string()),
    }
)


def at_minute(minute):
    return MIDNIGHT + timedelta(minutes=minute)


def message(message_id, minute, payload, **attributes):
    """Build a message published and delivered ``minute`` minutes after midnight. Lists and dicts are JSON-encoded."""
    text = json.dumps(payload) if isinstance(payload, (list, dict)) else payload
    return {
        "message_id": message_id,
        "publish_time": at_minute(minute),
        "arrival_time": at_minute(minute),
        "data": text.encode() if isinstance(text, str) else text,
        "attributes": list(attributes.items()),
    }


class Inbox:
    """A directory-backed message source. Each call to ``send`` adds one Parquet file."""

    def __init__(self, spark, path):
        path.mkdir()
        self.path = path
        self._spark = spark

    def send(self, *messages):
        file_name = f"{len(list(self.path.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(messages), _MESSAGE_SCHEMA),
            self.path / f".{file_name}",
        )
        (self.path / f".{file_name}").rename(self.path / file_name)
        return self

    def read(self):
        return Feed(str(self.path)).read(self._spark)

    def stream(self):
        return Feed(str(self.path)).stream(self._spark)


def records(spark, *windows):
    """Parse lists of JSON strings, one per hourly window from the epoch, into records with sequential message IDs."""
    texts = [(hour, text) for hour, window in enumerate(windows) for text in window]
    rows = (
        {"message_id": message_id, "hour": hour, "text": text}
        for message_id, (hour, text) in enumerate(texts)
    )
    df = constant_frame(spark, rows, "message_id BIGINT, hour INT, text STRING")
    return parse_texts(
        df.selectExpr(
            "message_id", "timestamp_seconds(hour * 3600) AS window_start", "text"
        )
    )


def field(name, kind, mode="NULLABLE", fields=None):
    return {"name": name, "type": kind, "mode": mode} | (
        {} if fields is None else {"fields": fields}
    )


def schema(*fields):
    return TableSchema.from_warehouse_json(json.dumps(fields))


def collect_tuples(df, *expressions):
    return [
        tuple(row)
        for row in (df.selectExpr(*expressions) if expressions else df).collect()
    ]


def get_shuffle_file_sizes(spark):
    """Return the on-disk size in bytes of each shuffle file in a local Spark session."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""

    def count_rows(rows):
        return Counter(
            tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_rows(df, columns, expected):
    """Assert that the comma-separated ``columns`` of a DataFrame match the expected tuples, ignoring row order."""
    assert_same_rows(collect_tuples(df, *columns.split(", ")), expected)
