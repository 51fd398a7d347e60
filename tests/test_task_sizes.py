"""Tests for the amount of data a job places in a single task."""

import json
from contextlib import contextmanager

import pytest

from driftload.jobs import loading
from driftload.jobs.table_upkeep import type_empty_columns
from driftload.jobs.windowed import WindowedLoad
from driftload.operators.payloads import explode_records
from driftload.plans.audits import changed_fields
from driftload.session import cached
from tests.support import Inbox, field, message, schema

CHATS = [
    {"Id": f"chat-{n}", "publish_time": "noon"}
    | {f"answer_{k}": "yes" for k in range(30)}
    for n in range(400)
]
JSON_BYTES = len(json.dumps(CHATS))


def changes(chats, minute=0):
    return [
        message(minute * len(chats) + index, minute, [chat])
        for index, chat in enumerate(chats)
    ]


@pytest.fixture
def caches_of(spark, monkeypatch):
    """Return a function that takes a module name and returns a list tracking (bytes, partitions) for each of its caches."""

    def get_storage_info():
        return {
            info.id(): info for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def track_caches(module_name):
        cache_stats = []

        @contextmanager
        def cache_and_measure(df):
            existing_rdds = get_storage_info()
            with cached(df):
                new_rdds = (
                    info
                    for rdd_id, info in get_storage_info().items()
                    if rdd_id not in existing_rdds
                )
                cache_stats.extend(
                    (info.memSize() + info.diskSize(), info.numPartitions())
                    for info in new_rdds
                )
                yield df

        monkeypatch.setattr(f"{module_name}.cached", cache_and_measure)
        return cache_stats

    return track_caches


def test_initial_load_keeps_caches_small(table, inbox, caches_of):
    cache_stats = caches_of(loading.__name__)
    WindowedLoad(table, 3600, "chats").submit(inbox.send(*changes(CHATS)).read())
    assert table.snapshot().rows().count() == len(CHATS)
    assert max(size for size, _ in cache_stats) < JSON_BYTES / 2


def test_quarantine_retry_keeps_caches_small(table, inbox, caches_of):
    inbox.send(
        *changes([{"Id": "first", "score": None}]),
        *changes([chat | {"score": 1} for chat in CHATS], 60),
    )
    WindowedLoad(table, 3600, "chats").submit(inbox.read())
    cache_stats = caches_of(type_empty_columns.__module__)
    assert type_empty_columns(table) == {"score": "INTEGER"}
    assert max(size for size, _ in cache_stats) < JSON_BYTES / 2


def test_changed_fields_uses_all_cores_for_single_row_group(spark, tmp_path, caches_of):
    Inbox(spark, tmp_path / "change_messages.parquet").send(
        *changes(CHATS), *changes(CHATS, 1)
    )
    cache_stats = caches_of("driftload.reports.deduplication")
    assert changed_fields(spark, str(tmp_path)).where(
        "changed_count = 0"
    ).count() == len(CHATS)
    ((size, num_partitions),) = cache_stats
    assert num_partitions == spark.sparkContext.defaultParallelism and size < JSON_BYTES
