"""Tests for the windowed load in streaming and batch modes."""

import logging
from datetime import UTC, datetime
from functools import partial

import pytest

from driftload.jobs.windowed import WindowedLoad
from driftload.plans.drills import (
    DrillFailure,
    FailsAfterArchiving,
    run_until_injected_failure,
)
from driftload.plans.workspace import Workspace
from driftload.sinks.table import Table
from driftload.sources.archive import read_archive
from driftload.streaming.control import MAX_TIMESTAMP, StreamControl
from driftload.streaming.windowed import build_load_writer
from tests.brute_force import loads, model
from tests.support import (
    Inbox,
    assert_rows,
    assert_same_rows,
    at_minute,
    field,
    message,
    schema,
    collect_tuples,
)

LOG_COLUMNS = "offered_rows, loaded_rows, rejected_rows, schema_changes, dead_letters"


def make_change_message(message_id, minute, chat_id, **fields):
    return message(message_id, minute, [{"Id": chat_id, "n": message_id, **fields}])


@pytest.fixture
def run(table, inbox, folder):
    """Return a function that (re)starts the job, processes available input and returns its StreamControl."""

    def run_stream(close_until=None, lateness_seconds=0, load_factory=WindowedLoad):
        control = StreamControl(folder / "job")
        load = load_factory(table, 3600, "chats", folder.path)
        control.catch_up(
            build_load_writer(load, inbox.stream(), control, lateness_seconds),
            close_until,
        )
        return control

    return run_stream


@pytest.mark.parametrize(
    "provider", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_open_window_survives_restart_and_closed_window_drops_late_data(
    run, table, inbox, settings, provider
):
    state_store = f"org.apache.spark.sql.execution.streaming.state.{provider}"
    settings({"spark.sql.streaming.stateStore.providerClass": state_store})
    inbox.send(make_change_message(1, 30, "a"), make_change_message(2, 40, "b"))
    run()
    assert table.loads.names() == []

    inbox.send(
        make_change_message(3, 20, "a"),
        make_change_message(4, 50, "b"),
        make_change_message(2, 40, "b"),
        message(5, 60, "[]"),
    )
    run()
    assert_rows(table.snapshot().columns(), "Id, n", [("a", 1), ("b", 4)])

    inbox.send(make_change_message(6, 59, "late"), make_change_message(7, 61, "a"))
    assert run(close_until=at_minute(120)).dropped_as_late == 1
    assert_rows(table.snapshot().columns(), "Id, n", [("a", 1), ("b", 4), ("a", 7)])


def test_allowed_lateness_keeps_window_open(run, table, inbox):
    inbox.send(make_change_message(1, 30, "a"), make_change_message(2, 65, "b"))
    run(lateness_seconds=600)
    inbox.send(make_change_message(3, 40, "a"))
    run(MAX_TIMESTAMP, lateness_seconds=600)
    assert_rows(table.snapshot().columns(), "Id, n", [("a", 3), ("b", 2)])


def test_late_data_recovery_is_idempotent_and_skips_open_windows(
    spark, run, table, inbox, folder
):
    inbox.send(
        make_change_message(1, 30, "a"),
        make_change_message(2, 30, "b"),
        message(3, 30, "broken"),
        make_change_message(4, 65, "open"),
    )
    run()
    inbox.send(
        make_change_message(5, 40, "a"),
        make_change_message(6, 20, "b"),
        message(7, 10, "broken"),
    )
    for _ in range(2):
        WindowedLoad(table, 3600, "chats", folder.path).recover_late(inbox.read())
    assert_rows(table.snapshot().rows(), "row.n, route", [(2, "window"), (5, "late")])
    assert_rows(table.dead_letters(), "message_id", [(3,), (7,)])
    assert read_archive(spark, folder.path).count() == 3


def test_recovery_parses_only_messages_with_unloaded_latest_records(table, inbox):
    parsed_ids = []

    class SpyLoad(WindowedLoad):
        def outcomes(self, messages):
            parsed_ids.extend(collect_tuples(messages, "message_id"))
            return super().outcomes(messages)

    inbox.send(
        make_change_message(1, 30, "a"),
        make_change_message(2, 50, "b"),
        make_change_message(3, 30, "c"),
    )
    WindowedLoad(table, 3600, "chats").submit(inbox.read())
    partly_stale_message = message(4, 40, [{"Id": "a", "n": 4}, {"Id": "b", "n": 4}])
    inbox.send(
        partly_stale_message,
        partly_stale_message,
        make_change_message(5, 20, "c"),
        make_change_message(None, 10, "d"),
    )
    SpyLoad(table, 3600, "chats").recover_late(inbox.read())
    assert set(parsed_ids) == {(4,), (None,)}
    assert_rows(
        table.snapshot().columns(), "Id, n", [("a", 4), ("b", 2), ("c", 3), ("d", None)]
    )


def test_failure_between_archive_and_table_writes_creates_no_duplicates(
    spark, run, table, inbox, folder, caplog
):
    caplog.set_level(logging.INFO, "driftload")
    inbox.send(
        make_change_message(1, 0, "a"), make_change_message(2, 70, "a", new=True)
    )
    assert run_until_injected_failure(
        partial(run, MAX_TIMESTAMP, load_factory=FailsAfterArchiving)
    )
    assert read_archive(spark, folder.path).count() == 2 and table.loads.names() == []
    assert "failed: archived but not loaded" in caplog.text

    run()
    assert read_archive(spark, folder.path).count() == 2
    assert_rows(table.log(), LOG_COLUMNS, [(1, 1, 0, 3, 0), (1, 1, 0, 1, 0)])
    assert "'loaded_rows': 2" in caplog.text


@pytest.mark.parametrize("in_bucket", [False, True])
def test_restart_does_not_rewrite_completed_archive(spark, inbox, folder, in_bucket):
    table = Table(spark, (folder / "warehouse").path, "crm.chats", in_bucket)

    def drain_stream(load_factory):
        control = StreamControl(folder / "job")
        control.catch_up(
            build_load_writer(
                load_factory(table, 3600, "chats", folder.path), inbox.stream(), control
            ),
            MAX_TIMESTAMP,
        )

    # Synthetic edge cases: a duplicate message, missing IDs, and empty and corrupted payloads.
    edge_cases = (
        make_change_message(None, 1, "b"),
        make_change_message(3, 2, None),
        message(4, 3, "[]"),
        message(5, 4, None),
        message(6, 5, b"\xff"),
    )
    inbox.send(
        make_change_message(1, 0, "a"),
        make_change_message(1, 0, "a"),
        make_change_message(2, 70, "a"),
        *edge_cases,
    )
    assert run_until_injected_failure(drain_stream, FailsAfterArchiving)
    archive_files = folder.glob("raw/*/*/*.json.gz")
    drain_stream(WindowedLoad)
    assert folder.glob("raw/*/*/*.json.gz") == archive_files
    assert read_archive(spark, folder.path).count() == 4
    assert_rows(
        table.snapshot().columns(),
        "Id, n",
        [("a", 1), ("a", 2), ("b", None), (None, 3)],
    )
    assert_rows(table.dead_letters(), "message_id", [(5,), (6,)])


def test_restart_rewrites_archive_overwritten_by_another_job(
    spark, run, table, inbox, folder, tmp_path
):
    inbox.send(make_change_message(1, 0, "a"))
    assert run_until_injected_failure(
        partial(run, MAX_TIMESTAMP, load_factory=FailsAfterArchiving)
    )
    other_inbox = Inbox(spark, tmp_path / "other").send(make_change_message(2, 1, "b"))
    WindowedLoad(table, 3600, "chats", folder.path).submit(other_inbox.read())
    run()
    assert_rows(
        read_archive(spark, folder.path), "parse_json(text):n::int", [(1,), (2,)]
    )


def test_restart_archives_under_new_prefix(spark, run, inbox, folder):
    inbox.send(make_change_message(1, 0, "a"))
    assert run_until_injected_failure(
        partial(run, MAX_TIMESTAMP, load_factory=FailsAfterArchiving)
    )
    run(
        load_factory=lambda table, window_seconds, _, output_path: WindowedLoad(
            table, window_seconds, "talks", output_path
        )
    )
    assert read_archive(spark, folder.path).where("window LIKE 'talks-%'").count() == 1


def test_submit_after_failed_submit_archives_its_own_records(
    spark, table, inbox, folder
):
    with pytest.raises(DrillFailure):
        FailsAfterArchiving(table, 3600, "chats", folder.path).submit(
            inbox.send(make_change_message(1, 0, "a")).read()
        )
    WindowedLoad(table, 3600, "chats", folder.path).submit(
        inbox.send(make_change_message(2, 1, "a")).read()
    )
    assert_rows(read_archive(spark, folder.path), "parse_json(text):n::int", [(2,)])


def test_evicting_all_cached_blocks_during_load_loses_no_rows(spark, run, table, inbox):
    class CacheEvictingLoad(WindowedLoad):
        def archive(self, latest_df, name):
            super().archive(latest_df, name)
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)

    inbox.send(
        make_change_message(1, 0, "a"),
        make_change_message(2, 1, "a"),
        make_change_message(3, 70, "b"),
    )
    run(MAX_TIMESTAMP, load_factory=CacheEvictingLoad)
    assert_rows(table.snapshot().columns(), "Id, n", [("a", 2), ("b", 3)])


def test_archives_all_latest_records_and_stores_rejects_with_reason(
    spark, table, inbox, folder
):
    table.create(schema(field("Id", "STRING", "REQUIRED"), field("n", "INTEGER")))
    corrupt_message = message(2, 1, b"\xff")
    inbox.send(
        message(1, 0, '[{"n":1}, {"Id":"a","n":2.0}, 5]'),
        corrupt_message,
        corrupt_message,
    )
    WindowedLoad(table, 3600, "chats", folder.path).submit(inbox.read())

    assert read_archive(spark, folder.path).count() == 2
    assert_rows(table.snapshot().columns(), "Id, n", [(None, 1)])
    assert_rows(
        table.snapshot().quarantine(),
        "pos, reason, field_path",
        [(1, "type_mismatch", "n")],
    )
    assert_rows(
        table.dead_letters(),
        "explode(positions), reason",
        [(2, "not_object"), (-1, "invalid_utf8")],
    )
    assert_rows(table.log(), LOG_COLUMNS, [(2, 1, 1, 2, 2)])


def test_loading_backlog_in_batches_produces_same_table(table, inbox):
    minute_by_id = {1: 0, 2: 119.99, 3: 120, 4: 121, 5: 600_000}
    inbox.send(
        *(
            make_change_message(n, minute, "a", x=n if n < 3 else "text")
            for n, minute in minute_by_id.items()
        )
    )
    WindowedLoad(table, 3600, "chats").submit_in_runs(inbox.read(), windows_per_run=2)
    assert len(table.loads.names()) == 3
    assert_rows(table.snapshot().columns(), "n, x", [(1, 1), (2, 2)])
    assert_rows(table.snapshot().quarantine(), "message_id", [(4,), (5,)])


def test_incremental_replay_matches_reference_implementation(spark, data_root):
    workspace = Workspace(spark, str(data_root / "sf0.001"))
    load = WindowedLoad(workspace.absent_table("crm.chats"), 3600, "chats")
    control = workspace.control()
    replay = workspace.replay_in_order("change_messages", "publish_time", 1 / 3, 2 / 3)
    control.play_in_one_run(
        build_load_writer(load, replay.stream(), control), replay, drain=True
    )
    snapshot = load.table.snapshot()
    expected = [
        (row[0], row[-1])
        for row in loads.windowed_load_autodetect(
            model.load_tables(workspace.data.folder)
        )
    ]
    assert len(snapshot.loads) > 2
    assert_same_rows(
        collect_tuples(
            snapshot.rows().select(snapshot.stamp(), snapshot.value_count())
        ),
        expected,
    )


def test_preserves_number_precision_in_numeric_column_and_quarantine(table, inbox):
    table.create(schema(field("n", "NUMERIC")))
    inbox.send(
        message(
            1,
            0,
            '[{"Id":"a","n":1.2345678901234567891234e13,"publish_time":1e0}, {"Id":"b","n":1e999}]',
        )
    )
    WindowedLoad(table, 3600, "chats").submit(inbox.read())
    publish_time = "2024-03-04 00:00:00.000000"
    assert_rows(
        table.snapshot().columns(),
        "string(n), publish_time",
        [("12345678901234.567891234", publish_time)],
    )
    assert_rows(
        table.snapshot().quarantine(),
        "text",
        [(f'{{"Id":"b","n":1e999,"publish_time":"{publish_time}"}}',)],
    )


def test_stream_supports_full_year_range(spark, run, table, inbox, folder):
    timestamps = [
        datetime(year, 12, 31, 23, 59, tzinfo=UTC) for year in (1, 1969, 2024, 9999)
    ]
    inbox.send(
        *(
            make_change_message(ts.year, 0, "a") | {"publish_time": ts}
            for ts in timestamps
        )
    )
    run(MAX_TIMESTAMP)
    assert_rows(table.snapshot().columns(), "n", [(ts.year,) for ts in timestamps])
    assert_rows(
        read_archive(spark, folder.path),
        "dt",
        [(ts.date().isoformat(),) for ts in timestamps],
    )


def test_dead_letters_keep_distinct_null_id_payloads_and_exclude_ticks(
    run, table, inbox
):
    inbox.send(
        message(None, 0, "one"),
        message(None, 0, "other"),
        message(None, 0, "other"),
        make_change_message(None, 1, "a"),
    )
    run(at_minute(30))
    run(MAX_TIMESTAMP)
    assert_rows(table.dead_letters(), "string(data)", [("one",), ("other",)])
    assert table.snapshot().rows().count() == 1
