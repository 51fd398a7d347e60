"""Tests for streaming sink tables. Each test also replays its input with a new checkpoint to verify idempotency."""

import pytest

from driftload.streaming.control import StreamControl
from driftload.streaming.tables import (
    LateCorrectionTable,
    LandingTable,
    CurrentStateTable,
    NewFieldAlerts,
)
from tests.support import assert_rows, field, message, schema


@pytest.fixture
def play(inbox, folder):
    """Return a function that restarts the job for each batch, then replays all batches with a new checkpoint."""

    def run_batches(sink, *batches):
        for batch in batches:
            StreamControl(folder / "job").catch_up(
                sink.writer(inbox.send(*batch).stream())
            )
        StreamControl(folder / "new-job").catch_up(sink.writer(inbox.stream()))
        return sink

    return run_batches


def test_landing_table_deduplicates_by_message_id_not_payload(play, folder):
    old_message = message(1, 0, "same")
    new_message = message(2, 10_000, "same")
    landing_table = play(
        LandingTable(folder / "landing"),
        [old_message, old_message],
        [new_message],
        [old_message, message(3, 1, None)],
    )
    assert_rows(
        landing_table.rows(),
        "message_id, data",
        [(1, b"same"), (2, b"same"), (3, None)],
    )


def test_alerts_only_on_first_occurrence(play, folder):
    alerts = NewFieldAlerts(folder / "alerts", schema(field("n", "FLOAT")))
    first_batch = [
        message(2, 0, {"n": 1, "new": [True]}),
        message(1, 1, {"new": [False], "blank": {}}),
    ]
    play(alerts, first_batch, [message(3, 2, {"n": "1", "new": [True]})])
    expected = [("new[]", "BOOLEAN", "new_field", 2), ("n", "STRING", "new_type", 3)]
    assert_rows(
        alerts.rows(), "field_path, value_type, alert_kind, message_id", expected
    )


def test_current_state_ignores_stale_updates_and_quarantines_invalid_records(
    play, folder
):
    first_batch = [
        message(1, 9, {"Id": "a"}),
        message(2, 0, '{"Id": 1}'),
        message(3, 0, b"\xff"),
    ]
    state_table = play(
        CurrentStateTable(folder / "latest"),
        first_batch,
        [message(4, 8, {"Id": "a"}), message(5, 0, {"Id": "b"})],
    )
    assert_rows(state_table.rows(), "id, message_id", [("a", 1), ("b", 5)])
    assert_rows(
        state_table.set_aside(),
        "reason, data",
        [("no_string_id", b'{"Id": 1}'), ("invalid_utf8", b"\xff")],
    )


def test_only_new_latest_record_in_closed_window_counts_as_correction(play, folder):
    first_batch = [
        message(1, 30, [{"Id": "a"}, {"Id": "b"}]),
        message(2, 60, [{"Id": "a"}]),
    ]
    late_batch = [
        message(3, 40, [{"Id": "a"}, {"Id": "c"}]),
        message(4, 20, [{"Id": "b"}]),
        message(5, 61, [{"Id": "a"}]),
    ]
    correction_table = play(
        LateCorrectionTable(folder / "winners"), first_batch, late_batch
    )
    assert_rows(
        correction_table.rows(),
        "id, message_id, corrections",
        [("a", 3, 1), ("b", 1, 0), ("c", 3, 1), ("a", 5, 0)],
    )
