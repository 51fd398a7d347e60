"""Tests that jobs keyed by string ID distinguish IDs that Spark would decode identically. All IDs are synthetic."""

import pytest

from driftload.jobs.chat_state import CurrentChats
from driftload.plans.records import merge_partial_updates
from driftload.streaming.control import StreamControl
from driftload.streaming.tables import CurrentStateTable
from tests.support import Inbox, assert_rows, message

# The first two values encode the same ID, and the last is not a string.
IDS = [r'"x\ud83d"', r'"x\uD83D"', r'"x\ud83e"', '"x?"', "1e999"]
RECORDS = [f'{{"Id":{value},"status":"{i}"}}' for i, value in enumerate(IDS)]
EXPECTED_LATEST = [("1",), ("2",), ("3",)]


@pytest.fixture
def changes(spark, tmp_path):
    messages = (message(i, i, f"[{text}]") for i, text in enumerate(RECORDS))
    return Inbox(spark, tmp_path / "change_messages.parquet").send(*messages)


def test_merge_partial_updates_keeps_ids_distinct(spark, changes):
    merged_df = merge_partial_updates(spark, str(changes.path.parent))
    assert_rows(merged_df, "status", EXPECTED_LATEST)
    assert merged_df.select("id").distinct().count() == len(EXPECTED_LATEST)


def test_current_chats_keeps_ids_distinct(changes, folder):
    chats = CurrentChats(folder / "chats")
    chats.merge(changes.read())
    assert_rows(chats.rows(), "status", EXPECTED_LATEST)
    assert_rows(chats.set_aside(), "message_id", [(4,)])


def test_current_state_table_keeps_ids_distinct(inbox, folder):
    inbox.send(*(message(i, i, text) for i, text in enumerate(RECORDS)))
    cases = CurrentStateTable(folder / "cases")
    StreamControl(folder / "job").catch_up(cases.writer(inbox.stream()))
    assert_rows(cases.rows(), "string(record.status)", EXPECTED_LATEST)
    assert_rows(cases.set_aside(), "message_id", [(4,)])
