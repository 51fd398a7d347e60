"""Tests for valid JSON with very long values or deep nesting. All records are synthetic."""

import pytest

from driftload.functions.json_values import MAX_LEVELS
from driftload.jobs.windowed import WindowedLoad
from driftload.operators.fit import validate_against_schema
from driftload.operators.inference import infer_fields
from driftload.operators.latest import deduplicate_windows
from driftload.operators.payloads import PACKED, explode_records, count_elements
from driftload.operators.structures import distinct_structures, with_depth_hint
from driftload.sources.archive import read_archive
from driftload.streaming.control import StreamControl
from tests.support import assert_rows, field, message, records, schema

# The record, the payload array and the parser's wrapper each use one nesting level.
NESTING_DEPTH = MAX_LEVELS - 3
LONG_STRING = f'"{"x" * 20_000_001}"'
LONG_NUMBER = "1" * 1001
DEEP_OBJECT = '{"a":' * NESTING_DEPTH + "1" + "}" * NESTING_DEPTH
DEEP_ARRAY = "[" * NESTING_DEPTH + "1" + "]" * NESTING_DEPTH


def changes(*values, key="v"):
    return [
        message(i, 0, f'[{{"Id":"c{i}","{key}":{value}}}]')
        for i, value in enumerate(values)
    ]


def test_extreme_records_pass_payload_validation(inbox):
    inbox.send(
        *changes(LONG_STRING, LONG_NUMBER, f"0.{LONG_NUMBER}", DEEP_OBJECT, DEEP_ARRAY)
    )
    assert_rows(count_elements(inbox.read()), "reason, record_count", [(None, 1)] * 5)


@pytest.mark.parametrize(
    "value", [LONG_STRING, LONG_NUMBER, DEEP_OBJECT], ids=["string", "number", "object"]
)
def test_extreme_records_are_loaded_and_archived_verbatim(
    spark, table, inbox, folder, value
):
    WindowedLoad(table, 3600, "chats", folder.path).submit(
        inbox.send(*changes(value)).read()
    )
    snapshot = table.snapshot()
    assert_rows(snapshot.rows().select(snapshot.value_count()), "value_count", [(3,)])
    (line,) = read_archive(spark, folder.path).collect()
    assert line.text.count(f'"v":{value}') == 1


def test_message_exceeding_stack_depth_is_dead_lettered_without_blocking_others(
    table, inbox, folder
):
    messages = changes('{"a":' * 995 + "1" + "}" * 995, "1")
    WindowedLoad(table, 3600, "chats", folder.path).submit(inbox.send(*messages).read())
    assert_rows(table.dead_letters(), "message_id, data", [(0, messages[0]["data"])])
    assert_rows(table.snapshot().rows(), "message_id", [(1,)])


def test_deeply_nested_value_in_known_field_is_type_mismatch(spark):
    stored_schema = schema(
        field("Id", "STRING", "REQUIRED"),
        field("tags", "STRING", "REPEATED"),
        field("who", "RECORD", fields=[field("a", "STRING", "REQUIRED")]),
    )
    texts = [
        f'{{"Id":{DEEP_OBJECT}}}',
        f'{{"Id":"a","tags":{DEEP_ARRAY}}}',
        f'{{"Id":"a","who":{DEEP_OBJECT}}}',
    ]
    expected = [("type_mismatch", path) for path in ("Id", "tags[]", "who.a")]
    assert_rows(
        validate_against_schema(records(spark, texts), stored_schema),
        "reason, field_path",
        expected,
    )


def test_deeply_nested_ids_are_deduplicated_by_json_equality(inbox):
    inbox.send(
        *changes(
            DEEP_OBJECT,
            DEEP_OBJECT.replace("1", "1.0"),
            DEEP_OBJECT.replace("1", "2"),
            key="Id",
        )
    )
    assert_rows(deduplicate_windows(inbox.read(), 3600), "message_id", [(1,), (2,)])


@pytest.mark.parametrize("has_hint", [True, False])
def test_distinct_structures_handles_deeply_nested_records(inbox, has_hint):
    messages_df = inbox.send(
        *changes(*(DEEP_OBJECT.replace("1", leaf) for leaf in ("1", "2", "2.5")))
    ).read()
    structures_df = distinct_structures(
        explode_records(
            with_depth_hint(messages_df) if has_hint else messages_df, PACKED
        )
    )
    assert_rows(structures_df, "message_id, record_count", [(0, 2), (2, 1)])
    leaf_fields_df = infer_fields(structures_df, weight="record_count").where(
        "field_type != 'RECORD'"
    )
    assert_rows(
        leaf_fields_df,
        "field_path, field_type, value_count",
        [("Id", "STRING", 3), ("v" + ".a" * NESTING_DEPTH, "FLOAT", 3)],
    )
