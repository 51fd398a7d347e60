"""Paths and schemas as plain values."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftload.schema import (
    ARRAY,
    INTEGER,
    RECORD,
    STRING,
    Field,
    TableSchema,
    child_path,
)
from tests.support import field, schema

NESTED_FIELDS = [
    field("Id", "STRING", "REQUIRED"),
    field(
        "a.b",
        "RECORD",
        "REPEATED",
        [field("to", "STRING", "REQUIRED"), field("tags", "FLOAT", "REPEATED")],
    ),
    field("hollow", "RECORD", fields=[]),
]


@settings(database=None)
@given(st.lists(st.text("aB.[]` ", max_size=4), min_size=1, max_size=4))
def test_a_path_gives_back_its_parent_and_its_key(keys):
    parent = None
    for key in keys:
        child = Field(child_path(parent, key), RECORD)
        assert (child.parent, child.key, child.is_element) == (parent, key, False)
        parent = child.path


def test_a_repeated_field_is_an_array_and_its_elements():
    assert list(schema(*NESTED_FIELDS).types) == [
        *(
            "Id",
            "`a.b`",
            "`a.b`[]",
            "`a.b`[].to",
            "`a.b`[].tags",
            "`a.b`[].tags[]",
            "hollow",
        ),
    ]


def test_warehouse_json_survives_a_round_trip():
    assert json.loads(schema(*NESTED_FIELDS).to_warehouse_json()) == NESTED_FIELDS


def test_arrays_of_arrays_are_columns_and_json_fields_in_warehouse_form():
    grid = TableSchema(
        (
            Field("g", ARRAY),
            Field("g[]", ARRAY),
            Field("g[][]", INTEGER),
            Field("s", STRING),
        )
    )
    assert (
        grid.struct_type().simpleString() == "struct<g:array<array<bigint>>,s:string>"
    )
    assert json.loads(grid.to_warehouse_json()) == [
        field("g", "JSON"),
        field("s", "STRING"),
    ]


def test_an_object_without_fields_has_no_column():
    assert schema(*NESTED_FIELDS).struct_type().names == ["Id", "a.b"]


def test_an_unknown_type_is_refused():
    with pytest.raises(ValueError, match="GEOGRAPHY"):
        schema(field("place", "GEOGRAPHY"))
