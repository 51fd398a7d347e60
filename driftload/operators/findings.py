"""Detect differences between records and a table's schema.

Each record is traversed once, and only its ``findings`` are kept. Once the schema is up to date with
the source, most records have none. Schema evolution and record validation are both derived from the
findings, so neither needs to traverse the record again or shuffle it.
"""

from pyspark.sql import DataFrame

from driftload.functions import sql
from driftload.functions.column_types import (
    cast_to_column_type,
    is_base64,
    infer_temporal_type,
)
from driftload.functions.columns import with_costly_column
from driftload.functions.json_paths import nodes, nodes_to_terms
from driftload.functions.json_values import elements, has_type, members
from driftload.schema import (
    ARRAY,
    BYTES,
    CONTAINERS,
    FIELD_TYPES,
    FLOAT,
    INTEGER,
    NULL,
    NUMERIC,
    RECORD,
    SCALARS,
    STRING,
    TEMPORAL,
    Field,
    TableSchema,
)

# Finding type for a required field that is null or absent.
MISSING = "MISSING"

# More deeply nested values fall back to the full traversal, whose query plan does not depend on depth.
_LEVELS_TESTED_IN_PLACE = 3


def inspect_records(
    records: DataFrame, schema: TableSchema, detect_times: bool = False
) -> DataFrame:
    """Add ``findings``, an array of ``(path, type)``.

    There is one finding for each value at an unknown path, each type mismatch and each required field
    that is null or absent. Rows with a null record have none. Strings get a temporal type only in
    temporal fields, or in any field with ``detect_times``. Values are typed as NUMERIC or BYTES only
    in fields of that type.
    """
    typed_nodes = _with_refined_types(
        nodes(of=_fields_to_validate(schema)), schema, detect_times
    )
    findings = sql.let(
        "found",
        typed_nodes,
        f"concat({nodes_to_terms(_unmatched_nodes(schema))}, {_missing_required_findings(schema)})",
    )
    return with_costly_column(
        records, "findings", f"IF(record IS NULL, array(), {findings})"
    )


def _with_refined_types(nodes_sql: str, schema: TableSchema, detect_times: bool) -> str:
    def has_field_type(*types: str) -> str:
        return sql.is_one_of("node.path", schema.paths(*types))

    text = "string(node.value)"
    is_string = f"node.type = '{STRING}'"
    branches = []
    if schema.paths(NUMERIC):
        is_numeric = f"{sql.is_one_of('node.type', (INTEGER, FLOAT))} AND {cast_to_column_type(text, NUMERIC)} IS NOT NULL"
        branches.append(
            f"WHEN {has_field_type(NUMERIC)} AND {is_numeric} THEN '{NUMERIC}'"
        )
    if schema.paths(BYTES):
        branches.append(
            f"WHEN {is_string} AND {has_field_type(BYTES)} AND {is_base64(text)} THEN '{BYTES}'"
        )
    if detect_times or schema.paths(*TEMPORAL):
        type_sql = sql.let("text", text, infer_temporal_type("text"))
        branches.append(
            f"WHEN {is_string} AND {detect_times or has_field_type(*TEMPORAL)} THEN {type_sql}"
        )
    if not branches:
        return nodes_sql
    type_sql = f"CASE {' '.join(branches)} ELSE node.type END"
    return f"transform({nodes_sql}, node -> named_struct('path', node.path, 'type', {type_sql}, 'value', node.value))"


def _fields_to_validate(
    schema: TableSchema, fields: str = "record", parent: str | None = None
) -> str:
    """Build SQL that filters known-valid ``fields`` out of the object at ``parent``, so they are not traversed."""
    # Fields with the same predicate share a CASE branch, which keeps the query plan small for wide tables.
    keys_by_predicate: dict[str, list[str]] = {}
    for field in schema.children(parent):
        keys_by_predicate.setdefault(_is_definitely_valid(schema, field), []).append(
            field.key
        )
    branches = " ".join(
        f"WHEN {sql.is_one_of('key', keys)} THEN {predicate}"
        for predicate, keys in keys_by_predicate.items()
    )
    return (
        f"map_filter({fields}, (key, value) -> CASE {branches} END IS NOT TRUE)"
        if branches
        else fields
    )


def _is_definitely_valid(schema: TableSchema, field: Field) -> str:
    """Build a SQL predicate that is true only if ``value`` has no findings. Some valid values may not pass it."""
    if field.type not in CONTAINERS:
        return has_type("value", *filter(field.takes, SCALARS), NULL)
    children = schema.children(field.path)
    if not children or field.depth >= _LEVELS_TESTED_IN_PLACE:
        return "is_variant_null(value)"
    if field.type == ARRAY:
        return f"is_variant_null(value) OR forall({elements('value')}, value -> {_is_definitely_valid(schema, *children)})"
    required_checks = (
        f"NOT {_is_null_or_missing(members('value'), sql.string(child.key))}"
        for child in children
        if child.required
    )
    all_valid = f"size({_fields_to_validate(schema, members('value'), field.path)}) = 0"
    return f"is_variant_null(value) OR {' AND '.join([all_valid, *required_checks])}"


def _is_null_or_missing(fields: str, key: str) -> str:
    return f"({fields}[{key}] IS NULL OR is_variant_null({fields}[{key}]))"


def _unmatched_nodes(schema: TableSchema) -> str:
    """Build SQL for the nodes in ``found`` that no field accepts. Each costs one set lookup, regardless of table width."""
    paths_by_type = {
        node_type: [field.path for field in schema.fields if field.takes(node_type)]
        for node_type in FIELD_TYPES
    }
    branches = " ".join(
        f"WHEN '{node_type}' THEN {sql.is_one_of('node.path', paths)}"
        for node_type, paths in paths_by_type.items()
    )
    is_known = sql.is_one_of("node.path", (field.path for field in schema.fields))
    return f"filter(found, node -> NOT CASE node.type {branches} ELSE {is_known} END)"


def _missing_required_findings(schema: TableSchema) -> str:
    """Build SQL for one finding per required field missing from the record or from a nested object in ``found``."""
    required_fields = sql.constant(
        [
            {"path": field.path, "parent": field.parent, "key": field.key}
            for field in schema.fields
            if field.required
        ],
        "ARRAY<STRUCT<path: STRING, parent: STRING, key: STRING>>",
    )
    is_parent = f"node.path = need.parent AND node.type = '{RECORD}'"
    missing_in_parent = (
        f"{is_parent} AND {_is_null_or_missing(members('node.value'), 'need.key')}"
    )
    is_missing = f"IF(need.parent IS NULL, {_is_null_or_missing('record', 'need.key')}, exists(found, node -> {missing_in_parent}))"
    missing_fields = f"filter({required_fields}, need -> {is_missing})"
    return f"transform({missing_fields}, need -> named_struct('path', need.path, 'type', '{MISSING}'))"
