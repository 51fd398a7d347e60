"""Flatten a record into its values with their paths and types, within the row and without a shuffle.

A *node* is a struct of ``path``, ``type`` and ``value``. A *term* is a node without its value.
"""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

from driftload.functions import sql
from driftload.functions.json_values import elements, json_type, members
from driftload.schema import (
    CASE_VARIANTS,
    CONTAINERS,
    DOTTED_I,
    ELEMENT_SUFFIX,
    PATH_PREFIX,
    QUOTED_CHARACTERS,
    RECORD,
    SCALARS,
)

# Type of the placeholder element node emitted for an empty array.
ABSENT = "ABSENT"

_NODES = "ARRAY<STRUCT<path: STRING, type: STRING, value: VARIANT>>"
_NEEDS_QUOTES = sql.string(f"[{re.escape(QUOTED_CHARACTERS)}]")
# Matches ``to_json`` output that contains only keys, nulls and punctuation.
_EMPTY_JSON_PATTERN = sql.string(r'^(?:null|[\[\]{},]|"(?:[^"\\]++|\\.)*+":)*+\z')


def path_segment(key: str) -> str:
    """Return SQL that formats a key as a path segment, quoting it if needed."""
    return f"IF({key} RLIKE {_NEEDS_QUOTES}, concat('`', replace({key}, '`', '``'), '`'), {key})"


def fold_case_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`driftload.schema.fold_case`.

    ``lower`` is only called when needed: its first call stalls an executor for seconds to build case tables.
    """
    non_ascii_upper_pattern = sql.string(
        r"[\p{IsUppercase}\p{IsTitlecase}\p{Cn}&&[^A-Z]]"
    )
    lowered = f"IF({text} RLIKE {non_ascii_upper_pattern}, lower({text}), {text})"
    from_chars = ascii_uppercase + "".join(CASE_VARIANTS)
    to_chars = ascii_lowercase + "".join(CASE_VARIANTS.values())
    translated = (
        f"translate({lowered}, {sql.string(from_chars)}, {sql.string(to_chars)})"
    )
    return f"regexp_replace({translated}, {sql.string(DOTTED_I)}, 'i')"


def path_prefix(path: str) -> str:
    """Return SQL for the prefix before a path's last key, including the dot. Array element paths are unchanged."""
    return f"IF(endswith({path}, '{ELEMENT_SUFFIX}'), {path}, regexp_extract({path}, {sql.string(PATH_PREFIX)}, 0))"


def path_slot(path: str) -> str:
    """Return the SQL equivalent of :attr:`driftload.schema.Field.slot`."""
    last_key = sql.let(
        "step", f"substr({path}, length(prefix) + 1)", fold_case_sql("step")
    )
    return sql.let("prefix", path_prefix(path), f"prefix || {last_key}")


def nodes(*types: str, of: str = "record") -> str:
    """Return SQL for a record's nodes at any depth, optionally filtered to the given types."""
    element_path = f"node.path || '{ELEMENT_SUFFIX}'"
    children = f"""
        CASE
            WHEN node.type = '{RECORD}' THEN {_member_nodes(members("node.value"), "node.path || '.' || ")}
            WHEN try_variant_get(node.value, '$[0]') IS NULL
                THEN array(named_struct('path', {element_path}, 'type', '{ABSENT}', 'value', CAST(NULL AS VARIANT)))
            ELSE transform({elements("node.value")}, element -> {_node(element_path, "element")})
        END
    """
    node_array = sql.breadth_first(
        _member_nodes(of, ""), sql.is_one_of("node.type", CONTAINERS), children, _NODES
    )
    return filter_by_types(node_array, *types) if types else node_array


def filter_by_types(node_array: str, *types: str) -> str:
    """Return SQL that filters an array of nodes or terms to the given types."""
    return f"filter({node_array}, node -> {sql.is_one_of('node.type', types)})"


def nodes_to_terms(node_array: str) -> str:
    """Return SQL that converts an array of nodes to terms by dropping their values."""
    return f"transform({node_array}, node -> named_struct('path', node.path, 'type', node.type))"


def drop_empty_nodes(node_array: str) -> str:
    """Return SQL that keeps only nodes that are non-null scalars or contain one at any depth."""
    is_container = sql.is_one_of("node.type", CONTAINERS)
    is_scalar = sql.is_one_of("node.type", SCALARS)
    return f"filter({node_array}, node -> IF({is_container}, to_json(node.value) NOT RLIKE {_EMPTY_JSON_PATTERN}, {is_scalar}))"


def value_count() -> Column:
    """Count the record's non-null scalars at any depth. The result is null for a null record."""
    return expr(
        f"bigint(IF(record IS NULL, NULL, size({nodes(*SCALARS)}))) AS value_count"
    )


def _node(path: str, value: str) -> str:
    return f"named_struct('path', {path}, 'type', {json_type(value)}, 'value', {value})"


def _member_nodes(fields: str, prefix: str) -> str:
    return f"transform(map_entries({fields}), member -> {_node(prefix + path_segment('member.key'), 'member.value')})"
