"""Typed access to records, and comparison of JSON values.

A record is a JSON object in the ``record`` column, stored as a map from its top-level keys to VARIANT
values. This allows reading or setting one field without re-encoding the others.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, when

from driftload.functions import sql
from driftload.functions.verbatim import MARKER, NUMBER_MARKER, TOKEN, to_plain_notation
from driftload.schema import ARRAY, BOOLEAN, FLOAT, INTEGER, NULL, RECORD, STRING

RECORD_TYPE = "MAP<STRING, VARIANT>"
# Spark serializes JSON recursively, and the default thread stack fits just under 1000 nesting levels. A stack
# overflow kills the executor, so a single message nested that deeply would fail its load on every restart.
MAX_LEVELS = 900

# Maps ``schema_of_variant`` type names to JSON scalar types, most common first.
_TYPES = {
    "STRING": STRING,
    "BIGINT": INTEGER,
    "DECIMAL": FLOAT,
    "BOOLEAN": BOOLEAN,
    "VOID": NULL,
    "DOUBLE": FLOAT,
}
# Matches a double in ``to_json`` output.
_DOUBLE_PATTERN = sql.string(r"^-?\d+\.(0$|\d+E)")
_DOUBLE_SUFFIX_PATTERN = sql.string(r"\.(?:0\b|\d++E)")
_TRAILING_ZEROS = sql.string(r"\.?0++$")
# Spark JSON reader options: strict RFC 8259, with no length limit on strings or numbers.
_READER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}', 'maxNestingDepth', '{MAX_LEVELS}')"
)


def parse_first_value(text: str) -> str:
    """Return SQL that parses a string's leading JSON value; null if absent or deeper than :data:`MAX_LEVELS`.

    ``try_parse_json`` takes no options and would reject long strings and numbers.
    """
    return f"from_json({text}, 'VARIANT', {_READER_OPTIONS})"


def json_type(value: str) -> str:
    """Return SQL for a value's JSON type as written: ``2`` is INTEGER, ``2.0`` FLOAT and ``"2"`` STRING.

    Containers are detected with shallow casts. ``schema_of_variant`` would infer the full nested schema
    and overflow the stack at a few hundred nesting levels.
    """
    types_by_prefix = ", ".join(
        f"'{variant_type[:2]}', '{scalar_type}'"
        for variant_type, scalar_type in _TYPES.items()
    )
    return f"""
        CASE
            WHEN try_cast({value} AS STRUCT<>) IS NOT NULL THEN '{RECORD}'
            WHEN try_cast({value} AS ARRAY<STRUCT<>>) IS NOT NULL THEN '{ARRAY}'
            ELSE map({types_by_prefix})[left(schema_of_variant({value}), 2)]
        END
    """


def has_type(value: str, *types: str) -> str:
    """Return SQL that checks whether a value's :func:`json_type` is one of ``types``."""
    return f"array_contains(array({', '.join(map(sql.string, types))}), {json_type(value)})"


def members(value: str) -> str:
    """Return SQL that casts a JSON object to a map; null for other values."""
    return f"try_cast({value} AS {RECORD_TYPE})"


def elements(value: str) -> str:
    """Return SQL for the elements of a JSON array; null for other values."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def value_at(path: str) -> str:
    """Return SQL for the record's value at a dotted path of unquoted keys; null if it is missing."""
    key, _, subpath = path.partition(".")
    member = f"record[{sql.string(key)}]"
    return (
        f"try_variant_get({member}, {sql.string(f'$.{subpath}')})"
        if subpath
        else member
    )


def comparison_key(value: str) -> str:
    """Return SQL for a canonical string that matches exactly when values are equal as JSON. Missing equals null.

    ``to_json`` already sorts keys and trims decimals. Doubles and verbatim-encoded numbers (see
    :mod:`driftload.functions.verbatim`) are serialized in other notations, so they are normalized here.
    """
    marker = sql.string(NUMBER_MARKER)
    # 340 decimal places cover the smallest double, and adding zero normalizes -0.0 to 0.0.
    plain_double = f"regexp_replace(format_string('%.340f', double(token) + 0), {_TRAILING_ZEROS}, '')"
    token = f"IF(contains(token, {marker}), {to_plain_notation('token')}, IF(token RLIKE {_DOUBLE_PATTERN}, {plain_double}, token))"
    normalized = f"array_join(transform(regexp_extract_all(json, {TOKEN}, 0), token -> {token}), '')"
    needs_normalization = f"contains(json, {marker}) OR contains(json, '.') AND json RLIKE {_DOUBLE_SUFFIX_PATTERN}"
    canonical_json = sql.let(
        "json", f"to_json({value})", f"IF({needs_normalization}, {normalized}, json)"
    )
    is_string = (
        f"{has_type(value, STRING)} AND NOT startswith(string({value}), {marker})"
    )
    return f"""coalesce(IF({is_string}, '"' || string({value}), {canonical_json}), 'null')"""


def with_fields(fields: Mapping[str, str], record: str = "record") -> Column:
    """Add or overwrite top-level fields of the record. ``fields`` maps keys to SQL expressions."""
    has_existing_key = " OR ".join(
        f"{record}[{sql.string(key)}] IS NOT NULL" for key in fields
    )
    other_fields = f"IF({has_existing_key}, map_filter({record}, (key, _) -> NOT {sql.is_one_of('key', fields)}), {record})"
    pairs = (
        f"{sql.string(key)}, nvl(CAST({value} AS VARIANT), parse_json('null'))"
        for key, value in fields.items()
    )
    return expr(f"map_concat({other_fields}, map({', '.join(pairs)}))")


def key_count() -> Column:
    return expr("bigint(size(record)) AS key_count")


def string_at(path: str) -> Column:
    """Return the record's string value at ``path``.

    As with the other getters, the result is null for a value of another type, and is aliased to the
    path's last key in lowercase.
    """
    return _scalar_at(path, "STRING", STRING)


def verbatim_string_at(path: str) -> Column:
    """Like :func:`string_at`, but for a verbatim-encoded record. Numbers encoded as strings yield null."""
    text = string_at(path)
    unescaped = replace(text, lit(f"{MARKER}u{ord(MARKER):X}"), lit(MARKER))
    return when(~text.startswith(NUMBER_MARKER), unescaped).alias(column_name(path))


def integer_at(path: str) -> Column:
    return _scalar_at(path, "BIGINT", INTEGER)


def boolean_at(path: str) -> Column:
    return _scalar_at(path, "BOOLEAN", BOOLEAN)


def number_at(path: str) -> Column:
    return _scalar_at(path, "DOUBLE", INTEGER, FLOAT)


def column_name(path: str) -> str:
    return path.rpartition(".")[2].lower()


def _scalar_at(path: str, target_type: str, *json_types: str) -> Column:
    value = value_at(path)
    scalar = (
        f"IF({has_type(value, *json_types)}, try_cast({value} AS {target_type}), NULL)"
    )
    return expr(scalar).alias(column_name(path))
