"""Convert semi-structured records to typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, to_variant_object
from pyspark.sql.types import DataType

from driftload.functions import sql
from driftload.functions.column_types import cast_to_column_type
from driftload.functions.columns import with_costly_column
from driftload.functions.json_values import (
    elements,
    parse_first_value,
    has_type,
    members,
)
from driftload.functions.typed_values import rewrite_scalars
from driftload.functions.verbatim import encode_verbatim, may_need_verbatim
from driftload.operators.fit import AFTER_ALL_WINDOWS
from driftload.operators.payloads import PUBLISH_TIME_FIELD
from driftload.schema import (
    ADDED,
    ARRAY,
    BOOLEAN,
    FLOAT,
    INTEGER,
    NUMERIC,
    RECORD,
    LOGICAL_TYPES,
    SCALARS,
    STRING,
    Field,
    SchemaEvolution,
    TableSchema,
)

# Matches a JSON number or boolean with no surrounding characters.
_BARE_LITERAL = sql.string(
    r"^(?:true|false|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)\z"
)


def conform(
    records: DataFrame, evolution: SchemaEvolution, as_of: str = AFTER_ALL_WINDOWS
) -> DataFrame:
    """Add a ``row`` struct column containing each record cast to ``evolution.schema``.

    Missing fields become null and unknown fields are dropped. The records must have no type
    mismatches for the same ``as_of`` (see :func:`driftload.operators.fit.schema_violations`).
    """
    schema = evolution.schema
    # NUMERIC needs full precision, which the verbatim form preserves as strings, including in FLOAT fields.
    string_paths = (
        schema.paths(*LOGICAL_TYPES, FLOAT)
        if schema.paths(NUMERIC)
        else schema.paths(*LOGICAL_TYPES)
    )
    record_variant = (
        _to_lossless_variant(records)
        if schema.paths(NUMERIC)
        else to_variant_object("record")
    )
    type_overrides = dict.fromkeys(string_paths, STRING)
    row_type = schema.retyped(type_overrides).struct_type()
    # Cast the whole record at once. Per-column lookups would generate a method too large for the JIT compiler.
    typed_records = records.withColumn("row", record_variant.try_cast(row_type))
    added_at = evolution.windows(ADDED)

    def to_storage_value(value: str, path: str, _: DataType) -> str:
        # A record may contain ``[]`` where a later window adds a string field, and the cast would stringify it.
        if type_overrides.get(path, schema.types[path]) == STRING and path in added_at:
            value = f"IF({as_of} >= {added_at[path]}, {value}, NULL)"
        return (
            cast_to_column_type(value, schema.types[path])
            if path in type_overrides
            else value
        )

    return typed_records.withColumn(
        "row", rewrite_scalars("row", row_type, to_storage_value)
    )


def _to_lossless_variant(records: DataFrame) -> Column:
    """Return each record as a VARIANT, in verbatim form if available and the record still matches its source text."""
    candidates = ["to_variant_object(record)"]
    if "text" in records.columns:
        is_unchanged = (
            f"to_json({members(parse_first_value('text'))}) = to_json(record)"
        )
        candidates.insert(
            0,
            f"IF({may_need_verbatim('text')} AND {is_unchanged}, {parse_first_value(encode_verbatim('text'))}, NULL)",
        )
    if "verbatim" in records.columns:
        value_expr = f"IF(key = '{PUBLISH_TIME_FIELD}', value, nvl({members('verbatim')}[key], value))"
        candidates.insert(
            0,
            f"nvl2(verbatim, to_variant_object(transform_values(record, (key, value) -> {value_expr})), NULL)",
        )
    return coalesce(*map(F.expr, candidates))


def coerce(records: DataFrame, schema: TableSchema) -> DataFrame:
    """Coerce the values in ``record`` that differ from their field's type only in quoting.

    Strings that exactly match a number or boolean literal of the field's type are parsed. Integers and
    booleans in string fields are converted to strings. All other values are unchanged.
    """
    return with_costly_column(
        records, "record", _coerce_members("record", schema, None)
    )


def _coerce_members(map_expr: str, schema: TableSchema, parent_path: str | None) -> str:
    # Fields with the same conversion share a branch, which keeps the query plan small for wide tables.
    keys_by_conversion: dict[str, list[str]] = {}
    for field in schema.children(parent_path):
        keys_by_conversion.setdefault(_coerce_value(schema, field), []).append(
            field.key
        )
    branches = [
        f"IF({sql.is_one_of('key', keys)}, {expr}, NULL)"
        for expr, keys in keys_by_conversion.items()
    ]
    return f"transform_values({map_expr}, (key, value) -> {_coalesce_with_original(branches)})"


def _coalesce_with_original(conversions: list[str]) -> str:
    return f"coalesce({', '.join([*conversions, 'value'])})"


def _coerce_value(schema: TableSchema, field: Field) -> str:
    """Build a SQL expression that coerces ``value`` to the field's type, or yields null if no coercion applies."""
    if field.is_variant:
        return "NULL"
    if field.type == RECORD:
        return f"to_variant_object({_coerce_members(members('value'), schema, field.path)})"
    if field.type == ARRAY:
        converted = _coalesce_with_original(
            [_coerce_value(schema, element) for element in schema.children(field.path)]
        )
        return (
            f"to_variant_object(transform({elements('value')}, value -> {converted}))"
        )
    if field.type == STRING:
        return f"IF({has_type('value', INTEGER, BOOLEAN)}, CAST(to_json(value) AS VARIANT), NULL)"
    is_quoted_literal = (
        f"{has_type('value', STRING)} AND string(value) RLIKE {_BARE_LITERAL}"
    )
    is_compatible = has_type("parsed", *filter(field.takes, SCALARS))
    parsed = f"IF({is_quoted_literal}, {parse_first_value('string(value)')}, NULL)"
    return sql.let("parsed", parsed, f"IF({is_compatible}, parsed, NULL)")
