"""Schema inference as an aggregation over all records.

The types observed at a path are encoded as a bitmask. Merging them is a fixed-width hash aggregate, so
each task shuffles one row per path regardless of how many records it reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from driftload.functions import sql
from driftload.functions.column_types import infer_temporal_type
from driftload.functions.json_paths import nodes, filter_by_types, drop_empty_nodes
from driftload.schema import (
    ELEMENT_SUFFIX,
    FIELD_TYPES,
    FLOAT,
    SCALARS,
    STRING,
    TEMPORAL,
    VALUE_TYPES,
    TYPE_WIDENING,
)

CONFLICT = "CONFLICT"

_TYPE_BITS = {field_type: 1 << index for index, field_type in enumerate(FIELD_TYPES)}


def merged_type() -> Column:
    """Aggregate ``type`` into a common ``field_type``, or :data:`CONFLICT` if none exists. All-null input gives STRING."""
    bit_branches = " ".join(
        f"WHEN '{field_type}' THEN {bit}" for field_type, bit in _TYPE_BITS.items()
    )
    type_mask = f"bit_or(CASE type {bit_branches} ELSE 0 END)"
    branches = [
        f"WHEN {type_mask} = {bit} THEN '{field_type}'"
        for field_type, bit in _TYPE_BITS.items()
    ]
    for supertype in (STRING, FLOAT):
        conflict_mask = sum(
            bit
            for field_type, bit in _TYPE_BITS.items()
            if supertype not in (field_type, TYPE_WIDENING.get(field_type))
        )
        branches.append(f"WHEN ({type_mask} & {conflict_mask}) = 0 THEN '{supertype}'")
    return expr(f"CASE {' '.join(branches)} ELSE '{CONFLICT}' END AS field_type")


def count_values(weight: str = "1") -> Column:
    """Aggregate non-null nodes into ``value_count``, counting each one ``weight`` times."""
    return expr(
        f"sum(IF({sql.is_one_of('type', VALUE_TYPES)}, {weight}, 0)) AS value_count"
    )


def shape() -> str:
    """Build SQL for the sorted, distinct ``path:TYPE`` strings of a record's non-null scalars."""
    return f"sort_array(array_distinct(transform({nodes(*SCALARS)}, node -> node.path || ':' || node.type)))"


def infer_fields(
    records: DataFrame, *group_cols: str, keep_nulls: bool = True, weight: str = "1"
) -> DataFrame:
    """Return one row per group and ``field_path`` with its ``field_type`` and non-null ``value_count``.

    If ``keep_nulls`` is false, nulls and containers with no scalars are treated as absent. ``weight`` is
    the number of records each row represents.
    """
    nodes_sql = nodes() if keep_nulls else drop_empty_nodes(nodes())
    nodes_df = records.selectExpr(
        *group_cols,
        f"{weight} AS weight",
        f"inline({nodes_sql}) AS (field_path, type, value)",
    )
    return nodes_df.groupBy(*group_cols, "field_path").agg(
        merged_type(), count_values("weight")
    )


def infer_field_coverage(records: DataFrame, *group_cols: str) -> DataFrame:
    """Like :func:`infer_fields`, but ``record_count`` counts the records with a value at the path."""
    has_value = sql.is_one_of("type", VALUE_TYPES)
    # Only paths inside arrays can repeat in a record. Add one untyped marker node per such path to count it once.
    array_paths = f"array_distinct(filter({filter_by_types('found', *VALUE_TYPES)}.path, path -> contains(path, '{ELEMENT_SUFFIX}')))"
    markers = f"transform({array_paths}, path -> named_struct('path', path, 'type', NULL, 'value', NULL))"
    count_sql = f"count_if(IF(contains(field_path, '{ELEMENT_SUFFIX}'), type IS NULL, {has_value})) AS record_count"
    nodes_with_markers = sql.let("found", nodes(), f"concat(found, {markers})")
    nodes_df = records.selectExpr(
        *group_cols, f"inline({nodes_with_markers}) AS (field_path, type, value)"
    )
    return nodes_df.groupBy(*group_cols, "field_path").agg(
        merged_type(), expr(count_sql)
    )


def infer_temporal_fields(records: DataFrame) -> DataFrame:
    """Count the date, time and timestamp strings at each string path and infer the path's common type.

    Duplicates of a ``message_id`` count once. Deduplication runs after records are reduced to paths and types.
    """
    type_sql = sql.let("text", "string(node.value)", infer_temporal_type("text"))
    strings = f"transform({nodes(STRING)}, node -> named_struct('field_path', node.path, 'type', {type_sql}))"
    counts = (
        expr(f"sum(IF(type = '{field_type}', count, 0)) AS {field_type.lower()}_count")
        for field_type in TEMPORAL
    )
    return (
        records.selectExpr("message_id", f"{strings} AS strings")
        .distinct()
        .selectExpr("inline_outer(strings)")
        .where("type IS NOT NULL")
        .groupBy("field_path", "type")
        .count()
        .groupBy("field_path")
        .agg(F.sum("count").alias("string_count"), *counts, merged_type())
    )
