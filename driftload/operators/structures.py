"""Deduplicate records by structure, ignoring their values.

Traversing a record costs several times as much as parsing it, and a feed has far fewer structures than
records. Reports that need only paths and types therefore traverse one example of each structure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, xxhash64

from driftload.functions.json_paths import nodes, nodes_to_terms
from driftload.functions.json_values import members
from driftload.operators.latest import PUBLISH_ORDER

# ``schema_of_variant`` overflows the stack at about four times this depth, so possibly deeper records are traversed.
_MAX_DESCRIBED_DEPTH = 256


def with_depth_hint(messages: DataFrame) -> DataFrame:
    """Add ``may_be_deep`` so :func:`get_structure_occurrences` need not serialize every record to bound its depth."""
    return messages.selectExpr(
        "*", f"{_has_many_containers('string(data)')} AS may_be_deep"
    )


def _has_many_containers(json_expr: str) -> str:
    return f"octet_length({json_expr}) - octet_length(replace(replace({json_expr}, '{{'), '[')) > {_MAX_DESCRIBED_DEPTH}"


def distinct_structures(
    records: DataFrame, *group_cols: str, **aggregates: str
) -> DataFrame:
    """Return one example record per group and distinct structure.

    Packed records share a structure if they have the same types at the same paths, with the same counts.
    Each row holds the example as a map, the publish-order columns of the earliest matching record, the
    ``record_count``, and any ``aggregates``, given as SQL expressions over the publish-order columns.
    Duplicate deliveries of a message count once.
    """
    return count_structure_occurrences(
        get_structure_occurrences(records, *group_cols), *group_cols, **aggregates
    )


def get_structure_occurrences(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return, per group and ``structure``, a narrow row for each occurrence (``sent``) and one ``example`` row.

    Deduplication runs on the narrow rows, so each task shuffles only one full record per structure.

    ``schema_of_variant`` gives a record's exact schema, except that it merges the element types of an array.
    Top-level arrays therefore get a schema per element, and records with more deeply nested arrays are traversed.
    """
    arrays = (
        "array_compact(map_values(try_cast(record AS MAP<STRING, ARRAY<VARIANT>>)))"
    )
    element_schemas = f"transform({arrays}, elements -> transform(elements, element -> schema_of_variant(element)))"
    depth_hint = "may_be_deep" if "may_be_deep" in records.columns else "true"
    with_schemas = records.selectExpr(
        "*", f"{depth_hint} AND {_has_many_containers('to_json(record)')} AS is_deep"
    ).selectExpr(
        "*",
        "IF(is_deep, '', schema_of_variant(record)) AS outline",
        f"IF(is_deep, array(), {element_schemas}) AS arrays",
    )
    schema_text = "concat_ws('', outline, flatten(arrays))"
    array_count = f"octet_length({schema_text}) - octet_length(replace({schema_text}, 'ARRAY<', 'ARRAY'))"
    path_terms = f"IF(is_deep OR {array_count} > size(arrays), to_json({nodes_to_terms(nodes(of=members('record')))}), '')"
    joined_schemas = "transform(arrays, elements -> array_join(elements, ','))"
    structure_hash = f"unhex(md5(concat_ws(';', outline, {joined_schemas}, {path_terms}))) AS structure"
    stack_expr = f"stack(2, struct({', '.join(PUBLISH_ORDER)}), NULL, NULL, record) AS (sent, example)"
    return (
        with_schemas.selectExpr(*group_cols, *PUBLISH_ORDER, "record", structure_hash)
        .selectExpr(*group_cols, "structure", stack_expr)
        # A leading hash key makes the aggregation's sort cheap.
        .groupBy(
            xxhash64(*group_cols, "structure", "sent"), *group_cols, "structure", "sent"
        )
        .agg(first("example").alias("example"))
        .select(*group_cols, "structure", "sent", "example")
    )


def count_structure_occurrences(
    occurrence_rows: DataFrame, *group_cols: str, **aggregates: str
) -> DataFrame:
    """Compute :func:`distinct_structures` from the output of :func:`get_structure_occurrences`."""
    return (
        occurrence_rows.select("*", "sent.*")
        .groupBy("structure", *group_cols)
        .agg(
            F.min("sent").alias("first"),
            first("example", ignorenulls=True).alias("example"),
            count("sent").alias("record_count"),
            *(expr(aggregate).alias(name) for name, aggregate in aggregates.items()),
        )
        .selectExpr(
            *group_cols,
            "first.*",
            f"{members('example')} AS record",
            "record_count",
            *aggregates,
        )
    )
