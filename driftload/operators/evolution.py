"""Plan schema evolution for a sequence of windows, processing all windows together.

A path is added to the schema in the first window where:

* its values have compatible types,
* no sibling, existing or in the same window, differs from it only in case, and
* its parent is already in the schema as an object or, for array elements, as an array.

Field types never change. Spark computes the earliest such window for each path, so the driver collects
one row per proposed column, regardless of the number of records, windows and tables.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, when

from driftload.functions import sql
from driftload.functions.columns import constant_frame
from driftload.functions.json_paths import filter_by_types, path_prefix, path_slot
from driftload.operators.findings import MISSING
from driftload.operators.inference import CONFLICT, merged_type
from driftload.schema import (
    ADDED,
    ARRAY,
    ELEMENT_SUFFIX,
    LEAF_TYPES,
    RECORD,
    RELAXED,
    SchemaChange,
    Field,
    SchemaEvolution,
    TableSchema,
)
from driftload.session import materialize

# Maximum number of proposals to collect directly. Above this, Spark first drops those with no parent container.
FEW_PROPOSALS = 10_000

# The separator that follows a container's path in the paths of its children.
_CHILD_PATH_SEPARATORS = {RECORD: ".", ARRAY: ELEMENT_SUFFIX}


@dataclass(frozen=True)
class EvolutionPolicy:
    """Schema changes a load may make in addition to adding fields with non-null values.

    With ``detect_times``, a new field whose strings are all dates, all times or all timestamps gets that type.
    """

    keep_nulls: bool
    relax: bool
    detect_times: bool = False


ADD_AND_RELAX = EvolutionPolicy(keep_nulls=True, relax=True)
ADD_ONLY = EvolutionPolicy(keep_nulls=False, relax=False)


def profile_findings(inspected_df: DataFrame, policy: EvolutionPolicy) -> DataFrame:
    """Aggregate findings into one ``field_type`` per ``window_start`` and ``field_path``."""

    def contains_scalar(separator: str) -> str:
        return f"exists(scalars, scalar -> startswith(scalar, finding.path || '{separator}'))"

    has_value = f"""
        CASE finding.type
            WHEN '{RECORD}' THEN {contains_scalar(".")}
            WHEN '{ARRAY}' THEN {contains_scalar(ELEMENT_SUFFIX)}
            ELSE {sql.is_one_of("finding.type", LEAF_TYPES)}
        END
    """
    is_relevant = f"IF(finding.type = '{MISSING}', {policy.relax}, {policy.keep_nulls or has_value})"
    relevant = f"filter(findings, finding -> {is_relevant})"
    if not policy.keep_nulls:
        relevant = sql.let(
            "scalars",
            f"array_distinct({filter_by_types('findings', *LEAF_TYPES)}.path)",
            relevant,
        )
    return (
        inspected_df.selectExpr(
            "window_start", f"inline({relevant}) AS (field_path, type)"
        )
        .groupBy("window_start", "field_path")
        .agg(
            when(expr(f"bool_or(type = '{MISSING}')"), MISSING)
            .otherwise(merged_type())
            .alias("field_type")
        )
    )


def plan_evolution(profile: DataFrame, base: TableSchema) -> SchemaEvolution:
    """Plan the changes to ``base`` required by a per-window profile."""
    return plan_evolution_by_destination(
        profile.withColumn("destination", lit("")), {"": base}
    )[""]


def plan_evolution_by_destination(
    profile: DataFrame, base_schemas: Mapping[str, TableSchema]
) -> dict[str, SchemaEvolution]:
    """Plan the schema changes for every ``destination`` in a per-window profile, using a single aggregation.

    A required field is relaxed in the first window that reports it as missing. The profile is
    normally scanned once. A path seen before its parent was accepted is looked up again, which
    costs at most one extra scan per nesting level.
    """
    candidates = (
        profile.selectExpr(
            "destination",
            "unix_seconds(window_start) AS window",
            f"{path_slot('field_path')} AS slot",
            f"field_type = '{MISSING}' AS relaxes",
            "struct(field_path AS path, field_type AS type) AS proposal",
        )
        .groupBy("destination", "slot", "relaxes", "window")
        .agg(expr("count(*) AS spellings"), expr("min(proposal) AS proposal"))
        .where(f"spellings = 1 AND proposal.type != '{CONFLICT}'")
    )
    min_windows: dict[str, dict[str, int]] = defaultdict(dict)
    evolutions = {}
    while len(evolutions) < len(base_schemas):
        proposals = defaultdict(list)
        for proposal in _filter_reachable_proposals(
            _earliest_proposals(candidates, min_windows), base_schemas
        ):
            proposals[proposal.destination].append(proposal)
        for name in base_schemas.keys() - evolutions.keys():
            changes, deferred = _accept(proposals[name], base_schemas[name])
            if deferred:
                min_windows[name] |= deferred
            else:
                evolutions[name] = SchemaEvolution(
                    base_schemas[name],
                    tuple(sorted(changes, key=lambda c: (c.window, c.path))),
                )
    return {name: evolutions[name] for name in base_schemas}


def _earliest_proposals(
    candidates: DataFrame, min_windows: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    min_window = f"{sql.constant(min_windows, 'MAP<STRING, MAP<STRING, BIGINT>>')}[destination][slot]"
    return (
        candidates.where(f"window >= nvl({min_window}, window)")
        .groupBy("destination", "slot", "relaxes")
        .agg(expr("min(struct(window, proposal.path, proposal.type)) AS first"))
        .select("destination", "slot", "first.*")
    )


def _filter_reachable_proposals(
    proposals: DataFrame, base_schemas: Mapping[str, TableSchema]
) -> list[Row]:
    """Collect a superset of the proposals reachable through existing or proposed containers.

    A value of the wrong type can contain any number of paths that will never become columns. Large sets
    are therefore collected level by level, fetching only the children of the containers just found.
    """
    if (
        len(collected := proposals.orderBy("path").take(FEW_PROPOSALS + 1))
        <= FEW_PROPOSALS
    ):
        return collected
    proposals = materialize(proposals.withColumn("prefix", expr(path_prefix("path"))))
    existing_fields = [
        (name, field) for name, base in base_schemas.items() for field in base.fields
    ]
    existing_slots = {(name, field.slot) for name, field in existing_fields}
    collected = []
    frontier = [
        {"destination": name, "prefix": ""} for name in base_schemas
    ] + _container_prefixes(existing_fields)
    while frontier:
        containers = constant_frame(
            proposals.sparkSession, frontier, "destination STRING, prefix STRING"
        )
        level = proposals.join(
            containers, ["destination", "prefix"], "left_semi"
        ).collect()
        new_rows = (
            row for row in level if (row.destination, row.slot) not in existing_slots
        )
        collected = collected + level
        frontier = _container_prefixes(
            (row.destination, Field(row.path, row.type)) for row in new_rows
        )
    return collected


def _container_prefixes(fields: Iterable[tuple[str, Field]]) -> list[dict]:
    containers = (
        (name, field) for name, field in fields if field.type in _CHILD_PATH_SEPARATORS
    )
    return [
        {"destination": name, "prefix": field.path + _CHILD_PATH_SEPARATORS[field.type]}
        for name, field in containers
    ]


def _accept(
    proposals: list[Row], base: TableSchema
) -> tuple[list[SchemaChange], dict[str, int]]:
    """Evaluate proposals in path order, so parents are handled before their children.

    Return the accepted changes and, keyed by slot, the parent's window for each proposal that predates its parent.
    """
    types = {None: RECORD} | base.types
    existing_slots = {field.slot for field in base.fields}
    changes, added_windows, deferred = [], {}, {}
    for proposal in sorted(proposals, key=lambda row: row.path):
        field, window = Field(proposal.path, proposal.type), proposal.window
        has_parent = types.get(field.parent) == (ARRAY if field.is_element else RECORD)
        if field.type == MISSING:
            changes.append(SchemaChange(field.path, RELAXED, types[field.path], window))
        elif not has_parent or field.slot in existing_slots:
            continue
        elif window < added_windows.get(field.parent, window):
            deferred[proposal.slot] = added_windows[field.parent]
        else:
            types[field.path], added_windows[field.path] = field.type, window
            changes.append(SchemaChange(field.path, ADDED, field.type, window))
    return changes, deferred


def changes_frame(
    spark: SparkSession, growths: Mapping[str, SchemaEvolution]
) -> DataFrame:
    """Return one row per schema change for each ``destination``."""
    rows = (
        {"destination": name, **asdict(change)}
        for name, evolution in growths.items()
        for change in evolution.changes
    )
    changes = constant_frame(
        spark,
        rows,
        "destination STRING, path STRING, kind STRING, type STRING, window BIGINT",
    )
    return changes.selectExpr(
        "destination",
        "path AS field_path",
        "kind AS change_kind",
        "type AS field_type",
        "timestamp_seconds(window) AS window_start",
    )
