"""Validate records against a table schema using their findings (see :mod:`driftload.operators.findings`)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftload.functions import sql
from driftload.functions.columns import with_costly_column
from driftload.functions.json_paths import (
    ABSENT,
    fold_case_sql,
    filter_by_types,
    path_slot,
)
from driftload.operators.findings import MISSING, inspect_records
from driftload.schema import (
    ADDED,
    FIELD_TYPES,
    LEAF_TYPES,
    NULL,
    RELAXED,
    TYPE_WIDENING,
    SchemaEvolution,
    TableSchema,
    fold_case,
)

TYPE_MISMATCH = "type_mismatch"
MISSING_REQUIRED = "missing_required"
UNKNOWN_FIELD = "unknown_field"
# In order of precedence.
REASONS = (TYPE_MISMATCH, MISSING_REQUIRED, UNKNOWN_FIELD)

# As-of times that select the schema version to validate against, as SQL expressions in epoch seconds.
BEFORE_OWN_WINDOW = "unix_seconds(window_start) - 1"
AFTER_OWN_WINDOW = "unix_seconds(window_start)"
AFTER_ALL_WINDOWS = str(2**63 - 1)


def schema_violations(
    evolution: SchemaEvolution, as_of: str = AFTER_ALL_WINDOWS
) -> str:
    """Build SQL for the findings that make a record invalid, as an array of ``(rank, path, reason, type)``.

    The findings must have been computed against ``evolution.base``. They are validated against the
    schema after applying the changes of all windows that start at or before ``as_of``.
    """

    def violation_sql(reason: str) -> str:
        rank = REASONS.index(reason)
        return f"named_struct('rank', {rank}, 'path', finding.path, 'reason', '{reason}', 'type', finding.type)"

    added = evolution.windows(ADDED)
    relaxed = evolution.windows(RELAXED)
    field_history = {
        field.path: {
            "type": field.type,
            "added": added.get(field.path),
            "relaxed": relaxed.get(field.path),
        }
        for field in evolution.schema.fields
    }
    fields = sql.constant(
        field_history,
        "MAP<STRING, STRUCT<type: STRING, added: BIGINT, relaxed: BIGINT>>",
    )
    validation_sql = f"""
        CASE
            WHEN finding.type = '{MISSING}' THEN IF(field.relaxed <= {as_of}, NULL, {violation_sql(MISSING_REQUIRED)})
            WHEN field IS NULL OR field.added > {as_of}
                THEN IF({sql.is_one_of("finding.type", LEAF_TYPES)}, {violation_sql(UNKNOWN_FIELD)}, NULL)
            WHEN finding.type = field.type OR {sql.is_one_of("finding.type", (NULL, ABSENT))} THEN NULL
            WHEN {sql.constant(TYPE_WIDENING, "MAP<STRING, STRING>")}[finding.type] = field.type THEN NULL
            ELSE {violation_sql(TYPE_MISMATCH)}
        END
    """
    violation_or_null = sql.let("field", f"{fields}[finding.path]", validation_sql)
    return f"filter(transform(findings, finding -> {violation_or_null}), fault -> fault IS NOT NULL)"


def fault_count_sql(evolution: SchemaEvolution, reason: str) -> str:
    """Build SQL that counts a record's violations with the given ``reason``."""
    return f"bigint(size(filter({schema_violations(evolution)}, fault -> fault.reason = '{reason}')))"


def judge(
    inspected_df: DataFrame, evolution: SchemaEvolution, as_of: str = AFTER_ALL_WINDOWS
) -> DataFrame:
    """Set ``reason`` and ``field_path`` from the top-ranked of the :func:`schema_violations`, keeping any existing reason."""
    reason = (
        "nvl(reason, verdict.reason)"
        if "reason" in inspected_df.columns
        else "verdict.reason"
    )
    return (
        with_costly_column(
            inspected_df, "verdict", f"array_min({schema_violations(evolution, as_of)})"
        )
        .withColumns({"reason": expr(reason), "field_path": expr("verdict.path")})
        .drop("verdict")
    )


def validate_against_schema(records: DataFrame, schema: TableSchema) -> DataFrame:
    """Validate records against a fixed schema using :func:`inspect_records` and :func:`judge`."""
    return judge(inspect_records(records, schema), SchemaEvolution(schema))


def filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NULL")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NOT NULL")


def clashes(inspected_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return one row per record, path and type that conflicts with an existing field in type or letter case."""
    fields_by_slot = {
        field.slot: {"path": field.path, "type": field.type} for field in schema.fields
    }
    slot_lookup = sql.constant(
        fields_by_slot, "MAP<STRING, STRUCT<path: STRING, type: STRING>>"
    )
    # Most findings are just new fields, which this cheaper prefilter removes.
    may_conflict = sql.is_one_of(
        fold_case_sql("field_path"), map(fold_case, fields_by_slot)
    )
    typed_findings = filter_by_types("findings", *FIELD_TYPES)
    return (
        inspected_df.selectExpr(
            "*", f"inline(array_distinct({typed_findings})) AS (field_path, found_type)"
        )
        .where(may_conflict)
        .transform(
            with_costly_column, "stored", f"{slot_lookup}[{path_slot('field_path')}]"
        )
        .where("stored IS NOT NULL")
        .selectExpr(
            "* EXCEPT (stored)",
            "stored.type AS stored_type",
            "IF(stored.path = field_path, 'wrong_type', 'wrong_case') AS problem",
        )
    )
