"""Queries for schema inference, evolution and enforcement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from driftload.functions.columns import constant_frame, size_or_null
from driftload.functions.times import HOUR, label_windows, format_timestamp_column
from driftload.jobs.loading import evolve_schema
from driftload.jobs.repair import grow_schemas
from driftload.jobs.routing import load_leniently
from driftload.operators.evolution import ADD_AND_RELAX, changes_frame, profile_findings
from driftload.operators.findings import inspect_records
from driftload.operators.fit import clashes
from driftload.operators.inference import infer_fields, infer_temporal_fields
from driftload.operators.latest import deduplicate_windows
from driftload.operators.payloads import (
    PACKED,
    explode_records,
    parse_object_records,
    parse_texts,
    stamp,
)
from driftload.operators.structures import distinct_structures, with_depth_hint
from driftload.plans.workspace import Workspace
from driftload.reports import drift
from driftload.schema import ARRAY, BOOLEAN, FLOAT, INTEGER, STRING, TableSchema
from driftload.session import materialize
from driftload.sources.dataset import CHATS, Dataset, union_feeds


def _read_packed_changes(data: Dataset) -> DataFrame:
    return explode_records(with_depth_hint(data.changes()), PACKED)


def stored_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every stored schema into a numbered list of fields, parents before their children.

    Each field includes its full path, type and mode, in the same notation as the other schema reports.
    """
    return drift.list_stored_fields(Dataset(spark, data_dir).read("table_schemas"))


def infer_schema_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single schema from all change records, as the windowed load does.

    Returns one row per path with its type and value count. An all-null path is typed as STRING, and a path with
    incompatible types as CONFLICT.
    """
    structures = distinct_structures(_read_packed_changes(Dataset(spark, data_dir)))
    return infer_fields(stamp(structures), weight="record_count")


def infer_schema_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema per destination from its rejected rows, as a repair does.

    Nulls and containers with no scalar values are treated as missing, so no field is inferred for them.
    """
    return infer_fields(
        parse_texts(Dataset(spark, data_dir).failed_rows()),
        "destination",
        keep_nulls=False,
    )


def infer_schema_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each hour's schema from only its deduplicated records, as a load without a stored schema would.

    ``previous_type`` is the path's type when it was last seen; a mismatch means such loads would disagree.
    """
    latest_records = deduplicate_windows(Dataset(spark, data_dir).changes(), HOUR)
    return label_windows(drift.infer_window_schemas(latest_records))


def infer_temporal_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the string fields of cases that could be typed as dates, times or timestamps.

    A path qualifies only if all its strings have the same temporal type. Otherwise, a load with
    ``--detect_times`` may eventually quarantine records.
    """
    return infer_temporal_fields(parse_object_records(Dataset(spark, data_dir).cases()))


def evolve_schema_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the whole change feed as one batch would evolve the chats schema.

    Returns one row per stored or incoming path: ``kept``, ``conflict``, ``added`` or ``refused``, and whether a
    required field would be ``relaxed``. This is a dry run; no table is modified.
    """
    dataset = Dataset(spark, data_dir)
    structures = distinct_structures(_read_packed_changes(dataset))
    return drift.plan_schema_evolution(stamp(structures), dataset.schema(CHATS))


def schema_growth_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the chats schema hour by hour and store it for the next load.

    Returns one row per added or relaxed field, with the hour that caused the change.
    """
    workspace = Workspace(spark, data_dir)
    latest_records = deduplicate_windows(workspace.data.changes(), HOUR)

    def profile_against(stored_schema: TableSchema) -> DataFrame:
        return materialize(
            profile_findings(
                inspect_records(latest_records, stored_schema), ADD_AND_RELAX
            )
        )

    evolution = evolve_schema(workspace.empty_table(CHATS), profile_against)
    return label_windows(changes_frame(spark, {CHATS: evolution}).drop("destination"))


def repair_schema_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve each destination's schema from its rejected rows, by adding fields only, and store it.

    Returns one row per added path, with the rejection hour that introduced it.
    """
    workspace = Workspace(spark, data_dir)
    evolutions = grow_schemas(workspace.empty_table, workspace.data.failed_rows(), HOUR)
    return label_windows(changes_frame(spark, evolutions).drop("change_kind"))


def export_warehouse_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the schema that each destination needs for its rejected rows, in warehouse JSON format."""
    workspace = Workspace(spark, data_dir)
    schema_rows = (
        {
            "table_id": table_id,
            "paths_added": len(evolution.changes),
            "schema_json": evolution.schema.to_warehouse_json(),
        }
        for table_id, evolution in grow_schemas(
            workspace.empty_table, workspace.data.failed_rows(), HOUR
        ).items()
    )
    return constant_frame(
        spark, schema_rows, "table_id STRING, paths_added BIGINT, schema_json STRING"
    )


def schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change records with schema conflicts that adding fields cannot resolve, for the publisher to fix.

    Returns one row per record, path and type that does not match the stored field's type (``wrong_type``) or key
    casing (``wrong_case``).
    """
    dataset = Dataset(spark, data_dir)
    schema = dataset.schema(CHATS)
    conflicts = clashes(
        inspect_records(stamp(explode_records(dataset.changes())), schema), schema
    )
    return conflicts.select(
        "message_id", "pos", "field_path", "found_type", "stored_type", "problem"
    ).distinct()


def conform_chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change records as typed rows under a fixed chats schema, and read selected columns back.

    Missing fields become null, unknown fields are dropped and counted, and records with a type mismatch are
    quarantined.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.empty_table(CHATS)
    load_leniently(
        table, "conform", stamp(explode_records(workspace.data.distinct_changes()))
    )
    chats = table.snapshot()
    tag_count = size_or_null("row.tags") if chats.has("tags", ARRAY) else lit(None)
    has_transfers = chats.has("transfers[].to_owner", STRING)
    last_transfer = (
        expr("try_element_at(row.transfers, -1).to_owner")
        if has_transfers
        else lit(None)
    )
    return chats.rows().select(
        "message_id",
        "pos",
        chats.field("Id", STRING),
        chats.field("publish_time", STRING),
        chats.field("wait_seconds", INTEGER),
        chats.field("response_avg", FLOAT),
        chats.field("is_deleted", BOOLEAN),
        chats.field("visitor.geo.postcode", STRING),
        tag_count.cast("long").alias("tag_count"),
        last_transfer.cast("string").alias("last_transfer_to"),
        "dropped_values",
    )


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when publishers started and stopped sending each field and type.

    Returns one row per feed, path and type, including nulls, with its first and last occurrence and its share of
    the feed's records.
    """
    dataset = Dataset(spark, data_dir)
    cases = parse_object_records(with_depth_hint(dataset.cases()), PACKED)
    timeline = drift.build_type_timeline(
        union_feeds(_read_packed_changes(dataset), cases), HOUR
    )
    formatted_timeline = timeline.withColumns(
        {name: format_timestamp_column(name) for name in ("first_seen", "last_seen")}
    )
    return formatted_timeline.withColumnRenamed("window_count", "hour_count")


def record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct shapes of change records to show how uniform the feed is.

    A shape is a record's sorted scalar paths and types. Each row includes its record count and first record.
    """
    return drift.get_distinct_shapes(_read_packed_changes(Dataset(spark, data_dir)))


def sampled_schema_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what inferring a day's schema from its first 10, 100 or 500 records would miss.

    Counts the paths and types missing from the sample and the records that contain them. Loads read every record
    to avoid these misses.
    """
    return drift.find_sampling_misses(
        _read_packed_changes(Dataset(spark, data_dir)), (10, 100, 500)
    )
