"""Queries that parse both feeds' messages into records, assign them to windows and deduplicate them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, sha2, zeroifnull

from driftload.functions.columns import size_or_null
from driftload.functions.json_paths import value_count
from driftload.functions.json_values import (
    boolean_at,
    elements,
    integer_at,
    key_count,
    number_at,
    string_at,
    value_at,
    verbatim_string_at,
)
from driftload.functions.times import (
    DAY,
    HOUR,
    date_label,
    window_end_label,
    file_label,
    label_windows,
    format_timestamp_column,
    window_start_label,
    window_start,
)
from driftload.operators.latest import (
    PUBLISH_ORDER,
    WINDOW_GROUP,
    keep_latest_per_key,
    deduplicate_windows,
    with_string_id,
    with_window_group,
)
from driftload.operators.partial_updates import merge_fields
from driftload.operators.payloads import (
    explode_records,
    validate_arrays,
    explode_comparable_records,
    copy_attributes,
    count_elements,
    dead_letters,
    parse_object_records,
    projected_record_type,
    parse_objects,
    stamp,
)
from driftload.plans.workspace import PREFIX, Workspace
from driftload.reports.drift import measure_column_completeness
from driftload.reports.traffic import add_window_row_numbers
from driftload.sources.dataset import Dataset, union_feeds
from driftload.streaming.windowed import window_counts

logger = logging.getLogger(__name__)

_DEAD_LETTER_COUNT = "sum(size(positions)) AS dead_letters"


def payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each change message so that a malformed payload cannot fail a load.

    Returns one row per message: ``ok``, ``invalid_utf8``, ``invalid_json`` or ``not_array``, with counts of its
    objects, non-object elements, bytes and deliveries.
    """
    validation_results = count_elements(Dataset(spark, data_dir).changes()).selectExpr(
        "message_id",
        "nvl(reason, 'ok') AS verdict",
        "record_count",
        "non_object_count",
        "bigint(length(data)) AS byte_count",
    )
    return validation_results.groupBy(*validation_results.columns).agg(
        count("*").alias("deliveries")
    )


def _read_dead_letters(data: Dataset) -> DataFrame:
    changes = validate_arrays(data.changes())
    cases = parse_objects(data.cases(), projected_record_type())
    return union_feeds(dead_letters(changes), dead_letters(cases)).dropDuplicates(
        ["feed", "message_id"]
    )


def invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters per feed, day and reason to show when a publisher sent invalid data."""
    dead_letter_rows = _read_dead_letters(Dataset(spark, data_dir))
    return dead_letter_rows.groupBy("feed", date_label("publish_time"), "reason").agg(
        expr(_DEAD_LETTER_COUNT)
    )


def dead_letter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dead letters with their original bytes so that they can be inspected and replayed.

    Returns one row per stored dead letter from either feed: a whole message at ``pos`` -1, or a non-object array
    element. Counts per feed and reason are written alongside the store.
    """
    workspace = Workspace(spark, data_dir)
    dead_letter_rows = workspace.write_and_read(
        "dead_letters", _read_dead_letters(workspace.data)
    )
    counts = workspace.write_and_read(
        "dead_letter_counts",
        dead_letter_rows.groupBy("feed", "reason").agg(expr(_DEAD_LETTER_COUNT)),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "dead letters per feed and reason: %s", sorted(map(tuple, counts.collect()))
        )
    return dead_letter_rows.withColumn("data_sha256", sha2("data", 256)).select(
        "feed",
        "message_id",
        explode("positions").alias("pos"),
        "reason",
        format_timestamp_column("publish_time"),
        "data_sha256",
    )


def unwrap_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the change feed's arrays into one row per record, with the message's publish time added.

    Redeliveries produce duplicate rows. ``had_own_time`` flags records whose own ``publish_time`` was
    overwritten.
    """
    records = explode_records(Dataset(spark, data_dir).changes())
    return stamp(
        records.selectExpr(
            "*", "map_contains_key(record, 'publish_time') AS had_own_time"
        )
    ).select(
        "message_id",
        "pos",
        string_at("Id"),
        string_at("status"),
        string_at("publish_time"),
        "had_own_time",
        key_count(),
    )


def parse_object_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract top-level and nested values from each delivered case.

    Types are not coerced: a value of another type, such as a quoted number, is read as null.
    """
    return parse_object_records(Dataset(spark, data_dir).cases()).select(
        "message_id",
        string_at("Id"),
        string_at("case_number"),
        string_at("subject"),
        string_at("contact.email"),
        integer_at("priority"),
        number_at("amount"),
        boolean_at("is_escalated"),
        size_or_null(elements(value_at("notes"))).alias("note_count"),
        zeroifnull(size_or_null("attributes")).alias("attribute_count"),
    )


def merge_message_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the ``source``, ``event`` and ``trace`` attributes into each case so that they are loaded with it.

    Keys must match exactly; a missing attribute produces a null field.
    """
    attribute_names = ("source", "event", "trace")
    return copy_attributes(
        parse_object_records(Dataset(spark, data_dir).cases()), attribute_names
    ).select(
        "message_id",
        string_at("Id"),
        *(string_at(f"attribute_{name}") for name in attribute_names),
        key_count(),
        value_count(),
    )


def fixed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a backlog load, listing each hourly window's bounds, archive name and input counts."""
    counts = window_counts(Dataset(spark, data_dir).changes(), HOUR)
    label_cols = (
        window_start_label(),
        window_end_label(HOUR),
        date_label(),
        file_label(PREFIX, HOUR),
    )
    return counts.select(
        *label_cols, "message_count", "record_count", "invalid_count", "byte_count"
    )


def window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group change records into daily batches in publish order.

    Returns one row per record with its row number ``seq`` and the day's ``batch_size``. Redeliveries count once.
    """
    numbered_records = add_window_row_numbers(
        explode_records(Dataset(spark, data_dir).changes(), projected_record_type()),
        DAY,
    )
    return numbered_records.select(
        "message_id",
        "pos",
        window_start_label(),
        window_end_label(DAY),
        "seq",
        "batch_size",
    )


def latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest record per id and hour, since a chat's latest update contains its full state.

    Ties in publish time are broken by the highest message id and position. Ids are compared as JSON, and records
    without an id form a single group. ``versions`` counts the distinct records in each group.
    """
    records = with_window_group(
        explode_comparable_records(
            Dataset(spark, data_dir).changes(), projected_record_type("Id", "status")
        ),
        HOUR,
    )
    versions = records.select(
        *WINDOW_GROUP, *PUBLISH_ORDER, *map(verbatim_string_at, ("Id", "status"))
    ).distinct()
    return keep_latest_per_key(
        versions, WINDOW_GROUP, PUBLISH_ORDER, count_as="versions"
    ).select(
        "message_id",
        "pos",
        window_start_label(),
        "id",
        "status",
        format_timestamp_column("publish_time"),
        "versions",
    )


def window_column_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure column completeness across the union of keys in each hour's deduplicated records.

    Returns one row per hour and top-level key, counting the records in which it is populated, null or missing.
    """
    return label_windows(
        measure_column_completeness(
            deduplicate_windows(Dataset(spark, data_dir).changes(), HOUR)
        )
    )


def merge_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each hour field by field so that a partial update does not erase earlier values.

    Returns one row per hour and string id. ``inherited_keys`` counts the values taken from earlier records.
    """
    records = with_string_id(
        explode_records(Dataset(spark, data_dir).changes(), verbatim=True)
    ).where("id IS NOT NULL")
    keyed_records = records.select(
        "*", window_start("publish_time", HOUR), col("id").alias("id_key")
    )
    return merge_fields(keyed_records).select(
        window_start_label(),
        col("id_key").alias("id"),
        string_at("status"),
        string_at("owner_id"),
        number_at("response_avg"),
        "filled_keys",
        "inherited_keys",
    )
