"""Reports on the row savings and data loss from keeping only the latest record per window and id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from driftload.functions import sql
from driftload.functions.json_values import comparison_key, verbatim_string_at
from driftload.functions.times import MICROS, date_label, window_start
from driftload.operators.latest import (
    ID_FIELD,
    PUBLISH_ORDER,
    WINDOW_GROUP,
    id_key,
    with_window_group,
)
from driftload.operators.ordering import OrderedGroups, lag_struct
from driftload.operators.partial_updates import (
    NON_NULL_FIELDS,
    get_last_non_null_values,
)
from driftload.operators.payloads import (
    WHOLE_MESSAGE_POS,
    explode_elements,
    explode_comparable_records,
    projected_record_type,
    salvage_records,
)
from driftload.session import cached, materialize, get_shuffle_parallelism

# Matches change times like 2024-03-04T10:00:00.000Z, which sort chronologically as strings.
_CHANGE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)


def _keyed_elements(messages: DataFrame, seconds: int) -> DataFrame:
    """Return ``explode_elements`` rows with window group keys; ``id_key`` is null for rows without a record."""
    keyed_df = with_window_group(
        explode_elements(messages, projected_record_type(ID_FIELD)), seconds
    )
    return keyed_df.withColumn("id_key", when(isnotnull("record"), col("id_key")))


def count_delivery_outcomes(messages: DataFrame, seconds: int) -> DataFrame:
    """Count delivery outcomes per window, from raw messages to deduplicated records."""
    elements = (
        _keyed_elements(messages, seconds)
        .groupBy(*WINDOW_GROUP, "message_id", "pos", "reason")
        .count()
    )
    # Every message has exactly one row with pos <= 0.
    counts = {
        "deliveries": "sum(IF(pos <= 0, count, 0))",
        "messages": "count_if(pos <= 0)",
        "invalid_messages": f"count_if(pos = {WHOLE_MESSAGE_POS} AND reason IS NOT NULL)",
        "empty_messages": f"count_if(pos = {WHOLE_MESSAGE_POS} AND reason IS NULL)",
        "non_object_elements": "count_if(pos >= 0 AND id_key IS NULL)",
        "records": "count(id_key)",
        "kept_records": "count(DISTINCT id_key)",
    }
    window_counts = elements.groupBy("window_start").agg(
        *(F.expr(expr).alias(name) for name, expr in counts.items())
    )
    return window_counts.withColumn(
        "superseded_records", F.expr("records - kept_records")
    )


def compare_window_sizes(messages: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the load count, largest load and fraction of rows retained for each window size in seconds."""
    records = (
        explode_comparable_records(messages, projected_record_type(ID_FIELD))
        .select(*PUBLISH_ORDER, id_key())
        .distinct()
    )
    return (
        records.withColumn("window_seconds", explode(lit(list(sizes))))
        .groupBy(
            "window_seconds", window_start("publish_time", "window_seconds"), "id_key"
        )
        .count()
        .groupBy("window_seconds", "window_start")
        .agg(F.sum("count").alias("records"), count("*").alias("kept"))
        .groupBy("window_seconds")
        .agg(
            count("*").alias("window_count"),
            F.sum("records").alias("record_count"),
            F.sum("kept").alias("kept_count"),
            F.max("records").alias("largest_batch"),
            F.max("kept").alias("largest_load"),
        )
        .withColumn("kept_share", F.expr("kept_count / record_count"))
    )


def measure_loss_by_delay(
    messages: DataFrame, seconds: int, delays: Sequence[int]
) -> DataFrame:
    """Count late messages, late records and affected groups for each allowed lateness in seconds.

    A group is lost if all its records are late, and stale if its latest record is late but another is on time.
    """
    lateness = (
        unix_micros("arrival_time") - unix_micros("window_start") - seconds * MICROS
    )
    elements = _keyed_elements(messages, seconds).select(
        *WINDOW_GROUP, *PUBLISH_ORDER, lateness.alias("overdue")
    )
    limits = [delay * MICROS for delay in delays]
    groups = (
        elements.distinct()
        .groupBy(*WINDOW_GROUP)
        .agg(
            F.min("overdue").alias("earliest"),
            max_by("overdue", struct(*PUBLISH_ORDER)).alias("winner"),
            array(
                *(
                    F.expr(f"count_if(overdue >= {limit} AND pos <= 0)")
                    for limit in limits
                )
            ).alias("messages"),
            array(
                *(
                    F.expr(f"count(IF(overdue >= {limit}, id_key, NULL))")
                    for limit in limits
                )
            ).alias("records"),
        )
    )

    def aggregate_loss(index: int, limit: int) -> Column:
        return struct(
            lit(delays[index]).alias("delay_seconds"),
            F.expr(f"nvl(sum(messages[{index}]), 0) AS late_messages"),
            F.expr(f"nvl(sum(records[{index}]), 0) AS late_records"),
            F.expr(f"count(IF(earliest >= {limit}, id_key, NULL)) AS lost_groups"),
            F.expr(
                f"count(IF(earliest < {limit} AND winner >= {limit}, id_key, NULL)) AS stale_groups"
            ),
        )

    return groups.agg(
        array(*(aggregate_loss(*pair) for pair in enumerate(limits))).alias("losses")
    ).select(inline("losses"))


def count_lost_values(messages: DataFrame, seconds: int) -> DataFrame:
    """Count, per day and top-level key, the groups that had a non-null value but have none in their latest record."""
    return (
        get_last_non_null_values(
            with_window_group(explode_comparable_records(messages), seconds),
            with_values=False,
        )
        .groupBy(date_label(), col("key").alias("column_name"))
        .agg(
            count("*").alias("groups_with_value"),
            count_if("inherited").alias("groups_losing"),
        )
        .withColumn("loss_share", F.expr("groups_losing / groups_with_value"))
    )


def find_stale_latest_records(
    messages: DataFrame, seconds: int, change_time_field: str
) -> DataFrame:
    """Find records kept by deduplication that superseded a record with a later source change time.

    Each group is salted into buckets to avoid skew. The latest record is selected across a group's buckets
    and attached to each one, so that no single task joins all the records of a hot id.
    """
    records = explode_comparable_records(
        messages, projected_record_type(ID_FIELD, change_time_field)
    )
    num_salts = get_shuffle_parallelism(records.sparkSession)
    change_time = verbatim_string_at(change_time_field)
    salted_key = [*WINDOW_GROUP, "salt"]
    versions = with_window_group(records, seconds).select(
        *WINDOW_GROUP,
        pmod(xxhash64("message_id"), lit(num_salts)).alias("salt"),
        *PUBLISH_ORDER,
        verbatim_string_at(ID_FIELD),
        when(change_time.rlike(_CHANGE_TIME_PATTERN), change_time).alias("changed"),
    )
    versions = materialize(versions.distinct())
    group_window = Window.partitionBy(*WINDOW_GROUP)
    stale_buckets = (
        versions.groupBy(*salted_key)
        .agg(
            F.max(struct(*PUBLISH_ORDER, "id", "changed")).alias("last"),
            F.max("changed").alias("newest"),
        )
        .select(*salted_key, "newest", F.max("last").over(group_window).alias("winner"))
        .where("newest > winner.changed")
    )
    return (
        versions.select(*salted_key, "changed")
        .join(stale_buckets, salted_key)
        .where("changed > winner.changed")
        .withColumn("kept_modified_at", col("winner.changed"))
        .groupBy(
            "winner.message_id",
            "winner.pos",
            "window_start",
            "winner.id",
            "kept_modified_at",
        )
        .agg(
            F.max("changed").alias("newest_modified_at"),
            count("*").alias("newer_records"),
        )
    )


def evaluate_salvaged_records(messages: DataFrame, seconds: int) -> DataFrame:
    """Return the records salvageable from dead letters, flagging those that would survive deduplication."""

    def select_dedup_columns(
        records: DataFrame, *extra_cols: Column | str
    ) -> DataFrame:
        publish_order = struct(*PUBLISH_ORDER).alias("sent")
        return with_window_group(records, seconds).select(
            *WINDOW_GROUP, publish_order, *extra_cols
        )

    salvaged = select_dedup_columns(
        salvage_records(messages, projected_record_type(ID_FIELD)),
        "salvage_kind",
        verbatim_string_at(ID_FIELD),
    ).distinct()
    salvaged = materialize(salvaged)
    candidates = select_dedup_columns(
        explode_comparable_records(messages, projected_record_type(ID_FIELD))
    ).union(salvaged.select(*WINDOW_GROUP, "sent"))
    latest_records = (
        candidates.groupBy(*WINDOW_GROUP)
        .agg(F.max("sent").alias("sent"))
        .select("sent", lit(True).alias("wins"))
    )
    return salvaged.join(latest_records, "sent", "left").selectExpr(
        "sent.message_id",
        "sent.pos",
        "salvage_kind",
        "window_start",
        "id",
        "nvl(wins, false) AS wins",
    )


def detect_field_changes(messages: DataFrame) -> DataFrame:
    """Return the top-level keys in which each record differs from the previous record with the same id.

    Long values are replaced by their SHA-256 hash before the shuffle. Duplicate deliveries of a message
    are adjacent after sorting, and are dropped by comparing each row with the previous one.
    """
    comparison_expr = sql.let(
        "text",
        comparison_key("value"),
        "IF(octet_length(text) < 64, text, sha2(text, 256))",
    )
    state = F.expr(
        f"transform_values({NON_NULL_FIELDS}, (_, value) -> {comparison_expr}) AS state"
    )
    records = explode_comparable_records(messages)
    versions = records.select(
        verbatim_string_at(ID_FIELD), *PUBLISH_ORDER, state
    ).where("id IS NOT NULL")
    with cached(versions):
        histories = OrderedGroups.of(versions, ["id"], PUBLISH_ORDER)
    lagged_df = histories.measure(before=lag_struct(*PUBLISH_ORDER, "state")).rows
    changed_keys = "map_keys(map_filter(state, (key, value) -> before.state[key] IS DISTINCT FROM value))"
    removed_keys = "array_except(map_keys(before.state), map_keys(state))"
    return (
        lagged_df.where("before.message_id != message_id OR before.pos != pos")
        .withColumn(
            "keys", F.expr(f"sort_array(concat({changed_keys}, {removed_keys}))")
        )
        .selectExpr(
            "message_id",
            "pos",
            "id",
            "bigint(size(keys)) AS changed_count",
            "array_join(keys, ',') AS changed_keys",
            "unix_micros(publish_time) - unix_micros(before.publish_time) AS gap_micros",
        )
    )
