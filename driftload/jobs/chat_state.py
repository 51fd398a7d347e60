"""Derive the current state and history of chats from append-only snapshots.

``snapshots`` are typed rows of the chats table; ``messages`` come from the change feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from driftload.files import Location
from driftload.functions.json_values import RECORD_TYPE, boolean_at, string_at
from driftload.functions.times import format_timestamp_column
from driftload.functions.typed_values import to_json_line
from driftload.operators.latest import (
    ID_FIELD,
    PUBLISH_ORDER,
    keep_latest_per_key,
    with_string_id,
)
from driftload.operators.ordering import (
    OrderedGroups,
    lead_struct,
    position,
    lag_struct,
)
from driftload.operators.payloads import explode_records, projected_record_type
from driftload.session import cached
from driftload.sinks.keyed import UpsertTable

_VERSION_ORDER = (*PUBLISH_ORDER, "is_deleted", "status")


def _stored_versions(snapshots: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select stored versions with null message metadata. Nulls sort first, so incoming records win timestamp ties."""
    null_message_cols = expr("bigint(NULL) AS message_id"), expr("int(NULL) AS pos")
    is_deleted = expr("is_deleted IS TRUE AS is_deleted")
    return snapshots.select(
        "id", "publish_time", *null_message_cols, is_deleted, "status", *extra_cols
    )


def _incoming_versions(
    messages: DataFrame, record_type: str = RECORD_TYPE
) -> DataFrame:
    return with_string_id(explode_records(messages, record_type, verbatim=True)).select(
        "id",
        format_timestamp_column("publish_time"),
        "message_id",
        "pos",
        boolean_at("is_deleted").eqNullSafe(True).alias("is_deleted"),
        string_at("status"),
        "record",
    )


def get_deleted_chat_ids(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``id`` of each chat whose latest version is deleted."""
    incoming_df = (
        _incoming_versions(
            messages, projected_record_type(ID_FIELD, "status", "is_deleted")
        )
        .where("id IS NOT NULL")
        .drop("record")
    )
    return (
        keep_latest_per_key(
            _stored_versions(snapshots).union(incoming_df), ["id"], _VERSION_ORDER
        )
        .where("is_deleted")
        .select("id")
    )


class CurrentChats:
    """A table with one row per chat, holding its full latest ``state`` as JSON.

    Deleted chats are retained as tombstones so that an older version cannot restore them. ``merge_action``
    records whether the seeded row was ``kept`` or ``updated``, or the chat was ``inserted`` after seeding.
    """

    _COLUMNS = (
        "id STRING, publish_time STRING, message_id BIGINT, pos INT, is_deleted BOOLEAN, status STRING, "
        "state STRING, merge_action STRING"
    )

    def __init__(self, root: Location):
        self._table = UpsertTable(root, self._COLUMNS, ["id"], _VERSION_ORDER)

    def rows(self, *columns: str) -> DataFrame:
        """Return the chats that are not deleted; see :meth:`driftload.sinks.keyed.UpsertTable.rows`."""
        return self._table.rows(*columns).where("NOT is_deleted")

    def set_aside(self) -> DataFrame:
        """Return the records rejected for not having a string id."""
        schema = "publish_time STRING, message_id BIGINT, pos INT, state STRING"
        return self._table.upserts.read("set_aside", schema).dropDuplicates(
            ["message_id", "pos"]
        )

    def seed(self, snapshots: DataFrame) -> None:
        """Initialize the table with the latest snapshot of each chat."""
        packed_df = snapshots.selectExpr(
            "*", f"struct(id AS {ID_FIELD}, * EXCEPT (id)) AS row"
        )
        state = to_json_line("row", packed_df.schema["row"].dataType).alias("state")
        self._table.upsert(
            _stored_versions(packed_df, state, lit("kept").alias("merge_action"))
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert a batch of messages. Batches may arrive out of order or be replayed."""
        # Give each record without an id its own key, so that all of them survive deduplication and reach ``set_aside``.
        versions_df = _incoming_versions(messages).selectExpr(
            "*", "IF(id IS NULL, struct(message_id, pos), NULL) AS alone"
        )
        latest_df = keep_latest_per_key(versions_df, ("id", "alone"), PUBLISH_ORDER)
        with cached(
            latest_df.selectExpr("id", *_VERSION_ORDER, "to_json(record) AS state")
        ) as incoming_df:
            merge_action = "IF(stored.merge_action != 'inserted', 'updated', 'inserted') AS merge_action"
            changes_df = self._table.changes(
                incoming_df.where("id IS NOT NULL"), self._table.rows("merge_action")
            )
            self._table.upsert(
                changes_df.selectExpr("*", merge_action),
                {"set_aside": incoming_df.where("id IS NULL")},
            )


def build_status_history(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each chat's status, with ``valid_from`` and ``valid_to``."""
    order_cols = (*PUBLISH_ORDER, "status")
    incoming_df = _incoming_versions(
        messages, projected_record_type(ID_FIELD, "status", "is_deleted")
    ).where("id IS NOT NULL")
    versions_df = (
        _stored_versions(snapshots)
        .select("id", *order_cols)
        .union(incoming_df.select("id", *order_cols))
        .distinct()
    )
    periods = (
        OrderedGroups.of(versions_df, ["id"], order_cols)
        .measure(before=lag_struct("status"))
        .where("before IS NULL OR before.status IS DISTINCT FROM status")
        .measure(period_no=position(), after=lead_struct("publish_time"))
    )
    return periods.rows.selectExpr(
        "id",
        "period_no",
        "status",
        "publish_time AS valid_from",
        "after.publish_time AS valid_to",
    )
