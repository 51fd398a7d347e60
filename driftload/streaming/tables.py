"""Tables maintained by a stream that tolerate out-of-order and duplicate messages.

Each table builds a ``writer`` for a stream of messages and exposes its contents through ``rows``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from driftload.files import Location
from driftload.functions import sql
from driftload.functions.json_values import string_at
from driftload.functions.times import DAY, HOUR
from driftload.operators.findings import inspect_records
from driftload.operators.fit import UNKNOWN_FIELD, schema_violations, filter_valid
from driftload.operators.latest import (
    ID_FIELD,
    PUBLISH_ORDER,
    WINDOW_GROUP,
    deduplicate_windows,
    with_string_id,
)
from driftload.operators.payloads import (
    DEAD_LETTERS,
    dead_letters,
    parse_object_records,
    projected_record_type,
    parse_objects,
    parse_texts,
)
from driftload.schema import LEAF_TYPES, SchemaEvolution, TableSchema
from driftload.session import cached
from driftload.sinks.keyed import InsertOnlyTable, UpsertTable
from driftload.sources.messages import MESSAGE_SCHEMA

NO_STRING_ID = "no_string_id"


class LandingTable:
    """Stores each message exactly once, regardless of the delay between redeliveries.

    Duplicates share the same publish time, so a micro-batch is deduplicated only against the ids in the
    time partitions in which its messages were published.
    """

    def __init__(self, root: Location, partition_seconds: int = DAY):
        partition_expr = f"unix_seconds(publish_time) DIV {partition_seconds}"
        self._table = InsertOnlyTable(
            root, MESSAGE_SCHEMA, ["message_id"], partition_expr
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.foreachBatch(
            lambda batch_df, _: self._table.insert(batch_df)
        )

    def rows(self) -> DataFrame:
        return self._table.rows()


class NewFieldAlerts:
    """Records one schema drift alert on the first occurrence of each scalar path and type that the schema rejects."""

    _KEYS = ("field_path", "value_type")
    _COLUMNS = "field_path STRING, value_type STRING, alert_kind STRING, message_id BIGINT, arrival_time TIMESTAMP"

    def __init__(self, root: Location, schema: TableSchema):
        self._table = InsertOnlyTable(root, self._COLUMNS, self._KEYS)
        self._schema = schema

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        violations_df = (
            inspect_records(parse_object_records(messages_df), self._schema)
            .selectExpr(
                "struct(arrival_time, message_id) AS sighting",
                f"inline({schema_violations(SchemaEvolution(self._schema))})",
            )
            .where(sql.is_one_of("type", LEAF_TYPES))
            .selectExpr(
                "path AS field_path",
                "type AS value_type",
                f"IF(reason = '{UNKNOWN_FIELD}', 'new_field', 'new_type') AS alert_kind",
                "sighting",
            )
        )
        return violations_df.writeStream.foreachBatch(self._raise_alerts)

    def rows(self) -> DataFrame:
        return self._table.rows()

    def _raise_alerts(self, violations_df: DataFrame, _batch_id: int) -> None:
        first_seen_df = violations_df.groupBy(*self._KEYS, "alert_kind").agg(
            expr("min(sighting) AS first")
        )
        self._table.insert(
            first_seen_df.selectExpr(*self._KEYS, "alert_kind", "first.*")
        )


class CurrentStateTable:
    """Upserts the latest record per id from object messages. Late or duplicate messages never overwrite newer data."""

    _COLUMNS = "id STRING, message_id BIGINT, publish_time TIMESTAMP, text STRING"

    def __init__(self, root: Location):
        self._table = UpsertTable(
            root, self._COLUMNS, ["id"], ["publish_time", "message_id"]
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        parsed_df = with_string_id(
            parse_objects(messages_df, projected_record_type(ID_FIELD), verbatim=True)
        )
        rows_df = parsed_df.selectExpr(
            "id",
            "message_id",
            "publish_time",
            "text",
            f"IF(id IS NULL, nvl(reason, '{NO_STRING_ID}'), NULL) AS reason",
            "IF(id IS NULL, nvl(data, binary(text)), NULL) AS data",
        )
        return rows_df.writeStream.foreachBatch(self._upsert)

    def rows(self) -> DataFrame:
        """Return the latest ``record`` for each id, with its original ``text``."""
        return parse_texts(self._table.rows())

    def set_aside(self) -> DataFrame:
        """Return the dead letters: invalid payloads and records without a string id."""
        return self._table.upserts.read("set_aside", DEAD_LETTERS).dropDuplicates(
            ["message_id"]
        )

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            self._table.upsert(
                filter_valid(batch_df), {"set_aside": dead_letters(batch_df)}
            )


class LateCorrectionTable:
    """Upserts the latest record per window and id from array messages, merging late data instead of dropping it.

    ``corrections`` counts the micro-batches that changed a row after its window had closed, that is,
    after a message published at or after the window end had been read.
    """

    _COLUMNS = (
        "window_start TIMESTAMP, id_key STRING, publish_time TIMESTAMP, message_id BIGINT, pos INT, id STRING, "
        "text STRING, corrections BIGINT"
    )

    def __init__(self, root: Location, seconds: int = HOUR):
        self._table = UpsertTable(root, self._COLUMNS, WINDOW_GROUP, PUBLISH_ORDER)
        self._seconds = seconds

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.select(
            "message_id", "publish_time", "data"
        ).writeStream.foreachBatch(self._upsert)

    def rows(self, *columns: str) -> DataFrame:
        """Return the latest records as JSON ``text`` that includes the publish time.

        See :meth:`driftload.sinks.keyed.UpsertTable.rows`.
        """
        return self._table.rows(*columns)

    def _upsert(self, messages_df: DataFrame, _batch_id: int) -> None:
        min_epoch, max_epoch = messages_df.selectExpr(
            "min(unix_seconds(publish_time))", "max(unix_seconds(publish_time))"
        ).first()
        if min_epoch is None:
            return
        watermark = self._table.state().get("seen_until", min_epoch)
        is_closed = f"unix_seconds(window_start) + {self._seconds} <= {watermark}"
        # This batch cannot change older windows, so exclude them from the join.
        existing_df = self._table.rows("corrections").where(
            f"window_start > timestamp_seconds({min_epoch - self._seconds})"
        )
        latest_df = deduplicate_windows(messages_df, self._seconds).select(
            "*", string_at(ID_FIELD)
        )
        changes_df = self._table.changes(latest_df, existing_df).selectExpr(
            "*",
            "to_json(record) AS text",
            f"nvl(stored.corrections, 0) + int({is_closed}) AS corrections",
        )
        self._table.upsert(changes_df, state={"seen_until": max(watermark, max_epoch)})
