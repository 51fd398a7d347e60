"""Deduplicate records, keeping the latest version per key.

Deduplication uses aggregations, so Spark's partial aggregation before the shuffle handles skew: even
a hot key with a third of the rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, max_by

from driftload.functions import sql
from driftload.functions.json_values import (
    comparison_key,
    members,
    value_at,
    verbatim_string_at,
)
from driftload.functions.times import (
    event_window,
    event_window_start,
    window_start,
    with_event_time,
)
from driftload.operators.payloads import (
    PACKED,
    explode_records,
    explode_with_dead_letters,
    stamp,
)

ID_FIELD = "Id"
PUBLISH_ORDER = ("publish_time", "message_id", "pos")
WINDOW_GROUP = ("window_start", "id_key")


def id_key() -> Column:
    """Return the deduplication key: the id compared as a JSON value, so ``1`` equals ``1.0`` but not ``"1"``."""
    return expr(f"{comparison_key(value_at(ID_FIELD))} AS id_key")


def with_string_id(records: DataFrame) -> DataFrame:
    """Replace ``verbatim`` with ``id``, the record's id if it is a string. Ids differing in lone surrogates stay distinct."""
    verbatim_df = records.withColumns(
        {"plain": col("record"), "record": coalesce("verbatim", "record")}
    )
    with_id_df = verbatim_df.select("*", verbatim_string_at(ID_FIELD))
    return with_id_df.withColumn("record", col("plain")).drop("plain", "verbatim")


def with_window_group(records: DataFrame, window_seconds: int) -> DataFrame:
    """Add the :data:`WINDOW_GROUP` columns."""
    return records.select("*", window_start("publish_time", window_seconds), id_key())


def keep_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, optionally adding the group size as ``count_as``."""
    latest_row = max_by(
        expr(f"struct(* EXCEPT ({', '.join(keys)}))"),
        expr(f"struct({', '.join(order)})"),
    )
    count_cols = [count_as] if count_as else []
    aggregated_df = df.groupBy(*keys).agg(
        latest_row.alias("last"), *(expr(f"count(*) AS {name}") for name in count_cols)
    )
    return aggregated_df.selectExpr(*keys, "last.*", *count_cols)


def deduplicate_windows(
    messages: DataFrame, window_seconds: int, id_field: str = ID_FIELD
) -> DataFrame:
    """Return the latest published record per window and id from array messages, with its publish time added.

    Each record keeps its packed ``verbatim`` form, if it has one.
    On a stream with a watermark, a window's rows are emitted when it closes.
    """
    return _keep_latest_per_window(
        explode_records(messages, PACKED, verbatim=True),
        window_seconds,
        _packed_id_key_sql(id_field),
    )


def deduplicate_with_dead_letters(
    messages: DataFrame, window_seconds: int, id_field: str = ID_FIELD
) -> DataFrame:
    """Return the :func:`deduplicate_windows` rows and each window's dead letters in a single pass over the messages.

    A dead letter has ``reason``, ``positions`` and ``data`` instead of a ``record``, and appears once
    even if redelivered. Dead letters without a ``message_id`` are deduplicated by publish time and payload.
    """
    latest_df = _keep_latest_per_window(
        explode_with_dead_letters(messages),
        window_seconds,
        _dedup_key_sql(id_field),
        "dead",
    )
    return latest_df.select("*", "dead.*").drop("dead")


def get_window_versions(
    messages: DataFrame, window_seconds: int, id_field: str = ID_FIELD
) -> DataFrame:
    """Return the group and publish order columns :func:`deduplicate_with_dead_letters` uses for each record and dead letter."""
    dedup_key = expr(f"{_dedup_key_sql(id_field)} AS id_key")
    return explode_with_dead_letters(messages).select(
        window_start("publish_time", window_seconds), dedup_key, *PUBLISH_ORDER
    )


def find_superseded_versions(versions: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return ``window_start``, ``message_id`` and ``pos`` of the :func:`get_window_versions` rows not in ``latest_df``."""
    return versions.join(latest_df, ["message_id", "pos"], "left_anti").select(
        "window_start", "message_id", "pos"
    )


def _dedup_key_sql(id_field: str) -> str:
    content_key = "concat_ws(' ', string(unix_micros(publish_time)), nvl(sha2(dead.data, 256), ''))"
    return f"IF(dead IS NULL, {_packed_id_key_sql(id_field)}, '#' || nvl(string(message_id), {content_key}))"


def _packed_id_key_sql(id_field: str) -> str:
    return comparison_key(
        f"try_variant_get(nvl(verbatim, record), {sql.string(f'$.{id_field}')})"
    )


def _keep_latest_per_window(
    packed_df: DataFrame, window_seconds: int, key_sql: str, *extra_cols: str
) -> DataFrame:
    """Deduplicate per window. Records stay packed in the shuffle and streaming state; only the latest are unpacked."""
    event_time_df = with_event_time(packed_df)
    extra_cols = ("verbatim", *extra_cols)
    candidates = event_time_df.selectExpr(
        event_window(window_seconds),
        f"{key_sql} AS id_key",
        *PUBLISH_ORDER,
        "record",
        *extra_cols,
    )
    latest_df = keep_latest_per_key(candidates, ("window", "id_key"), PUBLISH_ORDER)
    unpacked_record = f"{members('record')} AS record"
    return stamp(
        latest_df.selectExpr(
            event_window_start(), "id_key", *PUBLISH_ORDER, unpacked_record, *extra_cols
        )
    )
