"""Event-time windows over a stream of array messages.

The watermark is set on the raw messages, so invalid payloads and empty arrays also advance it. Open
windows are kept in Spark's state store, with one entry per id rather than one per window.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from driftload.functions.times import (
    EVENT_TIME,
    event_window,
    event_window_start,
    with_event_time,
)
from driftload.jobs.windowed import WindowedLoad
from driftload.operators.payloads import count_elements
from driftload.sinks.batches import grouped_batch_name
from driftload.streaming.control import IS_ROW, StreamControl


def with_event_time_watermark(
    messages_df: DataFrame, control: StreamControl, lateness_seconds: int = 0
) -> DataFrame:
    """Add a watermark that closes a window once a message or heartbeat is ``lateness_seconds`` past its end."""
    events_df = with_event_time(control.with_ticks(messages_df, "publish_time"))
    # Referencing the event-time column prevents predicate pushdown below the watermark, which must see the heartbeats.
    return events_df.withWatermark(EVENT_TIME, f"{lateness_seconds} seconds").where(
        f"{IS_ROW} OR {EVENT_TIME} IS NULL"
    )


def build_load_writer(
    load: WindowedLoad,
    messages_df: DataFrame,
    control: StreamControl,
    lateness_seconds: int = 0,
) -> DataStreamWriter:
    """Build a stream writer for the windowed load. Each micro-batch writes the windows that it closes."""
    # Spark retries a failed micro-batch with the same offsets and watermark.
    load = replace(load, same_on_retry=True)

    def write_batch(outcomes_df: DataFrame, batch_id: int) -> None:
        load.deliver(grouped_batch_name(control.job_id, batch_id), outcomes_df)

    return load.outcomes(
        with_event_time_watermark(messages_df, control, lateness_seconds)
    ).writeStream.foreachBatch(write_batch)


def window_counts(messages_df: DataFrame, window_seconds: int) -> DataFrame:
    """Count message deliveries, records, invalid payloads and bytes per window.

    On a stream, the counts are emitted when the window closes.
    """
    return (
        count_elements(
            with_event_time(messages_df).withWatermark(EVENT_TIME, "0 seconds")
        )
        .groupBy(expr(event_window(window_seconds)))
        .agg(
            count("*").alias("message_count"),
            F.sum("record_count").alias("record_count"),
            count("reason").alias("invalid_count"),
            F.sum(zeroifnull(length("data"))).alias("byte_count"),
        )
        .selectExpr(event_window_start(), "* EXCEPT (window)")
    )
