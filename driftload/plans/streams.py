"""Streaming jobs that run over a replay of the stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, sha2, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from driftload.files import Location
from driftload.functions.columns import size_or_null
from driftload.functions.json_values import number_at, string_at
from driftload.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    window_end_label,
    format_timestamp_column,
    window_start_label,
    window_seconds,
)
from driftload.operators.latest import deduplicate_windows
from driftload.plans.workspace import Workspace
from driftload.sinks.batches import BatchFolder, read_parquet
from driftload.sources.dataset import CASES
from driftload.sources.replay import Replay, steps_by_interval
from driftload.streaming.failed_batches import FailedRowBatcher
from driftload.streaming.tables import (
    LateCorrectionTable,
    LandingTable,
    CurrentStateTable,
    NewFieldAlerts,
)
from driftload.streaming.windowed import with_event_time_watermark, window_counts


def _build_file_writer(rows: DataFrame, output: Location) -> DataStreamWriter:
    """Build a Parquet writer using Spark's file sink, which commits each micro-batch exactly once."""
    return rows.writeStream.format("parquet").option("path", output.path)


def _read_output(rows: DataFrame, output: Location) -> DataFrame:
    return read_parquet(
        output.spark, [output.path] if output.exists() else [], rows.schema
    )


def _replay_changes_by_arrival_day(workspace: Workspace) -> Replay:
    return workspace.replay(
        "change_messages", steps_by_interval(DAY, "arrival_time"), expected_steps=7
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change messages and records per five-minute window. The last window stays open and emits no row."""
    workspace = Workspace(spark, data_dir)
    window_size_seconds = 5 * MINUTE
    counts = window_counts(workspace.stream("change_messages"), window_size_seconds)
    output = workspace.root / "counts"
    workspace.control().catch_up(_build_file_writer(counts, output))
    return _read_output(counts, output).select(
        window_start_label(),
        window_end_label(window_size_seconds),
        "message_count",
        "record_count",
        "invalid_count",
        "byte_count",
    )


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each hour's deduplicated records when its window closes, and drop late data.

    The change feed is replayed by arrival day. The number of dropped groups is logged and written to ``report``
    alongside the output.
    """
    workspace = Workspace(spark, data_dir)
    control = workspace.control()
    replay = _replay_changes_by_arrival_day(workspace)
    output = workspace.root / "winners"
    latest_records = deduplicate_windows(
        with_event_time_watermark(replay.stream(), control), HOUR
    ).select(
        "message_id", "pos", window_start_label(), string_at("Id"), string_at("status")
    )
    control.play_in_one_run(
        _build_file_writer(latest_records, output), replay, drain=True
    )
    BatchFolder(workspace.root).write(
        "report", note={"groups_dropped_as_late": control.dropped_as_late}
    )
    return _read_output(latest_records, output)


def stream_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed by arrival day, applying late messages as corrections to hours already written."""
    workspace = Workspace(spark, data_dir)
    table = LateCorrectionTable(workspace.root / "winners", HOUR)
    replay = _replay_changes_by_arrival_day(workspace)
    workspace.control().play_in_one_run(table.writer(replay.stream()), replay)
    return table.rows("id", "corrections").select(
        "message_id", "pos", window_start_label(), "id", "corrections"
    )


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each case message to the landing table exactly once.

    Deliveries are split across three runs to exercise deduplication across restarts.
    """
    workspace = Workspace(spark, data_dir)
    num_runs = 3
    landing_table = LandingTable(workspace.root / "landing")
    replay = workspace.replay(
        "case_messages", monotonically_increasing_id() % num_runs, num_runs
    )
    workspace.control().play(landing_table.writer(replay.stream()), replay)
    return landing_table.rows().select(
        "message_id",
        format_timestamp_column("publish_time"),
        sha2("data", 256).alias("data_sha256"),
        zeroifnull(size_or_null("attributes")).alias("attribute_count"),
    )


def stream_processing_time_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected rows in three steps and batch them by destination and three-second processing-time window."""
    workspace = Workspace(spark, data_dir)
    batcher = FailedRowBatcher(
        workspace.root / "batches", workspace.control(), window_seconds(0.05)
    )
    replay = workspace.replay_in_order("failed_rows", "proc_time", 1 / 3, 2 / 3)
    batcher.room.play(batcher.writer(replay.stream()), replay)
    return batcher.emitted().selectExpr(
        "message_id",
        "destination",
        "record",
        "unix_seconds(window_start) AS batch_start",
        "batch_size",
    )


def stream_new_field_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert on the first occurrence of each field or type that the cases table does not accept.

    The job is restarted halfway through the feed and emits no duplicate alerts.
    """
    workspace = Workspace(spark, data_dir)
    alerts = NewFieldAlerts(workspace.root / "alerts", workspace.data.schema(CASES))
    replay = workspace.replay_in_order("case_messages", "arrival_time", 1 / 2)
    workspace.control().play(alerts.writer(replay.stream()), replay)
    return alerts.rows().withColumn(
        "arrival_time", format_timestamp_column("arrival_time")
    )


def stream_current_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each case as its messages arrive, replaying the feed in three steps."""
    workspace = Workspace(spark, data_dir)
    cases = CurrentStateTable(workspace.root / "current_cases")
    replay = workspace.replay_in_order("case_messages", "arrival_time", 1 / 3, 2 / 3)
    workspace.control().play_in_one_run(cases.writer(replay.stream()), replay)
    return cases.rows().select(
        "id",
        "message_id",
        format_timestamp_column("publish_time"),
        string_at("status"),
        string_at("subject"),
        number_at("amount"),
    )
