"""Named queries for the windowed load of the change feed and its individual stages."""

import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, unix_micros, zeroifnull

from driftload import cli
from driftload.functions.json_paths import value_count
from driftload.functions.json_values import key_count, string_at
from driftload.functions.times import (
    DAY,
    HOUR,
    date_label,
    window_end_label,
    file_label,
    format_timestamp_column,
    window_start_label,
    window_seconds,
)
from driftload.jobs.table_upkeep import compact
from driftload.jobs.windowed import WindowedLoad
from driftload.operators.evolution import ADD_AND_RELAX
from driftload.operators.latest import deduplicate_windows
from driftload.operators.payloads import parse_texts
from driftload.plans.workspace import PREFIX, Workspace
from driftload.reports.loads import checked_log, daily_chats, quarantine_causes
from driftload.schema import FLOAT, INTEGER, STRING, TIMESTAMP
from driftload.session import cached
from driftload.sinks.archive import write_windows
from driftload.sinks.catalog import PublishedTable
from driftload.sinks.table import Snapshot, Table
from driftload.sources.archive import read_archive
from driftload.sources.dataset import CHATS
from driftload.sources.replay import steps_by_interval
from driftload.streaming.control import MAX_TIMESTAMP
from driftload.streaming.windowed import build_load_writer

# Serializes use of the catalog name ``crm.chats``, which is shared by all datasets being queried.
_TABLE_NAME_LOCK = threading.Lock()


def _run_hourly_stream_load(workspace: Workspace, table: Table) -> Snapshot:
    load = WindowedLoad(table, HOUR, PREFIX, workspace.archive)
    control = workspace.control()
    control.catch_up(
        build_load_writer(load, workspace.stream("change_messages"), control),
        MAX_TIMESTAMP,
    )
    return table.snapshot()


def windowed_load_autodetect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the archive and a new table, and return the table's rows.

    Each hourly window keeps the latest record per id. The schema is inferred from the first window, later
    windows add their new fields, and records that still violate the schema are quarantined.
    """
    workspace = Workspace(spark, data_dir)
    chats = _run_hourly_stream_load(workspace, workspace.absent_table(CHATS))
    return chats.rows().select(
        chats.field("publish_time", STRING),
        chats.field("Id", STRING),
        chats.field("status", STRING),
        chats.field("survey.score", FLOAT),
        chats.value_count(),
    )


def windowed_load_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the archive and the existing chats table, and return old and new rows.

    The schema evolves with each hourly window: new fields are added and required fields are relaxed.
    Existing rows are unchanged and read as null in the added fields.
    """
    workspace = Workspace(spark, data_dir)
    chats = _run_hourly_stream_load(workspace, workspace.loaded_chats_table())
    return chats.rows().select(
        chats.field("publish_time", STRING),
        chats.field("Id", STRING),
        chats.field("account_id", STRING),
        chats.field("visitor.device.model", STRING).alias("device_model"),
        chats.field("wait_seconds", INTEGER),
        chats.field("survey.score", FLOAT),
        chats.value_count(),
    )


def query_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the chats table as ``crm.chats`` and query it in SQL before a load, after it and after compaction.

    Returns one row per stage and day. The reader uses only the catalog name, which always exposes each
    committed row exactly once.
    """
    workspace = Workspace(spark, data_dir)

    def read_by_name(stage: str) -> DataFrame:
        return workspace.write_and_read(
            stage, daily_chats(spark, CHATS).select(lit(stage).alias("stage"), "*")
        )

    with _TABLE_NAME_LOCK:
        table = workspace.loaded_chats_table(PublishedTable)
        initial_df = read_by_name("initial")
        _run_hourly_stream_load(workspace, table)
        loaded_df = read_by_name("loaded")
        compact(table)
        return initial_df.union(loaded_df).union(read_by_name("compacted"))


def windowed_load_from_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog through the CLI in 90.51-minute windows, and count archived and loaded rows per window."""
    workspace = Workspace(spark, data_dir)
    minutes = 90.51
    table = workspace.empty_table(CHATS)
    options = {
        "mode": "backlog",
        "source": workspace.data.path("change_messages"),
        "window_size": minutes,
        "output_path": workspace.archive,
        "output_file_prefix": PREFIX,
        "warehouse": workspace.warehouse,
        "dataset": "crm",
        "table": "chats",
    }
    cli.main(
        ["windowed-load", *(f"--{name}={value}" for name, value in options.items())],
        spark,
    )

    seconds = window_seconds(minutes)
    archived_counts = (
        read_archive(spark, workspace.archive)
        .groupBy(col("window").alias("file_label"))
        .count()
    )
    loaded_counts = (
        table.snapshot()
        .rows()
        .groupBy("window_start")
        .agg(count("*").alias("loaded_rows"))
    )
    return (
        table.log()
        .select("window_start", file_label(PREFIX, seconds))
        .join(archived_counts, "file_label")
        .join(loaded_counts, "window_start", "left")
        .select(
            window_start_label(),
            window_end_label(seconds),
            date_label(),
            "file_label",
            col("count").alias("archived_rows"),
            zeroifnull("loaded_rows").alias("loaded_rows"),
        )
    )


def windowed_load_detect_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed into a new table with date and timestamp type inference enabled.

    Returns one row per loaded record. ``publish_lag_micros`` is the time from the change at the source to
    its publication, computed from the two timestamp columns.
    """
    workspace = Workspace(spark, data_dir)
    policy = replace(ADD_AND_RELAX, detect_times=True)
    load = WindowedLoad(
        workspace.absent_table(CHATS), HOUR, PREFIX, workspace.archive, policy=policy
    )
    load.submit(workspace.data.changes())
    chats = load.table.snapshot()
    published, modified = (
        unix_micros(chats.field(path, TIMESTAMP))
        for path in ("publish_time", "modified_at")
    )
    lag = (published - modified).alias("publish_lag_micros")
    return chats.rows().select(
        chats.stamp(), chats.field("Id", STRING), lag, chats.value_count()
    )


def raw_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest record per hour and id as gzipped JSON Lines, and read the archive back."""
    workspace = Workspace(spark, data_dir)
    with cached(deduplicate_windows(workspace.data.changes(), HOUR)) as latest_records:
        write_windows(latest_records, workspace.archive, PREFIX, HOUR)
    return parse_texts(read_archive(spark, workspace.archive)).select(
        "dt",
        col("window").alias("file_label"),
        string_at("Id"),
        string_at("publish_time"),
        key_count(),
        value_count(),
    )


def append_load_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit every hourly load twice, validate the table against its load log, and return the log.

    Loads are idempotent: the second submission is a no-op, so a backlog is safe to retry.
    """
    workspace = Workspace(spark, data_dir)
    load = WindowedLoad(workspace.loaded_chats_table(), HOUR, PREFIX)
    load.submit(workspace.data.changes())
    load.submit(workspace.data.changes())
    return checked_log(load.table).select(
        window_start_label(),
        "offered_rows",
        "loaded_rows",
        "rejected_rows",
        "schema_changes",
        "table_rows",
    )


def recover_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed by arrival day, then backfill the dropped late messages from the stored feed.

    Returns one row per loaded or quarantined record; quarantined records have a ``reason``. Recovered
    records have ``route`` set to ``late`` and replace the records they supersede.
    """
    workspace = Workspace(spark, data_dir)
    load = WindowedLoad(workspace.empty_table(CHATS), HOUR, PREFIX, workspace.archive)
    control = workspace.control()
    replay = workspace.replay(
        "change_messages", steps_by_interval(DAY, "arrival_time"), expected_steps=7
    )
    control.play_in_one_run(
        build_load_writer(load, replay.stream(), control), replay, drain=True
    )
    load.recover_late(workspace.data.changes())
    chats = load.table.snapshot()
    lineage_cols = ("message_id", "pos", window_start_label(), "route")
    return (
        chats.quarantine()
        .select(*lineage_cols, "reason")
        .union(chats.rows().select(*lineage_cols, lit(None)))
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed and summarize quarantined records by reason and field to help prioritize fixes."""
    workspace = Workspace(spark, data_dir)
    load = WindowedLoad(workspace.empty_table(CHATS), HOUR, PREFIX)
    load.submit(workspace.data.changes())
    labels = {
        name: format_timestamp_column(name) for name in ("first_window", "last_window")
    }
    return quarantine_causes(load.table).withColumns(labels)
