"""Recovery drills: inject failures at critical points in a load, restart it and inspect the outputs.

Each run creates a new job instance, so it can recover only from state that earlier runs persisted.
"""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_extract

from driftload.files import Location
from driftload.functions.times import HOUR, window_start_label
from driftload.jobs.loading import Load
from driftload.jobs.windowed import WindowedLoad
from driftload.plans.workspace import PREFIX, Workspace
from driftload.reports.loads import whereabouts
from driftload.sinks.batches import BatchFolder
from driftload.sinks.table import Table
from driftload.sources.archive import read_archive
from driftload.sources.dataset import CASES, CHATS
from driftload.streaming.control import MAX_TIMESTAMP
from driftload.streaming.realtime import RealtimeLoad
from driftload.streaming.waiting import Turn
from driftload.streaming.windowed import build_load_writer

# Fraction of the feed processed before a job is first interrupted.
_FIRST_STOP_FRACTION = 0.1


class DrillFailure(RuntimeError):
    """A failure raised deliberately by a recovery drill."""


class FailsAfterArchiving(WindowedLoad):
    def archive(self, latest_records: DataFrame, name: str) -> None:
        super().archive(latest_records, name)
        raise DrillFailure("archived but not loaded")


class FailsAfterDirectAppend(RealtimeLoad):
    def append_direct(self, turn: Turn, load: Load) -> None:
        super().append_direct(turn, load)
        raise DrillFailure("appended but progress not saved")

    def append_repaired(self, turn: Turn, load: Load) -> None:
        """Do nothing: the job fails first, leaving the repair to the next run."""


class FailsBeforeRepairAppend(RealtimeLoad):
    def append_repaired(self, turn: Turn, load: Load) -> None:
        raise DrillFailure("schema stored but repaired rows not appended")


class FailsBeforeLastFile(Location):
    def write_text(self, text: str) -> None:
        raise DrillFailure("rows stored but load not finished")


def run_until_injected_failure(run_stream: Callable[..., object], *args) -> bool:
    """Run a stream and return whether it hit an injected failure. Any other failure is re-raised."""
    try:
        run_stream(*args)
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise
        return True
    return False


def windowed_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the windowed load twice and return hourly counts of its final outputs.

    The first run fails after archiving but before writing to the table. The second retries that batch and stops
    with a window still open. The third processes the rest of the feed.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.empty_table(CHATS)
    replay = workspace.replay_in_order(
        "change_messages", "publish_time", _FIRST_STOP_FRACTION
    )

    def run_load(load_cls: type[WindowedLoad], is_last: bool) -> None:
        control = workspace.control()
        writer = build_load_writer(
            load_cls(table, HOUR, PREFIX, workspace.archive), replay.stream(), control
        )
        control.catch_up(writer, MAX_TIMESTAMP if is_last else None)

    has_failed = False
    for is_last in replay.steps():
        has_failed = has_failed or run_until_injected_failure(
            run_load, FailsAfterArchiving, is_last
        )
        run_load(WindowedLoad, is_last)

    return _counts_by_hour(table, workspace.archive)


def load_to_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a windowed load midway on object storage without directory renames, and return hourly counts.

    The last load fails after writing its rows but before committing. ``seen_rows`` counts the rows visible to a
    reader at that point: all rows of committed hours and none of the others. A restart completes the job.
    """
    workspace = Workspace(spark, data_dir)
    table = Table(spark, workspace.warehouse, CHATS, in_bucket=True).create(
        workspace.data.schema(CHATS)
    )
    failing_table = Table(spark, workspace.warehouse, CHATS, in_bucket=True)
    failing_table.loads = BatchFolder(
        FailsBeforeLastFile(spark, table.loads.root.path, is_bucket=True)
    )
    replay = workspace.replay_in_order("change_messages", "publish_time", 1 / 2)

    def run_load(target_table: Table, is_last: bool) -> None:
        control = workspace.control()
        writer = build_load_writer(
            WindowedLoad(target_table, HOUR, PREFIX, workspace.archive),
            replay.stream(),
            control,
        )
        control.catch_up(writer, MAX_TIMESTAMP if is_last else None)

    for is_last in replay.steps():
        run_until_injected_failure(
            run_load, failing_table if is_last else table, is_last
        )
    visible_counts = workspace.write_and_read(
        "seen", table.snapshot().rows().groupBy(window_start_label()).count()
    )
    run_load(table, is_last=True)
    counts = _counts_by_hour(table, workspace.archive).join(
        visible_counts, "window_start", "left"
    )
    return counts.selectExpr(
        "* EXCEPT (loaded_values, count)", "nvl(count, 0) AS seen_rows"
    )


def _counts_by_hour(table: Table, archive_path: str) -> DataFrame:
    snapshot = table.snapshot()
    output_rows = (
        read_archive(table.spark, archive_path)
        .select(
            regexp_extract("window", f"^{PREFIX}-(.+?Z)", 1), lit("archived"), lit(0)
        )
        .union(
            snapshot.rows().select(
                window_start_label(), lit("loaded"), snapshot.value_count()
            )
        )
        .union(
            snapshot.quarantine().select(
                window_start_label(), lit("quarantined"), lit(0)
            )
        )
        .toDF("window_start", "place", "value_count")
    )
    count_exprs = (
        f"count_if(place = '{outcome}') AS {outcome}_rows"
        for outcome in ("archived", "loaded", "quarantined")
    )
    return output_rows.groupBy("window_start").agg(
        *map(expr, count_exprs), F.sum("value_count").alias("loaded_values")
    )


def realtime_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the real-time load in its direct path, then in its repair path, and report each delivery's outcome."""
    workspace = Workspace(spark, data_dir)
    table = workspace.empty_table(CASES)
    replay = workspace.replay_in_order(
        "case_messages", "arrival_time", _FIRST_STOP_FRACTION
    )

    def run_load(load_cls: type[RealtimeLoad], is_last: bool) -> None:
        control = workspace.control()
        writer = load_cls(table, control, HOUR).writer(replay.stream(), "arrival_time")
        control.catch_up(writer, MAX_TIMESTAMP if is_last else None)

    pending_failures = [FailsAfterDirectAppend, FailsBeforeRepairAppend]
    for is_last in replay.steps():
        while run_until_injected_failure(
            run_load, pending_failures[0] if pending_failures else RealtimeLoad, is_last
        ):
            pending_failures.pop(0)
    return whereabouts(table).select("message_id", "place", "id", "value_count")
