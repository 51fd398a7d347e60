"""Streaming job lifecycle: starting, catching up and draining."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from driftload.files import StagingDirectory, Location
from driftload.session import SHUFFLE_PARTITIONS, default_settings, is_local
from driftload.sinks.batches import BatchFolder
from driftload.sources.replay import Replay

logger = logging.getLogger(__name__)

MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
# Represents MAX_TIMESTAMP in a stream: far enough past the year 9999 that every window ends before it.
MAX_EPOCH_SECONDS = 1 << 42
TRIGGER_SECONDS = 1
# Marker column that is true for data rows and null for heartbeats.
IS_ROW = "is_row"

_DRAINED = "drained"
_REPORT_SECONDS = 10
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_PLAIN_FILE_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
# Use RocksDB because the state of open windows may exceed an executor's heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A local disk already has atomic renames and checksums. The defaults spawn a dozen processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": _PLAIN_FILE_MANAGER,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamControl:
    """Manages the state a streaming job persists across restarts: its checkpoint, job id and heartbeats.

    The watermark only advances when rows arrive, so the last window of an idle feed stays open. It can
    be closed through a side stream of heartbeats (ticks), which carry only a timestamp.
    """

    def __init__(self, root: Location):
        self._root = root
        self._ticks = root / "ticks"
        self._reported_batch = -1
        # Spark counts late rows after aggregation, so this counts groups rather than input rows.
        self.dropped_as_late = 0

    @cached_property
    def job_id(self) -> str:
        """The id included in every batch name. A new checkpoint restarts batch ids at 0 under a new job id."""
        return BatchFolder(self._root).remember(
            "identity", {"id": uuid.uuid4().hex[:12]}
        )["id"]

    def with_ticks(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Union ``rows`` with the heartbeats, which are null in every column except ``time_col``."""
        self._ticks.make_folder()
        heartbeats_df = rows.sparkSession.readStream.schema("epoch BIGINT").json(
            self._ticks.path, recursiveFileLookup=True
        )
        return _union_with_ticks(
            rows, heartbeats_df.selectExpr(f"timestamp_seconds(epoch) AS {time_col}")
        )

    def tick(self, until: datetime) -> None:
        """Emit a heartbeat so that the next micro-batch closes the windows that end by ``until``.

        Passing :data:`MAX_TIMESTAMP` drains the job.
        """
        epoch = MAX_EPOCH_SECONDS if until == MAX_TIMESTAMP else int(until.timestamp())
        staging_dir = StagingDirectory(self._ticks)
        (staging_dir / "tick.json").write_text(json.dumps({"epoch": epoch}))
        staging_dir.publish(f"until-{epoch}")

    def is_draining(self) -> bool:
        """Return whether a drain was requested. Draining closes all windows, so any new message would be late."""
        return (self._ticks / f"until-{MAX_EPOCH_SECONDS}").exists()

    def is_drained(self) -> bool:
        """Return whether the drain has finished closing all windows."""
        return _DRAINED in BatchFolder(self._root)

    @contextmanager
    def running(
        self, writer: DataStreamWriter, **trigger_options
    ) -> Iterator[StreamingQuery]:
        """Run the query from its checkpoint until the context exits. Session settings override the job's defaults."""
        with default_settings(self._root.spark, self._settings()):
            query = (
                writer.option("checkpointLocation", (self._root / "checkpoint").path)
                .trigger(**trigger_options)
                .start()
            )
        try:
            yield query
        finally:
            query.stop()
            self._report(query)

    def run(
        self, writer: DataStreamWriter, trigger_seconds: int = TRIGGER_SECONDS
    ) -> None:
        """Run until stopped."""
        self._wait_for(writer, processingTime=f"{trigger_seconds} seconds")

    def catch_up(
        self, writer: DataStreamWriter, close_until: datetime | None = None
    ) -> None:
        """Process all available data, close the windows that end by ``close_until``, and stop.

        The windows close with the first new micro-batch, so the backlog of a rate-limited source must
        be processed beforehand.
        """
        if close_until is not None:
            self.tick(close_until)
        self._wait_for(writer, availableNow=True)
        if close_until == MAX_TIMESTAMP:
            BatchFolder(self._root).write(_DRAINED)

    def play(self, writer: DataStreamWriter, replay: Replay) -> None:
        """Process each replay step in a separate run that resumes from the checkpoint."""
        for _ in replay.steps():
            self.catch_up(writer)

    def play_in_one_run(
        self, writer: DataStreamWriter, replay: Replay, drain: bool = False
    ) -> None:
        """Like :meth:`play`, but keep the query running between steps."""
        with self.running(writer, processingTime="0 seconds") as query:
            for _ in replay.steps():
                query.processAllAvailable()
                self._report(query)
            if drain:
                self.tick(MAX_TIMESTAMP)
                query.processAllAvailable()

    def _wait_for(self, writer: DataStreamWriter, **trigger_options) -> None:
        with self.running(writer, **trigger_options) as query:
            while not query.awaitTermination(_REPORT_SECONDS):
                self._report(query)

    def _report(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId > self._reported_batch:
                logger.warning(
                    "batch %d dropped %d groups of rows that came too late",
                    progress.batchId,
                    num_dropped,
                )
                self._reported_batch = progress.batchId
                self.dropped_as_late += num_dropped

    def _settings(self) -> dict[str, str]:
        spark = self._root.spark
        if not is_local(spark):
            return _CLUSTER_SETTINGS
        shuffle_settings = {
            SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)
        }
        return shuffle_settings | (
            _LOCAL_DISK_SETTINGS if self._root.is_local() else {}
        )


def with_processing_time(rows: DataFrame, time_col: str) -> DataFrame:
    """Add the micro-batch timestamp as ``time_col``, plus one heartbeat per batch so time advances while idle.

    Spark checkpoints this timestamp with the batch's offsets, so a retried batch gets the same value.
    """
    heartbeats_df = rows.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _union_with_ticks(rows, heartbeats_df.select()).withColumn(
        time_col, current_timestamp()
    )


def _union_with_ticks(rows: DataFrame, heartbeats_df: DataFrame) -> DataFrame:
    flagged_df = rows if IS_ROW in rows.columns else rows.withColumn(IS_ROW, lit(True))
    return flagged_df.unionByName(heartbeats_df, allowMissingColumns=True)
