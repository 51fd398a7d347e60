"""Batch a stream of rejected rows by destination and processing-time window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from driftload.files import Location
from driftload.sinks.batches import BatchFolder
from driftload.streaming.control import StreamControl, with_processing_time
from driftload.streaming.waiting import CLOCK, WaitingRoom

_BATCH_KEYS = ["destination", "window_start"]
_WINDOWED_ROW_SCHEMA = (
    "message_id BIGINT, destination STRING, record STRING, window_start TIMESTAMP"
)
_BATCH_SIZE_SCHEMA = "destination STRING, window_start TIMESTAMP, batch_size BIGINT"


class FailedRowBatcher:
    """Emits each batch once, after its window has ended, even if no more rows arrive."""

    def __init__(self, root: Location, control: StreamControl, seconds: int):
        self._batches = BatchFolder(root)
        self.room = WaitingRoom(self._batches, control, seconds)

    def writer(self, failed_df: DataFrame) -> DataStreamWriter:
        rows_df = failed_df.select("message_id", "destination", "record")
        return with_processing_time(rows_df, CLOCK).writeStream.foreachBatch(
            self._process
        )

    def emitted(self) -> DataFrame:
        """Read the rows of all emitted batches, with ``window_start`` and ``batch_size``."""
        return self._batches.read("rows", _WINDOWED_ROW_SCHEMA).join(
            self._batches.read("sizes", _BATCH_SIZE_SCHEMA), _BATCH_KEYS
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.room.turn(batch_df, batch_id) as plan:
            if plan.arrival:
                self._batches.write(plan.arrival, {"waiting": plan.rows}, plan.note)
            if plan.release:
                ready_df = plan.rows.unionByName(
                    self._batches.read("waiting", _WINDOWED_ROW_SCHEMA, plan.earlier)
                ).where(plan.due)
                sizes_df = ready_df.groupBy(*_BATCH_KEYS).agg(
                    count("*").alias("batch_size")
                )
                self._batches.write(
                    plan.release, {"rows": ready_df, "sizes": sizes_df}, plan.note
                )
