"""Tests for replaying stored, time-ordered rows as a stream."""

import pytest
from pyspark.sql.functions import spark_partition_id

from driftload.sources.replay import Replay, steps_by_quantile, steps_by_interval
from driftload.streaming.control import StreamControl
from tests.support import collect_tuples

STEP_ROWS = 40_000


@pytest.fixture
def rows(spark):
    """Return a single-partition DataFrame holding two replay steps of about 5 MB each."""
    range_df = spark.range(2 * STEP_ROWS, numPartitions=1)
    return range_df.selectExpr(
        "timestamp_seconds(id) AS time", "sha2(string(id), 512) AS data"
    )


@pytest.fixture
def rows_by_task(rows, folder, settings):
    """Return a function that replays the rows in the given steps and lists each micro-batch's row counts per task."""
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    batch_counts = []

    def record_partition_counts(batch_df, _):
        batch_counts.append(
            [
                n
                for _, n in collect_tuples(
                    batch_df.groupBy(spark_partition_id()).count()
                )
            ]
        )

    def run_replay(step):
        replay = Replay.in_steps(rows, step, folder / "replay")
        StreamControl(folder / "job").play_in_one_run(
            replay.stream().writeStream.foreachBatch(record_partition_counts), replay
        )
        return batch_counts

    return run_replay


def test_interval_step_written_by_one_task_is_read_by_multiple_tasks(rows_by_task):
    batch_counts = rows_by_task(steps_by_interval(STEP_ROWS, "time"))
    assert [*map(sum, batch_counts)] == [STEP_ROWS, STEP_ROWS]
    assert max(map(max, batch_counts)) < 0.7 * STEP_ROWS


def test_quantile_step_is_read_by_multiple_tasks(rows, rows_by_task):
    batch_counts = rows_by_task(steps_by_quantile(rows, "time", [1 / 2]))
    assert len(batch_counts) == 2 and sum(map(sum, batch_counts)) == 2 * STEP_ROWS
    assert max(map(max, batch_counts)) < 0.7 * STEP_ROWS
