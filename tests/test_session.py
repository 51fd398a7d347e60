"""Tests for shared scratch storage and job-level Spark configuration defaults."""

from unittest.mock import Mock

import pytest

from driftload import session
from driftload.streaming import control
from driftload.streaming.windowed import window_counts
from tests.support import message


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "test").startswith(
        spark.conf.get(session.CHECKPOINT_DIR)
    )


def test_job_defaults_are_temporary_and_do_not_override_session_config(spark):
    with session.default_settings(
        spark, {session.SHUFFLE_PARTITIONS: "99", "spark.example.size": "1"}
    ):
        assert (
            spark.conf.get(session.SHUFFLE_PARTITIONS) != "99"
            and spark.conf.get("spark.example.size") == "1"
        )
    assert spark.conf.get("spark.example.size", None) is None


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.checkpoint_root(cluster_session)


def test_shuffle_parallelism_stays_high_on_cluster_with_few_initial_cores(
    spark, settings, monkeypatch
):
    settings({session.SHUFFLE_PARTITIONS: "7"})
    assert session.get_shuffle_parallelism(spark) == 7
    spark.conf.unset(session.SHUFFLE_PARTITIONS)
    assert (
        session.get_shuffle_parallelism(spark) == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(session, "is_local", lambda _: False)
    assert session.get_shuffle_parallelism(spark) == 200


def test_window_state_is_stored_off_heap_on_cluster(
    inbox, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(control, "is_local", lambda _: False)
    counts_df = window_counts(inbox.send(message(1, 0, "[]")).stream(), 60)
    control.StreamControl(folder / "job").catch_up(counts_df.writeStream.format("noop"))
    assert list((tmp_path / "job/checkpoint/state").rglob("*.changelog"))
