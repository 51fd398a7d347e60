"""Spark session setup, shared scratch space, checkpointing and caching."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8
# Corresponds to a hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 2_000_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a Spark session, or apply ``settings`` to the active one."""
    builder = SparkSession.builder
    if SparkSession.getActiveSession() is None:
        builder = builder.appName("driftload").config(map=DEFAULT_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _settings_lock:
        missing_settings = {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        }
        try:
            for name, value in missing_settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the partition count for splitting large groups: the shuffle partition count, at least one per core."""
    # Spark's default is too high for local mode, while a cluster may still be waiting for most of its cores.
    partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial_partitions or partitions or 0),
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running locally."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="driftload-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so the result survives executor loss."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def max_broadcast_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``, which is negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def broadcast_up_to(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow numeric DataFrame if it has at most ``limit`` rows. Triggers a count."""
    return df.hint("broadcast") if df.count() <= limit else df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly; otherwise concurrent actions would each compute it on different executors.
    Parsed records are many times larger than the input Spark used to size their partitions, so blocks are stored
    serialized. PySpark compresses them unless ``spark.rdd.compress`` is disabled.
    """
    # Without this, AQE cannot coalesce a cached shuffle's small partitions, which leads to small output files.
    with default_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frame.select().write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
