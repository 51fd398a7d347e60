"""Batch and streaming readers for message feeds.

A feed is any Spark source with the columns of :data:`MESSAGE_SCHEMA`; missing columns are read as null.
Kafka records are mapped to this schema.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from driftload.files import Location

MESSAGE_SCHEMA = (
    "message_id BIGINT, publish_time TIMESTAMP, arrival_time TIMESTAMP, ordering_key STRING, data BINARY, "
    "attributes MAP<STRING, STRING>"
)
KAFKA = "kafka"
PARQUET = "parquet"

# Spark's minimum file split size.
_SPLIT_BYTES = 4 << 20
# The largest expected Parquet row group. Each row group is read by a single task.
_ROW_GROUP_BYTES = 256 << 20
_OFFSET_BITS = 48


def repartition_if_small(
    rows: DataFrame, source: Location, num_batches: int = 1, file_format: str = PARQUET
) -> DataFrame:
    """Repartition a source that would leave cores idle, since parsing costs far more than reading.

    ``num_batches`` is the number of batches in which the source will be processed.
    """
    if not source.exists():
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = source.total_bytes()
    if size_bytes < num_cores * num_batches * _SPLIT_BYTES:
        return rows.repartition(num_cores)
    if file_format == PARQUET and size_bytes < num_cores * _ROW_GROUP_BYTES:
        scan_df = (
            source.spark.read.schema(rows.schema).parquet(source.path)
            if rows.isStreaming
            else rows
        )
        # No data columns are selected, so this reads only the Parquet footers.
        non_empty_partitions = scan_df.select(spark_partition_id()).distinct().count()
        return (
            rows.repartition(num_cores)
            if 2 * non_empty_partitions <= num_cores
            else rows
        )
    return rows


def stream_files(
    reader: DataStreamReader, source: Location, file_format: str = PARQUET
) -> DataFrame:
    """Stream a single file, or a directory recursively."""
    if source.is_folder():
        return reader.load(source.path, file_format, recursiveFileLookup=True)
    # The file stream source requires a directory or a glob, so convert a single file's path to a glob.
    glob_pattern = re.sub(r"(.)\Z", r"[\1]", source.path)
    return repartition_if_small(
        reader.load(glob_pattern, file_format), source, file_format=file_format
    )


def kafka_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages: the id combines partition and offset, and headers become attributes."""
    # Kafka allows duplicate header keys; keep the last occurrence.
    is_last_occurrence = (
        "place = size(headers) - array_position(reverse(headers.key), header.key)"
    )
    return kafka_df.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id",
        "timestamp AS publish_time",
        "current_timestamp() AS arrival_time",
        "string(key) AS ordering_key",
        "value AS data",
        f"CAST(map_from_entries(filter(headers, (header, place) -> {is_last_occurrence})) AS MAP<STRING, STRING>) AS attributes",
    )


@dataclass(frozen=True)
class Feed:
    """A message feed. ``source`` is a file, directory or Kafka topic; ``options`` are passed to Spark's reader."""

    source: str
    format: str = PARQUET
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_throttled(self) -> bool:
        """Whether a rate limit such as ``maxFilesPerTrigger`` can defer part of a backlog to later micro-batches."""
        return any(name.lower().endswith("pertrigger") for name in self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if self.format == KAFKA:
            return kafka_to_messages(
                reader.load(subscribe=self.source, includeHeaders=True)
            )
        messages_df = reader.schema(MESSAGE_SCHEMA).load(self.source)
        return repartition_if_small(
            messages_df, Location(spark, self.source), file_format=self.format
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.format == KAFKA:
            return kafka_to_messages(
                reader.load(subscribe=self.source, includeHeaders=True)
            )
        return stream_files(
            reader.schema(MESSAGE_SCHEMA), Location(spark, self.source), self.format
        )
