"""Readers for the raw archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, regexp_extract

from driftload.files import Location
from driftload.functions.columns import empty_frame
from driftload.functions.json_values import RECORD_TYPE, string_at
from driftload.operators.latest import ID_FIELD
from driftload.operators.payloads import PUBLISH_TIME_FIELD, parse_texts
from driftload.sinks.archive import SUFFIX, archive_root

# The composite key that identifies a record version, in both the archive and the table.
RECORD_KEY = ("id", "publish_time")

UNREADABLE = "unreadable"
UNIDENTIFIED = "unidentified"

_IS_IDENTIFIED = "id IS NOT NULL AND publish_time IS NOT NULL"


def read_archive(
    spark: SparkSession,
    output_path: str,
    partition_cols: Sequence[str] = ("dt", "window"),
) -> DataFrame:
    """Read each line's ``text`` and partition columns. Filters on those columns use partition pruning."""
    root = archive_root(output_path)
    schema = ", ".join(f"`{name}` STRING" for name in ("text", *partition_cols))
    if not Location(spark, root).glob("dt=*"):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).text(
        root, lineSep="\n", pathGlobFilter=f"*{SUFFIX}"
    )


def read_numbered_lines(
    spark: SparkSession, output_path: str, days: str = "*"
) -> DataFrame:
    """Read each line's ``file_path`` (relative to ``output_path``), 1-based ``line_no`` and ``text``.

    Only the date partitions that match the glob pattern ``days`` are listed and read.
    """
    root = Location(spark, archive_root(output_path))
    partition_paths = [(root / name).path for name in root.glob(f"dt={days}")]
    if not partition_paths:
        return empty_frame(spark, "file_path STRING, line_no BIGINT, text STRING")
    # Gzip is not splittable: one task reads each file sequentially, so the generated ids follow line order.
    lines_df = spark.read.text(
        partition_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        regexp_extract("_metadata.file_path", "^.*/(raw/dt=.*)", 1).alias("url"),
        monotonically_increasing_id().alias("place"),
        "value",
    )
    return lines_df.selectExpr(
        "url_decode(replace(url, '+', '%2B')) AS file_path",
        "bigint(row_number() OVER (PARTITION BY url ORDER BY place)) AS line_no",
        "value AS text",
    )


def identify_lines(
    lines_df: DataFrame, record_type: str = RECORD_TYPE, id_field: str = ID_FIELD
) -> DataFrame:
    """Add each line's parsed ``record``, ``id`` and ``publish_time``, and a rejection ``reason`` if it is invalid."""
    parsed_df = parse_texts(lines_df, record_type).select(
        "*", string_at(id_field).alias("id"), string_at(PUBLISH_TIME_FIELD)
    )
    reason_expr = f"CASE WHEN record IS NULL THEN '{UNREADABLE}' WHEN NOT ({_IS_IDENTIFIED}) THEN '{UNIDENTIFIED}' END"
    return parsed_df.withColumn("reason", expr(reason_expr))


def filter_valid_lines(
    lines_df: DataFrame, record_type: str = RECORD_TYPE, id_field: str = ID_FIELD
) -> DataFrame:
    """Return the lines that hold a single JSON object whose id and publish time are strings."""
    return (
        identify_lines(lines_df, record_type, id_field)
        .where(_IS_IDENTIFIED)
        .drop("reason")
    )
