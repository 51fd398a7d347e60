"""Archive inventory and reconciliation against the table loaded from the same windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, replace

from driftload.functions.json_values import string_at
from driftload.functions.times import timestamp_hour_prefix, parse_timestamp
from driftload.operators.latest import ID_FIELD
from driftload.operators.payloads import PUBLISH_TIME_FIELD, projected_record_type
from driftload.sources.archive import RECORD_KEY, identify_lines, filter_valid_lines

_WINDOW_BOUND_PATTERN = r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)"


def build_archive_inventory(lines: DataFrame) -> DataFrame:
    """Count files, bytes and total, invalid and misfiled lines for each window parsed from the archive paths.

    Files with no window in their path are grouped under null bounds.
    """
    path = replace("file_path", lit("%3A"), lit(":"))
    start, end = (
        nullif(
            regexp_extract(
                path, f"{_WINDOW_BOUND_PATTERN}-{_WINDOW_BOUND_PATTERN}", group
            ),
            lit(""),
        )
        for group in (1, 2)
    )
    publish_time = parse_timestamp("publish_time")
    is_in_window = f"{publish_time} >= try_to_timestamp(window_start) AND {publish_time} < try_to_timestamp(window_end)"
    return (
        identify_lines(lines, projected_record_type(ID_FIELD, PUBLISH_TIME_FIELD))
        .withColumns({"window_start": start, "window_end": end})
        .groupBy("window_start", "window_end")
        .agg(
            expr("count(DISTINCT file_path) AS file_count"),
            expr("count(*) AS line_count"),
            expr("nvl(sum(octet_length(text)), 0) AS byte_count"),
            expr("count(reason) AS unusable_lines"),
            expr(
                f"count_if(reason IS NULL AND ({is_in_window}) IS NOT TRUE) AS misfiled_lines"
            ),
        )
    )


def reconcile(archive_lines: DataFrame, table_df: DataFrame) -> DataFrame:
    """Count, per hour, records that are missing from either side, duplicated in the table or differ in status.

    Uses a union and aggregation instead of a join, so duplicate records do not cause row fan-out.
    """
    valid_lines = filter_valid_lines(
        archive_lines, projected_record_type(ID_FIELD, PUBLISH_TIME_FIELD, "status")
    )
    archive_df = valid_lines.select(*RECORD_KEY, string_at("status"), lit(True))
    combined_df = archive_df.union(
        table_df.select(*RECORD_KEY, "status", lit(False))
    ).toDF(*RECORD_KEY, "status", "archived")
    return (
        combined_df.groupBy(*RECORD_KEY, "status")
        .agg(
            expr("count_if(archived) AS lines"), expr("count_if(NOT archived) AS loads")
        )
        .groupBy(*RECORD_KEY)
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(loads) AS loads"),
            expr("bool_or(lines = 0 OR loads = 0) AS has_lone_status"),
        )
        .groupBy(timestamp_hour_prefix("publish_time").alias("window_hour"))
        .agg(
            expr("sum(lines) AS archive_rows"),
            expr("sum(loads) AS table_rows"),
            expr("count_if(loads = 0) AS only_in_archive"),
            expr("count_if(lines = 0) AS only_in_table"),
            expr("count_if(loads > 1) AS doubled_in_table"),
            expr(
                "count_if(lines > 0 AND loads > 0 AND has_lone_status) AS status_differs"
            ),
        )
        .withColumn(
            "is_clean",
            expr(
                "only_in_archive + only_in_table + doubled_in_table + status_differs = 0"
            ),
        )
    )
