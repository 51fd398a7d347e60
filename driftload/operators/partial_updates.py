"""Field-level deduplication for publishers that send partial updates instead of full records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, xxhash64

from driftload.operators.latest import PUBLISH_ORDER, WINDOW_GROUP, keep_latest_per_key
from driftload.operators.payloads import PUBLISH_TIME_FIELD

# SQL for a record's non-null top-level fields, excluding the one overwritten with the publish time.
NON_NULL_FIELDS = f"map_filter(record, (key, value) -> key != '{PUBLISH_TIME_FIELD}' AND NOT is_variant_null(value))"


def get_last_non_null_values(
    grouped_df: DataFrame, with_values: bool = True
) -> DataFrame:
    """Return the latest non-null ``value`` per window group and top-level ``key``.

    ``inherited`` is true if the field is null or absent in the group's latest record.
    """
    # Spark keeps one row per key in each task before the shuffle. The leading hash makes that sort cheap.
    latest_first = Window.partitionBy(
        xxhash64(*WINDOW_GROUP, "key"), *WINDOW_GROUP, "key"
    ).orderBy(desc("sent"))
    return (
        _explode_non_null_fields(grouped_df, with_values)
        .withColumn("place", row_number().over(latest_first))
        .where("place = 1")
        .withColumn("group_hash", xxhash64(*WINDOW_GROUP))
        .withColumn(
            "inherited",
            col("sent")
            < F.max("sent").over(Window.partitionBy("group_hash", *WINDOW_GROUP)),
        )
        .where("key IS NOT NULL")
    )


def _explode_non_null_fields(grouped_df: DataFrame, with_values: bool) -> DataFrame:
    """Return one row per ``key`` with a non-null value, plus a row with a null key for the record itself."""
    versions = grouped_df.selectExpr(
        *WINDOW_GROUP,
        f"struct({', '.join(PUBLISH_ORDER)}) AS sent",
        f"{NON_NULL_FIELDS} AS filled",
    )
    values_sql = "map_values(filled)" if with_values else "array()"
    key_values_df = versions.selectExpr(
        "* EXCEPT (filled)", "map_keys(filled) AS keys", f"{values_sql} AS values"
    )
    # Among records with the same non-null fields, only the latest can affect the result.
    return keep_latest_per_key(
        key_values_df, (*WINDOW_GROUP, "keys"), ["sent"]
    ).selectExpr(
        *WINDOW_GROUP,
        "sent",
        "inline(arrays_zip(array_append(keys, string(NULL)), values)) AS (key, value)",
    )


def merge_fields(grouped_df: DataFrame) -> DataFrame:
    """Merge each window group into one ``record`` using the latest non-null value of each key."""
    merged_df = (
        get_last_non_null_values(grouped_df)
        .groupBy("group_hash", *WINDOW_GROUP)
        .agg(
            expr("map_from_entries(collect_list(struct(key, value))) AS record"),
            expr("count(*) AS filled_keys"),
            expr("count_if(inherited) AS inherited_keys"),
        )
    )
    return merged_df.drop("group_hash")
