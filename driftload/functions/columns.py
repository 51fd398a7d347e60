"""General helpers for building DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from driftload.functions import sql


def with_costly_column(frame: DataFrame, name: str, value: str) -> DataFrame:
    """Add a column without letting predicate pushdown duplicate its expression.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot
    do so below a generator, so the expression is wrapped in one that yields exactly one row.
    """
    return frame.withColumn(name, expr(f"explode(array({value}))"))


def constant_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame from literals, so that no Python worker is needed."""
    return spark.sql(
        f"SELECT inline({sql.constant(list(rows), f'ARRAY<STRUCT<{schema}>>')})"
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can prune from unions and joins."""
    row_type = f"STRUCT<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def size_or_null(collection: str) -> Column:
    """Return the ``size`` of an array or map, or null for null input, regardless of ANSI mode."""
    return expr(f"bigint(IF({collection} IS NULL, NULL, size({collection})))")
