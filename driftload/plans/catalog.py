"""Discover the named queries and load the reference SQL that some of them are tested against."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from driftload.plans import (
    audits,
    drills,
    realtime_loads,
    records,
    schemas,
    streams,
    upkeep,
    windowed_loads,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    windowed_loads,
    realtime_loads,
    drills,
    records,
    schemas,
    upkeep,
    streams,
    audits,
)


def named_queries() -> dict[str, Query]:
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def duckdb_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the dataset's tables, or ``None`` if it has none.

    Each ``{part}`` placeholder is replaced with the contents of ``shared/part.sql``.
    """
    sql_file = files(__package__) / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: duckdb_sql(f"shared/{match[1]}"),
        sql_file.read_text(),
    )
