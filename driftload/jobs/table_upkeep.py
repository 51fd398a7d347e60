"""Correcting and reshaping loaded tables."""

from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, lit
from pyspark.sql.types import DataType

from driftload.functions import sql
from driftload.functions.json_values import string_at
from driftload.functions.times import stamp_hour
from driftload.functions.typed_values import rewrite_scalars, scalar_count
from driftload.operators.conform import coerce, conform
from driftload.operators.findings import inspect
from driftload.operators.fit import fitting, judge_against, rejected
from driftload.operators.inference import merged_type
from driftload.operators.latest import ID_FIELD, keep_last
from driftload.schema import (
    FLOAT,
    INTEGER,
    SCALAR_COLUMNS,
    SCALARS,
    STRING,
    Growth,
    TableSchema,
)
from driftload.session import cached
from driftload.sinks.batches import BatchFolder
from driftload.sinks.table import QUARANTINE, ROWS, Snapshot, Table

REMOVALS = "id STRING, publish_time STRING, removed_rows BIGINT"
RELOAD = "reload"
# Compaction leaves a load alone if its files are this large on average.
SMALL_FILE_BYTES = 8 << 20


def remove_doubles(rows: DataFrame, output: BatchFolder, name: str) -> None:
    """Keep one row per ``id`` and hour: the last by ``publish_time``, then by ``status``.

    Writes the datasets ``rows``, with unchanged columns, and ``removals``, which tells how many rows
    gave way to a kept one.
    """
    hourly = rows.withColumn("_hour", stamp_hour("publish_time"))
    with cached(
        keep_last(hourly, ("id", "_hour"), ("publish_time", "status"), "_copies")
    ) as kept:
        removals = kept.where("_copies > 1").selectExpr(
            "id", "publish_time", "_copies - 1 AS removed_rows"
        )
        output.write(name, {"rows": kept.select(*rows.columns), "removals": removals})


def retry_quarantine(table: Table, with_coercion: bool = False) -> None:
    """Move the quarantined records that fit the schema by now into the table, whose rows are not rewritten.

    ``with_coercion`` also takes those that fit once quotes are added or removed; see
    :func:`driftload.operators.conform.coerce`. The others stay as they were sent. Loaders may keep running.
    """
    seen = table.snapshot()
    _reload(
        seen,
        coerce(seen.quarantine(), seen.schema) if with_coercion else seen.quarantine(),
        seen.schema,
    )


def widen_and_reload(table: Table) -> dict[str, str]:
    """Turn the INTEGER fields in which quarantined records hold fractions into FLOAT, and give the new types.

    The table is rewritten and its quarantine tried again. Its loaders must be stopped meanwhile.
    """
    seen = table.snapshot()
    fractions = _refused_values(seen, INTEGER).where(f"type = '{FLOAT}'")
    new_types = {
        row.path: FLOAT for row in fractions.select("path").distinct().collect()
    }
    _reload(seen, seen.quarantine(), seen.schema.retyped(new_types))
    return new_types


def type_empty_columns(table: Table) -> dict[str, str]:
    """Give STRING fields without any value the type that their quarantined values share.

    A field that starts out as null is added as STRING, and then refuses the numbers or booleans that it
    was meant for. Otherwise like :func:`widen_and_reload`.
    """
    seen = table.snapshot()
    refused = _refused_values(seen, STRING).groupBy("path").agg(merged_type())
    wanted = dict(refused.where(sql.is_one_of("field_type", SCALARS)).collect())
    counts = (
        F.sum(scalar_count("row", seen.schema.leading_to(path).struct_type()))
        for path in wanted
    )
    held = seen.rows().agg(*counts).first() if wanted else ()
    new_types = {
        path: wanted[path]
        for path, count in zip(wanted, held, strict=True)
        if not count
    }
    _reload(seen, seen.quarantine(), seen.schema.retyped(new_types))
    return new_types


def _refused_values(seen: Snapshot, field_type: str) -> DataFrame:
    """The ``path`` and ``type`` of the quarantined values that fields of this type do not take."""
    findings = inspect(seen.quarantine(), seen.schema).selectExpr("inline(findings)")
    return findings.where(sql.is_one_of("path", seen.schema.paths(field_type)))


def _reload(seen: Snapshot, quarantine: DataFrame, schema: TableSchema) -> None:
    """Put the table under ``schema`` and load what then fits. With nothing to retype or load, nothing is written."""
    # Only a fault in a field can be cured. A row that was set aside for another reason keeps that reason.
    retried = quarantine.withColumn(
        "reason", expr("IF(field_path IS NULL, reason, NULL)")
    )
    with cached(judge_against(retried, schema).drop("findings")) as judged:
        reloaded = conform(fitting(judged), Growth(schema)).withColumn(
            "route", lit(RELOAD)
        )
        if schema != seen.schema:
            old = _converted_rows(seen, schema)
            seen.table.rewrite(
                seen, schema, old.union(reloaded.select(*old.columns)), rejected(judged)
            )
        elif not fitting(judged).isEmpty():
            seen.table.rewrite(
                seen,
                schema,
                reloaded,
                rejected(judged),
                keep={ROWS: seen.live_loads(ROWS)},
            )


def _converted_rows(seen: Snapshot, schema: TableSchema) -> DataFrame:
    def converted(value: str, path: str, stored: DataType) -> str:
        wanted = SCALAR_COLUMNS.get(schema.types[path], stored)
        return (
            value if wanted == stored else f"CAST({value} AS {wanted.simpleString()})"
        )

    return seen.rows().withColumn(
        "row", rewrite_scalars("row", seen.schema.struct_type(), converted)
    )


def remove_rows(
    seen: Snapshot,
    unwanted: DataFrame,
    keys: Mapping[str, dict[str, Column]] | None = None,
) -> None:
    """Take the rows and quarantined records that equal one of ``unwanted`` in its columns out of the table.

    ``keys`` gives, by dataset, those of the columns that it lacks. Only the loads that hold such
    rows are rewritten, and nothing is if there are none. Loaders may keep running.
    """
    left, keep, is_changed = {}, {}, False
    for dataset, read in {ROWS: seen.rows, QUARANTINE: seen.quarantine}.items():
        added = keys[dataset] if keys else {}
        found = (
            read()
            .withColumns(added)
            .select(*unwanted.columns, input_file_name().alias("file"))
        )
        files = (
            found.join(unwanted, unwanted.columns, "left_semi")
            .select("file")
            .distinct()
            .collect()
        )
        paths = {unquote(urlsplit(row.file).path) for row in files}
        paths |= {path.rpartition("/")[0] for path in paths}
        live = seen.live_loads(dataset)
        touched = [
            load
            for load in live
            if urlsplit(seen.folder(load, dataset).absolute()).path in paths
        ]
        left[dataset] = (
            read(touched)
            .withColumns(added)
            .join(unwanted, unwanted.columns, "left_anti")
        )
        keep[dataset], is_changed = sorted(
            set(live).difference(touched)
        ), is_changed or bool(touched)
    if is_changed:
        seen.table.rewrite(seen, seen.schema, left[ROWS], left[QUARANTINE], keep)


def remove_ids(table: Table, ids: DataFrame, id_field: str = ID_FIELD) -> None:
    """Take every row and quarantined record whose id is in the column ``id`` out of the table.

    They are erased once the snapshot's ``superseded_folders`` are removed.
    """
    seen = table.snapshot()
    keys = {
        ROWS: {"id": seen.field(id_field, STRING)},
        QUARANTINE: {"id": string_at(id_field)},
    }
    remove_rows(seen, ids.select("id"), keys)


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Merge the loads that left small files; those with large ones are not read. Loaders may keep running.

    The rows of a window are put together, so that a filter on time can skip most of the new files' pages.
    """
    seen, merge, keep = table.snapshot(), {}, {}
    for dataset in (ROWS, QUARANTINE):
        live = seen.live_loads(dataset)
        merge[dataset] = [
            load
            for load in live
            if seen.folder(load, dataset).mean_file_bytes() < small_file_bytes
        ]
        keep[dataset] = sorted(set(live).difference(merge[dataset]))
    if any(len(loads) > 1 for loads in merge.values()):
        rows = (
            seen.rows(merge[ROWS])
            .hint("rebalance", "window_start")
            .sortWithinPartitions("window_start")
        )
        table.rewrite(
            seen,
            seen.schema,
            rows,
            seen.quarantine(merge[QUARANTINE]).hint("rebalance"),
            keep,
        )
