"""Raw archive sink: writes JSON Lines as ``.json.gz`` files under ``raw/dt=DATE/window=LABEL/``."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from os.path import commonprefix
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    isnotnull,
    octet_length,
    struct,
    to_json,
)

from driftload.files import Location
from driftload.functions import sql
from driftload.functions.times import date_label, file_label, window_start_label
from driftload.functions.verbatim import decode_verbatim
from driftload.operators.latest import PUBLISH_ORDER
from driftload.operators.payloads import verbatim_with_publish_time
from driftload.session import (
    MAX_CONCURRENT_ACTIONS,
    cached,
    run_concurrently,
    max_broadcast_bytes,
    get_shuffle_parallelism,
)

# Gzip is not splittable, so each file must be small enough for a single task to read.
MIN_LINES_PER_FILE = 5_000
MAX_LINES_PER_FILE = 1_000_000
SUFFIX = ".json.gz"

_SPARK_OUTPUT_SUFFIX = ".txt.gz"
_FILES_PER_CORE = 4


@dataclass(frozen=True)
class Supplement:
    """Labels additional records for ``delivered`` windows with ``prefix``, preserving the existing files.

    ``delivered`` returns a DataFrame with ``window_start``. It is only called if the archive may contain such a window.
    """

    prefix: str
    delivered: Callable[[], DataFrame]


def archive_root(output_path: str) -> str:
    return f"{output_path.rstrip('/')}/raw"


def write_lines(
    lines: DataFrame,
    output_path: str,
    partition_cols: Sequence[str],
    order: Sequence[str],
    partition_globs: Iterable[str] | None = None,
) -> list[str]:
    """Write ``line_text`` sorted by ``order``, one file per task and partition, and return archive-relative paths.

    Dynamic partition overwrite makes the write idempotent and leaves other partitions untouched. If given,
    ``partition_globs`` restricts file listing and must cover every partition written. Each file is renamed to
    its final suffix after the write, so readers filtering on that suffix never see a partial file.
    """
    root = Location(lines.sparkSession, archive_root(output_path))
    (
        lines.sortWithinPartitions(*partition_cols, *order)
        .select(*partition_cols, "line_text")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_LINES_PER_FILE)
        .partitionBy(*partition_cols)
        .text(root.path, compression="gzip")
    )
    patterns = (
        ["/".join(f"{column}=*" for column in partition_cols)]
        if partition_globs is None
        else partition_globs
    )
    files = [
        file
        for pattern in patterns
        for file in root.glob(f"{pattern}/*{_SPARK_OUTPUT_SUFFIX}")
    ]
    # Object stores implement renames as copies, so run them concurrently.
    chunks = (
        files[offset::MAX_CONCURRENT_ACTIONS]
        for offset in range(min(len(files), MAX_CONCURRENT_ACTIONS))
    )
    run_concurrently(
        root.spark, *(partial(_rename_to_final_suffix, root, chunk) for chunk in chunks)
    )
    return [*map(_final_name, files)]


def _rename_to_final_suffix(root: Location, files: Iterable[str]) -> None:
    for file in files:
        (root / file).move_to(root / _final_name(file))


def _final_name(file: str) -> str:
    return file.removesuffix(_SPARK_OUTPUT_SUFFIX) + SUFFIX


def write_windows(
    deduplicated: DataFrame,
    output_path: str,
    prefix: str,
    seconds: int,
    supplement: Supplement | None = None,
) -> list[str]:
    """Archive complete windows of deduplicated records and return the paths of the files written.

    The input is read twice and should be cached. Each line includes all top-level keys in its window, with nulls
    for missing keys. Records are shuffled only once, to split each window into tasks and files based on its size.
    """
    payload_cols = verbatim_with_publish_time().alias("record"), isnotnull(
        "verbatim"
    ).alias("is_verbatim")
    records = deduplicated.select(
        "window_start", "id_key", *PUBLISH_ORDER, *payload_cols
    )
    with cached(
        _window_layouts(records).select("*", date_label(), file_label(prefix, seconds))
    ) as layouts:
        label_range = F.min("file_label").alias("first"), F.max("file_label").alias(
            "last"
        )
        start_range = array(
            F.min(window_start_label()), F.max(window_start_label())
        ).alias("starts")
        layout_bytes = F.sum(octet_length(to_json(struct(*layouts.columns)))).alias(
            "layout_bytes"
        )
        days = (
            layouts.groupBy("dt")
            .agg(F.sum("lines").alias("lines"), layout_bytes, *label_range, start_range)
            .collect()
        )
        root = Location(deduplicated.sparkSession, archive_root(output_path))
        if supplement and any(_has_archived_window(root, day) for day in days):
            supplement_label = file_label(supplement.prefix, seconds).alias("other")
            label_overrides = (
                supplement.delivered()
                .select("window_start", supplement_label)
                .distinct()
            )
            layouts = layouts.join(label_overrides, "window_start", "left")
            layouts = layouts.withColumn("file_label", coalesce("other", "file_label"))
        lines = _padded_lines(
            records,
            layouts,
            sum(day.lines for day in days),
            sum(day.layout_bytes for day in days),
        )
        return write_lines(
            lines,
            output_path,
            ("dt", "window"),
            PUBLISH_ORDER,
            [*map(_window_folder_glob, days)],
        )


def _window_layouts(records: DataFrame) -> DataFrame:
    """Return each window's top-level keys and line count, derived from the publish time key every record has."""
    return (
        records.selectExpr("window_start", "explode(map_keys(record)) AS key")
        .groupBy("window_start", "key")
        .count()
        .groupBy("window_start")
        .agg(expr("sort_array(collect_list(key)) AS keys"), expr("max(count) AS lines"))
    )


def _window_folder_glob(day: Row) -> str:
    """Build a glob covering the ``day.starts`` range of windows, so a micro-batch avoids listing the whole day."""
    return f"dt={day.dt}/window=*-{quote(commonprefix(day.starts))}*"


def _has_archived_window(root: Location, day: Row) -> bool:
    labels = (
        unquote(path.partition("/window=")[2])
        for path in root.glob(_window_folder_glob(day))
    )
    return any(day.first <= label <= day.last for label in labels)


def _padded_lines(
    records: DataFrame, layouts: DataFrame, line_count: int, layout_bytes: int
) -> DataFrame:
    """Repartition records by output file and serialize them as JSON lines with all keys in their window's layout.

    A JSON line is much smaller than a parsed record, so serialization happens before the shuffle if the layouts fit
    the broadcast threshold. Otherwise the parsed records are shuffled and the layout is replicated for each file.
    """
    spark = records.sparkSession
    target_lines = line_count // (
        spark.sparkContext.defaultParallelism * _FILES_PER_CORE
    )
    lines_per_file = min(max(target_lines, MIN_LINES_PER_FILE), MAX_LINES_PER_FILE)
    layouts = layouts.withColumn("files", ceil(col("lines") / lines_per_file))
    salt = "pmod(xxhash64(id_key), nvl(files, 1)) AS file"
    columns = (
        "dt",
        "file_label AS window",
        *PUBLISH_ORDER,
        f"{_padded_text()} AS line_text",
    )
    if layout_bytes <= max_broadcast_bytes(spark):
        lines = records.join(broadcast(layouts), "window_start").selectExpr(
            "window_start", salt, *columns
        )
        # Lines compress so well that sizing partitions by shuffle bytes would give each task too many rows to sort.
        num_partitions = max(
            get_shuffle_parallelism(spark), line_count // lines_per_file
        )
        return lines.repartition(num_partitions, "window_start", "file").drop(
            "window_start", "file"
        )
    # Safe to broadcast: each such window fills a file, so there are at most a few per core or one per million lines.
    large_windows = layouts.where("files > 1").select("window_start", "files")
    salted = records.join(broadcast(large_windows), "window_start", "left").selectExpr(
        "* EXCEPT (id_key, files)", salt
    )
    file_layouts = layouts.selectExpr(
        "window_start",
        "dt",
        "file_label",
        "keys",
        "explode(sequence(0L, files - 1)) AS file",
    )
    return (
        salted.repartition("window_start", "file")
        .join(file_layouts.hint("shuffle_hash"), ["window_start", "file"])
        .selectExpr(*columns)
    )


def _padded_text() -> str:
    """Build a SQL expression that serializes a record to JSON, filling missing ``keys`` with nulls."""
    nulls = "map_from_arrays(absent, array_repeat(CAST(NULL AS VARIANT), size(absent)))"
    line = f"to_json(map_concat(record, {sql.let('absent', 'array_except(keys, map_keys(record))', nulls)}))"
    return sql.let("line", line, f"IF(is_verbatim, {decode_verbatim('line')}, line)")
