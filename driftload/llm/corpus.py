"""Helpers for document DataFrames, which have at least the columns ``doc_id`` and ``text``."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from driftload.session import (
    MAX_BROADCAST_ROWS,
    broadcast_up_to,
    materialize,
    new_scratch_path,
)


def valid_text() -> Column:
    """Sanitize ``text`` for Python, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return expr("make_valid_utf8(coalesce(text, ''))").alias("text")


def texts(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(col("doc_id").cast("bigint"), valid_text())


def document_key() -> Column:
    """Return ``doc_id``, falling back to a text hash offset by 2^62 so that rows without an id sort last."""
    return expr(
        f"coalesce(bigint(doc_id), shiftrightunsigned(xxhash64(text), 2) + {1 << 62})"
    )


def filter_by_doc_ids(documents_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    return documents_df.join(
        broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame of a few numeric columns if it is within the row limit; otherwise joins shuffle."""
    return broadcast_up_to(df, MAX_BROADCAST_ROWS)


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``limit`` documents, sampled by a hash of their id.

    ``labels_df`` has ``doc_id`` and ``label``; labels other than 0 or 1 are ignored. Duplicate ids
    are resolved by taking the maximum label and the minimum text.
    """
    valid_labels_df = labels_df.select("doc_id", col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    labelled_df = texts(documents_df).join(broadcast(sampled_df), "doc_id")
    return labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` as compressed Parquet in the shared scratch directory and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_global_row_index(documents_df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index ordered by Parquet file path and row position, computed from per-file row counts.

    Input that was not read directly from Parquet is checkpointed to Parquet first.
    """
    try:
        rows_df = _with_file_metadata(documents_df)
    except AnalysisException:
        rows_df = _with_file_metadata(stored(documents_df, "ordered"))
    row_counts_df = rows_df.groupBy("file").agg((F.max("place") + 1).alias("size"))
    file_offset = F.sum("size").over(Window.orderBy("file")) - col("size")
    offsets_df = materialize(
        row_counts_df.select(
            xxhash64("file").alias("file"), file_offset.alias("before")
        )
    )
    joined_df = rows_df.withColumn("file", xxhash64("file")).join(
        broadcast_if_small(offsets_df), "file"
    )
    return unpack_row_struct(joined_df, **{name: col("before") + col("place")})


def _with_file_metadata(documents_df: DataFrame) -> DataFrame:
    metadata = documents_df.metadataColumn("_metadata")
    return documents_df.select(
        struct("*").alias("row"),
        metadata.file_path.alias("file"),
        metadata.row_index.alias("place"),
    )


def unpack_row_struct(rows_df: DataFrame, **added: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, plus ``added`` columns that replace any of the same name.

    Operators keep the caller's columns in this struct to avoid name collisions with intermediate columns.
    """
    row = col("row")
    for name, value in added.items():
        row = row.withField(name, value)
    return rows_df.select(row.alias("row")).select("row.*")
