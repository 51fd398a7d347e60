"""Test the corpus and batching utilities shared by the operators."""

import pyarrow as pa
import pytest

from driftload.llm import batches, corpus
from tests.llm.support import create_documents_df, create_df
from tests.support import assert_rows, collect_tuples


def test_split_batches_limits_chunk_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 10)
    texts = ["abc"] * 20 + [None, "x" * 95, ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in batches.split_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 4


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_tuples(corpus.texts(malformed_df)) == [
        (1, "a\N{REPLACEMENT CHARACTER}")
    ]


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_by_doc_ids_matches_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", limit)
    ids_df = create_df(spark, [(1,), (1,), (None,), (9,)], "doc_id BIGINT")
    assert_rows(
        corpus.filter_by_doc_ids(create_documents_df(spark, ["a", "b"]), ids_df),
        "text",
        [("b",)],
    )


def test_labelled_sample_respects_size_limit(spark):
    labels_df = spark.range(50).selectExpr("id AS doc_id", "id % 3 AS label")
    sample = collect_tuples(
        corpus.sample_labelled_documents(
            create_documents_df(spark, ["a"] * 50), labels_df, 20
        )
    )
    assert len(sample) == 20 and all(
        label == doc_id % 3 < 2 for doc_id, label, _ in sample
    )


def test_global_row_index_follows_file_order_regardless_of_splits(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    df = spark.range(5000, numPartitions=3).selectExpr(
        "id", "repeat(sha(string(id)), int(id % 3)) AS _metadata"
    )
    df.write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/rows")
    for source_df in (spark.read.parquet(f"{tmp_path}/rows"), df):
        indexed_df = corpus.with_global_row_index(source_df, "position")
        settings({"spark.sql.files.maxPartitionBytes": "30k"})
        assert sorted(collect_tuples(indexed_df, "id", "position")) == [
            (i, i) for i in range(5000)
        ]
