"""Tests for the corpus queries and pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import os
import subprocess
import sys
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from driftload.llm import queries
from driftload.llm.corpus import stored
from driftload.llm.cross_entropy import Vocabulary
from driftload.llm.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_df,
    with_conflicting_columns,
)
from tests.llm.test_mixing import earliest_deadline_first
from tests.llm.test_neighbours import brute_force_neighbours, recall
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_simhash import ALL_BITS, reference_components, reference_fingerprint
from tests.support import assert_same_rows, collect_tuples

DOCUMENT_TABLE_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def column(sample):
    """Return a function that reads a sample table column into a dict keyed by the table's ID column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{sample}/{table_name}.parquet")
        return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))

    return read_column


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def test_quality_rules(spark, sample, column):
    rows = queries.quality_rules(spark, sample).collect()
    labels = column("labels", "quality")
    expected_counts = [
        (doc_id, *reference_counts(text)[:6])
        for doc_id, text in column("documents", "text").items()
    ]
    assert_same_rows([row[:7] for row in rows], expected_counts)
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.95
    )
    assert np.mean([row.kept for row in rows if row.doc_id not in labels]) > 0.8


def test_hilbert_neighbours(spark, sample, column):
    vectors = column("embeddings", "embedding")
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert (
        recall(collect_tuples(queries.hilbert_neighbours(spark, sample)), expected)
        >= 0.9
    )


def test_sentence_span_dedup(spark, sample, column):
    deduped_texts = dict(
        collect_tuples(queries.sentence_span_dedup(spark, sample), "doc_id", "text")
    )
    seen = set()
    for doc_id, text in column("documents", "text").items():
        assert deduped_texts[doc_id] == "" or text not in seen or len(text) < 200
        seen.add(text)
    assert len(seen.intersection(deduped_texts.values())) > 0.8 * len(seen)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, sample, column, tmp_path, query, label, folds, fold
):
    labels = column("labels", label)
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    flipped_labels = [
        value ^ (doc_id in held_out_ids) for doc_id, value in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*labels], label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    rows = query(spark, sample).collect()
    assert_same_rows(collect_tuples(query(spark, str(tmp_path))), rows)
    assert {
        row.doc_id for row in rows if row.held_out and row.doc_id in labels
    } == held_out_ids
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.doc_id in held_out_ids
            ]
        )
        > 0.93
    )


def test_cross_entropy_difference(spark, sample, column):
    scores = dict(
        collect_tuples(
            queries.cross_entropy_difference(spark, sample), "doc_id", "score"
        )
    )
    junk_scores, clean_scores = (
        [
            scores[doc_id]
            for doc_id, quality in column("labels", "quality").items()
            if quality == label
        ]
        for label in (0, 1)
    )
    assert scores.keys() == column("documents", "text").keys() and np.median(
        clean_scores
    ) < 0 < min(junk_scores)


def test_warc_round_trip_matches_reference_sql(spark, sample):
    result_df = queries.warc_round_trip(spark, sample)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.WARC_RECORDS_SQL)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


def test_bpe_round_trip(spark, sample, column, library):
    def build_expected_row(doc_id, text):
        token_ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            np.array(token_ids, "<u4").tobytes(),
            library.decode(token_ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    expected = [build_expected_row(*row) for row in column("documents", "text").items()]
    assert_same_rows(collect_tuples(queries.bpe_round_trip(spark, sample)), expected)


def test_pfair_mix(spark, sample, column):
    rows = queries.pfair_mix(spark, sample).orderBy("position").collect()
    source_counts = Counter()
    assert {row.doc_id: row.source for row in rows} == column("documents", "source")
    target_shares = {row.source: row.target_share for row in rows}
    for row in (row for row in rows if row.in_mix):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - share * source_counts.total()) < 1
            for source, share in target_shares.items()
        )
    assert source_counts.total() >= 0.79 * len(rows)


def test_simhash_groups(spark, data_root):
    texts = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    groups = reference_components([reference_fingerprint(text) for text in texts])
    expected = [
        (doc_id, f"{fingerprint & ALL_BITS:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(
        collect_tuples(queries.simhash_groups(spark, str(data_root / "sf0.001"))),
        expected,
    )


def test_pipeline_output_is_deduplicated_tokenized_and_balanced(
    spark, sample, column, library
):
    rows = corpus_pipeline.run(spark, sample).orderBy("position").collect()
    texts = column("documents", "text")
    assert [row.position for row in rows] == [*range(len(rows))] and len(rows) > len(
        texts
    ) / 2
    assert len({texts[row.doc_id] for row in rows}) == len(rows)
    assert all(len(library.decode(row.token_ids)) == row.n_chars for row in rows)
    prefix_source_counts = Counter(row.source for row in rows[:100]).values()
    assert max(prefix_source_counts) - min(prefix_source_counts) <= 2


def test_each_stage_handles_edge_case_rows(spark, sample):
    generator = TextGenerator()
    clean_texts = [generator.prose(300) for _ in range(32)]
    shared_passage = generator.prose(6)
    overlapping_texts = [
        f"{generator.prose()} {shared_passage}",
        f"{shared_passage} {generator.prose()}",
    ]
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} More.",
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
    ]
    input_rows = [
        (5000 + i, text, None, "hot" if i < 28 else None, None)
        for i, text in enumerate(texts)
    ]
    docs_df = create_df(
        spark,
        [*input_rows, input_rows[2], (None, generator.prose(), "en", None, 1)],
        DOCUMENT_TABLE_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "removed", "slot", "position", "token_ids"
    )
    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(stored(stage(spark, outputs[-1], sample), name))
    # 80% of the 35 rows is the 7 null-source rows plus 21 "hot" rows. Mixing stops when either source is exhausted.
    schedule = [*earliest_deadline_first({"hot": 3, "null": 1}, 40)]
    mixed_count = max(
        size
        for size in range(40)
        if Counter(schedule[:size]) <= Counter(hot=28, null=7)
    )
    assert [output.count() for output in outputs] == [
        44,
        38,
        35,
        35,
        mixed_count,
        mixed_count,
    ] and mixed_count < 35
    assert all(output.columns == docs_df.columns for output in outputs[:-1])
    deduped_text = texts[35].removeprefix(f"{shared_passage} ")
    assert collect_tuples(
        outputs[3].where("doc_id = 5035"), "text", "n_chars", "removed"
    ) == [(deduped_text, len(deduped_text), "own removed")]


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{table}").empty_table(), tmp_path / table
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_task_code_unpickles_without_driftload_installed(tmp_path):
    loader_script = "import pickle, sys; sys.modules['driftload'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps([ToxicityModel, Vocabulary]),
        check=True,
    )
