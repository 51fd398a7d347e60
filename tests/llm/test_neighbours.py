"""Test Hilbert curve keys, and compare nearest neighbour search with brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from driftload.llm.hilbert import hilbert_keys
from driftload.llm.neighbours import nearest_neighbours
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(np.array([*vectors.values()]) - vectors[query_id]).sum(axis=1)
        )
        candidates = sorted(
            (score, vec_id)
            for score, vec_id in zip(distances.tolist(), vectors)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        )


def search(spark, vectors, query_stride, **options):
    df = create_df(spark, [*vectors.items()], VECTOR_SCHEMA)
    return collect_tuples(
        nearest_neighbours(df, col("vec_id") % query_stride == 0, **options)
    )


def recall(actual, expected):
    true_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        true_pairs.intersection((query_id, vec_id) for query_id, _, vec_id, _ in actual)
    ) / len(true_pairs)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array([*product(range(1 << bits), repeat=axes)])
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == [*range(len(cells))]
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_calibrated_window_reaches_target_recall_on_random_vectors(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(3000, 48)).tolist()))
    actual = search(spark, vectors, 20, block_vectors=256)
    assert len(actual) == 150 * 10
    assert (
        0.9
        <= recall(actual, brute_force_neighbours(vectors, range(0, 3000, 20), 10))
        < 1
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[vec_id])), rel=1e-14
        )


def test_narrow_windows_suffice_for_vectors_of_low_intrinsic_dimension(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(3000, 3)) @ rng.normal(size=(3, 48)) + 1e6).tolist()
        )
    )
    assert (
        recall(
            search(spark, vectors, 20, window=12),
            brute_force_neighbours(vectors, range(0, 3000, 20), 10),
        )
        >= 0.9
    )


def test_float32_vector_distances_use_double_precision(spark):
    values = np.random.default_rng(2).normal(size=(40, 8)).astype(np.float32).tolist()
    vectors = dict(enumerate([*values, [0.0, *values[0][1:]], [-0.0, *values[0][1:]]]))
    df = create_df(spark, [*vectors.items()], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert_same_rows(
        collect_tuples(nearest_neighbours(df, lit(True), window=50)),
        brute_force_neighbours(vectors, vectors, 10),
    )


def test_duplicates_and_ties_resolve_to_smaller_id_even_in_small_blocks(spark):
    grid = [[float(x), float(y)] for x, y in product(range(1, 6), repeat=2)]
    vectors = dict(enumerate(grid + [[3.0, 3.0]] * 60 + grid[:5]))
    actual = search(spark, vectors, 1, k=4, curves=2, window=30, block_vectors=8)
    assert_same_rows(actual, brute_force_neighbours(vectors, vectors, 4))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [1.0, -0.0], 2: [4.0, 4.0]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid.items(),
        *valid.items(),
        (2, [5.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 3),
    ]
    actual_df = nearest_neighbours(
        with_conflicting_columns(
            create_df(spark, rows, VECTOR_SCHEMA), "vector", "rank"
        ),
        lit(True),
    )
    assert_same_rows(
        collect_tuples(actual_df), brute_force_neighbours(valid, valid, 10)
    )


@pytest.mark.parametrize(
    "vectors",
    [{}, {0: [1.0]}, {1: [1.0], 3: [2.0]}],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors):
    assert search(spark, vectors, 2) == []
