"""Tests for random-indexing word vectors, the quality classifier and probability calibration."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from driftload.llm import word_vectors
from driftload.llm.calibration import fit_logistic, fit_temperature, sigmoid
from driftload.llm.quality_classifier import QualityClassifier, TwoLayerNetwork
from driftload.llm.word_vectors import WordVectors
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LABEL_SCHEMA = "doc_id BIGINT, label INT"


@pytest.fixture(scope="module")
def corpus():
    generator = TextGenerator()
    return [
        (generator.prose(), 1) if i % 4 else (generator.junk(), 0) for i in range(500)
    ]


@pytest.fixture(scope="module")
def fit(spark, corpus):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(corpus[:300])] + [
        (300, None),
        (None, 1),
        (9999, 0),
    ]
    docs_df = create_documents_df(spark, [text for text, _ in corpus])
    return lambda num_partitions: QualityClassifier.fit(
        docs_df.repartition(num_partitions), create_df(spark, labels * 2, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def classifier(fit):
    return fit(2)


def test_context_vector_sums_neighbour_index_vectors(spark):
    texts = ["a b a c", "b", "", "C! a"]
    shape = (512, 16)
    expected = np.zeros(shape)
    for bigram in (bigram for text in texts for bigram in pairwise(text.split())):
        rows, axes, signs = word_vectors._index_vectors(pa.array(bigram), *shape)
        for word, neighbour in ((0, 1), (1, 0)):
            np.add.at(expected[rows[word]], axes[:, neighbour], signs[:, neighbour])
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-9)
    assert WordVectors.fit(
        create_documents_df(spark, texts), *shape
    ).contexts == pytest.approx(expected, abs=1e-6)


def test_pooling_covers_all_words_in_long_text(classifier):
    words = TextGenerator().words(10_000)
    vectors = classifier.vectors.of(pa.array(words)).astype(float)
    expected = np.concatenate(
        (vectors.mean(axis=0), np.square(np.diff(vectors, axis=0)).mean(axis=0))
    )
    assert classifier.vectors.pool(pa.array(["x", " ".join(words), "y"]))[
        1
    ] == pytest.approx(expected, abs=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    parameters = [rng.normal(size=shape) for shape in ((3, 4), (4,), (4,), (1,))]
    network = TwoLayerNetwork(np.zeros(3), np.ones(3), *parameters)

    def compute_loss():
        return np.mean(
            np.logaddexp(0, network.logits(features))
            - labels * network.logits(features)
        )

    for parameter, gradient in zip(
        parameters, network.gradients(features, labels, decay=0)
    ):
        loss_before = compute_loss()
        parameter.flat[0] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient.flat[0], abs=1e-4
        )


def test_calibration_recovers_true_logit_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
    assert fit_logistic(
        np.column_stack((logits + 1, -labels)), labels
    ) == pytest.approx([1, 0, -1], abs=0.12)


def test_held_out_scores_are_accurate_and_calibrated(spark, corpus, classifier):
    texts, labels = zip(*corpus[300:])
    scores = np.array(
        [
            score
            for _, score in sorted(
                collect_tuples(classifier.score(create_documents_df(spark, texts)))
            )
        ]
    )
    assert np.mean((scores >= 0.5) == labels) >= 0.97
    assert scores.mean() == pytest.approx(np.mean(labels), abs=0.05)


def test_model_is_independent_of_partitioning(fit, classifier):
    assert np.array_equal(
        fit(5).network.hidden_weights, classifier.network.hidden_weights
    )


def test_scores_every_row_using_only_its_text(spark, classifier):
    docs_df = create_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")], DOCUMENT_SCHEMA
    )
    actual = collect_tuples(
        classifier.score(with_conflicting_columns(docs_df, "score", "label"))
    )
    scores = dict(actual)
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[0], scores[1], scores[None]] == pytest.approx(
        [scores[2], scores[2], scores[3]]
    )
    assert classifier.score(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(("texts", "prior"), [([], 1 / 2), (["a b", None], 3 / 4)])
def test_falls_back_to_prior_when_class_is_missing(spark, texts, prior):
    model = QualityClassifier.fit(
        create_documents_df(spark, texts),
        create_df(spark, [(0, 1), (1, 1)], LABEL_SCHEMA),
    )
    assert model.probabilities(pa.array(["", "c d"])) == pytest.approx([prior, prior])
