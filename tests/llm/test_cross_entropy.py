"""Test cross-entropy difference scoring against pure-Python reference bigram models."""

import math
import time
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from driftload.llm import cross_entropy
from driftload.llm.cross_entropy import BigramModels
from driftload.session import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)
from tests.support import get_shuffle_file_sizes, collect_tuples

BOUNDARY, UNKNOWN = 0, 1


def split_words(text):
    return (text or "").encode().split()


class ReferenceBigramModel:
    def __init__(self, texts, vocabulary):
        self.vocabulary = vocabulary
        self.counts = Counter(pair for text in texts for pair in self.bigrams(text))
        self.unigrams = Counter(token for _, token in self.counts.elements())
        self.contexts = Counter(context for context, _ in self.counts.elements())
        self.followers = Counter(context for context, _ in self.counts)
        self.total = self.counts.total()

    def bigrams(self, text):
        return [
            *pairwise(
                [
                    BOUNDARY,
                    *(
                        w if w in self.vocabulary else UNKNOWN
                        for w in split_words(text)
                    ),
                    BOUNDARY,
                ]
            )
        ]

    def probability(self, context, token):
        unigram_prob = (self.unigrams[token] + 1) / (
            self.total + len(self.vocabulary) + 2
        )
        if not self.contexts[context]:
            return unigram_prob
        return (
            max(self.counts[context, token] - 1, 0)
            + self.followers[context] * unigram_prob
        ) / self.contexts[context]

    def loss(self, text):
        return -sum(
            math.log2(self.probability(*pair)) for pair in self.bigrams(text)
        ) / len(self.bigrams(text))


@pytest.mark.parametrize("max_common", [0, 50, 1_000_000])
def test_losses_match_reference_for_any_common_bigram_limit(spark, max_common):
    generator = TextGenerator()
    target = [generator.prose() for _ in range(30)] + ["only here only here only here"]
    texts = [
        *target[:10],
        *(generator.junk() for _ in range(10)),
        *EDGE_CASE_TEXTS,
        generator.prose(3000),
        "only here",
    ]
    counts = Counter(word for text in target for word in split_words(text))
    vocabulary = {
        word
        for word, count in counts.items()
        if count >= max(2, 0.001 * counts.total())
    }
    ref_models = ReferenceBigramModel(target, vocabulary), ReferenceBigramModel(
        texts, vocabulary
    )
    for model in ref_models:
        assert sum(
            model.probability(b"ba", token)
            for token in (BOUNDARY, UNKNOWN, *vocabulary)
        ) == pytest.approx(1)

    models = BigramModels.fit(
        create_documents_df(spark, target),
        create_documents_df(spark, texts),
        0.001,
        max_common,
    )
    assert len(models.common) <= max_common
    for text, row in zip(
        texts,
        sorted(collect_tuples(models.score(create_documents_df(spark, texts)))),
        strict=True,
    ):
        losses = [model.loss(text) for model in ref_models]
        assert row[1:] == pytest.approx(
            (len(split_words(text)) + 1, *losses, losses[0] - losses[1]), abs=1e-6
        )


def test_vocabulary_includes_words_seen_twice_regardless_of_target_size(spark):
    target = ["a b " * 50_000] * 11 + ["seldom a seldom once"]
    texts = ["a seldom", "a never"]
    ref_models = [
        ReferenceBigramModel(corpus, {b"a", b"b", b"seldom"})
        for corpus in (target, texts)
    ]
    scored_df = BigramModels.fit(
        create_documents_df(spark, target), create_documents_df(spark, texts)
    ).score(create_documents_df(spark, texts))
    for text, row in zip(texts, sorted(collect_tuples(scored_df)), strict=True):
        assert row[2:4] == pytest.approx(
            [model.loss(text) for model in ref_models], abs=1e-6
        )


@pytest.mark.parametrize(("max_common_words", "filter_cells"), [(0, 1000), (20, 1)])
def test_losses_match_reference_with_vocabulary_join(
    spark, monkeypatch, max_common_words, filter_cells
):
    # A single-cell filter is saturated, so every unknown word reaches the join as a false positive.
    monkeypatch.setattr(cross_entropy, "_MAX_FILTER_CELLS", filter_cells)
    generator = TextGenerator()
    target = [generator.prose() for _ in range(12)]
    background = [
        *target[:5],
        *(generator.junk() for _ in range(10)),
        *EDGE_CASE_TEXTS,
        generator.prose(300),
    ]
    texts = [*background, generator.prose(), "never seen ba before"]
    counts = Counter(word for text in target for word in split_words(text))
    ref_models = [
        ReferenceBigramModel(corpus, {word for word in counts if counts[word] > 1})
        for corpus in (target, background)
    ]

    models = BigramModels.fit(
        create_documents_df(spark, target),
        create_documents_df(spark, background),
        max_common_words=max_common_words,
    )
    assert len(models.vocabulary.common) <= max_common_words
    for text, row in zip(
        texts,
        sorted(collect_tuples(models.score(create_documents_df(spark, texts)))),
        strict=True,
    ):
        assert row[1:4] == pytest.approx(
            [len(split_words(text)) + 1, *(model.loss(text) for model in ref_models)],
            abs=1e-6,
        )


def test_held_out_in_domain_text_scores_lower_than_junk(spark):
    generator = TextGenerator()
    df = create_documents_df(
        spark,
        [generator.prose(20) for _ in range(200)]
        + [generator.junk() for _ in range(200)],
    )
    scores = dict(
        collect_tuples(
            BigramModels.fit(df.where("doc_id < 150"), df).score(df), "doc_id", "score"
        )
    )
    max_clean_score = max(scores[doc_id] for doc_id in range(150, 200))
    assert sum(scores[doc_id] > max_clean_score for doc_id in range(200, 400)) >= 190


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    df = create_df(
        spark,
        [(-1, "a b a"), (-1, "a b a"), (2, "a b a"), (None, "a b a"), (None, "b")],
        DOCUMENT_SCHEMA,
    )
    df = with_conflicting_columns(df, "target", "bigram")
    scored_df = BigramModels.fit(df.where("doc_id < 0"), df).score(df)
    scores = {(row.doc_id, row.n_tokens): row.score for row in scored_df.collect()}
    assert scores.keys() == {(-1, 8), (2, 4), (None, 4), (None, 2)}
    assert scores[-1, 8] == scores[2, 4] == scores[None, 4]


def test_models_fitted_on_empty_input_are_uniform(spark):
    empty_df = create_documents_df(spark, [])
    models = BigramModels.fit(empty_df, empty_df)
    assert collect_tuples(models.score(create_documents_df(spark, ["a b"]))) == [
        (0, 3, 1.0, 1.0, 0.0)
    ]
    assert models.score(empty_df).isEmpty()


def test_scoring_shuffles_under_five_bytes_per_token(spark):
    words = np.random.default_rng(0).integers(3000, size=(300, 1000))
    df = materialize(
        create_documents_df(spark, [" ".join(map(str, text)) for text in words])
    )
    models = BigramModels.fit(df, df, max_common=0)
    existing_files = get_shuffle_file_sizes(spark)
    scored_df = models.score(df)
    assert len(scored_df.collect()) == len(words)
    assert (
        0
        < sum(
            size
            for file, size in get_shuffle_file_sizes(spark).items()
            if file not in existing_files
        )
        < 5 * words.size
    )


def test_fit_cleans_up_shuffle_files(spark, monkeypatch):
    words = np.random.default_rng(0).integers(3000, size=(300, 1000))
    df = materialize(
        create_documents_df(spark, [" ".join(map(str, text)) for text in words])
    )
    existing_files = get_shuffle_file_sizes(spark)
    smoothed_words = cross_entropy._smoothed_words
    remaining_bytes = []

    def smooth_after_cleanup(*args):
        # Poll because Spark removes shuffle files asynchronously.
        for _ in range(50):
            remaining_bytes.append(
                sum(
                    size
                    for file, size in get_shuffle_file_sizes(spark).items()
                    if file not in existing_files
                )
            )
            if remaining_bytes[-1] < words.size / 10:
                break
            time.sleep(0.1)
        return smoothed_words(*args)

    monkeypatch.setattr(cross_entropy, "_smoothed_words", smooth_after_cleanup)
    BigramModels.fit(df, df)
    assert remaining_bytes[-1] < words.size / 10


def test_bucket_count_scales_with_input_without_changing_scores(spark, monkeypatch):
    generator = TextGenerator()
    df = create_documents_df(spark, [generator.prose() for _ in range(20)])
    default_models = BigramModels.fit(df.where("doc_id < 10"), df, max_common=5)
    monkeypatch.setattr(
        cross_entropy, "_BUCKET_BYTES", sum(len(row.text) for row in df.collect()) // 5
    )
    small_bucket_models = BigramModels.fit(df.where("doc_id < 10"), df, max_common=5)
    assert small_bucket_models.buckets > default_models.buckets
    assert sorted(collect_tuples(small_bucket_models.score(df))) == sorted(
        collect_tuples(default_models.score(df))
    )


def test_scoring_uses_fewer_buckets_than_counting_without_changing_scores(spark):
    generator = TextGenerator()
    df = create_documents_df(spark, [generator.prose() for _ in range(20)])
    models = BigramModels.fit(df, df, max_common=0)
    scored_df = replace(models, buckets=20).score(df)
    assert scored_df.rdd.getNumPartitions() == 5
    assert sorted(collect_tuples(scored_df)) == sorted(collect_tuples(models.score(df)))
