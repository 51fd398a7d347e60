"""Tests for the string kernel and toxicity classifier. All toxic texts are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from driftload.llm import toxicity
from driftload.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    ORDER,
    PADDING,
    WINDOW,
    Alphabet,
    WindowFunction,
    compute_kernel_matrix,
)
from driftload.llm.toxicity import ToxicityModel, fit_svm, label_sentences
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
INSULTS = ["idiot", "stupid", "worthless", "moron"]


def subsequence_weights(symbols):
    weights = Counter()
    for indices in combinations(range(len(symbols)), ORDER):
        subsequence = tuple(symbols[[*indices]])
        num_skipped = indices[-1] - indices[0] + 1 - ORDER
        if num_skipped <= MAX_SKIPPED and PADDING not in subsequence:
            weights[subsequence] += DECAY**num_skipped
    return weights


def generate_toxic_text(generator, insults, sentences=8):
    words = generator.prose(sentences).split()
    for insult in insults:
        words.insert(generator.random.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    generator = TextGenerator()
    insult_counts = [generator.random.choice([0, 0, 0, 0, 1, 2]) for _ in range(600)]
    return [
        (
            generate_toxic_text(generator, generator.random.sample(INSULTS, count)),
            int(count > 0),
        )
        for count in insult_counts
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(corpus[:400])] + [
        (400, None),
        (None, 1),
    ]
    labels += [(len(corpus) + i, i % 2) for i in range(len(EDGE_CASE_TEXTS) - 3)]
    docs_df = create_documents_df(
        spark, [*(text for text, _ in corpus), *EDGE_CASE_TEXTS]
    )
    return ToxicityModel.fit(
        docs_df.union(docs_df), create_df(spark, labels, LABEL_SCHEMA), landmarks=200
    )


def test_kernel_sums_over_all_shared_subsequences():
    windows = np.random.default_rng(0).integers(0, 5, (12, WINDOW), np.uint8)
    weights = [subsequence_weights(window) for window in windows]
    expected = [
        [
            sum(weight * right[key] for key, weight in left.items())
            for right in weights[:5]
        ]
        for left in weights
    ]
    assert compute_kernel_matrix(windows, windows[:5]) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_sliding_window_scores_match_kernel_expansion_on_long_text():
    rng = np.random.default_rng(0)
    landmarks = rng.integers(1, 9, (7, WINDOW), np.uint8)
    coefficients = rng.normal(size=7)
    symbols = np.pad(rng.integers(1, 9, 40_000, np.uint8), (0, WINDOW))
    windows = np.lib.stride_tricks.sliding_window_view(symbols, WINDOW)[:-1]
    window_scores = WindowFunction.of_landmarks(landmarks, coefficients, -1).over(
        symbols
    )[:-WINDOW]
    assert (
        np.abs(
            window_scores
            - (compute_kernel_matrix(windows, landmarks) @ coefficients - 1)
        ).max()
        < 1e-3
    )


def test_svm_training_examples_lie_near_or_beyond_margin():
    windows = np.random.default_rng(0).integers(1, 20, (60, WINDOW), np.uint8)
    decision_function = fit_svm(windows[:20], windows[20:], landmarks=windows)
    scores = np.array([decision_function.over(window)[0] for window in windows])
    assert scores[:20].min() > 0.9 and scores[20:].max() < -0.9


def test_alphabet_normalizes_common_obfuscations():
    alphabet = Alphabet.fit(["you idiot"])
    words = ["idiot", "I.D.I.O.T!", " i d  i o t", "id-iot"]
    plain, *obfuscated = (alphabet.spell([f"you {word}"])[0] for word in words)
    assert all(np.array_equal(plain, variant) for variant in obfuscated)


def test_infers_sentence_labels_from_document_labels(corpus):
    texts, labels = zip(*corpus)
    sentences, sentence_labels = label_sentences(texts, np.array(labels))
    assert sentence_labels.tolist() == [
        int(any(insult in sentence for insult in INSULTS)) for sentence in sentences
    ]
    assert sentence_labels.sum() > 1.3 * sum(labels)


def test_classifies_held_out_documents_accurately(spark, corpus, model):
    texts, labels = zip(*corpus[400:])
    scores = np.array(
        [
            score
            for _, score in sorted(
                collect_tuples(model.score(create_documents_df(spark, texts)))
            )
        ]
    )
    assert np.mean((scores >= 0.7) == labels) >= 0.99


@pytest.mark.parametrize(
    "disguise",
    ["stuxpid", "stu pid", "s t u p i d", "wo*rth_less", "worxthlexss", "idiiiiot"],
)
def test_detects_insults_with_gaps_and_inserted_characters(model, disguise):
    assert (
        model.probabilities(
            [generate_toxic_text(TextGenerator(1), [disguise], sentences=2)]
        )[0]
        >= 0.7
    )


def test_detects_single_insult_at_end_of_long_text(model):
    text = TextGenerator(2).prose(10_000)
    clean_score, toxic_score = model.probabilities(
        [text, f"{text} You worthless idiot"]
    )
    assert clean_score < 0.5 and toxic_score >= 0.7


def test_scores_every_row_using_only_its_text(spark, model):
    docs_df = create_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one"), (9, "123 ?!")],
        DOCUMENT_SCHEMA,
    )
    actual = collect_tuples(
        model.score(with_conflicting_columns(docs_df, "score", "label"))
    )
    scores = dict(actual)
    assert len(actual) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score < 0.5 for score in scores.values()
    )
    assert [scores[0], scores[1], scores[9], scores[None]] == pytest.approx(
        [scores[2]] * 3 + [scores[3]]
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("texts", "labels", "prior"),
    [([], [], 1 / 2), (["a b", "c"], [0, 0], 1 / 4), (["1", "2"], [0, 1], 1 / 2)],
)
def test_falls_back_to_prior_without_usable_training_data(spark, texts, labels, prior):
    fitted_model = ToxicityModel.fit(
        create_documents_df(spark, texts),
        create_df(spark, [*enumerate(labels)], LABEL_SCHEMA),
    )
    assert fitted_model.probabilities(["", "idiot"]) == pytest.approx([prior, prior])


def test_each_training_round_uses_all_toxic_sentences(monkeypatch):
    generator, positive_counts = TextGenerator(), []

    def fit_svm_spy(positives, negatives, landmarks):
        positive_counts.append(len(positives))
        return fit_svm(positives, negatives, landmarks)

    monkeypatch.setattr(toxicity, "fit_svm", fit_svm_spy)
    sentences = [generate_toxic_text(generator, ["idiot"], 1) for _ in range(1700)] + [
        generator.sentence() for _ in range(300)
    ]
    ToxicityModel.fit_sentences(sentences, [1] * 1700 + [0] * 300, landmarks=30)
    # Each window appears twice: the original and an obfuscated copy.
    assert set(positive_counts) == {2 * 1700}


@pytest.mark.parametrize("text", ["you may be an idiot", "123"])
def test_max_class_chars_preserves_class_prior(spark, text):
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(1000)], LABEL_SCHEMA
    )
    fitted_model = ToxicityModel.fit(
        create_documents_df(spark, [text] * 1000),
        labels_df,
        max_class_chars=100 * len(text),
    )
    assert fitted_model.probabilities([text]) == pytest.approx([0.1], abs=0.02)
