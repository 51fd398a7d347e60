"""Toxicity classifier: a support vector machine (SVM) with a Nystroem-approximated subsequence string kernel.

An insult spans only a few characters of a sentence, so the SVM scores character windows and treats each
labelled sentence as a bag of windows (Andrews et al., "Support Vector Machines for Multiple-Instance
Learning"). Each round trains on the most likely toxic window of every toxic sentence and on the hard
negatives mined so far. A text's probability is derived from its highest window margin and from the
density of positive margins.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftload.functions.columns import constant_frame
from driftload.llm.batches import map_texts
from driftload.llm.calibration import fit_logistic, prior_logit, sigmoid
from driftload.llm.corpus import (
    sample_labelled_documents,
    stored,
    texts,
    filter_by_doc_ids,
)
from driftload.llm.sentence_spans import split_sentences
from driftload.llm.string_kernel import (
    PADDING,
    ALPHABET_SIZE,
    WINDOW,
    Alphabet,
    WindowFunction,
    compute_kernel_matrix,
)

MAX_DOCUMENTS = 10_000
MAX_CLASS_CHARS = 3_000_000
NUM_LANDMARKS = 640
CLEAN_WINDOWS = 2500

_TRAINING_ROUNDS = 3
_SVM_COST = 0.3
_NEWTON_STEPS = 25
# A cue is a symbol n-gram overrepresented in toxic text, with a minimum lift and log-likelihood ratio (evidence).
_CUE_LENGTHS = (4, 6)
_MIN_CUE_LIFT = 8
_MIN_CUE_EVIDENCE = 12
_MAX_CUES_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Window-level SVM with logistic calibration.

    ``margin`` is the decision function. ``link`` holds the weights of the two :meth:`signals`, then the intercept.
    """

    alphabet: Alphabet
    margin: WindowFunction
    link: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_DOCUMENTS,
        max_class_chars: int = MAX_CLASS_CHARS,
        landmarks: int = NUM_LANDMARKS,
        max_toxic_windows: int | None = None,
        clean_windows: int = CLEAN_WINDOWS,
    ) -> "ToxicityModel":
        """Train on a sample of up to ``max_documents`` whole documents and ``max_class_chars`` characters per class.

        ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic); rows with a null are ignored.
        Sentence labels come from :func:`label_sentences`. If either class is missing, the model predicts the
        smoothed class prior, or 0.5 if there are no labels. Probabilities are calibrated to the class
        distribution of the labels, regardless of how many documents ``max_class_chars`` excludes.
        See :meth:`fit_sentences` for ``max_toxic_windows`` and ``clean_windows``.
        """
        sample = stored(
            sample_labelled_documents(documents, labels, max_documents),
            "toxicity-sample",
        )
        remaining_chars = [max_class_chars] * 2
        class_counts = np.zeros(2)
        doc_ids = []
        doc_lengths = sample.selectExpr(
            "xxhash64(doc_id)", "doc_id", "label", "length(text)"
        )
        for _, doc_id, label, length in sorted(doc_lengths.collect()):
            class_counts[label] += 1
            if length <= remaining_chars[label]:
                remaining_chars[label] -= length
                doc_ids.append({"doc_id": doc_id})
        rows = sorted(
            filter_by_doc_ids(
                sample, constant_frame(sample.sparkSession, doc_ids, "doc_id BIGINT")
            ).collect()
        )
        examples = [row.text for row in rows]
        classes = np.array([row.label for row in rows], int)
        window_limits = {
            "max_toxic_windows": max_toxic_windows,
            "clean_windows": clean_windows,
        }
        model = cls.fit_sentences(
            *label_sentences(examples, classes), landmarks, **window_limits
        )
        return model.calibrated(
            examples, classes, class_counts[classes] / np.bincount(classes)[classes]
        )

    @classmethod
    def fit_sentences(
        cls,
        sentences: Sequence[str],
        labels: Sequence[int],
        landmarks: int = NUM_LANDMARKS,
        seed: int = 0,
        max_toxic_windows: int | None = None,
        clean_windows: int = CLEAN_WINDOWS,
    ) -> "ToxicityModel":
        """Train on sentences labelled 0 or 1. Until the model is :meth:`calibrated`, its logit is the maximum margin.

        Each round selects one window per toxic sentence, randomly downsampled to ``max_toxic_windows`` if set.
        It also mines all clean sentences and adds the top ``clean_windows`` hard negatives to the earlier ones.
        """
        alphabet = Alphabet.fit(sentences)
        is_toxic = np.equal(labels, 1)
        rng = np.random.default_rng(seed)
        margin = WindowFunction(np.empty(0, np.int64), np.empty(0))
        default_link = np.array([1.0, 0, 0])
        if is_toxic.all() or not is_toxic.any():
            return cls(alphabet, margin, default_link)
        symbols, starts = alphabet.spell(sentences)
        cue_scores = _score_cues(symbols, starts, is_toxic, np.arange(len(starts)))
        # Include a few symbols of left context with each cue.
        cue_windows = _extract_windows(
            symbols,
            np.maximum(
                _argmax_per_segment(cue_scores, starts)
                - rng.integers(4, size=len(starts)),
                starts,
            ),
        )
        has_cue = np.maximum.reduceat(cue_scores, starts) >= _MIN_CUE_EVIDENCE
        toxic = cue_windows[is_toxic]
        clean = cue_windows[:0]
        scores = rng.random(len(symbols)) * (symbols != PADDING)
        for _ in range(_TRAINING_ROUNDS):
            peaks = _argmax_per_segment(scores, starts)
            if len(margin.used):
                toxic = np.where(
                    has_cue[:, None], cue_windows, _extract_windows(symbols, peaks)
                )[is_toxic]
            toxic = rng.permutation(toxic)[:max_toxic_windows]
            clean_peaks = peaks[~is_toxic]
            hard_negatives = _deduplicate_windows(
                _extract_windows(symbols, clean_peaks[np.argsort(-scores[clean_peaks])])
            )[:clean_windows]
            clean = _deduplicate_windows(np.vstack((hard_negatives, clean)))
            basis = np.vstack(
                (
                    _deduplicate_windows(toxic)[: landmarks * 2 // 3],
                    rng.permutation(clean),
                )
            )[:landmarks]
            margin = fit_svm(
                np.vstack((toxic, _insert_random_symbol(toxic, rng))), clean, basis
            )
            scores = margin.over(symbols)
        return cls(alphabet, margin, default_link)

    def calibrated(
        self,
        examples: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> "ToxicityModel":
        """Return a copy with probabilities calibrated on the labelled examples, weighted by ``sample_weights``."""
        if not len(self.margin.used):
            return replace(
                self, link=np.array([0, 0, prior_logit(labels, sample_weights)])
            )
        return replace(
            self, link=fit_logistic(self.signals(examples), labels, sample_weights)
        )

    def signals(self, input_texts: Sequence[str]) -> np.ndarray:
        """Return each text's maximum window margin and ``log1p`` of its summed positive margins per 1000 symbols."""
        symbols, starts = self.alphabet.spell(input_texts)
        margins = self.margin.over(symbols)
        density = np.add.reduceat(
            np.maximum(margins, 0), starts, dtype=float
        ) / np.diff(starts, append=len(symbols))
        return np.column_stack(
            (np.maximum.reduceat(margins, starts), np.log1p(1000 * density))
        )

    def probabilities(self, input_texts: Sequence[str]) -> np.ndarray:
        return sigmoid(self.signals(input_texts) @ self.link[:-1] + self.link[-1])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row without a shuffle.

        The score depends only on the text, and every window is evaluated. Null, empty and letter-free texts
        all score as a blank string. Duplicate rows and null ``doc_id`` values are kept; other columns are dropped.
        """

        def score_batch(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], self.probabilities(batch["text"].to_pylist())]

        return map_texts(texts(documents), score_batch, "doc_id BIGINT, score DOUBLE")


def label_sentences(
    documents: Sequence[str], labels: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Split documents into sentences and derive sentence labels from the document labels.

    All sentences in clean documents are labelled clean. In a toxic document, a sentence is labelled toxic if it
    contains a cue: an n-gram that is far more frequent in toxic documents than in clean ones. If none does, the
    highest-scoring sentence is used. The remaining sentences of toxic documents are ambiguous and are dropped.
    """
    sentences_by_doc = [split_sentences(text) for text in documents]
    sentences = [
        sentence for doc_sentences in sentences_by_doc for sentence in doc_sentences
    ]
    doc_indices = np.repeat(
        np.arange(len(documents)), np.array([*map(len, sentences_by_doc)], int)
    )
    in_toxic_doc = labels[doc_indices] == 1
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return sentences, in_toxic_doc.astype(int)
    symbols, starts = Alphabet.fit(documents).spell(sentences)
    cue_scores = np.maximum.reduceat(
        _score_cues(symbols, starts, in_toxic_doc, doc_indices), starts
    )
    is_selected = ~in_toxic_doc | (cue_scores >= _MIN_CUE_EVIDENCE)
    is_selected[
        _argmax_per_segment(cue_scores, np.unique(doc_indices, return_index=True)[1])
    ] = True
    return [sentences[i] for i in np.flatnonzero(is_selected)], in_toxic_doc[
        is_selected
    ].astype(int)


def fit_svm(
    positives: np.ndarray, negatives: np.ndarray, landmarks: np.ndarray
) -> WindowFunction:
    """Fit a kernel SVM to the windows, using a Nystroem approximation based on ``landmarks``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks).astype(np.float64)
    )
    above_cutoff = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = (
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    ).astype(np.float32)
    features = (
        compute_kernel_matrix(np.vstack((positives, negatives)), landmarks) @ whitening
    )
    weights, bias = _fit_linear_svm(
        features, np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    )
    return WindowFunction.of_landmarks(landmarks, whitening @ weights, bias)


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimize the squared hinge loss with Newton's method, stopping when the support vectors no longer change."""
    features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    penalty = np.diag(np.append(np.ones(features.shape[1] - 1), 0.01)) / (2 * _SVM_COST)
    support_mask = np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        active = features[support_mask]
        weights = np.linalg.solve(
            active.T @ active + penalty,
            targets[support_mask].astype(np.float32) @ active,
        )
        previous_mask = support_mask
        support_mask = targets * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(previous_mask, support_mask):
            break
    return weights[:-1], float(weights[-1])


def _score_cues(
    symbols: np.ndarray,
    starts: np.ndarray,
    is_toxic: np.ndarray,
    doc_indices: np.ndarray,
) -> np.ndarray:
    """Score the n-grams at each position in toxic sentences by their association with toxicity (log-likelihood ratio).

    Counts are capped by the number of distinct contexts and by ``_MAX_CUES_PER_TEXT`` times the number of
    source documents, so repeated phrases and duplicate documents cannot create a cue.
    """
    sentence_lengths = np.diff(starts, append=len(symbols))
    in_toxic = np.repeat(is_toxic, sentence_lengths)
    toxic_mask = in_toxic & (symbols != PADDING)
    clean_mask = ~in_toxic & (symbols != PADDING)
    prior = toxic_mask.sum() / (toxic_mask.sum() + clean_mask.sum())
    scores = np.zeros(len(symbols), np.float32)
    doc_by_position = np.repeat(doc_indices.astype(np.int32), sentence_lengths)[
        toxic_mask
    ]
    for length in _CUE_LENGTHS:
        ngrams = np.unique(_encode_ngrams(symbols, toxic_mask, 0, length))
        ngram_ids = ngrams.searchsorted(
            _encode_ngrams(symbols, toxic_mask, 0, length)
        ).astype(np.int32)
        toxic_counts = _MAX_CUES_PER_TEXT * _count_distinct_by_key(
            ngram_ids, doc_by_position
        )
        for context_offset in (-WINDOW // 2, length + 2):
            toxic_counts = np.minimum(
                toxic_counts,
                _count_distinct_by_key(
                    ngram_ids,
                    _encode_ngrams(
                        symbols, toxic_mask, context_offset, min(_CUE_LENGTHS)
                    ),
                ),
            )
        clean_counts = _count_occurrences(
            ngrams, _encode_ngrams(symbols, clean_mask, 0, length)
        )
        rate = toxic_counts / (toxic_counts + clean_counts + 0.5)
        llr = toxic_counts * np.log(rate / prior) + clean_counts * np.log(
            (1 - rate) / (1 - prior)
        )
        has_min_lift = rate / (1 - rate) >= _MIN_CUE_LIFT * prior / (1 - prior)
        scores[toxic_mask] = np.maximum(
            scores[toxic_mask],
            np.where(has_min_lift, llr, rate).astype(np.float32)[ngram_ids],
        )
    return scores


def _encode_ngrams(
    symbols: np.ndarray, mask: np.ndarray, offset: int, length: int
) -> np.ndarray:
    """Encode the n-gram at ``offset`` from each position selected by ``mask`` as a base-``ALPHABET_SIZE`` integer."""
    ngrams = np.zeros(mask.sum(), np.int64)
    for shift in range(offset, offset + length):
        ngrams *= ALPHABET_SIZE
        ngrams += np.roll(symbols, -shift)[mask]
    return ngrams


def _count_occurrences(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each key in ``values``. Sorts ``values`` in place."""
    values.sort()
    return values.searchsorted(keys, "right") - values.searchsorted(keys)


def _count_distinct_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    pairs = np.column_stack((values.astype("<i4"), keys.astype("<i4", copy=False)))
    packed = pairs.view("<i8").ravel()
    packed.sort()
    return np.bincount(pairs[np.append(True, packed[1:] != packed[:-1]), 1])


def _argmax_per_segment(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of each segment's maximum."""
    return np.array(
        [
            start + values[start:stop].argmax()
            for start, stop in pairwise([*starts.tolist(), len(values)])
        ]
    )


def _extract_windows(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return symbols[starts[:, None] + np.arange(WINDOW)]


def _insert_random_symbol(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Augment each window by inserting a random symbol, to make the model robust to this kind of obfuscation."""
    positions = rng.integers(2, WINDOW - 2, (len(windows), 1))
    inserted = rng.integers(PADDING + 1, ALPHABET_SIZE, positions.shape, np.uint8)
    columns = np.arange(WINDOW)
    return np.select(
        [columns < positions, columns == positions],
        [windows, inserted],
        np.roll(windows, 1, axis=1),
    )


def _deduplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Drop duplicate windows, keeping the first occurrence and preserving order."""
    return windows[np.sort(np.unique(windows.view(f"S{WINDOW}"), return_index=True)[1])]
