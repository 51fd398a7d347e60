"""Gap-weighted subsequence kernel for short windows (Lodhi et al., "Text Classification using String Kernels").

Each feature corresponds to a subsequence of four symbols. Its value is the sum of ``DECAY ** skipped``
over all occurrences that skip at most ``MAX_SKIPPED`` symbols. The kernel is the inner product of
these feature vectors, which makes it robust to character insertions.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from driftload.llm.batches import expand_ranges

ORDER = 4
MAX_SKIPPED = 3
DECAY = 0.7
WINDOW = 12

ALPHABET_SIZE = 48
NUM_FEATURES = ALPHABET_SIZE**ORDER
PADDING = 0
SPACE = 1
_FIRST_LETTER = 2
_IGNORED = 255

_SKIP_PATTERNS = [
    (0, *offsets) for offsets in combinations(range(1, ORDER + MAX_SKIPPED), ORDER - 1)
]
# Sum weights in fixed point so that a window's score does not depend on its position.
_FIXED_POINT_SCALE = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Alphabet:
    """Character encoder. ``symbols`` is a lookup table from Unicode code point to symbol."""

    symbols: np.ndarray

    @classmethod
    def fit(cls, texts: Sequence[str]) -> "Alphabet":
        """Assign distinct symbols to the most frequent letters and hash the rest into the rarer half of the symbols."""
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        counts = np.zeros(len(code_points), np.int64)
        for text in texts:
            np.add.at(counts, _code_points(text.lower()), 1)
        most_frequent = np.argsort(-counts * is_letter, kind="stable")[
            : ALPHABET_SIZE - _FIRST_LETTER
        ]
        letter_symbols = ALPHABET_SIZE - 1 - code_points % (ALPHABET_SIZE // 2)
        letter_symbols[most_frequent] = np.arange(_FIRST_LETTER, ALPHABET_SIZE)
        non_letter_symbols = np.where(
            np.strings.isspace(code_points.view("U1")), SPACE, _IGNORED
        )
        return cls(
            np.where(is_letter, letter_symbols, non_letter_symbols).astype(np.uint8)
        )

    def spell(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalize and encode the texts, returning the concatenated symbols and each text's start offset.

        Each text is wrapped in spaces and followed by padding. Case, digits and punctuation are ignored,
        runs of the same letter are capped at two, and space-separated single letters are joined, so
        "I.D.I.O.T" and "i d i o t" both encode as "idiot".
        """
        padded_texts = [f" {text.lower()} {' ' * WINDOW}" for text in texts]
        symbols = self.symbols[_code_points("".join(padded_texts))]
        ends = np.cumsum([len(text) for text in padded_texts], dtype=np.int64)
        symbols[ends[:, None] - np.arange(1, WINDOW + 1)] = PADDING
        symbols = symbols[symbols != _IGNORED]
        is_repeat = (symbols == np.roll(symbols, 1)) & (symbols != PADDING)
        symbols = symbols[~(is_repeat & ((symbols == SPACE) | np.roll(is_repeat, 1)))]
        is_space = symbols == SPACE
        symbols = symbols[~(is_space & np.roll(is_space, 2) & np.roll(is_space, -2))]
        return symbols, np.flatnonzero(
            (symbols != PADDING) & (np.roll(symbols, 1) == PADDING)
        )


def iter_subsequences(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each skip pattern's span and its feature ID at every start position along the last axis."""
    digits = [
        symbols.astype(np.int32) * ALPHABET_SIZE**power
        for power in reversed(range(ORDER))
    ]
    for pattern in _SKIP_PATTERNS:
        num_starts = symbols.shape[-1] - pattern[-1]
        yield pattern[-1] + 1, sum(
            digit[..., offset : offset + num_starts]
            for digit, offset in zip(digits, pattern)
        )


def extract_features(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature ID and weight of every subsequence in ``windows`` that contains no padding."""
    spans, feature_ids = zip(*iter_subsequences(windows))
    weights = np.repeat(
        DECAY ** (np.array(spans) - ORDER), [ids.shape[-1] for ids in feature_ids]
    )
    padding_flags = np.hstack(
        [flags for _, flags in iter_subsequences(windows == PADDING)]
    )
    rows, columns = np.nonzero(padding_flags == 0)
    return rows, np.hstack(feature_ids)[rows, columns], weights[columns]


def compute_kernel_matrix(windows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between ``windows`` and ``landmarks`` using an inverted index of landmark features."""
    landmark_rows, landmark_features, landmark_weights = extract_features(landmarks)
    order = np.argsort(landmark_features)
    index = landmark_features[order]
    landmark_rows = landmark_rows[order]
    landmark_weights = landmark_weights[order]
    kernel_matrix = np.zeros((len(windows), len(landmarks)), np.float32)
    for start in range(0, len(windows), _ROW_BATCH_SIZE):
        block = kernel_matrix[start : start + _ROW_BATCH_SIZE]
        rows, feature_ids, weights = extract_features(
            windows[start : start + _ROW_BATCH_SIZE]
        )
        query_idx, match_idx = expand_ranges(
            index.searchsorted(feature_ids), index.searchsorted(feature_ids, "right")
        )
        flat_idx = rows[query_idx] * len(landmarks) + landmark_rows[match_idx]
        block.flat = np.bincount(
            flat_idx, weights[query_idx] * landmark_weights[match_idx], block.size
        )
    return kernel_matrix


@dataclass(frozen=True)
class WindowFunction:
    """Sparse linear model over window features, with ``weights`` for the feature IDs in ``used`` and a ``bias``."""

    used: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    @classmethod
    def of_landmarks(
        cls, landmarks: np.ndarray, coefficients: np.ndarray, bias: float
    ) -> "WindowFunction":
        """Convert ``kernel(window, landmarks) @ coefficients + bias`` to primal form.

        This makes the cost of scoring independent of the number of landmarks.
        """
        landmark_rows, feature_ids, weights = extract_features(landmarks)
        unique_ids, inverse = np.unique(feature_ids, return_inverse=True)
        return cls(
            unique_ids,
            np.bincount(inverse, coefficients[landmark_rows] * weights),
            bias,
        )

    def over(self, symbols: np.ndarray) -> np.ndarray:
        """Score the sliding window at each position. Windows that start in padding score ``-inf``."""
        weight_table = np.zeros(NUM_FEATURES, np.int32)
        weight_table[self.used] = np.rint(self.weights * _FIXED_POINT_SCALE)
        scores = np.full(len(symbols), -np.inf, np.float32)
        for start in range(0, len(symbols) - WINDOW + 1, _WINDOW_BATCH_SIZE):
            sums = _window_sums(
                weight_table, symbols[start : start + _WINDOW_BATCH_SIZE + WINDOW - 1]
            )
            scores[start : start + len(sums)] = sums / _FIXED_POINT_SCALE + self.bias
        scores[symbols == PADDING] = -np.inf
        return scores


def _window_sums(weight_table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    weights_by_span = dict.fromkeys(range(ORDER, ORDER + MAX_SKIPPED + 1), 0)
    for span, feature_ids in iter_subsequences(symbols):
        weights_by_span[span] += weight_table.take(feature_ids)
    sums = np.zeros(len(symbols) - WINDOW + 1)
    for span, weights in weights_by_span.items():
        prefix_sums = np.concatenate(([0], np.cumsum(weights, dtype=np.int64)))
        sums += DECAY ** (span - ORDER) * (
            prefix_sums[WINDOW - span + 1 :] - prefix_sums[: len(sums)]
        )
    return sums


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
