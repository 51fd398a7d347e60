"""Word vectors built with random indexing (Sahlgren, "An Introduction to Random Indexing").

Each word is hashed to a sparse random index vector. Its context vector is the sum of the index vectors
of adjacent words across the corpus. Half of each index vector is derived from the word's shape, such as
capitalization or trailing punctuation, so even out-of-vocabulary words are close to words of the same shape.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from driftload.llm.batches import Words, map_batches, to_matrix, split_batches
from driftload.llm.corpus import valid_text

_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings. ``contexts`` has one L2-normalized row per hash bucket, so its size is corpus-independent."""

    contexts: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, num_buckets: int = 1 << 14, dimension: int = 64
    ) -> "WordVectors":
        """Aggregate context vectors for all words in the ``text`` column. Integer arithmetic keeps the sums exact."""

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            sums = np.zeros((num_buckets, dimension), np.int64)
            for batch in split_batches(batches):
                _add_contexts(sums, Words.of(batch["text"]))
            nonzero_buckets = np.flatnonzero(sums.any(axis=1))
            yield [
                nonzero_buckets,
                pa.FixedSizeListArray.from_arrays(
                    sums[nonzero_buckets].ravel(), dimension
                ),
            ]

        partial_sums = map_batches(
            documents.select(valid_text()),
            aggregate_partition,
            "row INT, sums ARRAY<BIGINT>",
        )
        elementwise_sum = expr(
            f"array({', '.join(f'sum(sums[{axis}])' for axis in range(dimension))})"
        )
        totals = (
            partial_sums.groupBy("row").agg(elementwise_sum.alias("sums")).toArrow()
        )
        contexts = np.zeros((num_buckets, dimension), np.float32)
        if len(totals):
            contexts[totals["row"].to_numpy()] = _l2_normalize(
                to_matrix(totals["sums"])
            )
        return cls(contexts)

    def of(self, words: pa.Array) -> np.ndarray:
        """Embed each word as the L2-normalized sum of its context vector and its index vector."""
        buckets, axes, signs = _index_vectors(words, *self.contexts.shape)
        vectors = self.contexts[buckets]
        word_indices = np.arange(len(words))
        for axis, sign in zip(axes, signs / np.float32(len(signs) ** 0.5)):
            vectors[word_indices, axis] += sign
        return _l2_normalize(vectors)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Concatenate each text's mean word vector and the mean squared difference between consecutive word vectors.

        The differences capture how repetitive a text is, which mean pooling loses. Texts without words yield zeros.
        """
        words = Words.of(texts)
        vectors = self.of(words.distinct)
        pooled = np.zeros((len(texts), 2, vectors.shape[1]))
        for (mean, mean_squared_diff), (start, stop) in zip(
            pooled, pairwise(words.offsets)
        ):
            for batch_start in range(start, stop, _WORD_BATCH_SIZE):
                batch = vectors.take(
                    words.codes[
                        batch_start : min(batch_start + _WORD_BATCH_SIZE + 1, stop)
                    ],
                    axis=0,
                )
                diffs = batch[1:] - batch[:-1]
                mean += batch[:_WORD_BATCH_SIZE].sum(axis=0) / (stop - start)
                mean_squared_diff += np.einsum("ij,ij->j", diffs, diffs) / max(
                    stop - start - 1, 1
                )
        return pooled.reshape(len(texts), -1)


def _add_contexts(sums: np.ndarray, words: Words) -> None:
    buckets, axes, signs = _index_vectors(words.distinct, *sums.shape)
    has_previous = np.ones(len(words.codes) + 1, bool)
    has_previous[words.offsets] = False
    positions = np.flatnonzero(has_previous)
    left_words = words.codes[positions - 1]
    right_words = words.codes[positions]
    for word, neighbour in ((left_words, right_words), (right_words, left_words)):
        row_starts = buckets[word] * sums.shape[1]
        for axis, sign in zip(axes, signs):
            np.add.at(sums.reshape(-1), row_starts + axis[neighbour], sign[neighbour])


def _index_vectors(
    words: pa.Array, num_buckets: int, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash bucket and the axes and signs of its eight index vector entries, one row per entry."""
    word_hashes = _hash_words(words)
    shapes = _word_shapes(words).dictionary_encode()
    shape_hashes = _hash_words(shapes.dictionary)[shapes.indices.to_numpy()]
    hash_bits = (
        np.column_stack((word_hashes, shape_hashes))
        .view("<u2")
        .T.astype(np.int64, order="C")
    )
    return (
        (word_hashes % np.uint64(num_buckets)).astype(np.int64),
        (hash_bits >> 1) % dimension,
        (hash_bits & 1) * 2 - 1,
    )


def _word_shapes(words: pa.Array) -> pa.Array:
    last_char = pc.utf8_slice_codeunits(words, -1)
    flags = [
        predicate(words).cast(words.type)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_alpha)
    ]
    empty = pa.scalar("", words.type)
    return pc.binary_join_element_wise(
        *flags, pc.if_else(pc.utf8_is_alnum(last_char), empty, last_char), empty
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), "<u8", len(words))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)
