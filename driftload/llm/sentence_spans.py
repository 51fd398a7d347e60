"""Deduplicate passages using sliding spans of sentences.

Spans of consecutive sentences are hashed and joined across the whole corpus. The first occurrence of a
span is kept, and the sentences covered by any later occurrence are removed.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from driftload.llm.batches import map_texts
from driftload.llm.corpus import document_key, stored, unpack_row_struct, valid_text

# Matches a newline, a full-width terminator, or another terminator plus any closing quotes or brackets and whitespace.
_SENTENCE_END = re.compile(r"""([.!?…\n。！？](?:(?<=[\n。！？])|["')\]”’»]*\s)\s*)""")
_CLAUSE = re.compile(r".*?[,;:]\s+|.+", re.DOTALL)
# 96 bits make a collision unlikely even across the trillions of spans in 100 TB of text.
_DIGEST_BYTES = 12
_RESULT_SCHEMA = "cleaned STRING, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def split_sentences(text: str) -> list[str]:
    """Split into sentences, preserving whitespace so they concatenate back to ``text``. Blank text returns ``[]``."""
    body = text.lstrip()
    parts = _SENTENCE_END.split(body)
    sentences = [*map(str.__add__, parts[::2], parts[1::2]), *filter(None, parts[-1:])]
    if sentences:
        sentences[0] = text[: len(text) - len(body)] + sentences[0]
    return sentences


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for grouping sentences into spans. Sizes are UTF-8 bytes, counting one space after each word.

    A span needs at least ``sentences`` sentences and ``min_bytes`` bytes, since a few very short sentences
    can repeat by chance. A run of ``long_bytes`` bytes is a span regardless of sentence count, so passages with
    little punctuation are not missed. Sentences longer than ``max_sentence_chars`` are split into clauses, so
    a duplicate passage embedded in long sentences is still detected.
    """

    sentences: int = 3
    min_bytes: int = 120
    long_bytes: int = 200
    max_sentence_chars: int = 100

    def split(self, text: str) -> list[str]:
        return [
            part
            for sentence in split_sentences(text)
            for part in (
                _CLAUSE.findall(sentence)
                if len(sentence.strip()) > self.max_sentence_chars
                else (sentence,)
            )
        ]

    def spans(self, sentences: list[str]) -> tuple[list[int], list[int], list[bytes]]:
        """Return the start indices, stop indices and digests of the shortest spans starting or ending at each sentence.

        The spans are in text order. Together they cover every sentence of every longer span.
        """
        normalised = [
            f"{' '.join(sentence.split())} ".encode() for sentence in sentences
        ]
        offsets = np.cumsum([0, *map(len, normalised)])
        bounds = np.arange(len(normalised) + 1)
        starts = np.concatenate(
            (bounds, len(normalised) - self._shortest_from(offsets[-1] - offsets[::-1]))
        )
        stops = np.concatenate((self._shortest_from(offsets), bounds[::-1]))
        in_bounds = (starts >= 0) & (stops <= len(normalised))
        starts, stops = np.divmod(
            np.unique((starts * len(bounds) + stops)[in_bounds]), len(bounds)
        )
        text = b"".join(normalised)
        byte_ranges = zip(offsets[starts].tolist(), offsets[stops].tolist())
        return (
            starts.tolist(),
            stops.tolist(),
            [xxh3_128_digest(text[a:b])[:_DIGEST_BYTES] for a, b in byte_ranges],
        )

    def _shortest_from(self, offsets: np.ndarray) -> np.ndarray:
        stops = np.maximum(
            np.arange(len(offsets)) + self.sentences,
            offsets.searchsorted(offsets + self.min_bytes),
        )
        return np.minimum(stops, offsets.searchsorted(offsets + self.long_bytes))


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove the sentences of duplicate spans from ``text``, preserving all rows and columns.

    A span is a duplicate if it occurs in a document with a smaller ``doc_id``, or earlier in the same text.
    Whitespace is normalised before comparison. These columns are added, replacing any existing ones
    with the same name: ``n_removed_sentences``, ``n_removed_chars``, and ``removed``, which holds the
    half-open code point ranges removed from the original text.

    Null, empty and duplicate-free texts are returned unchanged. Rows with a null ``doc_id`` are ordered last.
    Rows that share a ``doc_id``, such as duplicate rows, are not deduplicated against each other.

    The spans of all texts are hashed once, and only their digests are joined. They are aggregated before
    the shuffle, and Spark's skew join handling splits the join back when a passage is very common. Texts are
    shuffled once, by id, and only those with duplicate spans are split into sentences again.
    """
    keyed_df = documents.select(document_key().alias("key"), struct("*").alias("row"))
    joined_df = keyed_df.join(
        _find_repeated_spans(documents, rule), "key", "left"
    ).select("row", "row.text", "seen")
    # Avoid serialising the text twice: pass it as its own column and keep only a null indicator in the struct.
    row_without_text = col("row").withField("text", when(col("text").isNotNull(), ""))
    joined_df = joined_df.select(row_without_text.alias("row"), valid_text(), "seen")

    def dedup_batch(batch: pa.RecordBatch) -> list:
        pairs = zip(
            batch["text"].to_pylist(), batch["seen"].to_numpy(zero_copy_only=False)
        )
        results = (
            (text, 0, []) if seen is None else _remove_spans_from_text(text, seen, rule)
            for text, seen in pairs
        )
        return [batch["row"], *zip(*results)]

    return unpack_row_struct(
        map_texts(
            joined_df,
            dedup_batch,
            StructType([joined_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
        ),
        text=when(col("row.text").isNotNull(), col("cleaned")),
        n_removed_sentences=col("n_removed"),
        n_removed_chars=expr(
            "aggregate(removed, 0L, (total, cut) -> total + cut.stop - cut.start)"
        ),
        removed=col("removed"),
    )


def _find_repeated_spans(documents: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the ``key`` of each document with a duplicate span, and its digests ``seen`` in earlier documents."""

    def hash_spans(batch: pa.RecordBatch) -> list:
        counts = [
            Counter(rule.spans(rule.split(text))[2])
            for text in batch["text"].to_pylist()
        ]
        is_repeated = (
            np.fromiter(chain.from_iterable(map(Counter.values, counts)), int) > 1
        )
        return [
            np.repeat(batch["key"].to_numpy(), [*map(len, counts)]),
            [*chain.from_iterable(counts)],
            is_repeated,
        ]

    keyed_df = documents.select(document_key().alias("key"), valid_text())
    spans_df = stored(
        map_texts(keyed_df, hash_spans, "key BIGINT, digest BINARY, recurs BOOLEAN"),
        "spans",
    )
    stats_df = spans_df.groupBy("digest").agg(
        F.min("key").alias("first"), expr("sum(1 + int(recurs)) > 1 AS is_repeated")
    )
    # Materialise first: Spark only splits a skewed join key if neither side ends in an aggregate.
    repeated_df = stored(
        stats_df.where("is_repeated").select("digest", "first"), "repeated-spans"
    )
    duplicates_df = spans_df.join(repeated_df, "digest").where("key > first OR recurs")
    return duplicates_df.groupBy("key").agg(
        expr("collect_set(IF(key > first, digest, NULL)) AS seen")
    )


def _remove_spans_from_text(
    text: str, earlier_digests: Collection[bytes], rule: SpanRule
) -> tuple[str, int, list]:
    sentences = rule.split(text)
    seen = set(earlier_digests)
    is_duplicate = np.zeros(len(sentences), bool)
    for start, stop, digest in zip(*rule.spans(sentences)):
        if digest in seen:
            is_duplicate[start:stop] = True
        seen.add(digest)
    if not is_duplicate.any():
        return text, 0, []
    offsets = [0, *accumulate(map(len, sentences))]
    bounds = [
        offsets[index]
        for index in np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    ]
    return (
        "".join(compress(sentences, ~is_duplicate)),
        is_duplicate.sum(),
        list(zip(bounds[::2], bounds[1::2])),
    )
