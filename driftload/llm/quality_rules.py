"""Quality filtering with count-based heuristics and a likelihood ratio of hashed n-grams.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from
trusted documents and one from the raw corpus, and a document's score is the mean log ratio of the
two over its n-grams (Xie et al., "Data Selection for Language Models via Importance Resampling").

Everything runs as Spark expressions. Fitting shuffles only bucket counts, and each document is
evaluated independently of other rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from driftload.functions import sql

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
# Slightly below zero; otherwise noise would reject half of a corpus that is as good as the trusted one.
THRESHOLD = -0.05

_WORD_PATTERN = sql.string(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = sql.string("[#*$%&|<>]")
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}, 0)"
# Log ratios are stored as fixed-point integers so that their sums are exact.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """``log_ratios`` has one entry per bucket. A document passes if its mean log ratio is at least ``threshold``."""

    log_ratios: Sequence[int]
    threshold: float = THRESHOLD

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        raw_df: DataFrame,
        buckets: int = 1 << 15,
        pseudo_count: float = 32.0,
        threshold: float = THRESHOLD,
    ) -> "QualityRules":
        """Estimate per-bucket log ratios from the n-gram counts of the ``text`` column in both DataFrames.

        The raw counts are scaled to the trusted total before ``pseudo_count`` is added to each bucket,
        so both multinomials are smoothed equally and low counts give a ratio near one. If either
        DataFrame has no words, all ratios are one and only the count-based rules reject documents.
        """
        df = trusted_df.selectExpr("text", "true AS trusted").union(
            raw_df.selectExpr("text", "false AS trusted")
        )
        bucket_counts = (
            df.selectExpr("trusted", f"{_hash_words(_WORDS_SQL)} AS hashes")
            .selectExpr(
                "trusted",
                f"inline(arrays_zip(hashes, {_array_tail('hashes')})) AS (word, next)",
            )
            .selectExpr(
                "trusted",
                f"explode(array({', '.join(_ngram_buckets(buckets))})) AS bucket",
            )
            .groupBy("bucket")
            .agg(
                count_if("trusted").alias("trusted"),
                count_if(~col("trusted")).alias("raw"),
            )
            .collect()
        )
        trusted_total = sum(row.trusted for row in bucket_counts)
        raw_total = sum(row.raw for row in bucket_counts)
        log_ratios = [0] * buckets
        for row in bucket_counts if raw_total else ():
            expected = row.raw * trusted_total / raw_total
            log_ratios[row.bucket] = round(
                _FIXED_POINT_SCALE
                * math.log((row.trusted + pseudo_count) / (expected + pseudo_count))
            )
        return cls(log_ratios, threshold)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return only ``doc_id`` and the following quality metrics for every input row, including duplicates.

        ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their total code points.
        ``n_symbols``: number of characters from ``#*$%&|<>``.
        ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        ``n_repeat_words``: number of words in a five-word window that occurs more than once in the text.
        ``base_failed``: true if there are fewer than ten words, or over 20% of them are in repeated windows.
        ``kept``: true if not ``base_failed`` and ``log_ratio`` is at least the threshold.
        ``log_ratio``: mean log ratio over the text's n-grams, in nats.

        A null or empty text gets zero for all counts and ``log_ratio``, and is rejected. ``doc_id`` may be null.
        """
        return documents.selectExpr("doc_id", f"inline(array({self._report()}))")

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows that :meth:`judge` marks as ``kept``, with all their columns."""
        predicate = f"NOT {_fails_base_rules('size(hashes)', _count_repeated_words())} AND {self._passes(self._log_ratio())}"
        return documents.where(sql.let("hashes", _hash_words(_WORDS_SQL), predicate))

    def _report(self) -> str:
        lines = f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {_WORD_PATTERN})"
        base_failed = _fails_base_rules("size(words)", "repeated")
        report = f"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(array_join(words, ''))),
            'n_symbols', bigint(regexp_count(coalesce(text, ''), {_SYMBOL_PATTERN})),
            'n_dup_lines', bigint({sql.let("lines", lines, "size(lines) - size(array_distinct(lines))")}),
            'n_repeat_words', repeated,
            'base_failed', {base_failed},
            'kept', NOT {base_failed} AND {self._passes("log_ratio")},
            'log_ratio', log_ratio)"""
        report = sql.let(
            "repeated",
            _count_repeated_words(),
            sql.let("log_ratio", self._log_ratio(), report),
        )
        return sql.let(
            "words", _WORDS_SQL, sql.let("hashes", _hash_words("words"), report)
        )

    def _log_ratio(self) -> str:
        lookups = [
            f"get(ratios, {bucket})" for bucket in _ngram_buckets(len(self.log_ratios))
        ]
        word_scores = f"zip_with(hashes, {_array_tail('hashes')}, (word, next) -> {' + '.join(lookups)})"
        total = f"aggregate({word_scores}, 0L, (total, ratio) -> total + ratio)"
        mean = f"{total} / ({len(lookups) * _FIXED_POINT_SCALE}D * greatest(size(hashes), 1))"
        return sql.let(
            "ratios", sql.constant(list(self.log_ratios), "ARRAY<INT>"), mean
        )

    def _passes(self, log_ratio: str) -> str:
        return f"{log_ratio} >= double('{self.threshold}')"


def _hash_words(words: str) -> str:
    return f"transform({words}, word -> xxhash64(word))"


def _array_tail(array_expr: str) -> str:
    """Build SQL that drops an array's first element. Zipping the two pairs each with the next, the last with null."""
    return f"slice({array_expr}, 2, size({array_expr}))"


def _ngram_buckets(buckets: int) -> list[str]:
    """Build SQL for the unigram and bigram buckets of the hashes ``word`` and ``next`` (null at the end of a text)."""
    return [
        f"int(pmod({ngram}, {buckets}))" for ngram in ("word", "xxhash64(word, next)")
    ]


def _fails_base_rules(word_count: str, repeated_count: str) -> str:
    return f"({word_count} < {MIN_WORDS} OR 100L * {repeated_count} > {MAX_REPEATED_PERCENT}L * {word_count})"


def _count_repeated_words() -> str:
    """Build SQL that counts the words in ``hashes`` covered by a window that occurs more than once.

    Sorting makes duplicate windows adjacent, so the cost is O(n log n) in the text length. Most texts
    have no duplicates and skip the sort.
    """
    next_hashes = ", ".join(
        f"get(hashes, place + {offset})" for offset in range(1, REPEAT_WINDOW)
    )
    first_hashes = f"slice(hashes, 1, greatest(size(hashes) - {REPEAT_WINDOW - 1}, 0))"
    windows = (
        f"transform({first_hashes}, (word, place) -> xxhash64(word, {next_hashes}))"
    )
    sorted_windows = "sort_array(transform(windows, (digest, place) -> named_struct('digest', digest, 'place', place)))"
    is_duplicate = "one.digest = get(ordered, place - 1).digest OR one.digest = get(ordered, place + 1).digest"
    starts = sql.let(
        "ordered",
        sorted_windows,
        f"sort_array(filter(ordered, (one, place) -> {is_duplicate}).place)",
    )
    newly_covered = f"zip_with(starts, {_array_tail('starts')}, (start, next) -> least(next - start, {REPEAT_WINDOW}))"
    covered_count = sql.let(
        "starts",
        starts,
        f"aggregate({newly_covered}, 0L, (total, more) -> total + more)",
    )
    return sql.let(
        "windows",
        windows,
        f"IF(size(array_distinct(windows)) = size(windows), 0L, {covered_count})",
    )
