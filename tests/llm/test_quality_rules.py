"""Tests for count-based quality rules and log-likelihood ratio scoring."""

import math
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from driftload.llm.quality_rules import QualityRules
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
NEUTRAL_RULES = QualityRules([0] * 4)


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def reference_buckets(text, num_buckets):
    hashes = [xxh64_intdigest(word.encode(), 42) for word in WORD_PATTERN.findall(text)]
    for i, unigram_hash in enumerate(hashes):
        bigram_hash = 42
        for word_hash in hashes[i : i + 2]:
            bigram_hash = xxh64_intdigest(word_hash.to_bytes(8, "little"), bigram_hash)
        yield from (unigram_hash % num_buckets, bigram_hash % num_buckets)


def test_counts_match_reference(spark):
    generator, ngram = TextGenerator(), "a b c d e"
    boundary_texts = [
        " ".join([ngram, *map(str, range(filler_count)), ngram])
        for filler_count in (39, 40)
    ]
    random_texts = [
        "".join(generator.random.choices("ab  \n#", k=size))
        for size in range(0, 400, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *random_texts,
        "a\na\n\n\n \n \na\r\n a",
        "w " * 50_000,
        generator.prose(4000),
    ]
    actual = collect_tuples(
        NEUTRAL_RULES.judge(create_documents_df(spark, texts)).drop("log_ratio")
    )
    assert_same_rows(
        actual,
        [(doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    generator = TextGenerator()
    num_buckets = 64
    pseudo_count = 2
    texts = [generator.prose() for _ in range(20)] + [
        generator.junk() for _ in range(10)
    ]
    trusted_counts, raw_counts = (
        Counter(b for text in subset for b in reference_buckets(text, num_buckets))
        for subset in (texts[:9], texts)
    )
    smoothing_weight = (
        pseudo_count
        * num_buckets
        / (trusted_counts.total() + pseudo_count * num_buckets)
    )

    def log_likelihood(text, counts):
        frequencies = (
            counts[bucket] / counts.total()
            for bucket in reference_buckets(text, num_buckets)
        )
        return sum(
            math.log(
                (1 - smoothing_weight) * frequency + smoothing_weight / num_buckets
            )
            for frequency in frequencies
        )

    docs_df = create_documents_df(spark, texts)
    scored_rows = (
        QualityRules.fit(
            docs_df.where("doc_id < 9"), docs_df, num_buckets, pseudo_count, threshold=0
        )
        .judge(docs_df)
        .collect()
    )
    for row in scored_rows:
        log_ratio = log_likelihood(texts[row.doc_id], trusted_counts) - log_likelihood(
            texts[row.doc_id], raw_counts
        )
        assert row.log_ratio == pytest.approx(log_ratio / (2 * row.n_words), abs=1e-6)
        assert row.kept == (log_ratio >= 0 and not row.base_failed)


@pytest.mark.parametrize("junk", [0, 60])
def test_filter_keeps_unseen_clean_documents_and_drops_junk(spark, junk):
    generator = TextGenerator()
    docs_df = create_documents_df(
        spark,
        [generator.prose(12) for _ in range(300)]
        + [generator.junk() for _ in range(junk)],
    )
    rules = QualityRules.fit(docs_df.where("doc_id < 120"), docs_df)
    kept_counts = Counter(
        doc_id < 300 for (doc_id,) in collect_tuples(rules.filter(docs_df), "doc_id")
    )
    assert kept_counts[True] == 300 and kept_counts[False] <= junk / 3
    assert_same_rows(
        collect_tuples(rules.filter(docs_df), "doc_id"),
        collect_tuples(rules.judge(docs_df).where("kept"), "doc_id"),
    )
    assert rules.filter(docs_df.where("text LIKE '%|%'")).isEmpty()


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    text = TextGenerator().prose()
    input_rows = [(1, text), (1, text), (None, text), (2, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, input_rows, DOCUMENT_SCHEMA), "hashes", "kept"
    )
    assert_same_rows(
        collect_tuples(NEUTRAL_RULES.judge(docs_df), "doc_id", "kept"),
        [(1, True), (1, True), (None, True), (2, False)],
    )
    assert_same_rows(
        collect_tuples(NEUTRAL_RULES.filter(docs_df)),
        collect_tuples(docs_df.where("text IS NOT NULL")),
    )


def test_log_ratios_are_zero_when_either_corpus_is_empty(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [TextGenerator().prose()])
    for trusted_df, raw_df in (
        (empty_df, docs_df),
        (docs_df, empty_df),
        (empty_df, empty_df),
    ):
        assert not any(QualityRules.fit(trusted_df, raw_df, buckets=8).log_ratios)
    assert NEUTRAL_RULES.judge(empty_df).isEmpty()


def test_scoring_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        NEUTRAL_RULES.judge(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        ).where("kept")
    )
    assert not re.search("Python|Arrow|Exchange|from_json", plan)
