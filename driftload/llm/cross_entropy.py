"""Cross-entropy difference scoring of documents (Moore and Lewis, "Intelligent Selection of LM Training Data").

The target and background models are bigram models that share a vocabulary and a smoothing method:

    P(w | v) = (max(c(v w) - 1, 0) + followers(v) * P(w)) / c(v)

where followers(v) counts the distinct words seen after v, and P(w) is the add-one unigram model.
A token's log probability decomposes into a term for v, a term for w, and a gain that is zero unless the
bigram occurs at least twice. The terms of the most frequent words and the gains of their most frequent bigrams
are bounded in size and shipped in the task closure. All other words and gains stay in tables that grow with the
corpus and are joined. Words are identified by a 63-bit hash. Data with roughly one row per token is packed into
:mod:`driftload.llm.parcels` for shuffling.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    octet_length,
)
from xxhash import xxh3_64_intdigest

from driftload.llm import parcels
from driftload.llm.batches import Words, map_batches, map_texts, split_batches
from driftload.llm.corpus import document_key, stored, valid_text, with_global_row_index
from driftload.llm.parcels import Batches
from driftload.session import default_settings, get_shuffle_parallelism

MIN_WORD_COUNT = 2
MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_BIGRAMS = 1 << 20

# The boundary id marks both the start and the end of a text.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_ID_BITS = 32
# Sentinel id that pools the counts of all tokens that neither model saw more than once after a given word.
_SINGLETON_ID = (1 << _ID_BITS) - 1
# Log probabilities are fixed-point with this many units per bit, so sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1 << 24
_MODELS = ("target", "background")
_CHUNKS_PER_COUNT_BATCH = 12
# A task holds one bucket of bigrams in memory, so use at least one bucket per this many bytes of text.
_BUCKET_BYTES = 16 << 20
# Scoring uses larger buckets: it holds only bigrams with a gain, and each bucket emits a partial sum per text.
_SCORING_COALESCE_FACTOR = 4
# A word sets three bits in one 64-bit cell of the Bloom filter. These hash shifts select the bits and the cell.
_MAX_FILTER_CELLS = 1 << 20
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18
_FIT_SPARK_CONF = {
    # Without this, a step's shuffle files stay on disk until the driver runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class Vocabulary:
    """Task-side vocabulary of ``size`` ids: sorted hashes of the ``common`` words and a Bloom filter of rare words.

    The filter is only an optimization that skips the join for words that cannot match. ``common_ids`` are
    assigned by descending frequency because smaller ids compress better.
    """

    common: np.ndarray
    common_ids: np.ndarray
    rare_filter: np.ndarray
    size: int

    @classmethod
    def fit(
        cls, target: DataFrame, min_share: float, max_common: int
    ) -> tuple["Vocabulary", DataFrame]:
        """Return the vocabulary and a lookup table from each rare ``word`` to its ``id``.

        A word is included if it occurs at least twice and makes up at least ``min_share`` of the target.
        """

        def count_words(chunk: pa.RecordBatch) -> list:
            words = Words.of(chunk["text"])
            return [
                _hash_words(words.distinct),
                np.bincount(words.codes, minlength=len(words.distinct)),
            ]

        partial_counts = map_texts(
            target.select(valid_text()), count_words, "word BIGINT, n BIGINT"
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        counts = stored(
            word_counts.selectExpr(
                f"IF(n >= {MIN_WORD_COUNT}, word, NULL) AS word", "n"
            ),
            "words",
        )
        total = counts.agg(F.sum("n")).first()[0] or 0
        vocab_df = counts.where(col("n") >= max(total * min_share, MIN_WORD_COUNT))
        is_common = _is_top_word(vocab_df, max_common)
        common, n = (
            column.to_numpy()
            for column in vocab_df.where(is_common).toArrow().sort_by("word").columns
        )
        ids = (_FIRST_WORD + (-n).argsort(stable=True).argsort()).astype(np.int32)
        rare_df = with_global_row_index(
            stored(vocab_df.where(~is_common).select("word"), "rare-words"), "place"
        )
        first_rare = _FIRST_WORD + len(common)
        n_rare = rare_df.count()
        rare_filter = _build_bloom_filter(
            rare_df, min(n_rare // 2 + 1, _MAX_FILTER_CELLS)
        )
        return cls(common, ids, rare_filter, first_rare + n_rare), rare_df.selectExpr(
            "word", f"place + {first_rare} AS id"
        )

    @property
    def first_rare(self) -> int:
        return _FIRST_WORD + len(self.common)

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the previous tokens, the current tokens and the text offsets.

        A token is a vocabulary id, or the word's hash (always negative) if it may be a rare word.
        """
        words = Words.of(texts)
        hashes = _hash_words(words.distinct)
        bits = np.bitwise_or.reduce(
            [1 << ((hashes >> shift) & 63) for shift in _BIT_SHIFTS]
        )
        may_be_rare = (
            self.rare_filter[(hashes >> _CELL_SHIFT) % len(self.rare_filter)] & bits
        ) == bits
        indices = self.common.searchsorted(hashes)
        is_common = np.append(self.common, 0)[indices] == hashes
        ids = np.where(may_be_rare, hashes, _UNKNOWN)
        ids[is_common] = self.common_ids[indices[is_common]]
        tokens = np.insert(ids[words.codes], words.offsets, _BOUNDARY)
        return tokens[:-1], tokens[1:], words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class BigramModels:
    """Target and background bigram models over a shared vocabulary.

    ``common`` holds sorted bigrams aligned with ``common_gains``. ``rare_gains`` has one row per bigram that
    needs a join. ``word_terms`` covers the common words, and ``rare_words`` stores each remaining word's term
    as a delta from that of the unknown token.
    """

    vocabulary: Vocabulary
    word_terms: np.ndarray
    rare_words: DataFrame
    common: np.ndarray
    common_gains: np.ndarray
    rare_gains: DataFrame
    buckets: int

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        min_word_share: float = 0,
        max_common: int = MAX_COMMON_BIGRAMS,
        max_common_words: int = MAX_COMMON_WORDS,
    ) -> "BigramModels":
        """Fit both models on all bigrams in each DataFrame's ``text`` column, tokenized on ASCII whitespace.

        The vocabulary contains every word that occurs at least twice in the target; ``min_word_share`` can raise
        that threshold. Both models map all other words to one unknown token. An empty input gives a uniform model.
        ``max_common`` and ``max_common_words`` limit the data shipped to tasks and do not affect scores.

        Each step is materialized, and its shuffle files are cleaned up to free disk space for the next step.
        """
        with default_settings(target.sparkSession, _FIT_SPARK_CONF):
            return cls._fit(
                target, background, min_word_share, max_common, max_common_words
            )

    @classmethod
    def _fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        min_word_share: float,
        max_common: int,
        max_common_words: int,
    ) -> "BigramModels":
        vocabulary, rare_ids = Vocabulary.fit(target, min_word_share, max_common_words)
        target_texts, background_texts = (
            df.select(valid_text()) for df in (target, background)
        )
        keyed_df = target_texts.selectExpr("0L AS key", "text").union(
            background_texts.selectExpr("1L AS key", "text")
        )
        text_bytes = keyed_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        buckets = max(
            get_shuffle_parallelism(keyed_df.sparkSession),
            text_bytes // _BUCKET_BYTES + 1,
        )
        counts = _count_bigrams(keyed_df, vocabulary, rare_ids, buckets)
        first_rare = vocabulary.first_rare

        words = _smoothed_words(counts, vocabulary.size, buckets)
        common_words = words.where(col("id") < first_rare)
        terms = _stack_model_columns(
            common_words.select("id", *_MODELS).toArrow().sort_by("id")
        )
        term_deltas = [
            (col(model) - int(term)).alias(model)
            for model, term in zip(_MODELS, terms[:, _UNKNOWN])
        ]
        rare_words = stored(
            rare_ids.join(words.hint("merge"), "id").select("word", "id", *term_deltas),
            "terms",
        )

        # Materialize here; otherwise a task that unpacks these rows and packs their gains needs two Python workers.
        unpacked_df = stored(
            map_batches(
                counts,
                _unpack_repeated_bigrams,
                "bigram BIGINT, target BIGINT, background BIGINT",
            ),
            "repeated",
        )
        repeated_df = unpacked_df.selectExpr(
            "*", f"bigram >> {_ID_BITS} AS before", f"bigram % {1 << _ID_BITS} AS token"
        )
        has_rare_word = greatest("before", "token") >= first_rare
        common_word_gains = _compute_bigram_gains(
            repeated_df.where(~has_rare_word), broadcast(common_words)
        )
        is_common = col("n") >= _min_count_threshold(
            repeated_df.where(~has_rare_word), "background", max_common
        )
        common = (
            common_word_gains.where(is_common)
            .select("bigram", *_MODELS)
            .toArrow()
            .sort_by("bigram")
        )
        # Bloom filter false positives resolve to the unknown token, so the join needs its gains too.
        lookup_gains = common_word_gains.where(
            ~is_common | expr(f"{_UNKNOWN} IN (before, token)")
        )
        rare_word_gains = _compute_bigram_gains(
            repeated_df.where(has_rare_word), words.hint("merge")
        ).select("bigram", *_MODELS)
        rare_gains = lookup_gains.select("bigram", *_MODELS).union(
            stored(rare_word_gains, "gains")
        )
        return cls(
            vocabulary,
            terms,
            rare_words,
            common["bigram"].to_numpy(),
            _stack_model_columns(common),
            rare_gains,
            buckets,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens``, both losses in bits per token, and their difference as ``score`` for each ``doc_id``.

        A lower score means the text as a whole is closer to the target, relative to the background.
        Tokens are the words plus an end-of-text marker, so a null or empty text has one token. Rows that
        share an id are scored together, so duplicate rows do not change the score. Rows with a null id
        produce one row per distinct text. Other columns are dropped.
        """
        vocabulary = self.vocabulary
        cores = documents.sparkSession.sparkContext.defaultParallelism
        buckets = max(cores, self.buckets // _SCORING_COALESCE_FACTOR)
        keyed_df = documents.select(
            document_key().alias("key"),
            isnotnull("doc_id").alias("has_id"),
            valid_text(),
        )
        pending_df = self._score_common(keyed_df, buckets)
        if vocabulary.first_rare < vocabulary.size:
            rare_ids = self.rare_words.select("word", "id")
            pending_df = pending_df.union(
                _resolve_rare_bigrams(
                    keyed_df, vocabulary, rare_ids, buckets, lambda keys: [keys]
                )
            )

        def score_rare(batches: Batches) -> Iterator[np.ndarray]:
            for lookup, table in parcels.unpack_with_lookup(batches, 1 + len(_MODELS)):
                if len(table) == 2:
                    sums = parcels.sum_by_key(
                        np.vstack([table[1], parcels.look_up(lookup, table[0])])
                    )
                    yield np.pad(sums[:, sums[1:].any(axis=0)], ((0, 2), (0, 0)))
                else:
                    yield table

        # Word hashes are negative and encoded bigrams never are, so their keys cannot collide.
        lookup_df = parcels.pack_rows(
            self.rare_gains.union(self.rare_words.select("word", *_MODELS)), buckets
        )
        partial_scores = parcels.pack(
            parcels.copartition_with_lookup(lookup_df, pending_df, buckets),
            score_rare,
            buckets,
        )
        schema = "key BIGINT, target BIGINT, background BIGINT, n_tokens BIGINT, n_ids BIGINT"
        losses = (
            f"-{model} / {_FIXED_POINT_SCALE} / n_tokens AS {model}_loss"
            for model in _MODELS
        )
        return (
            map_batches(
                parcels.partition_by_bucket(partial_scores, buckets),
                parcels.unpack_sums,
                schema,
            )
            .selectExpr("IF(n_ids > 0, key, NULL) AS doc_id", "n_tokens", *losses)
            .withColumn("score", col("target_loss") - col("background_loss"))
        )

    def _score_common(self, keyed_df: DataFrame, buckets: int) -> DataFrame:
        """Score the common words and bigrams, returning parcels in two layouts.

        Two-column parcels hold a bigram or word that still needs a join, and its text's ``key``. The others hold
        a text's ``key``, each model's partial sum, the token count and ``has_id``.
        """
        # Every executor holds these. Terms are at least -128 bits and gains at most 128, so fixed-point int32 suffices.
        vocabulary = self.vocabulary
        word_terms = self.word_terms.astype(np.int32)
        # Add two zero-gain sentinels: one for unresolved pairs, one for bigrams that sort after the last entry.
        common = np.concatenate(([-1], self.common, [vocabulary.size << _ID_BITS]))
        gains = np.pad(self.common_gains.astype(np.int32), ((0, 0), (1, 1)))

        def score_batches(batches: Batches) -> Iterator[np.ndarray]:
            for chunk in split_batches(batches):
                before, tokens, offsets = vocabulary.pairs(chunk["text"])
                lookup_keys = np.where(
                    tokens < 0, tokens, _encode_bigrams(before, tokens)
                )
                distinct, inverse = np.unique(lookup_keys, return_inverse=True)
                indices = common.searchsorted(distinct)
                found, ids = common[indices] == distinct, np.where(
                    tokens < 0, _UNKNOWN, tokens
                )
                sums = [
                    np.add.reduceat(
                        model_terms[ids] + model_gains[inverse],
                        offsets[:-1],
                        dtype=np.int64,
                    )
                    for model_terms, model_gains in zip(
                        word_terms, gains[:, indices] * found
                    )
                ]
                keys = chunk["key"].to_numpy()
                n_tokens = np.diff(offsets)
                is_rare = ~found[inverse]
                yield np.array([keys, *sums, n_tokens, np.asarray(chunk["has_id"])])
                yield np.array([lookup_keys[is_rare], keys.repeat(n_tokens)[is_rare]])

        return parcels.pack(keyed_df, score_batches, buckets, sorted_by=1)


def _encode_bigrams(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Encode each token pair as one integer, or -1 if it is unresolved (either token still needs an id lookup)."""
    return np.where(np.minimum(before, tokens) < 0, -1, before << _ID_BITS | tokens)


def _count_bigrams(
    keyed_df: DataFrame, vocabulary: Vocabulary, rare_ids: DataFrame, buckets: int
) -> DataFrame:
    """Count bigrams per model and return them as materialized parcels. A text's ``key`` is its model index.

    Bigrams without a gain are pooled by their first word, since only their total count is needed.
    """

    def one_hot_encode(model_ids: np.ndarray) -> list:
        return [model_ids == 0, model_ids == 1]

    def extract_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        """Return the resolved bigrams, with the model index in the lowest bit."""
        before, tokens, offsets = vocabulary.pairs(chunk["text"])
        bigrams = _encode_bigrams(before, tokens)
        return (bigrams << 1 | chunk["key"].to_numpy().repeat(np.diff(offsets)))[
            bigrams >= 0
        ].view(np.uint64)

    def count_occurrences(chunks: tuple[np.ndarray, ...]) -> np.ndarray:
        distinct, n = np.unique(np.concatenate(chunks), return_counts=True)
        table = np.array([distinct >> 1, *one_hot_encode(distinct & 1)], np.int64)
        table[1:] *= n
        return table

    def compute_partial_counts(batches: Batches) -> Iterator[np.ndarray]:
        return map(
            count_occurrences,
            batched(
                map(extract_bigrams, split_batches(batches)), _CHUNKS_PER_COUNT_BATCH
            ),
        )

    def pool_singletons(batches: Batches) -> Iterator[np.ndarray]:
        for table in parcels.unpack_sums(batches):
            table[0] |= _SINGLETON_ID * (table[1:].max(axis=0) == 1)
            yield parcels.sum_by_key(table)

    counts = parcels.pack(keyed_df, compute_partial_counts, buckets)
    if vocabulary.first_rare < vocabulary.size:
        counts = counts.union(
            _resolve_rare_bigrams(
                keyed_df, vocabulary, rare_ids, buckets, one_hot_encode
            )
        )
    return stored(
        parcels.pack(
            parcels.partition_by_bucket(counts, buckets), pool_singletons, buckets
        ),
        "bigrams",
    )


def _unpack_repeated_bigrams(counts: Batches) -> Iterator[np.ndarray]:
    return (
        table.compress(~_is_pooled_bigram(table[0]), axis=1)
        for table in parcels.unpack(counts)
    )


def _is_pooled_bigram(bigrams: np.ndarray) -> np.ndarray:
    return bigrams & _SINGLETON_ID == _SINGLETON_ID


def _resolve_rare_bigrams(
    keyed_df: DataFrame,
    vocabulary: Vocabulary,
    rare_ids: DataFrame,
    buckets: int,
    make_payload: Callable[[np.ndarray], list],
) -> DataFrame:
    """Look up the ids of unresolved pairs and return parcels of their encoded bigrams.

    Each bigram is followed by the columns that ``make_payload`` derives from its text's ``key``. Both words of
    a pair may be unresolved, so it is joined to ``rare_ids`` twice, each time with the rarer word as the join key.
    """

    def key_by_rarer_word(
        before: np.ndarray, tokens: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        # As an unsigned integer, a hash is greater than any id.
        is_first = before.view(np.uint64) > tokens.view(np.uint64)
        return np.array(
            [
                np.where(is_first, before, tokens),
                np.where(is_first, tokens, before),
                is_first,
                keys,
            ]
        )

    def extract_unresolved_pairs(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in split_batches(batches):
            before, tokens, offsets = vocabulary.pairs(chunk["text"])
            indices = np.flatnonzero(np.minimum(before, tokens) < 0)
            keys = chunk["key"].to_numpy()[offsets.searchsorted(indices, "right") - 1]
            yield key_by_rarer_word(before[indices], tokens[indices], keys)

    def look_up_ids(batches: Batches) -> Iterator[tuple]:
        for lookup, (words, other_words, is_first, keys) in parcels.unpack_with_lookup(
            batches, 2
        ):
            ids = np.where(
                words < 0,
                np.maximum(parcels.look_up(lookup, words)[0], _UNKNOWN),
                words,
            )
            yield np.where(is_first, ids, other_words), np.where(
                is_first, other_words, ids
            ), keys

    def resolve_and_rekey(batches: Batches) -> Iterator[np.ndarray]:
        return (key_by_rarer_word(*pairs) for pairs in look_up_ids(batches))

    def resolve_and_encode(batches: Batches) -> Iterator[np.ndarray]:
        return (
            np.array([_encode_bigrams(before, tokens), *make_payload(keys)])
            for before, tokens, keys in look_up_ids(batches)
        )

    packed_ids, pairs = parcels.pack_rows(rare_ids, buckets), parcels.pack(
        keyed_df, extract_unresolved_pairs, buckets
    )
    for step in (resolve_and_rekey, resolve_and_encode):
        pairs = parcels.pack(
            parcels.copartition_with_lookup(packed_ids, pairs, buckets), step, buckets
        )
    return pairs


def _smoothed_words(counts: DataFrame, size: int, buckets: int) -> DataFrame:
    """Compute the distinct follower count, unigram probability and word term for each ``id`` and model.

    The term is stored in the column named after the model. It is the word's contribution to a text's log
    probability: once as a token, and once as the context of the next token.
    """

    def aggregate_by_word(batches: Batches) -> Iterator[np.ndarray]:
        for table in parcels.unpack(batches):
            followers = np.where(_is_pooled_bigram(table[0]), table[1:], table[1:] > 0)
            yield parcels.sum_by_key(
                np.vstack([table[0] >> _ID_BITS, table[1:], followers])
            )

    count_columns = [*_MODELS, *(f"{model}_followers" for model in _MODELS)]
    reserved_df = counts.sparkSession.range(_FIRST_WORD, numPartitions=1).selectExpr(
        "id", *(f"0L AS {name}" for name in count_columns)
    )
    task_counts = parcels.pack(
        counts,
        lambda batches: parcels.partial_sums(aggregate_by_word(batches)),
        buckets,
    )
    partial_counts = task_counts.union(parcels.pack_rows(reserved_df, buckets))
    schema = ", ".join(f"{name} BIGINT" for name in ("id", *count_columns))
    words = stored(
        map_batches(
            parcels.partition_by_bucket(partial_counts, buckets),
            parcels.unpack_sums,
            schema,
        ),
        "followers",
    )
    for model, total in zip(_MODELS, words.agg(*map(F.sum, _MODELS)).first()):
        # A word's count as a context equals its unigram count. The same holds for the boundary token.
        words = words.withColumn(f"{model}_unigram", (col(model) + 1) / (total + size))
        backoff = f"IF({model} = 0, 1, {model}_followers / {model})"
        words = words.withColumn(
            model, expr(_fixed_point_log2(f"{backoff} * {model}_unigram"))
        )
    return words


def _compute_bigram_gains(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute each bigram's gain over its word terms per model, keeping its background count as ``n``."""
    followers = words.selectExpr(
        "id AS before", *(f"{model}_followers" for model in _MODELS)
    )
    unigrams = words.selectExpr(
        "id AS token", *(f"{model}_unigram" for model in _MODELS)
    )
    ratios = (
        f"1 + greatest({model} - 1, 0) / (greatest({model}_followers, 1) * {model}_unigram)"
        for model in _MODELS
    )
    gains = [
        f"{_fixed_point_log2(ratio)} AS {model}"
        for model, ratio in zip(_MODELS, ratios)
    ]
    joined_df = counts.join(followers, "before").join(unigrams, "token")
    return joined_df.selectExpr("bigram", "before", "token", "background AS n", *gains)


def _build_bloom_filter(words: DataFrame, n_cells: int) -> np.ndarray:
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(word, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    by_cell = words.groupBy(
        expr(f"pmod(shiftright(word, {_CELL_SHIFT}), {n_cells}) AS cell")
    )
    used_cells = by_cell.agg(expr(f"bit_or({bits}) AS bits")).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[used_cells["cell"].to_numpy()] = used_cells["bits"].to_numpy()
    return bloom_filter


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word, setting the sign bit so that a hash cannot be mistaken for an id."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words)).view(
        np.int64
    ) | np.int64(-1 << 63)


def _is_top_word(words: DataFrame, limit: int) -> Column:
    """Return a predicate matching the most frequent words: close to ``limit`` of them, but never more.

    Many words share a low count, so ties are broken by hash.
    """
    sort_key = expr("n * 16 + (word & 15)")
    for value, n_tied in sorted(
        words.groupBy(sort_key).count().collect(), reverse=True
    ):
        if (limit := limit - n_tied) < 0:
            return sort_key > value
    return lit(True)


def _min_count_threshold(counts: DataFrame, column: str, limit: int) -> int:
    """Return the smallest power of two such that at most ``limit`` rows have ``column`` at or above it."""
    histogram = dict(
        counts.groupBy(expr(f"IF({column} = 0, 0, length(bin({column})))"))
        .count()
        .collect()
    )
    exponent = next(
        bits
        for bits in range(64)
        if sum(n for length, n in histogram.items() if length > bits) <= limit
    )
    return 1 << exponent


def _stack_model_columns(table: pa.Table) -> np.ndarray:
    return np.array([table[model].to_numpy() for model in _MODELS])


def _fixed_point_log2(probability: str) -> str:
    return f"bigint(rint(log2({probability}) * {_FIXED_POINT_SCALE}))"
