"""Queries that run the corpus operators on a dataset directory with production parameters.

The directory contains Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string

from driftload.llm import bpe, mixing, warc
from driftload.llm.corpus import filter_by_doc_ids
from driftload.llm.cross_entropy import BigramModels
from driftload.llm.neighbours import nearest_neighbours
from driftload.llm.quality_classifier import QualityClassifier
from driftload.llm.quality_rules import QualityRules
from driftload.llm.sentence_spans import remove_repeated_spans
from driftload.llm.simhash import near_duplicate_groups
from driftload.llm.toxicity import ToxicityModel
from driftload.session import new_scratch_path
from driftload.sources.dataset import Dataset
from driftload.sources.messages import repartition_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"

# DuckDB SQL that produces the same result as ``warc_round_trip``.
WARC_RECORDS_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER copies, page_id) END AS refers_to
    FROM hashed WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it if needed to use all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name), Dataset(spark, data_dir).location(name)
    )


def trusted(documents: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality."""
    return filter_by_doc_ids(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where("quality = 1"),
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.ByteLevelBpe:
    """Load the byte-level tokenizer from ``tokenizer_dir``, defaulting to the environment's ``TOKENIZER_DIR``."""
    return bpe.ByteLevelBpe.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document with count-based rules and a likelihood ratio of trusted documents to the full corpus."""
    documents = read_texts(spark, data_dir)
    return QualityRules.fit(trusted(documents, data_dir), documents).judge(documents)


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    return nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0, k=10
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across documents, keeping the first occurrence and reporting what was removed."""
    return remove_repeated_spans(read_texts(spark, data_dir).select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality (threshold 0.3), holding out a fifth of the labels."""
    documents = read_texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _build_predictions(
        QualityClassifier.fit(documents, labels).score(documents), held_out, 0.3
    )


def cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's loss under a trusted-document model minus its loss under a full-corpus model."""
    documents = read_texts(spark, data_dir)
    return BigramModels.fit(trusted(documents, data_dir), documents).score(documents)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records_df = warc.read_warc(spark, warc_dir).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    resolved_df = warc.resolve_revisits(records_df, "payload_bytes", "payload_digest")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        read_texts(spark, data_dir).select("doc_id", "text"), load_tokenizer()
    ).selectExpr(
        "doc_id",
        "octet_length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def pfair_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that balances sources as evenly as possible using 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule(documents, mixing.balanced_weights(documents))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic (threshold 0.7), holding out a third of the labels."""
    documents = read_texts(spark, data_dir)
    held_out = _assign_fold(3) == 1
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _build_predictions(
        ToxicityModel.fit(documents, labels).score(documents), held_out, 0.7
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    groups_df = near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _build_predictions(
    scores_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
