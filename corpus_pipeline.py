"""Pipeline that turns raw documents into an ordered, tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the dataset directory. All stages but the last preserve their input columns. Stages accept empty tables,
nulls in any column, duplicate rows and extra columns; each stage documents how it handles them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from driftload.llm import bpe, mixing
from driftload.llm.corpus import stored, unpack_row_struct, with_global_row_index
from driftload.llm.quality_rules import QualityRules
from driftload.llm.queries import read_texts, load_tokenizer, trusted
from driftload.llm.sentence_spans import remove_repeated_spans
from driftload.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with quality rules fitted to the documents labelled good. Null and empty texts are dropped."""
    return QualityRules.fit(trusted(docs, sf_dir), docs).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars`` for changed texts, and drop documents that become empty."""
    row_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_spans(docs.select("doc_id", "text", row_struct)).where(
        "n_removed_chars = 0 OR text != ''"
    )
    return unpack_row_struct(
        deduped_df,
        text=col("text"),
        n_chars=expr("IF(n_removed_chars > 0, length(text), row.n_chars)"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with balanced weights, downsampling large ones. Null is treated as its own source."""
    return mixing.mix(docs, mixing.balanced_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` (no tokens for null). ``position`` records the mix's stored order."""
    return bpe.encode(with_global_row_index(docs, "position"), load_tokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
