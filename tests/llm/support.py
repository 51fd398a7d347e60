"""Small test corpora. All words, junk text and insults in them are synthetic."""

import random
from itertools import product

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Texts that every operator must handle: null, blank, unusual whitespace and characters, and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "one",
    "ÉCOLE\xa0Straße 日本語 \U0001f600\x00 end",
    "x" * 200_000,
]

_WORDS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in product(["ba", "ne", "ki", "lu", "fe", "wa"], repeat=size)
]


class TextGenerator:
    """Generate synthetic text from a few syllables, with Zipf-like word frequencies."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def words(self, count):
        return self.random.choices(
            _WORDS, [1 / rank for rank in range(3, len(_WORDS) + 3)], k=count
        )

    def sentence(self, num_words=10):
        return " ".join(self.words(num_words)).capitalize() + "."

    def prose(self, num_sentences=8):
        return " ".join(
            self.sentence(self.random.randint(6, 14)) for _ in range(num_sentences)
        )

    def junk(self):
        words = self.words(60)
        variants = (
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:20] for _ in range(3)),
        )
        return self.random.choice(variants)


def create_documents_df(spark, texts):
    """Create a DataFrame with one row per text and sequential doc_ids starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def create_df(spark, rows, schema):
    """Create a DataFrame through Arrow so that evaluating it needs no Python worker."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not rows:
        return empty_df
    return spark.createDataFrame(
        pa.table([*zip(*rows)], schema=empty_df.toArrow().schema)
    ).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in ("row", "key", "a.b", *names))
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
