"""Test BPE tree concatenation against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from driftload.llm import bpe
from driftload.llm.queries import TOKENIZER_FILE
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "'ll",
    "s",
    "a",
    "the",
    "7",
    "=",
    "-",
    "é",
    "語",
    "\U0001f600",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text()


@pytest.fixture(scope="module")
def tokenizer(definition):
    return bpe.ByteLevelBpe(definition)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def encode_by_splitting(tokenizer, text, leaf_chars):
    return tokenizer.concatenate(
        [tokenizer.encode(leaf) for leaf in bpe.split_into_leaves(text, leaf_chars)]
    ).tolist()


def test_split_into_leaves_is_balanced_and_lossless():
    assert bpe.split_into_leaves("abcdefghij", 3) == ["ab", "cde", "fg", "hij"]
    assert bpe.split_into_leaves("abc", 3) == ["abc"] and bpe.split_into_leaves(
        "", 3
    ) == [""]


@pytest.mark.parametrize("seed", range(8))
def test_concatenated_leaves_match_full_encoding_for_any_split(
    tokenizer, library, seed
):
    rng = random.Random(seed)
    text = "".join(
        rng.choice(FRAGMENTS) * rng.choice([1] * 12 + [2, 3, 400]) for _ in range(400)
    )
    assert (
        encode_by_splitting(tokenizer, text, rng.randint(40, 900))
        == library.encode(text).ids
    )


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", " ", "\n", "0", "'s", "語", "\U0001f600", "<|endoftext|>"]
)
def test_window_expands_to_cover_tokens_shifted_by_split(tokenizer, library, unit):
    text = "x" + unit * 20_001 + "y"
    assert encode_by_splitting(tokenizer, text, 7001) == library.encode(text).ids


def test_encodes_run_exceeding_fast_encoder_limit(tokenizer, library):
    text = "\n" * 1_100_000 + "x"
    assert tokenizer.encode(text).tolist() == library.encode(text).ids


def test_supports_token_ids_not_in_merge_order(definition):
    config = json.loads(definition)
    config["model"]["merges"].reverse()
    text = TextGenerator().prose(100)
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert (
        encode_by_splitting(bpe.ByteLevelBpe(json.dumps(config)), text, 500) == expected
    )


def test_rejects_tokenizer_with_normalizer(definition):
    with pytest.raises(ValueError, match="without normalizer"):
        bpe.ByteLevelBpe(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "Lowercase"}})
        )


def test_decode_matches_library_for_arbitrary_ids(tokenizer, library):
    rng = random.Random(0)
    id_lists = [
        [
            rng.choice([rng.randrange(300), rng.randrange(50_300), 50_256])
            for _ in range(n)
        ]
        for n in range(60)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert tokenizer.decode(pa.array([[1], *id_lists, None, [None, -1]])[1:]) == [
        *expected,
        None,
        "",
    ]


def test_encode_and_decode_round_trip_every_row(spark, definition, library):
    tokenizer = bpe.ByteLevelBpe(definition)
    long_text = TextGenerator().prose(300)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, long_text),
        (7, long_text),
        (7, long_text + "!"),
        (8, long_text),
        (None, long_text),
        (None, "short"),
    ]
    df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "ids", "leaf", "token_ids"
    )
    encoded_df = bpe.encode(df, tokenizer, leaf_chars=4000)
    actual = [
        (row.doc_id, tuple(row.token_ids), row.leaf) for row in encoded_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, tuple(library.encode(text or "").ids), "own leaf")
            for doc_id, text in rows
        ],
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(
        collect_tuples(bpe.decode(encoded_df, tokenizer), "doc_id", "text"), texts
    )
    packed = [
        (*row, np.array(library.encode(row[1]).ids, "<u4").tobytes()) for row in texts
    ]
    assert_same_rows(
        collect_tuples(
            bpe.round_trip(df, tokenizer, 4000), "doc_id", "text", "packed_ids"
        ),
        packed,
    )
    assert bpe.encode(create_documents_df(spark, []), tokenizer).isEmpty()
