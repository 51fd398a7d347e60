"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively halved at arbitrary character positions into short leaves, which are encoded
by separate tasks. Adjacent halves are then merged bottom-up: a window around the boundary is
re-encoded, doubling in size until the tokens at both ends match the existing tokens on each side.

The result equals the encoding of the whole text. Word boundaries depend only on a few bytes of
context, and within a word a token sequence is the BPE encoding if every adjacent pair is the
encoding of its own bytes.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from driftload.llm.batches import (
    arrow_schema,
    to_list_array,
    map_batches,
    map_texts,
    split_batches,
)
from driftload.llm.corpus import unpack_row_struct, valid_text

LEAF_CHARS = 1 << 15

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The regex needs at most four characters of context.
_CONTEXT_BYTES = 16
# tiktoken's regex engine overflows its stack on a run of a million spaces.
_MAX_FAST_CHARS = 200_000
_DECODE_BATCH_SIZE = 256


class ByteLevelBpe:
    """A tokenizer built from a ``tokenizers`` JSON definition that produces the same token ids.

    It applies no special tokens, truncation or padding, but recognises added tokens that appear in the text.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        _require_plain_byte_level(config)
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
        byte_decoder = dict(enumerate(unprintable, 256))
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            token: id_
            for token, id_ in config["model"]["vocab"].items()
            if token not in self._added
        }
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in vocabulary.items()
        }
        self._ids_are_ranks = _ids_are_merge_ranks(
            definition, vocabulary, config["model"]["merges"], self._added
        )
        # Number of tokens that must match at each end: enough that some are unaffected by the boundary and window edge.
        self._margin = (
            2
            * (
                _CONTEXT_BYTES
                + max((len(token.encode()) for token in self._added), default=0)
            )
            + 2
        )

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        """Load a tokenizer from a JSON file. Only the process that builds the job reads the file."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` to token ids without chunking."""
        if self._ids_are_ranks and len(text) <= _MAX_FAST_CHARS:
            return self._fast.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.int32
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        token_indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._tokens)),
            flat_ids,
            len(self._tokens) - 1,
        )
        offsets = ids.offsets.to_numpy()
        token_bytes = pa.ListArray.from_arrays(
            offsets - offsets[0], self._tokens.take(token_indices), mask=ids.is_null()
        )
        return [
            None if raw is None else raw.decode(errors="replace")
            for raw in pc.binary_join(token_bytes, b"").to_pylist()
        ]

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive leaves into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        mid = len(leaves) // 2
        return self.join(self.concatenate(leaves[:mid]), self.concatenate(leaves[mid:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two adjacent texts, re-encoding around the boundary."""
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            stop = min(radius, len(right))
            while start > 0 and self._starts_inside_character[left[start]]:
                start -= 1
            while stop < len(right) and self._starts_inside_character[right[stop]]:
                stop += 1
            window_ids = np.concatenate((left[start:], right[:stop]))
            reencoded_ids = self.encode(self.decode(to_list_array([window_ids]))[0])
            left_matches = start == 0 or np.array_equal(
                reencoded_ids[:margin], window_ids[:margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                reencoded_ids[-margin:], window_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate((left[:start], reencoded_ids, right[stop:]))
            radius *= 2

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        bytes_by_id = {id_: token for token, id_ in self._ranks.items()}
        bytes_by_id |= {id_: token.encode() for token, id_ in self._added.items()}
        return pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)]
        )

    @cached_property
    def _starts_inside_character(self) -> np.ndarray:
        return pc.match_substring_regex(self._tokens, r"^[\x80-\xBF]").to_numpy(
            zero_copy_only=False
        )


def encode(
    documents_df: DataFrame, tokenizer: ByteLevelBpe, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Replace ``text`` with a ``token_ids`` array, overwriting any existing ``token_ids`` column.

    Duplicate rows are preserved, and other columns may contain nulls. Null or empty text yields no ids.
    Only texts longer than ``leaf_chars`` characters are shuffled; the rest are encoded in their input partition.
    """
    encoded_df = _encode_documents(
        documents_df,
        tokenizer,
        leaf_chars,
        lambda ids: [to_list_array(ids)],
        "ids ARRAY<INT>",
    )
    return unpack_row_struct(encoded_df, token_ids=col("ids"))


def decode(encoded_df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Replace ``token_ids`` with ``text`` using :meth:`ByteLevelBpe.decode`. Nulls are preserved."""
    rows_df = encoded_df.select(
        struct("*").dropFields("token_ids").alias("row"), "token_ids"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                yield [chunk["row"], tokenizer.decode(chunk["token_ids"])]

    return unpack_row_struct(
        map_batches(rows_df, decode_batches, _schema_with_row(rows_df, "text STRING")),
        text=col("text"),
    )


def round_trip(
    documents_df: DataFrame, tokenizer: ByteLevelBpe, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one task to verify a tokenizer on a corpus.

    ``text`` is replaced by the decoded text, and ``packed_ids`` holds the ids in the training shard
    format: little-endian unsigned 32-bit integers.
    """

    def pack_and_decode(ids: list[np.ndarray]) -> list:
        return [
            [row.astype("<u4").tobytes() for row in ids],
            tokenizer.decode(to_list_array(ids)),
        ]

    round_trip_df = _encode_documents(
        documents_df,
        tokenizer,
        leaf_chars,
        pack_and_decode,
        "packed BINARY, decoded STRING",
    )
    return unpack_row_struct(
        round_trip_df, packed_ids=col("packed"), text=col("decoded")
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Halve ``text`` repeatedly until every leaf has at most ``leaf_chars`` characters."""
    num_leaves = 1 << (max(len(text) - 1, 0) // leaf_chars).bit_length()
    return [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * i // num_leaves for i in range(num_leaves + 1)
        )
    ]


def _encode_documents(
    documents_df: DataFrame,
    tokenizer: ByteLevelBpe,
    leaf_chars: int,
    postprocess: Callable[[list], list],
    columns_ddl: str,
) -> DataFrame:
    """Return each ``row`` without its text, plus the columns that ``postprocess`` builds from batches of token ids."""
    rows_df = documents_df.select(
        struct("*").dropFields("text").alias("row"), valid_text()
    )
    output_schema = _schema_with_row(rows_df, columns_ddl)
    output_arrow_schema = arrow_schema(output_schema)

    def encode_short_texts(chunk: pa.RecordBatch) -> list:
        return [
            chunk["row"],
            *postprocess(
                [tokenizer.encode(text) for text in chunk["text"].to_pylist()]
            ),
        ]

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaf_indices = leaves["leaf"].to_numpy()
        unique_leaves = leaves["ids"].take(
            np.unique(leaf_indices, return_index=True)[1]
        )
        ids = tokenizer.concatenate(unique_leaves.to_numpy(zero_copy_only=False))
        source_rows = leaves["row"].filter(leaf_indices == 0)
        return pa.table(
            [source_rows, *postprocess([ids] * len(source_rows))],
            schema=output_arrow_schema,
        )

    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    leaves_df = _encode_leaves(rows_df.where(is_long), tokenizer, leaf_chars)
    merged_df = leaves_df.groupBy("tree").applyInArrow(merge_leaves, output_schema)
    return map_texts(rows_df.where(~is_long), encode_short_texts, output_schema).union(
        merged_df
    )


def _encode_leaves(
    rows_df: DataFrame, tokenizer: ByteLevelBpe, leaf_chars: int
) -> DataFrame:
    """Return ``row``, ``tree``, ``leaf`` and ``ids`` per leaf. Only rows with the same id and text share a tree."""

    def explode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in split_batches(batches):
            for row_index, text in enumerate(chunk["text"].to_pylist()):
                leaves = split_into_leaves(text, leaf_chars)
                tree_key = sha256(
                    f"{chunk['row'][row_index]['doc_id']} {text}".encode()
                ).digest()
                yield [
                    chunk["row"].take([row_index] * len(leaves)),
                    [tree_key] * len(leaves),
                    range(len(leaves)),
                    leaves,
                ]

    def encode_leaves(chunk: pa.RecordBatch) -> list:
        return [
            *chunk.columns[:-1],
            to_list_array(
                [tokenizer.encode(text) for text in chunk["text"].to_pylist()]
            ),
        ]

    leaves_df = map_batches(
        rows_df,
        explode_leaves,
        _schema_with_row(rows_df, "tree BINARY, leaf INT, text STRING"),
    ).repartition("tree", "leaf")
    return map_texts(
        leaves_df,
        encode_leaves,
        _schema_with_row(rows_df, "tree BINARY, leaf INT, ids ARRAY<INT>"),
    )


def _schema_with_row(rows_df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([rows_df.schema["row"], *StructType.fromDDL(columns_ddl)])


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    changes_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    has_context_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        raise ValueError("the tokenizer is not a byte-level BPE")
    if changes_text or has_context_flags or any(map(model.get, unsupported_options)):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE, without normalizer, prefixes or stripping"
        )


def _ids_are_merge_ranks(
    definition: str,
    vocabulary: dict[str, int],
    merges: list,
    added_tokens: dict[str, int],
) -> bool:
    """Return whether always merging the pair that forms the lowest id, as tiktoken does, reproduces ``merges``.

    This holds if ids increase in merge order and each token is the encoding of its own bytes. No added token
    may be a prefix of another, since only the ``tokenizers`` encoder prefers the longest match.
    """
    merged_ids = [vocabulary["".join(merge).replace(" ", "")] for merge in merges]
    model = Tokenizer.from_str(definition).model
    return (
        all(prev < curr for prev, curr in pairwise(merged_ids))
        and all(len(model.tokenize(token)) == 1 for token in vocabulary)
        and not any(
            curr.startswith(prev) for prev, curr in pairwise(sorted(added_tokens))
        )
    )
