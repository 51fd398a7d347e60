"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from driftload.llm import simhash
from driftload.llm.bk_tree import BKTree
from driftload.llm.components import connected_components
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_rows, collect_tuples

ALL_BITS = (1 << 64) - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(fingerprints, radius=3):
    component_ids = {}
    for root in range(len(fingerprints)):
        queue = [] if root in component_ids else [root]
        for node in queue:
            neighbours = [
                i
                for i, candidate in enumerate(fingerprints)
                if i not in component_ids
                and hamming_distance(fingerprints[node], candidate) <= radius
            ]
            component_ids |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return [
        (doc_id, fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


def generate_near_duplicates(count, seed, bits=range(64)):
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng, values = random.Random(seed), [0, ALL_BITS]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(values) ^ flip_mask
        )
    return [to_signed_int64(value) for value in values]


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.unique(generate_near_duplicates(300, 0))
    probes = np.unique(generate_near_duplicates(400, 0))
    actual = zip(
        *(array.tolist() for array in BKTree.build(values).search(probes, radius))
    )
    assert sorted(actual) == [
        (p, v)
        for p in probes.tolist()
        for v in values.tolist()
        if hamming_distance(p, v) <= radius
    ]


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(1000, 4), (10**9, 10), (10**11, 20)]
)
def test_near_duplicates_share_shard_key_at_any_corpus_size(fingerprints, masks):
    shard_masks = simhash.shard_masks(fingerprints, 3, 256)
    rng = random.Random(0)
    assert len(shard_masks) == masks
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flip_mask & mask for mask in shard_masks)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (-5, -5),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (900, *range(501, 800))
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("radius", "tree_nodes", "max_broadcast"),
    [(3, 1024, 10**6), (3, 16, 0), (1, 16, 10**6)],
)
def test_groups_match_brute_force_with_skewed_shards(
    spark, monkeypatch, radius, tree_nodes, max_broadcast
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", max_broadcast)
    fingerprints = (
        generate_near_duplicates(400, 1)
        + generate_near_duplicates(400, 2, bits=range(0, 64, 2))
        + [7] * 400
    )
    fingerprints_df = create_df(
        spark, [*enumerate(fingerprints)], "doc_id BIGINT, fingerprint BIGINT"
    )
    assert_same_rows(
        collect_tuples(simhash.group_fingerprints(fingerprints_df, radius, tree_nodes)),
        reference_components(fingerprints, radius),
    )


def test_splits_oversized_buckets_without_losing_near_duplicate_pairs(spark):
    fingerprints = sorted(set(generate_near_duplicates(1500, 3, bits=range(0, 64, 2))))
    fingerprints_df = create_df(spark, [*zip(fingerprints)], "fingerprint BIGINT")
    buckets = simhash._assign_buckets(
        fingerprints_df, simhash.shard_masks(0, 3, 1), 3, limit=60
    ).groupBy("mask", "bits")
    bucket_members = [
        sorted(bucket)
        for *_, bucket in buckets.agg({"fingerprint": "collect_set"}).collect()
    ]
    assert max(map(len, bucket_members)) <= 60
    candidate_pairs = {
        pair for bucket in bucket_members for pair in combinations(bucket, 2)
    }
    assert {
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    } <= candidate_pairs


def test_groups_documents_by_full_text_fingerprint(spark):
    generator = TextGenerator()
    long_text = generator.prose(7000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two Words",
        "a b c d",
        "école",
        "École",
        long_text,
        f"{long_text} changed",
        generator.prose(),
    ]
    expected = reference_components([reference_fingerprint(text) for text in texts])
    assert_same_rows(
        collect_tuples(
            simhash.near_duplicate_groups(create_documents_df(spark, texts))
        ),
        expected,
    )
    assert [component_id for *_, component_id in expected] == [
        0,
        0,
        0,
        3,
        4,
        5,
        3,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
    ]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    input_rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "A b"),
        (3, "a  B"),
        (None, "alone"),
        (None, "alone"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, input_rows, DOCUMENT_SCHEMA),
        "fingerprint",
        "component_id",
        "place",
    )
    expected_components = [
        (2, 2),
        (2, 2),
        (None, 2),
        (3, 2),
        (None, None),
        (None, None),
        (4, 4),
    ]
    assert_rows(
        simhash.near_duplicate_groups(docs_df),
        "doc_id, component_id",
        expected_components,
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.where("place = 'own place'"),
        "doc_id, text",
        [(2, "a b"), (None, "alone"), (4, None)],
    )


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
