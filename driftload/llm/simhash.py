"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so exact copies add no search cost. The distinct fingerprints are
partitioned into shards such that any two within the Hamming radius share a shard, and dense clusters of
near-duplicates are split repeatedly until their shards are small. Each shard is indexed by a few BK-trees
of bounded size, the trees are joined to their candidate fingerprints, and the edges that a search finds
are contracted to star graphs within each task.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from driftload.functions.columns import constant_frame
from driftload.llm.batches import to_list_array, map_batches, map_texts
from driftload.llm.bk_tree import BKTree
from driftload.llm.components import connected_components, contract_local_edges
from driftload.llm.corpus import document_key, texts
from driftload.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_NODES = 1024
# Each node takes 16 bytes. Above this total node count, trees are shuffle-joined to their probes instead of broadcast.
MAX_BROADCAST_NODES = 500_000

_BITS = 64
_SEED = 42
_MAX_MASKS = 64
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of over half of the space-joined shingles, including duplicates. A text with fewer words than a
    shingle is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. The search is exact. Null and blank texts have
    fingerprint zero and are matched like any other. A row with a null ``doc_id`` can connect other rows but
    never supplies the component id; a component of only such rows has a null id. Other input columns are dropped.
    """

    def hash_texts(batch: pa.RecordBatch) -> list:
        encoded = batch["text"].cast(pa.large_binary()).to_pylist()
        return [batch["doc_id"], [fingerprint(text, shingle_words) for text in encoded]]

    fingerprints_df = materialize(
        map_texts(texts(documents), hash_texts, "doc_id BIGINT, fingerprint BIGINT")
    )
    return group_fingerprints(fingerprints_df, max_distance, tree_nodes)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Compute :func:`near_duplicate_groups` from materialised rows of ``doc_id`` and a BIGINT ``fingerprint``."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        _build_edges(distinct_df, max_distance, tree_nodes)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    # Materialise first: Spark only splits a skewed join key if neither side ends in an aggregate.
    component_ids_df = materialize(
        members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    assignments_df = materialize(
        members_df.join(component_ids_df, "root").select("fingerprint", "component_id")
    )
    return df.join(assignments_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`, with all its columns.

    A row with a null id is kept only if every id in its group is null. Among rows that share an id, only the
    one whose text sorts first is kept.
    """
    keyed_df = documents.select(
        document_key().alias("doc_id"), struct("*").alias("row")
    )
    groups_df = near_duplicate_groups(
        keyed_df.select("doc_id", "row.text"), shingle_words, max_distance
    )
    canonical_df = keyed_df.join(
        groups_df.where("doc_id = component_id"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_df.withColumn("place", row_number).where("place = 1").select("row.*")
    )


def shard_masks(num_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks, as signed integers, such that any two values within ``radius`` match under at least one.

    The bits are split into blocks, and ``radius`` differing bits can affect at most ``radius`` blocks.
    Each mask selects a combination of all but ``radius`` blocks. More blocks give wider masks but more of them, so
    this uses the fewest blocks for which about ``shard_size`` random fingerprints match under a mask.
    """
    for num_blocks in count(radius + 1):
        is_selective = (
            num_fingerprints >> (_BITS * (num_blocks - radius) // num_blocks)
            <= shard_size
        )
        if is_selective or math.comb(num_blocks + 1, radius) > _MAX_MASKS:
            subsets = combinations(range(num_blocks), num_blocks - radius)
            return [
                _bits_to_mask(bit for bit in range(_BITS) if bit % num_blocks in subset)
                for subset in subsets
            ]


def _widen_mask(mask: int, radius: int) -> list[int]:
    """Return wider masks such that two values within ``radius`` that match under ``mask`` match under at least one."""
    unmasked_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        mask | _bits_to_mask(unmasked_bits[block :: radius + 1])
        for block in range(radius + 1)
    ]


def _bits_to_mask(bits: Iterable[int]) -> int:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()


def _build_edges(distinct_df: DataFrame, radius: int, tree_nodes: int) -> DataFrame:
    """Build edges that give the same connected components as linking all fingerprint pairs within ``radius``."""
    num_fingerprints = distinct_df.count()
    # Target a quarter of a tree's capacity per shard, so that only skewed shards need multiple trees.
    shard_size = max(tree_nodes // 4, 1)
    masks = shard_masks(num_fingerprints, radius, shard_size)
    # Up to this size, searching a bucket's trees pairwise is cheaper than splitting the bucket again.
    buckets = _assign_buckets(
        distinct_df, masks, radius, limit=2 * (radius + 1) * tree_nodes
    )
    trees_df = _build_shard_trees(
        buckets, num_fingerprints * len(masks) // shard_size + 1, tree_nodes
    )
    total_nodes = trees_df.agg(F.sum(size("nodes"))).first()[0] or 0
    # Each tree's nodes probe that tree and all earlier trees in the same shard.
    probes_df = trees_df.selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "nodes AS probes"
    )
    build_side_df = (
        broadcast(trees_df) if total_nodes <= MAX_BROADCAST_NODES else trees_df
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for probes, *tree in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                yield contract_local_edges(*BKTree(*tree).search(probes, radius))

    searches_df = probes_df.join(build_side_df, ["shard", "part"]).select(
        "probes", "nodes", "edges"
    )
    return map_batches(searches_df, search_trees, "node BIGINT, root BIGINT")


def _assign_buckets(
    distinct_df: DataFrame, masks: list[int], radius: int, limit: int
) -> DataFrame:
    """Assign each ``fingerprint`` to several (``mask``, ``bits``) buckets so that any two within ``radius`` share one.

    Buckets larger than ``limit`` are split using wider masks. This terminates because each iteration leaves
    fewer bits in which a bucket's members can differ.
    """
    spark = distinct_df.sparkSession
    bucket_cols = ["mask", "bits"]
    completed_dfs = []
    pending_df = distinct_df.select("fingerprint", explode(lit(masks)).alias("mask"))
    while True:
        pending_df = pending_df.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS bits"
        )
        skewed_df = materialize(
            pending_df.groupBy(bucket_cols)
            .count()
            .where(f"count > {limit} AND bit_count(~mask) > {radius}")
        )
        skewed_masks = [
            row.mask for row in skewed_df.select("mask").distinct().collect()
        ]
        if not skewed_masks:
            return reduce(DataFrame.union, completed_dfs, pending_df)
        completed_dfs.append(
            pending_df.join(skewed_df, bucket_cols, "left_anti").select(
                *pending_df.columns
            )
        )
        mask_rows = [
            {"mask": mask, "wider": wider}
            for mask in skewed_masks
            for wider in _widen_mask(mask, radius)
        ]
        wider_masks_df = constant_frame(spark, mask_rows, "mask BIGINT, wider BIGINT")
        rebucketed_df = pending_df.join(skewed_df, bucket_cols, "left_semi").join(
            broadcast(wider_masks_df), "mask"
        )
        pending_df = materialize(
            rebucketed_df.selectExpr("fingerprint", "wider AS mask").distinct()
        )


def _build_shard_trees(
    buckets: DataFrame, num_shards: int, tree_nodes: int
) -> DataFrame:
    """Hash whole buckets into shards and return one row per BK-tree: ``shard``, ``part``, ``nodes`` and ``edges``."""
    sharded_df = buckets.selectExpr(
        "fingerprint", f"pmod(xxhash64(mask, bits), {num_shards}) AS shard"
    )
    part_counts_df = sharded_df.groupBy("shard").agg(
        ceil(F.count("*") / tree_nodes).alias("parts")
    )
    parts_df = (
        sharded_df.join(materialize(part_counts_df.where("parts > 1")), "shard", "left")
        .selectExpr(
            "fingerprint",
            "shard",
            "pmod(xxhash64(fingerprint, shard), coalesce(parts, 1)) AS part",
        )
        .repartition("shard", "part")
        .groupBy("shard", "part")
        .agg(sort_array(collect_set("fingerprint")).alias("values"))
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            trees = [
                BKTree.build(values)
                for values in batch["values"].to_numpy(zero_copy_only=False)
            ]
            nodes = to_list_array([tree.nodes for tree in trees])
            edges = to_list_array([tree.edges for tree in trees])
            yield [batch["shard"], batch["part"], nodes, edges]

    return materialize(
        map_batches(
            parts_df,
            build_trees,
            "shard BIGINT, part BIGINT, nodes ARRAY<BIGINT>, edges ARRAY<BIGINT>",
        )
    )
