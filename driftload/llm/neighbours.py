"""Approximate nearest neighbour search using shifted space-filling curves.

Vectors are sorted by range partitioning along several Hilbert curves, each with its own random projection.
On every curve, a query is compared with the vectors in a window of ranks around its own. The top
candidates from all windows are merged and ranked by exact distance.

The required window size depends on the data, so it is estimated: the exact neighbours of a few probe
vectors are located on the curves, and the smallest window that reaches the target recall is used.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    lit,
    mode,
    percentile,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from driftload.functions.columns import empty_frame
from driftload.llm.batches import arrow_schema, map_batches, to_matrix
from driftload.llm.hilbert import ShiftedCurves
from driftload.operators.ordering import OrderedGroups, position
from driftload.session import materialize

RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
# Sample size for fitting the curves' centre and scale, and how many sampled vectors are used to estimate the window.
SAMPLE_VECTORS = 2048
PROBES = 256
# Each UDF call compares this many vectors against up to roughly the same number of queries.
BLOCK_VECTORS = 2048

_PAIRS_SCHEMA = "query BIGINT, entry BIGINT, score DOUBLE"
_QUERY_BATCH_SIZE = 128
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    curves: int = 16,
    recall: float = 0.98,
    window: int | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row matching ``is_query``, excluding the row itself.

    ``vectors`` must have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a one-based ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance in double precision. Ties go to the smaller id. ``window`` is
    the number of ranks searched on either side of a query. It defaults to the smallest window that reaches the
    target ``recall`` on the probes' exact neighbours.

    Rows are dropped if their id is null, or if their vector is null, is all zeros, has a null or non-finite
    component, or differs from the most common dimension. Duplicate ids keep the smallest vector. Other columns
    are ignored. Identical vectors are deduplicated into one index entry, so they cannot fill up a window.
    """
    points = _filter_valid_vectors(vectors, is_query)
    entries = materialize(_entries(points, k + 1))
    n_entries, n_queries = entries.agg(count("*"), count_if("asked")).first()
    if not n_queries:
        return empty_frame(vectors.sparkSession, RESULT_SCHEMA)
    sample = (
        entries.select("entry", "vector")
        .orderBy(xxhash64("entry"))
        .limit(SAMPLE_VECTORS)
        .toArrow()
    )
    ranks = _ranks(entries, ShiftedCurves.fit(to_matrix(sample["vector"]), curves))
    window = window or max(
        _estimate_window_size(
            _exact_neighbours(sample[:PROBES], entries, k + 1), ranks, recall
        ),
        k,
    )
    # Salt the queries and replicate each block per salt if it would get too many queries for one UDF call.
    n_salts = math.ceil(
        min(2 * window + block_vectors, n_entries)
        * n_queries
        / n_entries
        / block_vectors
    )
    candidate_pairs = _search_windows(
        entries.join(ranks, "entry"), window, k + 1, block_vectors, n_salts
    )
    return _expand_entries_to_rows(
        _top_k_per_query(candidate_pairs, k + 1), entries, points, k
    )


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    # All vectors are shuffled once per curve, so keep float vectors in single precision until distances are computed.
    element_type = (
        "float"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vector = col("embedding").cast(f"array<{element_type}>")
    df = vectors.select(
        col("vec_id").cast("bigint"), vector.alias("vector"), is_query.alias("asked")
    )
    valid_df = df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors are bitwise identical.
    min_vector = transform(F.min("vector"), lambda x: x + lit(0).cast(element_type))
    points = materialize(
        valid_df.groupBy("vec_id").agg(
            min_vector.alias("vector"), (count_if("asked") > 0).alias("asked")
        )
    )
    most_common_dim = points.agg(mode(size("vector"), deterministic=True)).first()[0]
    return points.where(size("vector") == most_common_dim)


def _entries(points: DataFrame, top_k: int) -> DataFrame:
    """Deduplicate on ``vector``, identifying each index entry by its smallest id.

    Only the ``top_k`` smallest ids are kept per vector, since later duplicates always lose the tiebreak.
    """
    row_number = F.row_number().over(
        Window.partitionBy("vector", "asked").orderBy("vec_id")
    )
    top_df = points.withColumn("place", row_number).where(col("place") <= top_k)
    return top_df.groupBy("vector").agg(
        F.min("vec_id").alias("entry"),
        F.slice(sort_array(collect_list("vec_id")), 1, top_k).alias("ids"),
        F.max("asked").alias("asked"),
    )


def _ranks(entries: DataFrame, curves: ShiftedCurves) -> DataFrame:
    """Compute the ``rank`` of each ``entry`` on each ``curve``."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            keys = curves.keys(to_matrix(batch["vector"]))
            yield [
                np.tile(batch["entry"], len(keys)),
                np.repeat(np.arange(len(keys)), len(batch)),
                keys.ravel(),
            ]

    keyed_df = materialize(
        map_batches(
            entries.select("entry", "vector"),
            compute_keys,
            "entry BIGINT, curve INT, key BIGINT",
        )
    )
    ordered = OrderedGroups.of(keyed_df, ["curve"], ["key", "entry"]).measure(
        rank=position()
    )
    return materialize(ordered.rows.select("entry", "curve", "rank"))


def _exact_neighbours(probes: pa.Table, entries: DataFrame, top_k: int) -> DataFrame:
    probes = probes.combine_chunks().take(np.arange(len(probes)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (_top_k_candidates(probes, batch, top_k) for batch in batches)

    return _top_k_per_query(
        map_batches(entries.select("entry", "vector"), scan, _PAIRS_SCHEMA), top_k
    ).where("query != entry")


def _estimate_window_size(pairs: DataFrame, ranks: DataFrame, recall: float) -> int:
    """Return the rank distance that covers the fraction ``recall`` of ``pairs`` on at least one curve.

    ``pairs`` must be small enough to broadcast.
    """
    query_ranks = ranks.toDF("query", "curve", "query_rank").join(
        broadcast(materialize(pairs)), "query"
    )
    pair_ranks = ranks.join(broadcast(materialize(query_ranks)), ["entry", "curve"])
    gaps = pair_ranks.groupBy("query", "entry").agg(
        expr("min(abs(rank - query_rank)) AS gap")
    )
    return math.ceil(gaps.agg(percentile("gap", recall)).first()[0] or 0)


def _search_windows(
    ranked_df: DataFrame, window: int, top_k: int, block_vectors: int, n_salts: int
) -> DataFrame:
    """Find each query's nearest entries in every block of ranks that overlaps one of its windows."""
    columns = ("curve", "rank", "entry", "vector")
    overlapping_blocks = f"sequence(greatest(rank - {window}, 0) div {block_vectors}, (rank + {window}) div {block_vectors})"
    salt = f"pmod(xxhash64(entry), {n_salts}) AS lane"
    queries = ranked_df.where("asked").selectExpr(
        *columns, f"explode({overlapping_blocks}) AS block", salt
    )
    all_salts = f"explode(sequence(0L, {n_salts - 1}L)) AS lane"
    candidates = ranked_df.selectExpr(
        *columns, f"rank div {block_vectors} AS block", all_salts
    )
    schema = arrow_schema(_PAIRS_SCHEMA)

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_table = query_table.sort_by("rank")
        candidate_table = candidate_table.sort_by("rank")
        results = []
        ranks = candidate_table["rank"].to_numpy()
        for batch in (
            query_table.to_batches(_QUERY_BATCH_SIZE) if len(query_table) else ()
        ):
            query_ranks = batch["rank"].to_numpy()
            start, stop = ranks.searchsorted(
                [query_ranks[0] - window, query_ranks[-1] + window + 1]
            )
            if start < stop:
                in_window = abs(query_ranks[:, None] - ranks[start:stop]) <= window
                results.append(
                    pa.record_batch(
                        _top_k_candidates(
                            batch, candidate_table[start:stop], top_k, in_window
                        ),
                        schema=schema,
                    )
                )
        return pa.Table.from_batches(results, schema)

    group_keys = ("curve", "block", "lane")
    # Re-alias the columns so that Spark can disambiguate the two sides of this self-join.
    return (
        queries.toDF(*queries.columns)
        .groupBy(*group_keys)
        .cogroup(candidates.groupBy(*group_keys))
        .applyInArrow(search_block, _PAIRS_SCHEMA)
    )


def _top_k_candidates(
    queries, candidates, top_k: int, mask: np.ndarray | bool = True
) -> list[np.ndarray]:
    """Return query ids, entry ids and exact distances for each query's ``top_k`` nearest candidates within ``mask``."""
    query_matrix = to_matrix(queries["vector"])
    candidate_matrix = to_matrix(candidates["vector"])
    # Shortlist candidates with a matrix product, allowing a margin for its rounding error.
    sq_norm_sums = np.square(query_matrix).sum(axis=1)[:, None] + np.square(
        candidate_matrix
    ).sum(axis=1)
    approx_sq_dists = np.where(
        mask, sq_norm_sums - 2 * query_matrix @ candidate_matrix.T, np.inf
    )
    tolerance = _ROUNDING_TOLERANCE * sq_norm_sums
    kth = min(top_k, len(candidate_matrix)) - 1
    rows, columns = np.nonzero(
        mask
        & (
            approx_sq_dists - tolerance
            <= np.partition(approx_sq_dists + tolerance, kth)[:, kth, None]
        )
    )
    shortlists = np.split(columns, rows.searchsorted(np.arange(1, len(query_matrix))))
    sq_dists = [
        np.square(candidate_matrix[shortlist] - query).sum(axis=1)
        for query, shortlist in zip(query_matrix, shortlists)
    ]
    scores = np.sqrt(np.concatenate(sq_dists))
    entries = candidates["entry"].to_numpy()[columns]
    top_indices = np.lexsort((entries, scores, rows))[
        np.arange(len(rows)) - rows.searchsorted(rows) < top_k
    ]
    return [
        queries["entry"].to_numpy()[rows[top_indices]],
        entries[top_indices],
        scores[top_indices],
    ]


def _top_k_per_query(pairs: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` nearest distinct entries per query. Spark pushes the rank limit below the shuffle."""
    rank = dense_rank().over(Window.partitionBy("query").orderBy("score", "entry"))
    top_df = pairs.withColumn("place", rank).where(col("place") <= top_k)
    return top_df.groupBy("query", "entry").agg(F.min("score").alias("score"))


def _expand_entries_to_rows(
    top_pairs: DataFrame, entries: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    """Expand deduplicated entries back to their original rows, for both queries and neighbours."""
    neighbours = top_pairs.join(
        entries.select("entry", explode("ids").alias("vec_id")), "entry"
    )
    neighbour_lists = neighbours.groupBy("query").agg(
        sort_array(collect_list(struct("score", "vec_id"))).alias("nearest")
    )
    lists_by_vector = neighbour_lists.join(
        entries.where("asked").selectExpr("entry AS query", "vector"), "query"
    )
    query_results = (
        points.where("asked")
        .selectExpr("vec_id AS query_id", "vector")
        .join(lists_by_vector, "vector")
    )
    nearest_excluding_self = (
        f"slice(filter(nearest, other -> other.vec_id != query_id), 1, {k})"
    )
    return query_results.selectExpr(
        "query_id", f"posexplode({nearest_excluding_self})"
    ).selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
