"""Shuffle large numbers of narrow integer rows as compressed arrays, at a fraction of the size of Spark rows.

Within a task, a *table* is an int64 matrix in which ``table[0]`` holds the keys and ``table[1:]`` the value
columns. For the shuffle, it is serialised into packed *blocks* (parcels): one Spark row per hash bucket of its keys.

More buckets mean larger gaps between the keys in each bucket. A block therefore omits the part of each key that can
be recovered from its bucket id, so the encoded size of a row does not grow with the number of buckets.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from driftload.llm.batches import map_batches

type Batches = Iterator[pa.RecordBatch]

_PACKED_BLOCK_SCHEMA = (
    "bucket INT, buckets INT, width INT, length INT, sorted_by INT, content BINARY"
)
_PACK_BATCH_SIZE = 1 << 20
# From this row count up, it pays to give each byte plane of each column its own Zstandard frame and entropy table.
_LARGE_BLOCK_THRESHOLD = 2000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_INT64 = np.dtype("<i8")
_LOW_32_MASK = (1 << 32) - 1


def pack(
    df: DataFrame,
    build_tables: Callable[[Batches], Iterable[np.ndarray]],
    num_buckets: int,
    sorted_by: int = 0,
) -> DataFrame:
    """Run ``build_tables`` on each partition and pack the output into blocks. Column ``sorted_by`` compresses best."""

    def pack_partition(batches: Batches) -> Iterator[list]:
        for table in _coalesce_tables(build_tables(batches)):
            bucket_ids = _assign_buckets(table[0], num_buckets)
            row_counts = np.bincount(bucket_ids)
            used_buckets = np.flatnonzero(row_counts)
            bucket_rows = np.split(
                bucket_ids.argsort(stable=True), row_counts[used_buckets].cumsum()[:-1]
            )
            payloads = [
                _compress_table(table.take(rows, axis=1), num_buckets, sorted_by)
                for rows in bucket_rows
            ]
            n = len(used_buckets)
            yield [
                used_buckets,
                [num_buckets] * n,
                [len(table)] * n,
                row_counts[used_buckets],
                [sorted_by] * n,
                payloads,
            ]

    return map_batches(df, pack_partition, _PACKED_BLOCK_SCHEMA)


def pack_rows(df: DataFrame, num_buckets: int) -> DataFrame:
    """Pack rows of non-null BIGINT columns into blocks, using the first column as the key."""
    return pack(
        df,
        lambda batches: (
            np.array([*map(np.asarray, batch.columns)]) for batch in batches
        ),
        num_buckets,
    )


def partition_by_bucket(blocks_df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition blocks into one partition per bucket."""
    return blocks_df.repartitionById(num_buckets, col("bucket"))


def copartition_with_lookup(
    lookup_df: DataFrame, probe_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Co-partition both inputs by bucket, lookup blocks first. Read the result with :func:`unpack_with_lookup`."""
    union_df = lookup_df.withColumn("is_behind", lit(False)).union(
        probe_df.withColumn("is_behind", lit(True))
    )
    return partition_by_bucket(union_df, num_buckets).sortWithinPartitions("is_behind")


def unpack(batches: Batches) -> Iterator[np.ndarray]:
    return (
        _decompress_table(block) for batch in batches for block in batch.to_pylist()
    )


def unpack_sums(batches: Batches) -> Iterator[np.ndarray]:
    """Unpack a whole partition and yield its :func:`sum_by_key`. An empty partition yields nothing."""
    if blocks := [block for batch in batches for block in batch.to_pylist()]:
        yield sum_by_key(np.hstack([*map(_decompress_table, blocks)]))


def unpack_with_lookup(
    batches: Batches, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket's lookup table (``width`` columns, sorted by key) paired with each of its probe tables."""
    lookup = np.zeros((width, 1), np.int64)
    blocks = (block for batch in batches for block in batch.to_pylist())
    for is_probe, group in groupby(blocks, itemgetter("is_behind")):
        if is_probe:
            for block in group:
                yield lookup, _decompress_table(block)
        else:
            lookup = sum_by_key(np.hstack([*map(_decompress_table, group)]))


def look_up(lookup: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the value columns for ``keys`` from a sorted lookup table, with zeros for missing keys."""
    indices = lookup[0].searchsorted(keys).clip(max=lookup.shape[1] - 1)
    return lookup[1:].take(indices, axis=1) * (lookup[0, indices] == keys)


def sum_by_key(table: np.ndarray) -> np.ndarray:
    """Group by key and sum the value columns, sorting the result by key. The table must not be empty."""
    order = table[0].argsort(stable=True)
    keys = table[0, order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return np.array(
        [
            keys[starts],
            *(np.add.reduceat(column[order], starts) for column in table[1:]),
        ]
    )


def partial_sums(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small tables up to the packing batch size and pre-aggregate each batch with :func:`sum_by_key`."""
    return map(sum_by_key, _coalesce_tables(tables))


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Compute bucket ids: the remainder that :func:`_shorten_keys` drops, offset by a hash of the shortened key."""
    offset_keys = _hash_keys(_shorten_keys(keys, num_buckets), num_buckets) + (
        keys & _LOW_32_MASK
    )
    return (offset_keys % num_buckets).astype(np.min_scalar_type(num_buckets))


def _hash_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((keys.view(np.uint64) * _GOLDEN_RATIO >> 32) * num_buckets >> 32).view(
        np.int64
    )


def _shorten_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Divide only the low 32 bits by ``num_buckets``, so a composite key of two small integers keeps that form."""
    return keys & ~_LOW_32_MASK | (keys & _LOW_32_MASK) // num_buckets


def _restore_keys(short_keys: np.ndarray, bucket: int, num_buckets: int) -> np.ndarray:
    remainders = (bucket - _hash_keys(short_keys, num_buckets)) % num_buckets
    return (
        short_keys & ~_LOW_32_MASK
        | (short_keys & _LOW_32_MASK) * num_buckets + remainders
    )


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode the high and low 32 bits separately. The low half restarts from 0 when the high half changes."""
    previous = np.append(0, sorted_values[:-1])
    return sorted_values - np.where(
        sorted_values >> 32 == previous >> 32, previous, previous & ~_LOW_32_MASK
    )


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    high = deltas & ~_LOW_32_MASK
    low = deltas & _LOW_32_MASK
    low_cumsum = low.cumsum()
    return high.cumsum() | low_cumsum - np.maximum.accumulate(
        (low_cumsum - low) * (high != 0)
    )


def _coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small tables of equal width, since larger blocks compress better."""
    buffers, row_counts = defaultdict(list), Counter()
    for table in filter(np.size, tables):
        width, length = table.shape
        buffers[width].append(table)
        row_counts[width] += length
        if row_counts[width] >= _PACK_BATCH_SIZE:
            is_single_table = row_counts.pop(width) == length
            yield (
                buffers.pop(width)[0]
                if is_single_table
                else np.hstack(buffers.pop(width))
            )
    yield from map(np.hstack, buffers.values())


def _compress_table(table: np.ndarray, num_buckets: int, sorted_by: int) -> bytes:
    """Delta-encode the sort column and compress the table by byte plane, since the high-order bytes are mostly 0."""
    table = np.ascontiguousarray(
        table.take(table[sorted_by].argsort(stable=True), axis=1), _INT64
    )
    table[0] = _shorten_keys(table[0], num_buckets)
    table[sorted_by] = _delta_encode(table[sorted_by])
    planes = table.view(np.uint8).reshape(*table.shape, _INT64.itemsize).swapaxes(1, 2)
    frames = planes.ravel().reshape(
        len(table) * _INT64.itemsize if table.shape[1] >= _LARGE_BLOCK_THRESHOLD else 1,
        -1,
    )
    return b"".join(pa.compress(frame, "zstd", asbytes=True) for frame in frames)


def _decompress_table(parcel: dict) -> np.ndarray:
    width = parcel["width"]
    length = parcel["length"]
    sorted_by = parcel["sorted_by"]
    content = pa.decompress(
        parcel["content"], width * length * _INT64.itemsize, "zstd", asbytes=True
    )
    planes = np.frombuffer(content, np.uint8).reshape(width, _INT64.itemsize, length)
    table = np.stack(planes.swapaxes(0, 1), axis=-1).view(_INT64).reshape(width, length)
    table[sorted_by] = _delta_decode(table[sorted_by])
    table[0] = _restore_keys(table[0], parcel["bucket"], parcel["buckets"])
    return table
