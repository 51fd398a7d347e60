"""Test packing integer rows into compressed arrays for shuffling."""

import numpy as np
import pytest

from driftload.llm import parcels
from driftload.llm.batches import map_batches
from tests.support import collect_tuples

KEYS = [-(2**63), -1, 0, 1, 2**32, 2**63 - 1]
KEY_VALUE_SCHEMA = "key BIGINT, value BIGINT"


def test_sums_by_key_are_exact_across_int64_range(spark):
    df = spark.createDataFrame(
        [(key, value) for key in KEYS for value in (key // 2, -7)], KEY_VALUE_SCHEMA
    )
    sums_df = map_batches(
        parcels.partition_by_bucket(parcels.pack_rows(df, 2), 2),
        parcels.unpack_sums,
        KEY_VALUE_SCHEMA,
    )
    assert sorted(collect_tuples(sums_df)) == [(key, key // 2 - 7) for key in KEYS]


def test_missing_key_returns_zero_even_in_bucket_without_lookup_rows(spark):
    def look_up_values(batches):
        pairs = parcels.unpack_with_lookup(batches, 2)
        return (
            np.vstack([table[0], parcels.look_up(lookup, table[0])])
            for lookup, table in pairs
        )

    lookup_df = parcels.pack_rows(
        spark.createDataFrame([(-1, 5), (2**32, 6)], KEY_VALUE_SCHEMA), 8
    )
    probe_df = parcels.pack_rows(
        spark.createDataFrame([(key, 0) for key in KEYS], KEY_VALUE_SCHEMA), 8
    )
    rows = collect_tuples(
        map_batches(
            parcels.copartition_with_lookup(lookup_df, probe_df, 8),
            look_up_values,
            KEY_VALUE_SCHEMA,
        )
    )
    assert sorted(rows) == [(key, {-1: 5, 2**32: 6}.get(key, 0)) for key in KEYS]


@pytest.mark.parametrize(("buckets", "sorted_by"), [(1, 0), (7, 0), (7, 1), (256, 0)])
def test_pack_unpack_round_trip(spark, buckets, sorted_by):
    numbers = [
        *KEYS,
        *(
            (high << 32) + low
            for high in (-2, 0, 3)
            for low in (2, 9, 255, 256, 2**31, 2**32 - 1)
        ),
    ]
    rows = [(key, value) for key in numbers for value in numbers]
    packed_df = parcels.pack(
        spark.range(1, numPartitions=1),
        lambda _: [np.array(rows).T],
        buckets,
        sorted_by,
    )
    assert sorted(
        collect_tuples(map_batches(packed_df, parcels.unpack, KEY_VALUE_SCHEMA))
    ) == sorted(rows)


def test_more_buckets_add_little_size_overhead(spark):
    ids_df = spark.range(300_000, numPartitions=1)
    keys_df = ids_df.selectExpr(
        "shiftleft(pmod(xxhash64(id), 100), 32) + pmod(xxhash64(id, 1), 60000) AS key"
    )
    few_buckets_size, many_buckets_size = (
        collect_tuples(parcels.pack_rows(keys_df, buckets), "sum(length(content))")[0][
            0
        ]
        for buckets in (2, 50)
    )
    assert many_buckets_size < 1.15 * few_buckets_size
