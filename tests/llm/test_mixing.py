"""Test Pfair mixing against a slot-by-slot reference scheduler."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftload.llm.mixing import (
    OTHER_SOURCES,
    balanced_weights,
    mix,
    period_slots,
    schedule,
)
from tests.llm.support import create_df, get_executed_plan, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

SOURCE_SCHEMA = "doc_id BIGINT, source STRING"


def create_corpus(spark, sizes):
    return create_df(spark, [*enumerate(Counter(sizes).elements())], SOURCE_SCHEMA)


def earliest_deadline_first(weights, num_slots):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    allocated = Counter()
    for slot in range(num_slots):
        released = (
            source
            for source in shares
            if math.floor(allocated[source] / shares[source]) <= slot
        )
        selected = min(
            released,
            key=lambda source: (
                math.ceil((allocated[source] + 1) / shares[source]),
                source,
            ),
        )
        allocated[selected] += 1
        assert all(
            abs(allocated[source] - share * (slot + 1)) < 1
            for source, share in shares.items()
        )
        yield selected


@settings(database=None, deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_repeated_period_matches_reference_schedule(weights):
    stream_weights = dict(enumerate(weights))
    period = sorted(
        (slot, stream)
        for stream, slots in period_slots(stream_weights).items()
        for slot in slots
    )
    assert [stream for _, stream in period] * 3 == [
        *earliest_deadline_first(stream_weights, 3 * sum(weights))
    ]


@pytest.mark.parametrize("block_size", [1, 4])
def test_rows_follow_schedule_until_a_source_is_exhausted(spark, block_size):
    sizes = {"hot": 900, "b": 61, "c": 90, "d": 90}
    weights = {"hot": 13, "b": 3, "c": 2, "d": 2}
    shares = {source: weight / 20 for source, weight in weights.items()}
    rows = (
        schedule(create_corpus(spark, sizes), shares, block_size)
        .orderBy("position")
        .collect()
    )
    expected_order = [*earliest_deadline_first(weights, rows[-1].slot + 1)]
    assert sorted(row.doc_id for row in rows) == [*range(sum(sizes.values()))]
    assert all(
        expected_order[row.slot] == row.source
        and row.release <= row.slot < row.deadline
        for row in rows
    )
    mixed = [row for row in rows if row.in_mix]
    assert [row.position for row in mixed] == [*range(len(mixed))]
    assert expected_order[len(mixed) // block_size] == "b"
    assert sum(row.source == "b" for row in mixed) == 61 // block_size * block_size


def test_order_depends_on_seed_not_partitioning(spark, settings):
    df = create_corpus(spark, {"a": 40, "b": 20})
    weights = {"a": 2, "b": 1}
    baseline = collect_tuples(mix(df, weights))
    settings({"spark.sql.shuffle.partitions": "7"})
    assert len(baseline) == 60 and baseline == collect_tuples(
        mix(df.repartition(5), weights)
    ) != collect_tuples(mix(df, weights, seed=1))


def test_handles_null_unlisted_missing_and_zero_weight_sources(spark):
    df = create_corpus(spark, {"a": 2, None: 1, "unnamed": 1, "off": 1})
    for other_weight, expected in ((1, {"a": 2, None: 1, "unnamed": 1}), (0, {"a": 2})):
        scheduled = schedule(
            df,
            {"a": 1, "absent": 5, "off": 0}
            | ({OTHER_SOURCES: other_weight} if other_weight else {}),
        ).collect()
        assert (
            len(scheduled) == 5
            and Counter(row.source for row in scheduled if row.in_mix) == expected
        )
        assert all((row.slot is None) != row.in_mix for row in scheduled)


def test_handles_duplicates_null_ids_long_texts_and_conflicting_columns(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a", ""), (None, "a", "x" * 200_000)]
    df = with_conflicting_columns(
        create_df(spark, rows, f"{SOURCE_SCHEMA}, text STRING"),
        "stream",
        "rank",
        "slot",
        "own",
    )
    assert sorted(collect_tuples(schedule(df, {"a": 1}), "slot", "rank")) == [
        (slot, "own rank") for slot in range(4)
    ]
    assert_same_rows(collect_tuples(mix(df, {"a": 1})), collect_tuples(df))


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_corpus(spark, {})
    assert (
        balanced_weights(empty_df).isEmpty()
        and mix(empty_df, balanced_weights(empty_df)).isEmpty()
    )
    assert mix(empty_df, {}).isEmpty() and schedule(empty_df, {"a": 1}).isEmpty()


def test_irrational_weights_match_to_five_decimals_and_tiny_weights_get_slots(spark):
    weights = {"a": math.pi, "b": 300**0.3, "c": 1, "faint": 1e-9}
    rows = (
        schedule(
            create_corpus(spark, {"a": 200, "b": 300, "c": 90, "faint": 1}), weights
        )
        .orderBy("position")
        .collect()
    )
    shares = {row.source: row.target_share for row in rows}
    allocated = Counter()
    assert shares == pytest.approx(
        {name: weights[name] / sum(weights.values()) for name in weights}, abs=2e-5
    )
    for row in (row for row in rows if row.in_mix):
        allocated[row.source] += 1
        assert all(
            abs(allocated[source] - share * allocated.total()) < 1
            for source, share in shares.items()
        )
    assert allocated["b"] == 300


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        schedule(create_corpus(spark, {"a": 1, "b": 1}), {"a": 1, "b": weight})


def test_balanced_weights_cap_hot_source_and_retain_small_sources(spark):
    df = create_corpus(
        spark, {"hot": 1200, "b": 400, "c": 380} | {f"stray {i}": 1 for i in range(20)}
    )
    weights_df = balanced_weights(df, keep=0.8)
    assert dict(collect_tuples(weights_df)) == {"hot": 800, "b": 400, "c": 380} | {
        f"stray {i}": 1 for i in range(20)
    }
    assert 1600 <= mix(df, weights_df).count() <= 1603


def test_long_tail_sources_are_fully_retained_and_meet_deadlines(spark):
    tail_sizes = {f"small {i}": 4 + i % 3 for i in range(1199)} | {None: 6}
    df = create_corpus(spark, {"hot": 3000} | tail_sizes)
    quotas = {"hot": 1200} | tail_sizes
    mixed = (
        schedule(df, balanced_weights(df)).where("in_mix").orderBy("position").collect()
    )
    assert Counter(row.source for row in mixed[:7200]) == quotas
    allocated = Counter()
    for slot, row in enumerate(mixed):
        share = Fraction(quotas[row.source], 7200)
        block = allocated[row.source]
        assert (row.slot, row.block, row.target_share) == (slot, block, float(share))
        assert (
            math.floor(block / share)
            == row.release
            <= slot
            < row.deadline
            == math.ceil((block + 1) / share)
        )
        allocated[row.source] += 1


@pytest.mark.parametrize("block_size", [1, 4])
def test_rare_sources_in_large_table_are_fully_retained(spark, block_size):
    source_expr = "CASE WHEN id = 0 THEN NULL WHEN id < 8 THEN 'rare' WHEN id < 50000 THEN 'b' ELSE 'hot' END AS source"
    df = spark.range(200_000).selectExpr("id AS doc_id", source_expr)
    quotas = {None: 1, "rare": 7, "b": 49_992, "hot": 110_000}
    block_counts = {
        source: math.ceil(quota / block_size) for source, quota in quotas.items()
    }
    period = sum(block_counts.values())
    scheduled = schedule(df, balanced_weights(df), block_size).toArrow().to_pylist()
    assert len({row["position"] for row in scheduled}) == 200_000
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in scheduled)
    assert all(
        row["target_share"] == block_counts[row["source"]] / period for row in scheduled
    )
    assert (
        Counter(
            row["source"] for row in scheduled if row["in_mix"] and row["slot"] < period
        )
        == quotas
    )


def test_handles_quotas_for_missing_sources_and_sources_without_quota(spark):
    quotas_df = create_df(
        spark, [("a", 2), ("absent", 2), ("off", 0)], "source STRING, quota BIGINT"
    )
    scheduled_df = schedule(
        create_corpus(spark, {"a": 2, "off": 1, None: 1}), quotas_df
    )
    expected = [
        ("a", 0, True),
        ("a", 1, True),
        ("off", None, False),
        (None, None, False),
    ]
    assert Counter(collect_tuples(scheduled_df, "source", "slot", "in_mix")) == Counter(
        expected
    )


def test_plan_avoids_python_udfs_and_partitioning_by_source_alone(spark):
    plan = get_executed_plan(schedule(create_corpus(spark, {"a": 3}), {"a": 1}))
    assert not re.search("Python|Arrow|SinglePartition|NestedLoop", plan)
    assert re.search(r"row_number\(\) windowspecdefinition\(range#\d+, stream#", plan)
