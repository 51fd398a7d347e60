"""Scalability tests for large and skewed input: physical plan shape and hot key distribution."""

import re
from contextlib import nullcontext

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number

from driftload.jobs.windowed import WindowedLoad
from driftload.operators import ordering
from driftload.operators.fit import validate_against_schema
from driftload.operators.latest import deduplicate_windows
from driftload.operators.ordering import (
    OrderedGroups,
    lead_struct,
    max_before,
    position,
    lag_struct,
    size,
)
from driftload.operators.payloads import parse_object_records
from driftload.plans.catalog import named_queries
from driftload.reports import drift
from driftload.session import materialize
from driftload.sinks import archive
from driftload.sources import messages
from driftload.sources.dataset import CASES, Dataset
from tests.expectations import check_rows
from tests.made_up import write_dataset
from tests.support import assert_same_rows, message, collect_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Number of feeds parsed by each report.
SCHEMA_REPORTS = {
    "infer_schema_keep_nulls": 1,
    "infer_temporal_strings": 1,
    "record_shapes": 1,
    "sampled_schema_misses": 1,
    "schema_drift_timeline": 2,
}
# Substring that identifies payload parsing in a physical plan.
PARSE_PLAN_MARKER = "from_json(VariantType"


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def sample(spark, data_root):
    return lambda name: named_queries()[name](spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "latest_per_id",
        "payload_gate",
        "message_accounting",
        "infer_schema_keep_nulls",
        "merge_partial_updates",
    ],
)
def test_payload_is_scanned_and_parsed_once_in_jvm(sample, plan_of, name):
    plan = plan_of(sample(name))
    assert plan.count("FileScan") == plan.count(PARSE_PLAN_MARKER) == 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("latest_per_id", "partial_max_by"),
        ("infer_schema_keep_nulls", "partial_bit_or"),
        ("merge_partial_updates", "WindowGroupLimit .* Partial"),
    ],
)
def test_hot_key_is_reduced_before_shuffle(sample, plan_of, name, reduction):
    assert re.search(
        rf"Exchange hashpartitioning.*\n.*{reduction}", plan_of(sample(name))
    )


@pytest.fixture
def whole_plan(sample, plan_of, monkeypatch):
    """Return a function that captures the plans of a named query and its materialized intermediate results."""

    def capture_plans(name):
        plans = []
        for module in (drift, ordering):
            monkeypatch.setattr(
                module,
                "materialize",
                lambda df: plans.append(plan_of(df)) or materialize(df),
            )
        return "".join([plan_of(sample(name)), *plans])

    return capture_plans


@pytest.mark.parametrize("name", [*SCHEMA_REPORTS, "changed_fields"])
def test_reports_reduce_messages_before_deduplication(whole_plan, name):
    plan = whole_plan(name)
    assert "first(data" not in plan
    assert (
        "sha2(" in plan
        if name == "changed_fields"
        else plan.count(PARSE_PLAN_MARKER) == SCHEMA_REPORTS[name]
    )


def test_loaded_windows_are_skipped_by_predicate_pushdown(
    table, inbox, plan_of, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    messages_df = inbox.send(
        *(message(hour, hour * 60, [{"Id": "a"}]) for hour in range(5))
    ).read()
    load = WindowedLoad(table, 3600, "chats")
    load.submit(messages_df.where("message_id IN (0, 2)"))
    pending_df = load.not_loaded(messages_df)
    assert sorted(collect_tuples(pending_df, "message_id")) == [(1,), (3,), (4,)]
    plan = plan_of(pending_df)
    assert (
        "Join" not in plan
        and "hashpartitioning" not in plan
        and "GreaterThanOrEqual(publish_time" in plan
    )


def test_archive_never_partitions_records_by_window_alone(
    inbox, plan_of, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    monkeypatch.setattr(
        archive, "cached", lambda layouts_df: nullcontext(materialize(layouts_df))
    )
    monkeypatch.setattr(
        archive, "write_lines", lambda lines_df, *_: plans.append(plan_of(lines_df))
    )
    deduplicated_df = materialize(
        deduplicate_windows(inbox.send(message(1, 0, [{"Id": "a"}])).read(), 3600)
    )
    archive.write_windows(deduplicated_df, str(tmp_path), "p", 3600)
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plans[0])
    assert len(exchanges) == 2 and all(
        re.fullmatch(r"window_start#\d+, file#\w+", keys) for keys in exchanges
    )


@pytest.mark.parametrize(("limit", "shuffles"), [("10k", 1), ("10b", 2)])
def test_archive_shuffles_only_lines_when_layouts_are_broadcast(
    inbox, plan_of, settings, monkeypatch, tmp_path, limit, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    plans = []
    monkeypatch.setattr(
        archive, "cached", lambda layouts_df: nullcontext(materialize(layouts_df))
    )
    monkeypatch.setattr(
        archive, "write_lines", lambda lines_df, *_: plans.append(plan_of(lines_df))
    )
    deduplicated_df = materialize(
        deduplicate_windows(inbox.send(message(1, 0, [{"Id": "a"}])).read(), 3600)
    )
    archive.write_windows(deduplicated_df, str(tmp_path), "p", 3600)
    post_shuffle_plan, *exchanges = plans[0].split("Exchange hashpartitioning")
    assert len(exchanges) == shuffles and all(
        re.match(r"\(window_start#\d+, file#", keys) for keys in exchanges
    )
    assert ("record#" in post_shuffle_plan) == (shuffles == 2)


def test_scan_prunes_unused_columns(sample, plan_of):
    assert "ReadSchema: struct<message_id:bigint,data:binary>" in plan_of(
        sample("payload_gate")
    )


def test_schema_validation_does_not_shuffle(spark, data_root, plan_of):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    validated_df = validate_against_schema(
        parse_object_records(dataset.read("case_messages")), dataset.schema(CASES)
    )
    plan = plan_of(validated_df.where("reason IS NULL"))
    assert "Exchange" not in plan and plan.count(PARSE_PLAN_MARKER) == 1


@pytest.mark.parametrize(("files", "is_spread"), [(1, True), (4, False)])
def test_source_is_repartitioned_only_when_row_groups_leave_cores_idle(
    inbox, plan_of, monkeypatch, files, is_spread
):
    monkeypatch.setattr(messages, "_SPLIT_BYTES", 0)
    for message_id in range(files):
        inbox.send(message(message_id, 0, []))
    assert ("Exchange" in plan_of(inbox.read())) == is_spread


def test_ordered_groups_split_hot_key_and_match_native_window_functions(
    spark, settings
):
    settings(MANY_PARTITIONS_CONF)
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, -1, id % 101) AS key", "id AS time", "hash(id) AS value"
    )
    groups = OrderedGroups.of(skewed_df, ["key"], ["time"])
    assert (
        max(count for _, count in collect_tuples(groups.rows.groupBy("_slice").count()))
        < 3000 / 6
    )

    result = groups.measure(
        place=position(),
        total=size(),
        before=lag_struct("value"),
        after=lead_struct("value"),
        top=max_before("value"),
    )
    window = Window.partitionBy("key").orderBy("time")
    expected_df = skewed_df.select(
        "time",
        row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
        lag("value").over(window),
        lead("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    actual = collect_tuples(
        result.rows, "time", "place", "total", "before.value", "after.value", "top"
    )
    assert_same_rows(actual, collect_tuples(expected_df))


@pytest.mark.parametrize(
    "name", ["window_batches", "changed_fields", "out_of_order_arrivals", "feed_gaps"]
)
def test_ordered_reports_are_correct_when_groups_span_many_slices(
    spark, settings, data_root, tmp_path, name
):
    settings(MANY_PARTITIONS_CONF)
    dataset_path = write_dataset(tmp_path, like=data_root / "sf0.001", seed=2)
    check_rows(
        name, dataset_path, collect_tuples(named_queries()[name](spark, dataset_path))
    )
