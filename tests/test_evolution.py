"""Tests for schema inference and per-window schema evolution."""

import json

import pytest
from driftload.operators import evolution
from driftload.operators.conform import conform
from driftload.operators.evolution import (
    ADD_AND_RELAX,
    ADD_ONLY,
    plan_evolution,
    profile_findings,
)
from driftload.operators.findings import inspect_records
from driftload.operators.fit import AFTER_OWN_WINDOW, judge
from driftload.operators.inference import infer_fields
from driftload.sinks.table import Table
from tests.brute_force import model
from tests.made_up import JsonGenerator
from tests.support import assert_rows, field, records, schema

STORED_FIELDS = [field("Id", "STRING", "REQUIRED"), field("n", "INTEGER")]


def plan_schema_evolution(spark, windows, base_schema, policy=ADD_AND_RELAX):
    return plan_evolution(
        profile_findings(
            inspect_records(records(spark, *windows), base_schema), policy
        ),
        base_schema,
    )


def changes(plan):
    return {
        f"{change.window // 3600} {change.kind} {change.path} {change.type}"
        for change in plan.changes
    }


@pytest.mark.parametrize(
    ("windows", "expected"),
    [
        pytest.param(
            [['{"a":1}', '{"a":1.5}']],
            {"0 added a FLOAT"},
            id="integers and floats make a float",
        ),
        pytest.param(
            [['{"a":1}'], ['{"a":1.5}']],
            {"0 added a INTEGER"},
            id="a type never changes",
        ),
        pytest.param(
            [['{"a":null}'], ['{"a":1}']],
            {"0 added a STRING"},
            id="nulls alone make a string",
        ),
        pytest.param(
            [['{"a":1}', '{"a":"1"}'], ['{"a":true}']],
            {"1 added a BOOLEAN"},
            id="a conflict waits",
        ),
        pytest.param(
            [['{"a":1,"A":1}'], ['{"A":1}'], ['{"a":1}']],
            {"1 added A INTEGER"},
            id="case twins wait",
        ),
        pytest.param(
            [['{"a":[]}']],
            {"0 added a ARRAY", "0 added a[] STRING"},
            id="an empty array implies elements",
        ),
        pytest.param(
            [['{"a":1}'], ['{"a":{"b":1}}']],
            {"0 added a INTEGER"},
            id="a scalar has no children",
        ),
        pytest.param(
            [['{"a":{"b":1}}', '{"a":1}'], ['{"a":{}}'], ['{"a":{"b":"x"}}']],
            {"1 added a RECORD", "2 added a.b STRING"},
            id="a child counts only once its parent is in",
        ),
    ],
)
def test_schema_evolution_rules(spark, windows, expected):
    assert changes(plan_schema_evolution(spark, windows, schema())) == expected


def test_add_only_policy_skips_relaxation_and_blank_fields(spark):
    windows = [['{"Id":"a"}'], ['{"x":null,"y":[{}],"z":{"v":"","w":null}}']]
    assert changes(
        plan_schema_evolution(spark, windows, schema(*STORED_FIELDS), ADD_ONLY)
    ) == {"1 added z RECORD", "1 added z.v STRING"}
    assert {"1 relaxed Id STRING", "1 added y[] RECORD"} < changes(
        plan_schema_evolution(spark, windows, schema(*STORED_FIELDS))
    )


@pytest.mark.parametrize("policy", [ADD_AND_RELAX, ADD_ONLY])
@pytest.mark.parametrize(
    ("seed", "few"), [(0, 10_000), (1, 10_000), (2, 10_000), (3, 0)]
)
def test_single_pass_matches_sequential_evolution(
    spark, monkeypatch, seed, few, policy
):
    monkeypatch.setattr(evolution, "FEW_PROPOSALS", few)
    generator = JsonGenerator(seed)
    windows = [
        [
            generator.record(generator.extras[:6] + generator.extras[-3:])
            for _ in range(12)
        ]
        for _ in range(20)
    ]
    reference_schema = model.Schema().read(STORED_FIELDS)
    expected_changes = set()
    expected_results = []
    for hour, texts in enumerate(windows):
        for path, kind in reference_schema.grow(
            [model.parse(text) for text in texts], windowed=policy.relax
        ):
            expected_changes.add(
                f"{hour} {kind} {model.path_text(path)} {reference_schema.types[path]}"
            )
        expected_results += [
            (text, *reference_schema.verdict(model.parse(text))) for text in texts
        ]

    plan = plan_schema_evolution(spark, windows, schema(*STORED_FIELDS), policy)
    assert changes(plan) == expected_changes
    validated_df = judge(
        inspect_records(records(spark, *windows), plan.base), plan, AFTER_OWN_WINDOW
    )
    assert_rows(validated_df, "text, reason, field_path", expected_results)


def test_schema_evolution_is_idempotent(spark):
    windows = [['{"a":{"b":[1]},"c":null}', '{"n":"x"}']]
    assert not plan_schema_evolution(
        spark,
        windows,
        plan_schema_evolution(spark, windows, schema(*STORED_FIELDS)).schema,
    ).changes


def test_blank_value_is_null_in_column_added_by_later_window(spark):
    windows = [['{"a":[],"o":{"b":{},"n":1}}'], ['{"a":"x","o":{"b":"y"}}']]
    typed_df = conform(
        records(spark, *windows),
        plan_schema_evolution(spark, windows, schema(), ADD_ONLY),
        AFTER_OWN_WINDOW,
    )
    assert_rows(typed_df, "row.a, row.o.b", [(None, None), ("x", "y")])


def test_paths_nested_under_type_mismatch_are_not_collected(spark, monkeypatch):
    texts = [
        json.dumps(
            {"Id": "a", "new": 1, "n": {f"k{row}_{k}": [1] for k in range(1001)}}
        )
        for row in range(60)
    ]
    collected_rows = []
    original_accept = evolution._accept
    monkeypatch.setattr(
        evolution,
        "_accept",
        lambda rows, base: collected_rows.extend(rows) or original_accept(rows, base),
    )
    assert changes(plan_schema_evolution(spark, [texts], schema(*STORED_FIELDS))) == {
        "0 added new INTEGER"
    }
    assert [row.path for row in sorted(collected_rows)] == ["n", "new"]


def test_added_field_count_is_unlimited(spark):
    texts = [
        json.dumps({f"user{row}_{k}": 1 for k in range(1001)}) for row in range(101)
    ]
    assert len(plan_schema_evolution(spark, [texts], schema()).changes) == 101_101


def test_schema_inference_with_and_without_blank_values(spark):
    records_df = records(
        spark,
        [
            '{"a":[1,2.5,null],"b":[],"c":{"d":null}}',
            '{"c":{"d":""},"e":1}',
            '{"e":"1"}',
        ],
    )
    populated_fields = [
        ("a", "ARRAY", 1),
        ("a[]", "FLOAT", 2),
        ("c.d", "STRING", 1),
        ("e", "CONFLICT", 2),
    ]
    columns = "field_path, field_type, value_count"
    assert_rows(
        infer_fields(records_df),
        columns,
        [
            *populated_fields,
            ("b", "ARRAY", 1),
            ("b[]", "STRING", 0),
            ("c", "RECORD", 2),
        ],
    )
    assert_rows(
        infer_fields(records_df, keep_nulls=False),
        columns,
        [*populated_fields, ("c", "RECORD", 1)],
    )
