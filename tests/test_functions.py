"""Tests for JSON and timestamp column expressions."""

import json
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as profile
from hypothesis import strategies as st

from driftload.functions import sql
from driftload.functions.json_paths import ABSENT, nodes, value_count
from driftload.functions.json_values import (
    boolean_at,
    comparison_key,
    integer_at,
    number_at,
    string_at,
)
from driftload.functions.times import (
    date_label,
    file_label,
    format_timestamp_column,
    window_seconds,
    window_start,
)
from driftload.functions.typed_values import to_json_line, scalar_count
from driftload.operators.payloads import explode_comparable_records
from tests.brute_force import model
from tests.made_up import IDS
from tests.support import assert_same_rows, message, records, collect_tuples

KEYS = st.text("aB.[]` é$'\\", max_size=3)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=3),
)
few_examples = profile(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(st.lists(st.text(), min_size=10))
def test_sql_string_literal_round_trip(spark, texts):
    texts = [*texts, "${env:HOME}", "it's \\ \n"]
    assert collect_tuples(spark.range(1), *map(sql.string, texts)) == [tuple(texts)]


@few_examples
@given(st.lists(st.dictionaries(KEYS, VALUES, max_size=4), min_size=10))
def test_nodes_match_recursive_traversal(spark, objects):
    nodes_df = records(spark, map(json.dumps, objects)).selectExpr(
        "message_id", f"inline({nodes()})"
    )
    expected = [
        (message_id, model.path_text(path), model.type_of(value))
        for message_id, record in enumerate(objects)
        for path, value in model.walk(record)
    ]
    assert_same_rows(
        collect_tuples(
            nodes_df.where(f"type != '{ABSENT}'"), "message_id", "path", "type"
        ),
        expected,
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 4, 12, 13, 150])
def test_values_are_counted_at_any_depth(spark, depth):
    assert collect_tuples(
        records(spark, ['{"n":1,"a":' * depth + "1" + "}" * depth]).select(
            value_count()
        )
    ) == [(depth + 1,)]


def test_comparison_key_equality_matches_json_equality(inbox):
    texts = sorted(set(IDS))
    inbox.send(*(message(i, 0, f'[{{"v":{text}}}]') for i, text in enumerate(texts)))
    records_df = explode_comparable_records(inbox.read())
    keys = dict(collect_tuples(records_df, "message_id", comparison_key("record.v")))
    values = [model.frozen(model.parse(text)) for text in texts]
    for left, right in combinations(range(len(texts)), 2):
        assert (keys[left] == keys[right]) == (values[left] == values[right]), (
            texts[left],
            texts[right],
        )


def test_getters_only_coerce_integers_to_floats(spark):
    records_df = records(
        spark,
        (
            f'{{"a":{{"b":{text}}}}}'
            for text in ('"1"', "1", "1.0", "true", "[1]", "null")
        ),
    )
    assert collect_tuples(
        records_df.select(
            *(
                getter("a.b")
                for getter in (string_at, integer_at, number_at, boolean_at)
            )
        )
    ) == [
        ("1", None, None, None),
        (None, 1, 1.0, None),
        (None, None, 1.0, None),
        (None, None, None, True),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_typed_rows_serialize_to_strict_json(spark):
    df = spark.sql(
        "SELECT named_struct('a', double('nan'), 'b.c', array(1d, double('-inf')), 'd', int(NULL)) AS row"
    )
    row_type = df.schema["row"].dataType
    result_df = df.select(to_json_line("row", row_type), scalar_count("row", row_type))
    assert collect_tuples(result_df) == [('{"a":null,"b.c":[1.0,null],"d":null}', 3)]


@pytest.mark.parametrize(("minutes", "seconds"), [(0.29, 17), (1, 60), (90.51, 5430)])
def test_window_duration_is_truncated_to_whole_seconds(minutes, seconds):
    assert window_seconds(minutes) == seconds


@pytest.mark.parametrize("minutes", [0, 0.01, -1, float("nan"), float("inf")])
def test_subsecond_or_non_finite_window_duration_is_rejected(minutes):
    with pytest.raises(ValueError, match="at least one second"):
        window_seconds(minutes)


@pytest.mark.parametrize(
    ("stamp", "label"),
    [
        ("2024-03-10 02:00:00.000000", "p-2024-03-10T02:00:00Z-2024-03-10T03:00:00Z"),
        ("2024-02-29 23:59:59.999999", "p-2024-02-29T23:00:00Z-2024-03-01T00:00:00Z"),
        ("1969-12-31 23:59:59.500000", "p-1969-12-31T23:00:00Z-1970-01-01T00:00:00Z"),
    ],
)
def test_labels_use_utc_even_in_session_time_zone_dst_gap(
    spark, settings, stamp, label
):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    windowed_df = spark.sql(f"SELECT TIMESTAMP '{stamp}Z' AS time").select(
        "time", window_start("time", 3600)
    )
    result_df = windowed_df.select(
        format_timestamp_column("time"), date_label(), file_label("p", 3600)
    )
    assert collect_tuples(result_df) == [(stamp, stamp[:10], label)]
