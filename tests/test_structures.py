"""Tests for deduplicating records to one representative per JSON structure."""

from collections import Counter

from driftload.operators.payloads import PACKED, explode_records
from driftload.operators.structures import distinct_structures
from tests.brute_force import model
from tests.support import assert_rows, message, collect_tuples

# Spark infers the same schema for all arrays within each group.
SIMILAR_STRUCTURES = [
    ["[1]", "[1,2]", "[1,null]"],
    ["[]", "[null]"],
    ["[1e0]", "[1,1e0]"],
    ['[1,"x"]', '[true,"x"]', '[1,["x"]]', "[1,[true]]"],
    ['[{"a":1},{"a":1}]', '[{"a":1},{"A":1}]', '[{"a":1},{}]'],
    ["[[1],[1]]", "[[1,1],[1]]"],
]


def test_distinct_structures_ignores_values_and_key_order(inbox):
    inbox.send(
        message(1, 5, '[{"a":"x","t":[1,2]}, 7]'),
        message(2, 1, '[{"t":[3,4],"a":"y"}, {}]'),
    )
    structures_df = distinct_structures(explode_records(inbox.read(), PACKED))
    assert_rows(structures_df, "message_id, pos, record_count", [(2, 0, 2), (2, 1, 1)])


def test_records_with_different_path_type_counts_are_not_merged(inbox):
    templates = (
        '{"v":%s}',
        '{"o":{"v":%s}}',
        '{"l":[{"v":%s}]}',
        '{"l":[0,{"v":%s}]}',
        '{"ARRAY<":%s}',
    )
    texts = [
        template % array
        for template in templates
        for arrays in SIMILAR_STRUCTURES
        for array in arrays
    ] * 2
    inbox.send(
        *(message(message_id, 0, f"[{text}]") for message_id, text in enumerate(texts))
    )

    def count_path_types(text):
        return frozenset(
            Counter(
                (path, model.type_of(value))
                for path, value in model.walk(model.parse(text))
            ).items()
        )

    actual = Counter()
    for message_id, count in collect_tuples(
        distinct_structures(explode_records(inbox.read(), PACKED)),
        "message_id",
        "record_count",
    ):
        actual[count_path_types(texts[message_id])] += count
    assert actual == Counter(map(count_path_types, texts))
