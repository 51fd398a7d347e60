"""Helpers for building SQL expression strings.

Expressions whose size scales with a table's schema are generated as SQL and parsed once. Building them
from Column objects would cost thousands of Py4J calls in every micro-batch.
"""

import json
import re
from collections.abc import Iterable

# Three nested folds of ten passes cover 1000 levels, more than the maximum depth of a parsed value.
_FOLDS, _PASSES = 3, 10
_UNROLLED_LEVELS = 3
_MAX_PLAIN_IN_LIST_SIZE = 10


def string(text: str) -> str:
    """Escape untrusted text as a SQL string literal. ``$`` is escaped too, or Spark would expand ``${...}``."""
    return (
        "'"
        + re.sub(r"[^ -~]|['\\$]", lambda match: f"\\U{ord(match[0]):08X}", text)
        + "'"
    )


def is_one_of(value: str, candidates: Iterable[str]) -> str:
    """Return SQL that checks whether ``value`` is one of the ``candidates`` strings.

    Spark converts a long ``IN`` list to a hash set. A short one stays a list, and inside a lambda each
    match then throws and catches an exception, so short lists use equality comparisons instead.
    """
    literals = [string(text) for text in dict.fromkeys(candidates)]
    if len(literals) > _MAX_PLAIN_IN_LIST_SIZE:
        return f"({value} IN ({', '.join(literals)}))"
    return f"({' OR '.join(f'{value} = {literal}' for literal in literals) or 'false'})"


def constant(value: list | dict, data_type: str) -> str:
    """Return SQL for a nested literal. Catalyst constant-folds it once per plan."""
    return f"from_json({string(json.dumps(value))}, '{data_type}')"


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once rather than inlined.

    This uses ``aggregate`` over an empty array, which passes its initial value straight to the finish function.
    """
    return f"aggregate(array(), {value}, ({name}, _) -> {name}, {name} -> {body})"


def breadth_first(roots: str, has_children: str, children: str, level_type: str) -> str:
    """Return SQL that collects all nodes of a tree in breadth-first order.

    ``roots`` is the array of top-level nodes. ``has_children`` is a predicate on ``node``, and ``children``
    is the array of that node's direct children.

    SQL has no loop with early exit, and a fold copies its accumulator on every pass. The first levels,
    where most trees end, are therefore unrolled. Deeper levels use nested folds, which skip entire
    inner folds once a level is empty.
    """

    def expand_level(level: str) -> str:
        return f"flatten(transform(filter({level}, node -> {has_children}), node -> {children}))"

    initial_state = (
        f"named_struct('above', CAST(array() AS {level_type}), 'level', level)"
    )
    step = f"named_struct('above', concat(walk.above, walk.level), 'level', {expand_level('walk.level')})"
    for state in ["walk"] * (_FOLDS - 1) + [initial_state]:
        step = f"aggregate(sequence(1, {_PASSES}), {state}, (walk, _) -> IF(size(walk.level) > 0, {step}, walk))"
    traversal = f"IF(exists(level, node -> {has_children}), {step}.above, level)"
    for _ in range(_UNROLLED_LEVELS - 1):
        traversal = f"concat(level, {let('level', expand_level('level'), traversal)})"
    return let("level", roots, traversal)
