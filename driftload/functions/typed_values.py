"""Expressions over typed rows of any schema.

Their size scales with the number of columns, so they are generated as SQL and parsed once.
"""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructType,
    VariantType,
)

from driftload.functions import sql
from driftload.functions.json_paths import nodes
from driftload.schema import ELEMENT_SUFFIX, SCALARS, child_path

# Takes a scalar's SQL expression, path and data type, and returns the replacement SQL.
ScalarRewrite = Callable[[str, str, DataType], str]

_MAX_ADDENDS_PER_EXPR = 32


def rewrite_scalars(
    struct_col: str, schema: StructType, rewrite: ScalarRewrite
) -> Column:
    """Apply ``rewrite`` to every scalar in ``struct_col``, at any depth."""
    return expr(_rewritten(struct_col, schema, None, rewrite))


def _rewritten(
    value: str, kind: DataType, path: str | None, rewrite: ScalarRewrite
) -> str:
    if isinstance(kind, ArrayType):
        element = _rewritten(
            "element", kind.elementType, path + ELEMENT_SUFFIX, rewrite
        )
        return (
            value
            if element == "element"
            else f"transform({value}, element -> {element})"
        )
    if isinstance(kind, StructType):
        original = {field.name: _member(value, field.name) for field in kind}
        rewritten = {
            f.name: _rewritten(
                original[f.name], f.dataType, child_path(path, f.name), rewrite
            )
            for f in kind
        }
        pairs = ", ".join(
            f"{sql.string(name)}, {field_expr}"
            for name, field_expr in rewritten.items()
        )
        return (
            value
            if rewritten == original
            else f"IF({value} IS NULL, NULL, named_struct({pairs}))"
        )
    return rewrite(value, path, kind)


def _member(value: str, name: str) -> str:
    return f"{value}[{sql.string(name)}]"


def scalar_count(struct_col: str, schema: StructType) -> Column:
    """Count the non-null scalars in ``struct_col``, at any depth."""
    # Spark's parser looks ahead to the end of every parenthesized expression, so parse the sum in small chunks.
    fields = [(_member(struct_col, field.name), field.dataType) for field in schema]
    non_struct_counts = [
        _count(value, kind)
        for value, kind in fields
        if not isinstance(kind, StructType)
    ]
    partial_sums = [
        expr(f"bigint({' + '.join(addends)})")
        for addends in batched(non_struct_counts or ["0"], _MAX_ADDENDS_PER_EXPR)
    ]
    for value, kind in fields:
        if isinstance(kind, StructType):
            partial_sums.append(
                when(expr(f"{value} IS NULL"), expr("0L")).otherwise(
                    scalar_count(value, kind)
                )
            )
    while len(partial_sums) > 1:
        partial_sums = [sum(rest, first) for first, *rest in batched(partial_sums, 2)]
    return partial_sums[0]


def _count(value: str, kind: DataType) -> str:
    if isinstance(kind, ArrayType):
        return f"nvl(aggregate({value}, 0, (total, element) -> total + {_count('element', kind.elementType)}), 0)"
    if isinstance(kind, StructType):
        addends = [_count(_member(value, field.name), field.dataType) for field in kind]
        # Without the null check, Spark's subexpression elimination takes time exponential in the nesting depth.
        return f"IF({value} IS NULL, 0, {_shallow_sum(addends)})"
    if isinstance(kind, VariantType):
        return (
            f"IF({value} IS NULL, 0, size({nodes(*SCALARS, of=f"map('', {value})")}))"
        )
    return f"int({value} IS NOT NULL)"


def _shallow_sum(addends: Sequence[str]) -> str:
    """Return SQL for a sum whose expression tree stays shallow even with thousands of columns."""
    partial_sums = [
        " + ".join(chunk) for chunk in batched(addends, _MAX_ADDENDS_PER_EXPR)
    ]
    return (
        partial_sums[0]
        if len(partial_sums) == 1
        else _shallow_sum([f"({chunk})" for chunk in partial_sums])
    )


def to_json_line(struct_col: str, schema: StructType) -> Column:
    """Serialize ``struct_col`` as strict JSON, keeping null fields and converting NaN and infinities to null."""

    def nullify_non_finite(value: str, _: str, kind: DataType) -> str:
        is_float = isinstance(kind, (DoubleType, FloatType))
        return f"IF(abs({value}) < double('inf'), {value}, NULL)" if is_float else value

    return to_json(
        rewrite_scalars(struct_col, schema, nullify_non_finite),
        {"ignoreNullFields": "false"},
    )
