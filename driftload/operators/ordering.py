"""Window functions over groups that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task. Here the rows are first range-partitioned
by ``(key, order)`` into evenly sized slices, so a hot key spreads over as many slices as it needs. Each
function is evaluated within a slice, then combined with one summary row from each of the key's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from driftload.session import materialize, get_shuffle_parallelism

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed from per-slice partial results.

    ``summarize(value, order)`` aggregates a slice into one value. ``scan(value, window)`` is the
    window function, applied both to a slice's rows and to a group's summaries. ``combine`` merges
    those two results.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    scan: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for the first row of a group."""
    return SlicedWindowFunction(
        struct(*columns),
        max_by,
        lambda value, window: lag(value).over(window),
        coalesce,
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the next row, or null for the last row of a group."""
    return SlicedWindowFunction(
        struct(*columns),
        min_by,
        lambda value, window: lead(value).over(window),
        coalesce,
    )


def max_before(column: str) -> SlicedWindowFunction:
    """Return the maximum of ``column`` over the preceding rows."""
    return SlicedWindowFunction(
        col(column),
        lambda value, _: F.max(value),
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        greatest,
    )


def sum_before(value: str, start: int = 0) -> SlicedWindowFunction:
    """Return ``start`` plus the sum of ``value`` over the preceding rows."""
    return SlicedWindowFunction(
        expr(value),
        lambda value, _: F.sum(value),
        lambda value, window: F.sum(value).over(_preceding_frame(window)),
        lambda slice_sum, offset: zeroifnull(slice_sum) + zeroifnull(offset) + start,
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return sum_before("1", start=1)


def size() -> SlicedWindowFunction:
    """Return the number of rows in the group."""
    return SlicedWindowFunction(
        lit(1),
        lambda value, _: F.sum(value),
        lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        lambda slice_count, group_count: coalesce(group_count, slice_count),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into slices by ``(keys, order)``. Keys must not be null."""

    rows: DataFrame
    slices: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``rows``. Sampling the boundaries takes an extra scan, so cache expensive inputs."""
        num_slices = get_shuffle_parallelism(rows.sparkSession)
        partitioned_df = rows.repartitionByRange(num_slices, *keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        # Spark resamples the range boundaries on every evaluation; checkpointing keeps them stable.
        return cls(materialize(partitioned_df), num_slices, keys, order)

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, rows=self.rows.where(condition))

    def measure(self, **window_funcs: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)
        partitioned_df = self.rows.repartitionById(self.slices, col(_SLICE))
        # Only a slice's first and last keys can span other slices, so at most two rows per slice are broadcast.
        joined_df = partitioned_df.join(
            broadcast(self._from_other_slices(window_funcs)),
            [_SLICE, *self.keys],
            "left",
        )
        columns = {
            name: func.combine(func.scan(func.value, slice_window), col(name))
            for name, func in window_funcs.items()
        }
        return replace(self, rows=joined_df.withColumns(columns))

    def _from_other_slices(
        self, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        summaries = (
            self._outer_groups()
            .groupBy(_SLICE, *self.keys)
            .agg(
                *(
                    func.summarize(func.value, struct(*self.order)).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        cross_slice_cols = {
            name: func.scan(col(name), group_window.orderBy(_SLICE))
            for name, func in window_funcs.items()
        }
        return summaries.withColumns(cross_slice_cols)

    def _outer_groups(self) -> DataFrame:
        """Return the rows for the first and last key of each slice."""
        key = struct(*self.keys)
        slice_bounds = self.rows.groupBy(_SLICE).agg(
            F.min(key).alias("_first"), F.max(key).alias("_last")
        )
        return self.rows.join(broadcast(slice_bounds), _SLICE).where(
            key.isin(col("_first"), col("_last"))
        )
