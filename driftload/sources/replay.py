"""Replay stored rows as a stream, one step at a time."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import StructType

from driftload.files import Location
from driftload.functions import sql
from driftload.sources.messages import stream_files

# Each row group is read by one task. Keep them well below Spark's minimum split size so that every split gets rows.
_ROW_GROUP_BYTES = 1 << 20


def steps_by_interval(interval_seconds: int, time_col: str) -> Column:
    """Assign one replay step per epoch-aligned interval of ``interval_seconds``."""
    return expr(f"floor(unix_seconds({time_col}) / {interval_seconds})")


def steps_by_quantile(
    df: DataFrame, time_col: str, quantiles: Sequence[float]
) -> Column:
    """Assign replay steps by splitting at approximate quantiles of ``time_col``. Equal timestamps share a step."""
    micros_expr = f"unix_micros({time_col})"
    boundaries = (
        df.agg(percentile_approx(expr(micros_expr), list(quantiles))).first()[0] or []
    )
    return expr(
        f"size(filter({sql.constant(boundaries, 'ARRAY<BIGINT>')}, cut -> {micros_expr} > cut))"
    )


@dataclass(frozen=True)
class Replay:
    """A stream's ``source`` directory and the staged partitions still to be moved into it."""

    source: Location
    columns: StructType
    waiting: Sequence[Location]

    @classmethod
    def in_steps(cls, df: DataFrame, step_col: Column, root: Location) -> "Replay":
        """Stage ``df`` in a new directory, partitioned by ``step_col``.

        With time-ordered input, most of a step ends up in one or two files. Small row groups let all cores read it.
        """
        staging_dir = root / "waiting"
        source_dir = root / "inbox"
        source_dir.make_folder()
        writer = df.withColumn("step", step_col).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("step").parquet(staging_dir.path)
        partition_names = sorted(
            staging_dir.glob("step=*"), key=lambda name: int(name.removeprefix("step="))
        )
        return cls(
            source_dir, df.schema, [staging_dir / name for name in partition_names]
        )

    def stream(self) -> DataFrame:
        return stream_files(
            self.source.spark.readStream.schema(self.columns), self.source
        )

    def steps(self) -> Iterator[bool]:
        """Move each step into ``source`` in order and yield whether it was the last. Always yields at least once."""
        for step_number, step_dir in enumerate(self.waiting, 1):
            step_dir.move_to(self.source / f"step-{step_number}")
            if step_number < len(self.waiting):
                yield False
        yield True
