"""Parquet tables with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftload.files import Location
from driftload.operators.latest import keep_latest_per_key
from driftload.sinks.batches import BatchFolder, read_parquet

# Rewriting a layer of this size costs about the same as the overhead of launching the job.
SMALL_LAYER_BYTES = 16 << 20


class UpsertTable:
    """A table that keeps the latest row per key, as determined by the ``order`` columns.

    Rewriting a large table for every micro-batch would cost far more than processing the batch, so the
    table is stored as a few layers. An upsert compacts its rows with the oldest layer that is small or
    no larger than all newer layers combined, along with those newer layers. A small table remains a
    single layer; in a large table, write amplification is logarithmic. Every upsert writes new files,
    so a failure leaves the table unchanged.
    """

    def __init__(
        self,
        root: Location,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        small_layer_bytes: int = SMALL_LAYER_BYTES,
    ):
        self.upserts = BatchFolder(root)
        self._columns = schema
        self._keys = list(keys)
        self._order = list(order)
        self._small_layer_bytes = small_layer_bytes
        self._count = len(self.upserts.names())

    def layers(self) -> list[str]:
        """List the upserts whose ``rows`` datasets form the table, oldest first. All other ``rows`` are obsolete."""
        return self._latest()["layers"]

    def state(self) -> dict:
        """Return the state saved with the latest upsert."""
        return self._latest()["state"]

    def rows(self, *columns: str) -> DataFrame:
        """Read the table. If ``columns`` are given, select only those plus the key and order columns."""
        layers = self.layers()
        stored = self.upserts.read("rows", self._columns, layers)
        projected = (
            stored.selectExpr(*self._keys, *self._order, *columns)
            if columns
            else stored
        )
        return (
            projected
            if len(layers) <= 1
            else keep_latest_per_key(projected, self._keys, self._order)
        )

    def changes(self, updates: DataFrame, stored: DataFrame) -> DataFrame:
        """Filter ``updates`` (unique by key) to new or newer rows, adding the matching ``stored`` row as a struct."""
        current = stored.selectExpr(*self._keys, "struct(*) AS stored")
        new_order, old_order = (
            f"struct({', '.join(prefix + name for name in self._order)})"
            for prefix in ("", "stored.")
        )
        return updates.join(current, self._keys, "left").where(
            f"stored IS NULL OR {new_order} > {old_order}"
        )

    def upsert(
        self,
        df: DataFrame,
        side_outputs: Mapping[str, DataFrame] | None = None,
        state: dict | None = None,
    ) -> None:
        """Merge ``df`` into the table and write ``side_outputs`` in the same commit.

        The merge is idempotent: replaying the same rows, e.g. after a restart, leaves the table's rows unchanged.
        """
        layers = self.layers()
        name = _upsert_name(int(layers[-1]) + 1 if layers else 0)
        num_retained = self._settled(layers)
        to_compact = self.upserts.read("rows", self._columns, layers[num_retained:])
        merged = keep_latest_per_key(
            to_compact.union(df.selectExpr(*to_compact.columns)),
            self._keys,
            self._order,
        )
        metadata = {"layers": [*layers[:num_retained], name], "state": state or {}}
        if not self.upserts.write(
            name, {"rows": merged, **(side_outputs or {})}, metadata
        ):
            raise RuntimeError(
                f"another job wrote to {self.upserts.root.path} at the same time"
            )

    def _settled(self, layers: list[str]) -> int:
        """Return how many of the oldest layers to exclude from compaction."""
        sizes = [(self.upserts.folder(name) / "rows").total_bytes() for name in layers]
        for index, size in enumerate(sizes):
            if size <= max(self._small_layer_bytes, sum(sizes[index + 1 :])):
                return index
        return len(layers)

    def _latest(self) -> dict:
        # Upserts are numbered consecutively, so new ones can be found without a directory listing.
        while _upsert_name(self._count) in self.upserts:
            self._count += 1
        return (
            self.upserts.note(_upsert_name(self._count - 1))
            if self._count
            else {"layers": [], "state": {}}
        )


def _upsert_name(version: int) -> str:
    return f"{version:012d}"


class InsertOnlyTable:
    """A table that keeps the first row inserted for each key.

    Incoming rows are deduplicated against the table's existing keys. Inserts are therefore idempotent,
    even after a restart or a partial write, and there is no separate state that could expire.
    ``part`` is an optional SQL expression for an integer partition value, which must be the same for all
    rows with a given key. When set, an insert reads existing keys only from the affected partitions.
    """

    def __init__(
        self, root: Location, schema: str, keys: Sequence[str], part: str | None = None
    ):
        self._root = root
        self._columns = schema
        self._keys = list(keys)
        self._part = part

    def rows(self) -> DataFrame:
        return self._read(self._parts())

    def insert(self, df: DataFrame) -> None:
        incoming = df.withColumn("part", expr(self._part or "0"))
        partitions = self._parts()
        if self._part and partitions:
            affected_partitions = incoming.select("part").where(
                f"part IN ({', '.join(map(str, partitions))})"
            )
            partitions = [row.part for row in affected_partitions.distinct().collect()]
        new_rows = incoming.dropDuplicates(self._keys).join(
            self._read(partitions), self._keys, "left_anti"
        )
        new_rows.write.mode("append").partitionBy("part").parquet(self._root.path)

    def _parts(self) -> list[int]:
        return [int(path.removeprefix("part=")) for path in self._root.glob("part=*")]

    def _read(self, partitions: list[int]) -> DataFrame:
        return read_parquet(
            self._root.spark,
            [(self._root / f"part={part}").path for part in partitions],
            self._columns,
        )
