"""Atomic, idempotent writes of batches with multiple output datasets."""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftload.files import StagingDirectory, Location, OwnedDirectory
from driftload.functions.columns import empty_frame
from driftload.session import run_concurrently

BATCHES_PER_GROUP = 1000

_METADATA_FILE = "_note.json"
_COMMIT = "_commit"
_GROUP_SUFFIX = ".shelf"


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns are null; empty ``paths`` returns an empty DataFrame."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_frame(spark, schema)
    )


def grouped_batch_name(series: str, batch_id: int) -> str:
    """Return a batch name in an unbounded series. Batches are grouped into directories to avoid listing old ones."""
    return (
        f"{series}-{batch_id // BATCHES_PER_GROUP:09d}{_GROUP_SUFFIX}/{batch_id:012d}"
    )


def get_closed_groups(names: Iterable[str]) -> list[str]:
    """Return the groups of these batches that no longer receive writes: all but the latest in each series."""
    groups = sorted({name.partition("/")[0] for name in names if "/" in name})
    latest_by_series = {group.rpartition("-")[0]: group for group in groups}
    return sorted(set(groups).difference(latest_by_series.values()))


def has_object_store_layout(batch: Location) -> bool | None:
    """Return whether a batch with metadata uses the object store layout, or ``None`` if there is no such batch."""
    if (batch / _METADATA_FILE).exists():
        return False
    return (batch / _COMMIT).exists() or None


class BatchFolder:
    """A directory of named batches, each with Parquet datasets (``NAME/DATASET/*.parquet``) and JSON metadata.

    Writes are atomic, and writing an existing batch is a no-op. On file systems that support directory renames,
    a batch is written to a hidden staging directory and published with a single rename. On object stores, each
    attempt writes to its own directory under ``NAME``, and the first to finish commits by recording that
    directory's name in a commit marker.
    """

    def __init__(self, root: Location):
        self.root = root
        self._attempts: dict[str, str] = {}

    def __contains__(self, name: str) -> bool:
        return (
            self.root / name / _COMMIT if self.root.is_bucket else self.root / name
        ).exists()

    def folder(self, name: str) -> Location:
        """Return the directory containing a batch's datasets."""
        if not self.root.is_bucket:
            return self.root / name
        if name not in self._attempts:
            self._attempts[name] = (self.root / name / _COMMIT).read_text()
        return self.root / name / self._attempts[name]

    def names(self, prefix: str = "", skip: Collection[str] = ()) -> list[str]:
        """List the batch names starting with ``prefix``, excluding the groups in ``skip``."""
        return self._matching(prefix, _COMMIT if self.root.is_bucket else None, skip)

    def newest_first(self, series: str) -> Iterator[str]:
        """Yield the batch names in a grouped series, newest first. Older groups are listed lazily."""
        for group in reversed(self._shelves(series)):
            yield from reversed(self.names(group.removesuffix(_GROUP_SUFFIX)))

    def write(
        self,
        name: str,
        datasets: Mapping[str, DataFrame] | None = None,
        note: dict | None = None,
    ) -> bool:
        """Write a batch unless it already exists, and return whether this call committed it."""
        if name in self:
            return False
        group, _, basename = name.rpartition("/")
        parent = self.root / group if group else self.root
        staging_dir = (
            OwnedDirectory(parent / basename, "attempt")
            if self.root.is_bucket
            else StagingDirectory(parent)
        )
        try:
            writes = (
                partial(df.write.parquet, (staging_dir / key).path)
                for key, df in (datasets or {}).items()
            )
            run_concurrently(staging_dir.spark, *writes)
            if note is not None:
                (staging_dir / _METADATA_FILE).write_text(json.dumps(note, indent=1))
        except Exception:
            staging_dir.discard()
            raise
        return (
            self._commit(name, staging_dir)
            if self.root.is_bucket
            else staging_dir.publish(basename)
        )

    def _commit(self, name: str, attempt: OwnedDirectory) -> bool:
        try:
            (self.root / name / _COMMIT).write_text(attempt.name)
        except FileExistsError:
            attempt.discard()
            return False
        return True

    def note(self, name: str) -> dict:
        return json.loads((self.folder(name) / _METADATA_FILE).read_text())

    def remember(self, name: str, note: dict) -> dict:
        """Store ``note`` as the batch's metadata unless the batch exists, and return the stored metadata."""
        return note if self.write(name, note=note) else self.note(name)

    def holding(self, dataset: str, skip: Collection[str] = ()) -> list[str]:
        """List the batches that contain ``dataset``."""
        if self.root.is_bucket:
            return [
                name
                for name in self.names(skip=skip)
                if (self.folder(name) / dataset).exists()
            ]
        return self._matching("", dataset, skip)

    def read(
        self, dataset: str, schema: StructType | str, names: Iterable[str] | None = None
    ) -> DataFrame:
        """Read ``dataset`` from the named batches, or by default from all batches that contain it."""
        batch_names = self.holding(dataset) if names is None else names
        return read_parquet(
            self.root.spark,
            [(self.folder(name) / dataset).path for name in batch_names],
            schema,
        )

    def _shelves(self, prefix: str) -> list[str]:
        return self.root.glob(f"{prefix}*{_GROUP_SUFFIX}")

    def _matching(
        self, prefix: str, entry: str | None, skip: Collection[str]
    ) -> list[str]:
        """List non-hidden batch directories that start with ``prefix`` and contain ``entry``, if given."""
        suffix = f"/{entry}" if entry else ""
        group_globs = (
            f"{group}/[!_]*" for group in self._shelves(prefix) if group not in skip
        )
        paths = (
            path
            for pattern in (f"{prefix or '[!_]'}*", *group_globs)
            for path in self.root.glob(pattern + suffix)
        )
        return sorted(
            path.removesuffix(suffix)
            for path in paths
            if not path.endswith(_GROUP_SUFFIX)
        )
