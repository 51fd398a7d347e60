"""Directory and small-file operations on any Hadoop-compatible file system."""

import uuid
from copy import copy

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems known to support atomic directory renames.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs")


class Location:
    """A path with the file operations that Spark's readers and writers do not provide.

    Only a missing path is treated as empty; all other errors are raised.

    In a *bucket* (object store), file writes are atomic but directory renames are not. Unless ``is_bucket``
    is given, any file system not known to support atomic renames is treated as a bucket.
    """

    def __init__(self, spark: SparkSession, path: str, is_bucket: bool | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
        self.is_bucket = (
            self._fs.getUri().getScheme() not in _ATOMIC_RENAME_SCHEMES
            if is_bucket is None
            else is_bucket
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _hadoop(self):
        return self._to_hadoop(self.path)

    def absolute(self) -> str:
        return self._fs.makeQualified(self._hadoop).toString()

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._hadoop).isDirectory()

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._hadoop).getLength()

    def mean_file_bytes(self) -> int:
        summary = self._fs.getContentSummary(self._hadoop)
        return summary.getLength() // max(summary.getFileCount(), 1)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this location."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._hadoop) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Raise :class:`FileExistsError` if the file already exists."""
        try:
            stream = self._fs.create(self._hadoop, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                == "FileAlreadyExistsException"
            ):
                raise FileExistsError(self.path) from error
            raise

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._hadoop, target._hadoop):
            raise OSError(f"cannot move {self.path} to {target.path}")


class OwnedDirectory(Location):
    """A newly created directory with a unique name. Deletes are only ever performed on such directories' contents."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", parent.is_bucket)
        self._top = self.path
        self.make_folder()

    def discard(self, path: str | None = None) -> None:
        """Recursively delete the directory, or the given ``path`` inside it."""
        path = self._top if path is None else path
        if not f"{path}/".startswith(f"{self._top}/") or ".." in path.removeprefix(
            self._top
        ).split("/"):
            raise ValueError(f"{path} is not inside {self._top}")
        self._fs.delete(self._to_hadoop(path), True)


class StagingDirectory(OwnedDirectory):
    """A new hidden directory that is written first and then published with an atomic rename."""

    def __init__(self, parent: Location):
        super().__init__(parent, "_draft")
        self._parent = parent

    def publish(self, name: str) -> bool:
        """Rename the directory to ``name``, or return False if that exists. Exactly one concurrent writer succeeds."""
        target = self._parent / name
        self.move_to(target)
        # Renaming onto an existing directory nests the source inside it, where readers ignore it as hidden.
        nested_dir = target / self.name
        if nested_dir.exists():
            self._fs.delete(nested_dir._hadoop, True)
            return False
        return True
