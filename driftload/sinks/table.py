"""A Parquet table with a versioned, evolving schema.

::

    TABLE/schemas/00000001/_note.json   one directory per schema version
    TABLE/loads/NAME/rows/              typed rows, one directory per load
    TABLE/loads/NAME/quarantine/        records that failed schema validation, with the reason
    TABLE/loads/NAME/failed/            records routed to the repair job
    TABLE/loads/NAME/dead_letters/      payloads that could not be parsed into records
    TABLE/loads/NAME/log/               row counts per window

Streaming loads are nested one level deeper, in groups of 1,000 batches; see :mod:`driftload.sinks.batches`.
Files are immutable and are read with the latest schema, so fields added later are null in older rows.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_json
from pyspark.sql.types import StructField, StructType

from driftload.files import Location
from driftload.functions import sql
from driftload.functions.json_values import RECORD_TYPE, column_name
from driftload.functions.times import format_timestamp
from driftload.functions.typed_values import scalar_count
from driftload.functions.verbatim import decode_verbatim
from driftload.operators.payloads import (
    DEAD_LETTERS,
    PUBLISH_TIME_FIELD,
    parse_strictly,
    verbatim_with_publish_time,
)
from driftload.schema import (
    FLOAT,
    INTEGER,
    SPARK_SCALAR_TYPES,
    STRING,
    TIMESTAMP,
    Field,
    TableSchema,
)
from driftload.sinks.batches import (
    BatchFolder,
    get_closed_groups,
    has_object_store_layout,
    read_parquet,
)

# Lineage columns and their SQL types. ``route`` is the type of job that wrote the row.
LINEAGE_TYPES = {
    "route": "STRING",
    "window_start": "TIMESTAMP",
    "message_id": "BIGINT",
    "pos": "INT",
    "file_path": "STRING",
    "line_no": "BIGINT",
    "dropped_values": "BIGINT",
}
LINEAGE_COLUMN = "_origin"
# The columns that ``serialize_rejected_records`` can read a record from.
RECORD_FORMS = ("record", "verbatim", "text", "exact")
# The datasets of a load that a rewrite can replace.
ROWS, QUARANTINE = "rows", "quarantine"
# The name of the load that references external data outside the table directory.
ADOPTED = "adopted"
LOAD_LOG_SCHEMA = (
    "source STRING, window_start TIMESTAMP, offered_rows BIGINT, loaded_rows BIGINT, rejected_rows BIGINT, "
    "schema_changes BIGINT, dead_letters BIGINT"
)

_LINEAGE_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in LINEAGE_TYPES.items()
)
_QUARANTINE_SCHEMA = f"{_LINEAGE_SCHEMA}, destination STRING, reason STRING, field_path STRING, text STRING, exact {RECORD_TYPE}"
_REWRITE_PREFIX = "rewrite-"


@dataclass(frozen=True)
class SchemaVersion:
    """A version of a table's schema. Version 0 is the empty schema of a table that does not exist.

    ``rewrite`` is the name of the load that last rewrote the table, and ``retyped`` is the number of the
    last version that changed a field's type.
    """

    number: int = 0
    schema: TableSchema = TableSchema()
    rewrite: str | None = None
    retyped: int = 0


class Table:
    """A handle to the table ``table_id`` in a warehouse directory. The table need not exist yet.

    For a new table, ``in_bucket`` overrides the layout inferred from the file system; see
    :class:`driftload.files.Location`. An existing table keeps its current layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        table_id: str,
        in_bucket: bool | None = None,
    ):
        self.spark = spark
        self.table_id = table_id
        self.warehouse = Location(spark, warehouse, in_bucket)
        self.root = self.warehouse / safe_folder_name(table_id)
        if (
            is_object_store := has_object_store_layout(self.root / f"schemas/{1:08d}")
        ) is not None:
            self.root.is_bucket = is_object_store
        self.loads = BatchFolder(self.root / "loads")
        self._versions = BatchFolder(self.root / "schemas")

    def version(self, number: int | None = None) -> SchemaVersion:
        """Return the given schema version, or the latest by default."""
        if number is None:
            number = max(map(int, self._versions.names()), default=0)
        if number == 0:
            return SchemaVersion()
        metadata = self._versions.note(f"{number:08d}")
        schema = TableSchema(tuple(Field(**field) for field in metadata["fields"]))
        return SchemaVersion(number, schema, metadata["rewrite"], metadata["retyped"])

    def schema(self) -> TableSchema:
        return self.version().schema

    def store_schema(
        self, schema: TableSchema, after: SchemaVersion, rewrite: str | None = None
    ) -> bool:
        """Commit ``schema`` as the version following ``after``. Return False on a conflict with another writer."""
        number = after.number + 1
        metadata = {
            "fields": [asdict(field) for field in schema.fields],
            "rewrite": rewrite or after.rewrite,
            "retyped": (
                after.retyped
                if after.schema.types.items() <= schema.types.items()
                else number
            ),
        }
        return self._versions.remember(f"{number:08d}", metadata) == metadata

    def create(self, schema: TableSchema, adopt: str | None = None) -> "Table":
        """Commit the initial schema, unless the table already has one.

        Existing Parquet data at the path ``adopt`` is registered in place as the table's initial rows.
        Its columns are matched to the schema by name, case-insensitively.
        """
        self.store_schema(schema, SchemaVersion())
        if adopt is not None:
            self.loads.write(
                ADOPTED, note={"path": Location(self.spark, adopt).absolute()}
            )
        self._after_commit()
        return self

    def append(
        self,
        load_name: str,
        rows_df: DataFrame,
        rejected: Mapping[str, DataFrame] | None = None,
        reports: Mapping[str, DataFrame] | None = None,
        note: dict | None = None,
    ) -> bool:
        """Write a load atomically, unless one with this name already exists.

        ``rows_df`` must have the struct column ``row``. The datasets in ``rejected`` must have ``record``,
        ``reason`` and ``field_path``. Both retain any :data:`LINEAGE_TYPES` columns they have. ``reports``
        are written unchanged.
        """
        serialized = {
            dataset: serialize_rejected_records(df, self.table_id)
            for dataset, df in (rejected or {}).items()
        }
        is_written = self.loads.write(
            load_name,
            {ROWS: _to_storage_rows(rows_df), **serialized, **(reports or {})},
            note,
        )
        self._after_commit()
        return is_written

    def rewrite(
        self,
        snapshot: "Snapshot",
        schema: TableSchema,
        rows_df: DataFrame,
        quarantine_df: DataFrame,
        keep: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Replace the rows and quarantine of ``snapshot``, except for the loads listed per dataset in ``keep``.

        Loads committed after ``snapshot`` are unaffected. The new files become visible once their schema
        version is committed. The old files are not deleted.
        """
        # The name is a hash of the rewrite plan, so a retry reuses its own files and never those of another plan.
        load_name = (
            _REWRITE_PREFIX
            + _digest(repr((snapshot.version, snapshot.loads, schema, keep)))[:16]
        )
        closed_groups = [*snapshot.closed_shelves, *get_closed_groups(snapshot.loads)]
        metadata = {
            "replaces": snapshot.loads,
            "shelves": closed_groups,
            "keeps": keep or {},
        }
        self.append(load_name, rows_df, {QUARANTINE: quarantine_df}, note=metadata)
        base_version = snapshot.version
        while not self.store_schema(schema, base_version, rewrite=load_name):
            # Fields added by concurrent loads only conflict if this rewrite also changes the schema.
            next_version = self.version(base_version.number + 1)
            if (
                schema != base_version.schema
                or next_version.rewrite != base_version.rewrite
            ):
                raise RuntimeError(
                    f"{self.table_id} changed while it was being rewritten"
                )
            base_version = next_version
            schema = next_version.schema
        self._after_commit()

    def _after_commit(self) -> None:
        """Hook called whenever new rows or columns may have become visible to readers."""

    def snapshot(self) -> "Snapshot":
        """Return the current snapshot. Batch groups fully covered by a rewrite are not listed."""
        load_names = tuple(
            self.loads.names(skip=Snapshot(self, self.version(), ()).closed_shelves)
        )
        # Re-read the version after listing the loads: each load commits its schema before it becomes visible.
        return Snapshot(self, self.version(), load_names)

    def log(self, load_names: list[str] | None = None) -> DataFrame:
        """Read the load log, which has one row per source and loaded window."""
        return self.loads.read("log", LOAD_LOG_SCHEMA, load_names)

    def dead_letters(self) -> DataFrame:
        """Read the payloads that could not be parsed into records."""
        return self.loads.read("dead_letters", DEAD_LETTERS)

    def set_aside(
        self, dataset: str, load_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read rejected records, both as JSON ``text`` and as a parsed ``record``."""
        return read_rejected_records(self.loads, dataset, load_names)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table's schema and loads."""

    table: Table
    version: SchemaVersion
    loads: tuple[str, ...]

    @property
    def schema(self) -> TableSchema:
        return self.version.schema

    @cached_property
    def _last_rewrite(self) -> dict:
        rewrite_name = self.version.rewrite
        return (
            self.table.loads.note(rewrite_name)
            if rewrite_name
            else {"replaces": [], "keeps": {}}
        )

    @property
    def closed_shelves(self) -> list[str]:
        """The batch groups in which every load was replaced or retained by the latest rewrite."""
        return self._last_rewrite.get("shelves", [])

    def _rewritten(self, load_names: Sequence[str]) -> set[str]:
        """Return the subset of ``load_names`` that the latest rewrite replaced or retained."""
        covered = {*self._last_rewrite["replaces"], *self.closed_shelves}
        return {
            name
            for name in load_names
            if name in covered or name.partition("/")[0] in covered
        }

    def live_loads(self, dataset: str) -> list[str]:
        """List the live loads for ``dataset``: the latest rewrite, the loads it retained and all later loads."""
        rewritten = self._rewritten(self.loads)
        later_loads = [
            name
            for name in self.loads
            if not name.startswith(_REWRITE_PREFIX) and name not in rewritten
        ]
        if dataset != ROWS:
            later_loads = sorted(
                set(later_loads).intersection(
                    self.table.loads.holding(dataset, self.closed_shelves)
                )
            )
        retained_loads = self._last_rewrite["keeps"].get(dataset, [])
        return (
            [*retained_loads, self.version.rewrite, *later_loads]
            if self.version.rewrite
            else later_loads
        )

    def folder(self, load_name: str, dataset: str) -> Location:
        store = self.table.loads
        if load_name == ADOPTED:
            return Location(self.table.spark, store.note(load_name)["path"])
        return store.folder(load_name) / dataset

    def superseded_folders(self) -> list[str]:
        """List the table-managed directories replaced by rewrites. Only readers of older snapshots still need them."""
        paths = []
        for dataset in (ROWS, QUARANTINE):
            rewritten = self._rewritten(self.table.loads.holding(dataset))
            paths += [
                self.folder(name, dataset).path
                for name in rewritten.difference(self.live_loads(dataset))
            ]
        return sorted(paths)

    def stored_type(self) -> StructType:
        """Return the storage schema used to read the table's data files."""
        return _to_storage_schema(self.schema.struct_type()).add(
            LINEAGE_COLUMN, StructType.fromDDL(_LINEAGE_SCHEMA)
        )

    def rows(self, load_names: Sequence[str] | None = None) -> DataFrame:
        """Read the typed ``row`` struct and :data:`LINEAGE_TYPES` columns from the given loads, or all live loads."""
        paths = [
            self.folder(name, ROWS).path
            for name in (self.live_loads(ROWS) if load_names is None else load_names)
        ]
        # Column names come from the data and may contain any character, so use positional aliases.
        aliases = {
            f"c{index}": name
            for index, name in enumerate(self.schema.struct_type().names)
        }
        flat_df = read_parquet(self.table.spark, paths, self.stored_type()).toDF(
            *aliases, LINEAGE_COLUMN
        )
        struct_args = ", ".join(
            f"{sql.string(name)}, {alias}" for alias, name in aliases.items()
        )
        return flat_df.selectExpr(
            f"named_struct({struct_args}) AS row", f"{LINEAGE_COLUMN}.*"
        )

    def columns(self) -> DataFrame:
        """Read the table with one column per top-level field."""
        return self.rows().select("row.*")

    def has(self, path: str, kind: str) -> bool:
        """Return whether the table has a column of type ``kind`` at ``path``."""
        return (
            self.schema.types.get(path) == kind
            and self.schema.column_type(Field(path, kind)) is not None
        )

    def field(self, path: str, kind: str) -> Column:
        """Select the scalar at a simple path in :meth:`rows`, for readers that cannot know how the schema evolved.

        The result is null if the table has no such column of type ``kind``. FLOAT also accepts INTEGER columns.
        """
        has_column = self.has(path, kind) or (kind == FLOAT and self.has(path, INTEGER))
        sql_type = SPARK_SCALAR_TYPES[kind].simpleString()
        return expr(
            f"CAST({f'row.{path}' if has_column else 'NULL'} AS {sql_type}) AS {column_name(path)}"
        )

    def stamp(self) -> Column:
        """Select the publish time of :meth:`rows` in the archive's string format, even if stored as a timestamp."""
        if self.has(PUBLISH_TIME_FIELD, TIMESTAMP):
            return expr(format_timestamp(f"row.{PUBLISH_TIME_FIELD}")).alias(
                PUBLISH_TIME_FIELD
            )
        return self.field(PUBLISH_TIME_FIELD, STRING)

    def value_count(self) -> Column:
        """Count the non-null scalars, at any depth, in each row of :meth:`rows`."""
        return scalar_count("row", self.schema.struct_type()).alias("value_count")

    def quarantine(self, load_names: Sequence[str] | None = None) -> DataFrame:
        """Read the quarantined records from the given loads, or all live loads."""
        return self.table.set_aside(
            QUARANTINE,
            self.live_loads(QUARANTINE) if load_names is None else load_names,
        )


def safe_folder_name(name: str) -> str:
    """Return ``name`` if it is a portable directory name, or a hash of it otherwise."""
    return (
        name
        if re.fullmatch(r"[a-z0-9][a-z0-9_.-]{0,127}", name)
        else f"~{_digest(name)}"
    )


def serialize_rejected_records(df: DataFrame, destination: str) -> DataFrame:
    """Convert rejected records, which have a ``reason`` and a ``field_path``, to their storage format.

    Each record is stored as its original ``text``. A record with no original text is serialized to JSON and
    also stored losslessly in ``exact``, because ``to_json`` writes the FLOAT ``2.0`` as the INTEGER ``2``.
    """
    if "verbatim" in df.columns:
        text_col = expr(f"IF(verbatim IS NULL, text, {decode_verbatim('text')})")
        df = df.withColumns(
            {"text": to_json(verbatim_with_publish_time()), "exact": col("record")}
        )
        df = df.withColumn("text", text_col)
    elif "text" not in df.columns:
        df = df.selectExpr("*", "to_json(record) AS text", "record AS exact")
    return df.selectExpr(
        *_origin(df),
        f"{sql.string(destination)} AS destination",
        "reason",
        "field_path",
        "text",
        "exact" if "exact" in df.columns else f"CAST(NULL AS {RECORD_TYPE}) AS exact",
    )


def read_rejected_records(
    store: BatchFolder, dataset: str, batch_names: Sequence[str] | None = None
) -> DataFrame:
    """Read and parse records serialized by :func:`serialize_rejected_records`."""
    parsed_df = parse_strictly(
        store.read(dataset, _QUARANTINE_SCHEMA, batch_names), "parsed", RECORD_TYPE
    )
    return parsed_df.selectExpr(
        "* EXCEPT (parsed, is_json)", "nvl(exact, parsed) AS record"
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _origin(df: DataFrame) -> list[str]:
    columns = set(df.columns)
    return [
        f"CAST({name if name in columns else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in LINEAGE_TYPES.items()
    ]


def _to_storage_schema(row_type: StructType) -> StructType:
    """Return the storage schema, prefixing an underscore to names that could collide with :data:`LINEAGE_COLUMN`."""

    def escape_name(name: str) -> str:
        return (
            f"_{name}"
            if re.fullmatch(f"_*{LINEAGE_COLUMN}", name, re.IGNORECASE)
            else name
        )

    return StructType(
        [StructField(escape_name(field.name), field.dataType) for field in row_type]
    )


def _to_storage_rows(df: DataFrame) -> DataFrame:
    column_names = _to_storage_schema(df.schema["row"].dataType).names
    return df.selectExpr("row.*", f"struct({', '.join(_origin(df))})").toDF(
        *column_names, LINEAGE_COLUMN
    )
