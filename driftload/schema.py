"""Table schemas represented as flat lists of typed field paths.

Nested keys are joined with dots, and array elements append ``[]``: ``transfers[].to_owner``. Keys
containing a dot, square bracket or backtick are backtick-quoted, with embedded backticks doubled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = "STRING"
BOOLEAN = "BOOLEAN"
INTEGER = "INTEGER"
FLOAT = "FLOAT"
RECORD = "RECORD"
ARRAY = "ARRAY"
NULL = "NULL"
SCALARS = (STRING, BOOLEAN, INTEGER, FLOAT)
CONTAINERS = (RECORD, ARRAY)
VALUE_TYPES = SCALARS + CONTAINERS

# JSON has no temporal types. Fields of these types accept only strings in the matching format.
DATE = "DATE"
TIME = "TIME"
TIMESTAMP = "TIMESTAMP"
TEMPORAL = (DATE, TIME, TIMESTAMP)
# Only used in explicit schemas. NUMERIC accepts numbers below 10^29, stored at scale 9; BYTES accepts base64 strings.
NUMERIC = "NUMERIC"
BYTES = "BYTES"
LOGICAL_TYPES = (*TEMPORAL, NUMERIC, BYTES)
LEAF_TYPES = SCALARS + LOGICAL_TYPES
FIELD_TYPES = VALUE_TYPES + LOGICAL_TYPES

# Maps a value type to the wider field type that also accepts it.
TYPE_WIDENING = {INTEGER: FLOAT, DATE: STRING, TIME: STRING, TIMESTAMP: STRING}
# Alternative type names used by data warehouses.
_TYPE_ALIASES = {
    "INT64": INTEGER,
    "FLOAT64": FLOAT,
    "BOOL": BOOLEAN,
    "STRUCT": RECORD,
    "DECIMAL": NUMERIC,
}

ADDED = "added"
RELAXED = "relaxed"

ELEMENT_SUFFIX = "[]"
QUOTED_CHARACTERS = ".[]`"
_KEY_PATTERN = r"(?:(?:`[^`]*+`)++|[^.\[\]`]*+)"
# Matches everything before a path's last key, including the dot. Valid as both a Python and a Java regex.
PATH_PREFIX = rf"^(?:{_KEY_PATTERN}(?:\[\])*+\.)*+"

# Spark cannot plan structs nested much deeper than this, so a container at this depth is stored as a VARIANT.
VARIANT_DEPTH = 32

# Maps lowercase letters that change in an upper/lower round trip (e.g. dotless i, micro sign) to the result.
CASE_VARIANTS = {
    letter: letter.upper().lower()
    for letter in map(chr, range(0x2000))
    if len(letter.upper()) == 1 and letter.lower() == letter != letter.upper().lower()
}
# The dotted capital I has two lowercase forms: this one and a plain i.
DOTTED_I = "i\u0307+"

SPARK_SCALAR_TYPES = {
    STRING: StringType(),
    BOOLEAN: BooleanType(),
    INTEGER: LongType(),
    FLOAT: DoubleType(),
    DATE: DateType(),
    TIME: StringType(),
    TIMESTAMP: TimestampType(),
    NUMERIC: DecimalType(38, 9),
    BYTES: BinaryType(),
}


def fold_case(name: str) -> str:
    """Normalize case so that names Spark could match by their lowercase or uppercase forms compare equal."""
    if name.isascii():
        return name.lower()
    return re.sub(DOTTED_I, "i", name.lower().translate(str.maketrans(CASE_VARIANTS)))


def child_path(parent: str | None, key: str) -> str:
    """Return the path of ``key`` under ``parent``, or at the top level if ``parent`` is ``None``."""
    if any(character in key for character in QUOTED_CHARACTERS):
        key = "`" + key.replace("`", "``") + "`"
    return key if parent is None else f"{parent}.{key}"


@dataclass(frozen=True)
class Field:
    path: str
    type: str
    required: bool = False

    @property
    def is_element(self) -> bool:
        return self.path.endswith(ELEMENT_SUFFIX)

    @property
    def _prefix(self) -> str:
        return re.match(PATH_PREFIX, self.path)[0]

    @property
    def parent(self) -> str | None:
        """The path of the enclosing object or array; ``None`` at top level."""
        if self.is_element:
            return self.path.removesuffix(ELEMENT_SUFFIX)
        return self._prefix[:-1] if self._prefix else None

    @property
    def depth(self) -> int:
        unquoted = re.sub("`[^`]*`", "", self.path)
        return 1 + unquoted.count(".") + unquoted.count(ELEMENT_SUFFIX)

    @property
    def is_variant(self) -> bool:
        """Whether the field and its nested fields are stored as a single VARIANT."""
        return self.type in CONTAINERS and self.depth >= VARIANT_DEPTH

    @property
    def key(self) -> str:
        """The field's unquoted key in its parent object."""
        segment = self.path.removeprefix(self._prefix)
        return segment[1:-1].replace("``", "`") if segment.startswith("`") else segment

    @property
    def slot(self) -> str:
        """The path with its last key case-folded. Fields with the same slot have conflicting column names."""
        if self.is_element:
            return self.path
        return self._prefix + fold_case(self.path.removeprefix(self._prefix))

    def takes(self, value_type: str) -> bool:
        return self.type in (value_type, TYPE_WIDENING.get(value_type))


@dataclass(frozen=True)
class TableSchema:
    """Fields in column order, parents before children. An array and its elements are two separate fields."""

    fields: tuple[Field, ...] = ()

    @classmethod
    def from_warehouse_json(cls, schema_json: str) -> TableSchema:
        """Parse a JSON array of fields with ``name``, ``type``, ``mode`` and nested ``fields``."""
        return cls(tuple(_flatten(json.loads(schema_json), None)))

    def to_warehouse_json(self) -> str:
        """Serialize the schema to the format used by :meth:`from_warehouse_json`.

        The format cannot represent arrays of arrays or arrays with an unknown element type. These fields,
        and fields stored as VARIANT, are given the type JSON.
        """
        return json.dumps(list(self._entries(None)), ensure_ascii=False)

    def _entries(self, parent: str | None) -> Iterator[dict]:
        for field in self.children(parent):
            value = (
                next(iter(self.children(field.path)), field)
                if field.type == ARRAY
                else field
            )
            mode = "REQUIRED" if field.required else "NULLABLE"
            if value.type == ARRAY or value.is_variant:
                yield {"name": field.key, "type": "JSON", "mode": mode}
            else:
                nested = (
                    {"fields": list(self._entries(value.path))}
                    if value.type == RECORD
                    else {}
                )
                yield {
                    "name": field.key,
                    "type": value.type,
                    "mode": "REPEATED" if value.is_element else mode,
                } | nested

    @cached_property
    def types(self) -> dict[str, str]:
        """Field types keyed by path."""
        return {field.path: field.type for field in self.fields}

    def paths(self, *types: str) -> list[str]:
        """Return the paths of all fields with one of the given types."""
        return [field.path for field in self.fields if field.type in types]

    @cached_property
    def _children(self) -> dict[str | None, list[Field]]:
        children = {}
        for field in self.fields:
            children.setdefault(field.parent, []).append(field)
        return children

    def children(self, parent: str | None = None) -> list[Field]:
        return self._children.get(parent, [])

    def struct_type(self, parent: str | None = None) -> StructType:
        """Return the Spark schema of the table, or of the object at ``parent``."""
        columns = (
            (field.key, self.column_type(field)) for field in self.children(parent)
        )
        return StructType(
            [
                StructField(key, data_type)
                for key, data_type in columns
                if data_type is not None
            ]
        )

    def column_type(self, field: Field) -> DataType | None:
        """Return the Spark type of ``field``, or ``None`` for a container with no typed leaf fields yet."""
        if field.is_variant:
            return VariantType()
        if field.type == RECORD:
            struct = self.struct_type(field.path)
            return struct if struct.fields else None
        if field.type == ARRAY:
            element_type = next(map(self.column_type, self.children(field.path)), None)
            return None if element_type is None else ArrayType(element_type)
        return SPARK_SCALAR_TYPES[field.type]

    def retyped(self, new_types: Mapping[str, str]) -> TableSchema:
        return TableSchema(
            tuple(
                replace(field, type=new_types.get(field.path, field.type))
                for field in self.fields
            )
        )

    def with_columns(self, types: Mapping[str, str]) -> TableSchema:
        """Return a copy with nullable top-level columns appended, dropping same-named fields and their descendants."""
        columns = [
            Field(child_path(None, key), field_type)
            for key, field_type in types.items()
        ]
        normalized_paths = {column.slot for column in columns}
        retained_fields = {None: None}
        for field in self.fields:
            if field.parent in retained_fields and field.slot not in normalized_paths:
                retained_fields[field.path] = field
        return TableSchema((*filter(None, retained_fields.values()), *columns))

    def leading_to(self, path: str | None) -> TableSchema:
        """Return the schema pruned to the field at ``path`` and its ancestors."""
        fields = []
        while path is not None:
            fields.append(Field(path, self.types[path]))
            path = fields[-1].parent
        return TableSchema(tuple(reversed(fields)))


def _flatten(entries: list[dict], parent: str | None) -> Iterator[Field]:
    for entry in entries:
        path = child_path(parent, entry["name"])
        mode = entry.get("mode")
        field_type = _TYPE_ALIASES.get(entry["type"], entry["type"])
        if field_type not in (*LEAF_TYPES, RECORD):
            raise ValueError(f"field {path} has the unsupported type {field_type}")
        if mode == "REPEATED":
            yield Field(path, ARRAY)
            path += ELEMENT_SUFFIX
        yield Field(path, field_type, required=mode == "REQUIRED")
        if field_type == RECORD:
            yield from _flatten(entry.get("fields") or [], path)


@dataclass(frozen=True)
class SchemaChange:
    """A field added or made nullable in the window starting at ``window`` (epoch seconds)."""

    path: str
    kind: str
    type: str
    window: int


@dataclass(frozen=True)
class SchemaEvolution:
    """A base schema and its changes over a sequence of windows, in chronological order."""

    base: TableSchema
    changes: tuple[SchemaChange, ...] = ()

    def windows(self, kind: str) -> dict[str, int]:
        """Return the window start of each change of the given kind, keyed by field path."""
        return {
            change.path: change.window for change in self.changes if change.kind == kind
        }

    @cached_property
    def schema(self) -> TableSchema:
        """The schema after the last window."""
        relaxed = self.windows(RELAXED)
        existing_fields = [
            replace(f, required=False) if f.path in relaxed else f
            for f in self.base.fields
        ]
        added_fields = [
            Field(change.path, change.type)
            for change in self.changes
            if change.kind == ADDED
        ]
        return TableSchema((*existing_fields, *added_fields))
