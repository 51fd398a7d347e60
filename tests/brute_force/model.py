"""Pure-Python reference model for JSON values, windows and schemas. Shares no code with the library."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from datetime import time as time_of_day
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

INVALID = object()
TEXT_TYPES = {"STRING", "DATE", "TIME", "TIMESTAMP"}
SCALARS = TEXT_TYPES | {"BOOLEAN", "INTEGER", "FLOAT"}
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR, DAY = 3600, 86400
# A field path is a tuple of keys; this sentinel segment represents array elements.
ELEMENT = None


def _reject_json_constant(word):
    raise ValueError(word)


def decode(data):
    try:
        return None if data is None else data.decode()
    except UnicodeDecodeError:
        return None


def parse(text):
    try:
        return (
            INVALID
            if text is None
            else json.loads(
                text, parse_float=Decimal, parse_constant=_reject_json_constant
            )
        )
    except ValueError:
        return INVALID


def type_of(value):
    if type(value) is int:
        return "INTEGER" if -(2**63) <= value < 2**63 else "FLOAT"
    type_names = {
        str: "STRING",
        bool: "BOOLEAN",
        Decimal: "FLOAT",
        float: "FLOAT",
        dict: "RECORD",
        list: "ARRAY",
    }
    type_names |= {date: "DATE", time_of_day: "TIME", datetime: "TIMESTAMP"}
    return "NULL" if value is None else type_names[type(value)]


def with_times(value):
    """Recursively parse date, time and timestamp strings in a JSON value."""
    if isinstance(value, dict):
        return {key: with_times(child) for key, child in value.items()}
    if isinstance(value, list):
        return [with_times(item) for item in value]
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?"
    for kind, pattern in (
        (date, date_pattern),
        (time_of_day, time_pattern),
        (datetime, f"{date_pattern}[T ]{time_pattern}Z?"),
    ):
        if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII):
            try:
                parsed = kind.fromisoformat(value)
            except ValueError:
                return value
            return parsed.replace(tzinfo=UTC) if kind is datetime else parsed
    return value


def frozen(value):
    """Return a hashable representation that preserves JSON equality."""
    if isinstance(value, dict):
        return frozenset((key, frozen(child)) for key, child in value.items())
    if isinstance(value, list):
        return ("array", *map(frozen, value))
    return ("boolean", value) if isinstance(value, bool) else value


def get(value, path, *types):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type_of(value) in types else None


def string(record, path):
    return get(record, path, "STRING")


def number(record, path):
    value = get(record, path, "INTEGER", "FLOAT")
    return None if value is None else float(value)


def walk(value, path=()):
    """Yield ``(path, value)`` for every nested field and array element, depth first."""
    if isinstance(value, (dict, list)):
        for segment, child in (
            value.items()
            if isinstance(value, dict)
            else ((ELEMENT, item) for item in value)
        ):
            yield (*path, segment), child
            yield from walk(child, (*path, segment))


def scalars(value):
    return [
        (path, type_of(child))
        for path, child in walk(value)
        if type_of(child) in SCALARS
    ]


def value_count(value):
    return len(scalars(value))


def path_text(path):
    text = ""
    for index, segment in enumerate(path):
        if segment is ELEMENT:
            text += "[]"
        else:
            text += "." * bool(index) + (
                "`" + segment.replace("`", "``") + "`"
                if set(segment) & set(".[]`")
                else segment
            )
    return text


def micros(time):
    return (time - EPOCH) // timedelta(microseconds=1)


def floor_to_window(time, seconds=HOUR):
    return EPOCH + timedelta(seconds=micros(time) // 10**6 // seconds * seconds)


def label(time, offset_seconds=0):
    return (time + timedelta(seconds=offset_seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def format_date(time):
    return time.strftime("%Y-%m-%d")


def stamp(time):
    return time.strftime("%Y-%m-%d %H:%M:%S.%f")


def file_label(start, seconds=HOUR):
    return f"chats-{label(start)}-{label(start, seconds)}"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def sorted_groups(items, key):
    return sorted(group_by(items, key).items())


def infer(values, keep_nulls):
    """Return the non-null types observed at each field path."""
    types_by_path = defaultdict(list)
    for value in values:
        for path, child in walk(value):
            if keep_nulls or type_of(child) in SCALARS or scalars(child):
                types_by_path[path] += [] if child is None else [type_of(child)]
                if child == []:
                    types_by_path.setdefault((*path, ELEMENT), [])
    return dict(types_by_path)


def merge(types):
    distinct_types = set(types) or {"STRING"}
    if len(distinct_types) == 1:
        return distinct_types.pop()
    return (
        "FLOAT"
        if distinct_types == {"INTEGER", "FLOAT"}
        else "STRING" if distinct_types <= TEXT_TYPES else "CONFLICT"
    )


def is_case_collision(left, right):
    if left == right or left[:-1] != right[:-1] or ELEMENT in (left[-1], right[-1]):
        return False
    uppercased = [[char.upper() for char in key] for key in (left[-1], right[-1])]
    return left[-1].lower() == right[-1].lower() or uppercased[0] == uppercased[1]


@dataclass
class Schema:
    types: dict = field(default_factory=dict)
    required: set = field(default_factory=set)

    def read(self, entries, parent=()):
        for entry in entries:
            path = (*parent, entry["name"])
            if entry["mode"] == "REPEATED":
                self.types[path], path = "ARRAY", (*path, ELEMENT)
            if entry["mode"] == "REQUIRED":
                self.required.add(path)
            self.types[path] = entry["type"]
            self.read(entry.get("fields", []), path)
        return self

    def clashes(self, path, kind):
        stored_type = self.types.get(path)
        return (
            stored_type is not None
            and kind != "NULL"
            and merge([kind, stored_type]) != stored_type
        )

    def mismatches(self, value):
        return [
            path for path, child in walk(value) if self.clashes(path, type_of(child))
        ]

    def unmet(self, value):
        objects = [
            ((), value),
            *((path, child) for path, child in walk(value) if isinstance(child, dict)),
        ]
        return {
            required_path
            for required_path in self.required
            for path, obj in objects
            if path == required_path[:-1] and obj.get(required_path[-1]) is None
        }

    def unknown(self, value):
        return [path for path, _ in scalars(value) if path not in self.types]

    def verdict(self, value):
        checks = {
            "type_mismatch": self.mismatches,
            "missing_required": self.unmet,
            "unknown_field": self.unknown,
        }
        for reason, check in checks.items():
            if paths := check(value):
                return reason, min(map(path_text, paths))
        return None, None

    def fits(self, value):
        return self.verdict(value)[0] is None

    def grow(self, values, windowed):
        """Evolve the schema for one window using the windowed-load or repair rules, and return the changes."""
        inferred = infer(values, keep_nulls=windowed)
        changes = []
        for path in sorted(inferred.keys() - self.types.keys(), key=len):
            has_parent = len(path) == 1 or self.types.get(path[:-1]) == (
                "ARRAY" if path[-1] is ELEMENT else "RECORD"
            )
            has_case_collision = any(
                is_case_collision(path, other) for other in (*inferred, *self.types)
            )
            if (
                has_parent
                and not has_case_collision
                and merge(inferred[path]) != "CONFLICT"
            ):
                self.types[path] = merge(inferred[path])
                changes.append((path, "added"))
        for path in (
            {path for value in values for path in self.unmet(value)} if windowed else ()
        ):
            self.required.remove(path)
            changes.append((path, "relaxed"))
        return changes


@dataclass
class Record:
    message: dict
    pos: int
    value: dict

    def __post_init__(self):
        self.time = self.message["publish_time"]
        self.ref = (self.message["message_id"], self.pos)
        self.order = (self.time, *self.ref)
        self.id = string(self.value, "Id")
        self.key = frozen(self.value.get("Id"))
        self.stamped = {**self.value, "publish_time": stamp(self.time)}


def deduplicate_messages(messages):
    return list({message["message_id"]: message for message in messages}.values())


def payload(message):
    return parse(decode(message["data"]))


def extract_records(message, values):
    elements = values if isinstance(values, list) else []
    return [
        Record(message, pos, value)
        for pos, value in enumerate(elements)
        if isinstance(value, dict)
    ]


def array_records(messages):
    return sorted(
        (r for message in messages for r in extract_records(message, payload(message))),
        key=lambda r: r.order,
    )


def object_records(messages):
    return [
        record
        for message in messages
        for record in extract_records(message, [payload(message)])
    ]


def group_versions_by_window(records, seconds=HOUR):
    """Group record versions by window and ID, oldest first."""
    return list(
        group_by(
            sorted(records, key=lambda r: r.order),
            lambda r: (floor_to_window(r.time, seconds), r.key),
        ).values()
    )


def latest_per_window(records, seconds=HOUR):
    return [versions[-1] for versions in group_versions_by_window(records, seconds)]


class Tables:
    def __init__(self, data_dir):
        def read_table(name):
            return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()

        self.changes = read_table("change_messages")
        self.cases = read_table("case_messages")
        self.failed = read_table("failed_rows")
        self.chats = read_table("loaded_chats")
        self.lines = read_table("archive_lines")
        self.stored = {
            row["table_id"]: json.loads(row["schema_json"])
            for row in read_table("table_schemas")
        }
        self.feeds = {"changes": self.changes, "cases": self.cases}
        self.records = array_records(deduplicate_messages(self.changes))

    def schema(self, table_id):
        return Schema().read(self.stored.get(table_id, []))


load_tables = cache(Tables)
