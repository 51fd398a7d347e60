"""Expected rows for the schema and record structure queries."""

import re
from collections import Counter
from datetime import date, time

from tests.brute_force import model as m
from tests.brute_force.model import (
    floor_to_window,
    label,
    path_text,
    stamp,
    type_of,
    walk,
)


def flatten_fields(fields, parent=(), depth=1):
    for field in fields:
        path = (*parent, field["name"])
        children = field.get("fields", [])
        yield path_text(path), field["type"], field["mode"], depth, len(children)
        yield from flatten_fields(
            children,
            (*path, m.ELEMENT) if field["mode"] == "REPEATED" else path,
            depth + 1,
        )


def stored_schema_fields(tables):
    return [
        (table_id, ordinal, *row)
        for table_id, fields in tables.stored.items()
        for ordinal, row in enumerate(flatten_fields(fields), 1)
    ]


def infer_schema_keep_nulls(tables):
    for path, types in m.infer(
        [r.stamped for r in tables.records], keep_nulls=True
    ).items():
        yield path_text(path), m.merge(types), len(types)


def infer_schema_drop_nulls(tables):
    for destination, rows in m.group_by(
        tables.failed, lambda row: row["destination"]
    ).items():
        values = [
            value for row in rows if isinstance(value := m.parse(row["record"]), dict)
        ]
        for path, types in m.infer(values, keep_nulls=False).items():
            yield destination, path_text(path), m.merge(types), len(types)


def infer_schema_per_window(tables):
    previous_types = {}
    for start, batch in m.sorted_groups(
        m.latest_per_window(tables.records), lambda r: floor_to_window(r.time)
    ):
        non_null_counts = Counter(
            p
            for r in batch
            for p in {path for path, value in walk(r.stamped) if value is not None}
        )
        for path, types in m.infer([r.stamped for r in batch], keep_nulls=True).items():
            yield label(start), path_text(path), m.merge(types), non_null_counts[
                path
            ], previous_types.get(path)
            previous_types[path] = m.merge(types)


def parses_as(kind, pattern, text):
    try:
        return (
            bool(re.fullmatch(pattern, text, re.ASCII))
            and kind.fromisoformat(text) is not None
        )
    except ValueError:
        return False


def infer_temporal_type(text):
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?"
    if parses_as(date, date_pattern, text[:10]) and text[10:11] in ("T", " "):
        return (
            "TIMESTAMP"
            if parses_as(time, time_pattern, text[11:].removesuffix("Z"))
            else "STRING"
        )
    return (
        "DATE"
        if parses_as(date, date_pattern, text)
        else "TIME" if parses_as(time, time_pattern, text) else "STRING"
    )


def infer_temporal_strings(tables):
    string_fields = [
        pair
        for r in m.object_records(m.deduplicate_messages(tables.cases))
        for pair in walk(r.value)
        if isinstance(pair[1], str)
    ]
    for path, pairs in m.group_by(string_fields, lambda pair: pair[0]).items():
        type_counts = Counter(infer_temporal_type(text) for _, text in pairs)
        common_type = next(iter(type_counts)) if len(type_counts) == 1 else "STRING"
        yield path_text(path), len(pairs), type_counts["DATE"], type_counts[
            "TIME"
        ], type_counts["TIMESTAMP"], common_type


def evolve_schema_plan(tables):
    rows = [r.stamped for r in tables.records]
    stored_schema = tables.schema("crm.chats")
    incoming_types = m.infer(rows, keep_nulls=True)
    changes = tables.schema("crm.chats").grow(rows, windowed=True)
    for path in stored_schema.types.keys() | incoming_types.keys():
        if path in stored_schema.types:
            status = (
                "conflict"
                if any(
                    stored_schema.clashes(path, kind)
                    for kind in incoming_types.get(path, [])
                )
                else "kept"
            )
        else:
            status = "added" if (path, "added") in changes else "refused"
        inferred_type = (
            m.merge(incoming_types[path]) if path in incoming_types else None
        )
        yield path_text(path), stored_schema.types.get(path), inferred_type, status, (
            path,
            "relaxed",
        ) in changes


def schema_conflicts(tables):
    schema = tables.schema("crm.chats")
    for r in tables.records:
        for path, kind in {
            (path, type_of(value))
            for path, value in walk(r.stamped)
            if value is not None
        }:
            if schema.clashes(path, kind):
                yield *r.ref, path_text(path), kind, schema.types[path], "wrong_type"
            elif path not in schema.types:
                colliding_field_types = (
                    stored_type
                    for other, stored_type in schema.types.items()
                    if m.is_case_collision(path, other)
                )
                yield from (
                    (*r.ref, path_text(path), kind, stored_type, "wrong_case")
                    for stored_type in colliding_field_types
                )


def schema_drift_timeline(tables):
    for feed, records in (
        ("changes", tables.records),
        ("cases", m.object_records(m.deduplicate_messages(tables.cases))),
    ):
        observed_fields = [
            (typed_path, r.time)
            for r in records
            for typed_path in {(path, type_of(value)) for path, value in walk(r.value)}
        ]
        for (path, kind), occurrences in m.group_by(
            observed_fields, lambda pair: pair[0]
        ).items():
            times = [publish_time for _, publish_time in occurrences]
            time_stats = (
                stamp(min(times)),
                stamp(max(times)),
                len({floor_to_window(publish_time) for publish_time in times}),
            )
            yield feed, path_text(path), kind, len(times), *time_stats, len(
                times
            ) / len(records)


def record_shapes(tables):
    for typed_paths, records in m.group_by(
        tables.records, lambda r: frozenset(m.scalars(r.value))
    ).items():
        shape = ",".join(
            sorted(f"{path_text(path)}:{kind}" for path, kind in typed_paths)
        )
        yield shape, len(typed_paths), len(records), *records[0].ref


def sampled_schema_misses(tables):
    for dt, batch in m.sorted_groups(tables.records, lambda r: m.format_date(r.time)):
        fields_per_record = [set(m.scalars(r.value)) for r in batch]
        for sample_size in (10, 100, 500):
            sampled_fields, all_fields = set().union(
                *fields_per_record[:sample_size]
            ), set().union(*fields_per_record)
            missed_fields = (
                all_fields
                - sampled_fields
                - {
                    (path, "INTEGER")
                    for path, kind in sampled_fields
                    if kind == "FLOAT"
                }
            )
            yield dt, sample_size, len(batch), len(all_fields), len(missed_fields), sum(
                bool(fields & missed_fields) for fields in fields_per_record
            )


def stream_new_field_alerts(tables):
    schema, alerts = tables.schema("crm.cases"), {}
    for r in sorted(
        m.object_records(tables.cases), key=lambda r: (r.message["arrival_time"], r.ref)
    ):
        for path, kind in m.scalars(r.value):
            if path not in schema.types or schema.clashes(path, kind):
                alert_type = "new_type" if path in schema.types else "new_field"
                alerts.setdefault(
                    (path_text(path), kind),
                    (alert_type, r.ref[0], stamp(r.message["arrival_time"])),
                )
    return [(*typed_path, *alert) for typed_path, alert in alerts.items()]
