"""Expected rows for the load jobs, computed by processing windows sequentially."""

import base64
import json
import re
from collections import Counter
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.brute_force import model as m
from tests.brute_force.model import get, label, number, stamp, string, value_count


def simulate_windowed_load(tables, schema, seconds=m.HOUR, read=dict):
    """Return the start time, loaded rows, quarantined rows and schema changes for each window."""
    windows = []
    for start, batch in m.sorted_groups(
        m.latest_per_window(tables.records, seconds),
        lambda r: m.floor_to_window(r.time, seconds),
    ):
        rows = [read(r.stamped) for r in batch]
        changes = schema.grow(rows, windowed=True)
        rows_by_validity = m.group_by(rows, schema.fits)
        windows.append(
            (
                start,
                rows_by_validity.get(True, []),
                rows_by_validity.get(False, []),
                changes,
            )
        )
    return windows


def stored_chats(tables):
    return [
        {"Id" if name == "id" else name: value for name, value in row.items()}
        for row in tables.chats
    ]


def windowed_load_autodetect(tables):
    for _, loaded, _, _ in simulate_windowed_load(tables, m.Schema()):
        for row in loaded:
            yield row["publish_time"], string(row, "Id"), string(row, "status"), number(
                row, "survey.score"
            ), value_count(row)


def windowed_load_evolving(tables):
    for row in stored_chats(tables) + [
        row
        for _, loaded, _, _ in simulate_windowed_load(
            tables, tables.schema("crm.chats")
        )
        for row in loaded
    ]:
        string_fields = (
            string(row, path)
            for path in ("publish_time", "Id", "account_id", "visitor.device.model")
        )
        yield *string_fields, get(row, "wait_seconds", "INTEGER"), number(
            row, "survey.score"
        ), value_count(row)


def query_table_by_name(tables):
    initial = stored_chats(tables)
    loaded = initial + [
        row
        for _, window_rows, _, _ in simulate_windowed_load(
            tables, tables.schema("crm.chats")
        )
        for row in window_rows
    ]
    for stage, rows in {
        "initial": initial,
        "loaded": loaded,
        "compacted": loaded,
    }.items():
        for dt, partition_rows in m.group_by(
            rows, lambda row: row["publish_time"][:10]
        ).items():
            ids = {string(row, "Id") for row in partition_rows} - {None}
            scores = [
                score
                for row in partition_rows
                if (score := number(row, "survey.score")) is not None
            ]
            transfer_count = sum(
                len(row.get("transfers") or []) for row in partition_rows
            )
            yield stage, dt, len(partition_rows), len(ids), transfer_count, len(
                scores
            ), max(scores, default=None)


def windowed_load_from_options(tables):
    for start, loaded, quarantined, _ in simulate_windowed_load(
        tables, tables.schema("crm.chats"), 5430
    ):
        labels = (
            label(start),
            label(start, 5430),
            m.format_date(start),
            m.file_label(start, 5430),
        )
        yield *labels, len(loaded + quarantined), len(loaded)


def timestamp_micros(value, path):
    timestamp = get(value, path, "TIMESTAMP")
    return None if timestamp is None else m.micros(timestamp)


def windowed_load_detect_times(tables):
    schema = m.Schema()
    for row in [
        row
        for _, loaded, _, _ in simulate_windowed_load(tables, schema, read=m.with_times)
        for row in loaded
    ]:
        modified_at = (
            timestamp_micros(row, "modified_at")
            if schema.types.get(("modified_at",)) == "TIMESTAMP"
            else None
        )
        lag = (
            None
            if modified_at is None
            else timestamp_micros(row, "publish_time") - modified_at
        )
        yield stamp(row["publish_time"]), string(row, "Id"), lag, value_count(row)


def windowed_load_restart(tables):
    for start, loaded, quarantined, _ in simulate_windowed_load(
        tables, tables.schema("crm.chats")
    ):
        yield label(start), len(loaded + quarantined), len(loaded), len(
            quarantined
        ), value_count(loaded)


def raw_archive_export(tables):
    for start, batch in m.sorted_groups(
        m.latest_per_window(tables.records), lambda r: m.floor_to_window(r.time)
    ):
        keys = {key for r in batch for key in r.stamped}
        for r in batch:
            yield m.format_date(start), m.file_label(start), r.id, stamp(r.time), len(
                keys
            ), value_count(r.stamped)


def append_load_idempotent(tables):
    total_rows = len(tables.chats)
    for start, loaded, quarantined, changes in simulate_windowed_load(
        tables, tables.schema("crm.chats")
    ):
        total_rows += len(loaded)
        yield label(start), len(loaded + quarantined), len(loaded), len(
            quarantined
        ), len(changes), total_rows


def recover_late_messages(tables):
    on_time, max_event_times = [], []
    for _, messages in m.sorted_groups(
        m.deduplicate_messages(tables.changes),
        lambda msg: m.floor_to_window(msg["arrival_time"], m.DAY),
    ):
        on_time += [
            msg
            for msg in messages
            if not max_event_times
            or m.floor_to_window(msg["publish_time"])
            >= m.floor_to_window(max(max_event_times))
        ]
        max_event_times.append(max(msg["publish_time"] for msg in messages))
    streamed = m.latest_per_window(m.array_records(on_time))
    schema = tables.schema("crm.chats")
    delivered_windows = sorted(
        m.floor_to_window(msg["publish_time"])
        for msg in on_time
        if m.payload(msg) != []
    )
    streamed_refs = {r.ref for r in streamed}
    latest_refs = {r.ref for r in m.latest_per_window(tables.records)}
    late = [
        r
        for r in m.latest_per_window(tables.records)
        if r.ref not in streamed_refs
        and delivered_windows
        and m.floor_to_window(r.time) <= delivered_windows[-1]
    ]
    for route, records in (("window", streamed), ("late", late)):
        for start, batch in m.sorted_groups(
            records, lambda r: m.floor_to_window(r.time)
        ):
            schema.grow([r.stamped for r in batch], windowed=True)
            yield from (
                (*r.ref, label(start), route, schema.verdict(r.stamped)[0])
                for r in batch
                if r.ref in latest_refs
            )


def schema_growth_by_window(tables):
    schema = tables.schema("crm.chats")
    for start, _, _, changes in simulate_windowed_load(tables, schema):
        for path, change_type in changes:
            yield m.path_text(path), change_type, schema.types[path], label(start)


def widen_types_and_reload(tables):
    schema = tables.schema("crm.chats")
    windows = simulate_windowed_load(tables, schema)
    quarantined_rows = [row for _, _, quarantined, _ in windows for row in quarantined]
    for path, kind in (
        typed_path for row in quarantined_rows for typed_path in m.scalars(row)
    ):
        if (kind, schema.types.get(path)) == ("FLOAT", "INTEGER"):
            schema.types[path] = "FLOAT"
    existing_rows = stored_chats(tables) + [
        row for _, loaded, _, _ in windows for row in loaded
    ]
    for reloaded, rows in (
        (False, existing_rows),
        (True, filter(schema.fits, quarantined_rows)),
    ):
        for row in rows:
            numeric_fields = number(row, "wait_seconds"), number(row, "discount")
            yield row["publish_time"], string(row, "Id"), *numeric_fields, value_count(
                row
            ), reloaded


def simulate_hourly_repair(records, schema):
    """Yield each arrival hour's start, its direct, repaired and quarantined records, and its added and total path counts."""
    for start, batch in m.sorted_groups(
        records, lambda r: m.floor_to_window(r.message["arrival_time"])
    ):
        first_attempt = m.group_by(batch, lambda r: schema.fits(r.value))
        added = schema.grow(
            [r.value for r in first_attempt.get(False, [])], windowed=False
        )
        retry = m.group_by(first_attempt.get(False, []), lambda r: schema.fits(r.value))
        yield start, first_attempt.get(True, []), retry.get(True, []), retry.get(
            False, []
        ), len(added), len(schema.types)


def simulate_case_repair(tables):
    return simulate_hourly_repair(
        m.object_records(tables.cases), tables.schema("crm.cases")
    )


def realtime_load_with_repair(tables):
    for row in (
        r.value
        for _, direct, repaired, *_ in simulate_case_repair(tables)
        for r in direct + repaired
    ):
        string_fields = string(row, "Id"), string(row, "subject"), string(row, "origin")
        yield *string_fields, number(row, "amount"), number(
            row, "sla.hours_left"
        ), value_count(row)


def with_attributes(messages, *names):
    for r in m.object_records(messages):
        attributes = dict(r.message["attributes"] or [])
        yield m.Record(
            r.message,
            0,
            r.value | {f"attribute_{name}": attributes.get(name) for name in names},
        )


def realtime_load_new_table(tables):
    hourly_results = simulate_hourly_repair(
        with_attributes(tables.cases, "source", "event"), m.Schema()
    )
    for row in (
        r.value for _, direct, repaired, *_ in hourly_results for r in direct + repaired
    ):
        string_fields = (
            string(row, path)
            for path in ("Id", "status", "attribute_source", "attribute_event")
        )
        yield *string_fields, number(row, "priority"), value_count(row)


def realtime_load_detect_times(tables):
    schema = m.Schema()
    records = [
        m.Record(r.message, 0, m.with_times(r.value))
        for r in m.object_records(tables.cases)
    ]

    def null_if_type_mismatch(value, path, kind):
        return value if schema.types.get(tuple(path.split("."))) == kind else None

    for r in [
        r
        for _, direct, repaired, *_ in simulate_hourly_repair(records, schema)
        for r in direct + repaired
    ]:
        opened_on = null_if_type_mismatch(
            get(r.value, "opened_on", "DATE"), "opened_on", "DATE"
        )
        timestamps = (
            null_if_type_mismatch(timestamp_micros(r.value, path), path, "TIMESTAMP")
            for path in ("modified_at", "sla.due_at")
        )
        yield r.ref[0], opened_on, *timestamps, value_count(r.value)


def cast_to_column_type(value, kind):
    """Cast a non-null value to the given column type, returning ``m.INVALID`` if it is incompatible."""
    if kind == "NUMERIC" and m.type_of(value) in ("INTEGER", "FLOAT"):
        rounded = Decimal(value).quantize(
            Decimal("1e-9"), context=Context(2000, ROUND_HALF_UP)
        )
        return rounded if -(10**29) < rounded < 10**29 else m.INVALID
    if (
        kind == "BYTES"
        and isinstance(value, str)
        and re.fullmatch("([A-Za-z0-9+/]{4})*(..==|...=)?", value)
    ):
        return base64.b64decode(value, validate=True)
    return m.with_times(value) if m.type_of(m.with_times(value)) == kind else m.INVALID


def load_existing_column_types(tables):
    column_types = {
        "amount": "NUMERIC",
        "case_number": "BYTES",
        "callback_at": "TIME",
        "modified_at": "TIMESTAMP",
    }
    column_types |= {"opened_on": "DATE", "renewal_on": "DATE"}

    def cast_columns(value):
        return {
            key: cast_to_column_type(value[key], kind)
            for key, kind in column_types.items()
            if value.get(key) is not None
        }

    # For schema evolution and validation, model these columns as strings and their invalid values as booleans.
    schema = tables.schema("crm.cases")
    records = []
    cast_rows = {}
    schema.types |= {(key,): "STRING" for key in column_types}
    for r in m.object_records(tables.cases):
        cast_rows[r.ref] = cast_columns(r.value)
        records.append(
            m.Record(
                r.message,
                0,
                r.value
                | {key: v is m.INVALID or "" for key, v in cast_rows[r.ref].items()},
            )
        )
    epoch = date(1970, 1, 1)
    converters = {
        "amount": Decimal,
        "case_number": bytes.hex,
        "opened_on": lambda day: (day - epoch).days,
        "renewal_on": lambda day: (day - epoch).days,
        "callback_at": lambda time: m.micros(datetime.combine(epoch, time, UTC)),
        "modified_at": m.micros,
    }
    for r in (
        r
        for _, direct, repaired, *_ in simulate_hourly_repair(records, schema)
        for r in direct + repaired
    ):
        cast_row = cast_rows[r.ref]
        yield r.id, *(
            convert(cast_row[key]) if key in cast_row else None
            for key, convert in converters.items()
        ), value_count(r.value)


def realtime_load_restart(tables):
    for _, direct, repaired, quarantined, *_ in simulate_case_repair(tables):
        for sink, records in (
            ("table", direct + repaired),
            ("quarantine", quarantined),
        ):
            yield from ((r.ref[0], sink, r.id, value_count(r.value)) for r in records)
    yield from (
        (msg["message_id"], "dead_letter", None, None)
        for msg in tables.cases
        if not isinstance(m.payload(msg), dict)
    )


def repair_feedback_by_hour(tables):
    for (
        start,
        direct,
        repaired,
        quarantined,
        added_count,
        path_count,
    ) in simulate_case_repair(tables):
        yield label(start), len(direct), len(repaired), len(
            quarantined
        ), added_count, path_count


def simulate_backlog_repair(tables):
    for destination, rows in m.group_by(
        tables.failed, lambda row: row["destination"]
    ).items():
        schema = tables.schema(destination)
        for start, batch in m.sorted_groups(
            rows, lambda row: m.floor_to_window(row["proc_time"])
        ):
            parsed = [(row["message_id"], m.parse(row["record"])) for row in batch]
            changes = schema.grow(
                [value for _, value in parsed if isinstance(value, dict)],
                windowed=False,
            )
            yield destination, label(start), parsed, changes, schema


def repair_failed_backlog(tables):
    for destination, start, parsed, _, schema in simulate_backlog_repair(tables):
        for message_id, value in parsed:
            outcome = (
                (schema.verdict(value)[0] or "loaded")
                if isinstance(value, dict)
                else "unreadable"
            )
            yield message_id, destination, start, outcome, (
                value_count(value) if outcome == "loaded" else None
            )


def repair_schema_growth(tables):
    for destination, start, _, changes, schema in simulate_backlog_repair(tables):
        yield from (
            (destination, m.path_text(path), schema.types[path], start)
            for path, _ in changes
        )


def split_good_failed(tables):
    schema = tables.schema("crm.cases")
    for r in m.object_records(m.deduplicate_messages(tables.cases)):
        yield r.ref[0], "good" if schema.fits(r.value) else "failed", *schema.verdict(
            r.value
        )


def coerce_value(value, path, schema):
    if isinstance(value, dict):
        return {
            key: coerce_value(child, (*path, key), schema)
            for key, child in value.items()
        }
    if isinstance(value, list):
        return [coerce_value(item, (*path, m.ELEMENT), schema) for item in value]
    kind = m.type_of(value)
    if not schema.clashes(path, kind):
        return value
    if schema.types[path] == "STRING":
        return json.dumps(value) if kind in ("INTEGER", "BOOLEAN") else value
    parsed = (
        m.parse(value) if kind == "STRING" and value == value.strip() else m.INVALID
    )
    is_literal = parsed is not m.INVALID and m.type_of(parsed) in m.SCALARS - {"STRING"}
    return (
        parsed if is_literal and not schema.clashes(path, m.type_of(parsed)) else value
    )


def coerce_rejected_values(tables):
    schema = tables.schema("crm.cases")
    for r in m.object_records(m.deduplicate_messages(tables.cases)):
        if mismatch_count := len(schema.mismatches(r.value)):
            coerced = coerce_value(r.value, (), schema)
            remaining = len(schema.mismatches(coerced))
            typed_fields = (
                get(coerced, "priority", "INTEGER"),
                number(coerced, "amount"),
                get(coerced, "is_escalated", "BOOLEAN"),
            )
            yield r.ref[
                0
            ], mismatch_count - remaining, remaining, remaining == 0, string(
                coerced, "case_number"
            ), *typed_fields


def reload_quarantine(tables):
    schema = tables.schema("crm.cases")
    for _, direct, repaired, quarantined, *_ in list(
        simulate_hourly_repair(m.object_records(tables.cases), schema)
    ):
        for route, records in (("direct", direct), ("repair", repaired)):
            yield from (
                (r.ref[0], "table", route, None, value_count(r.value)) for r in records
            )
        for r in quarantined:
            reason, _ = schema.verdict(coerce_value(r.value, (), schema))
            yield r.ref[0], *(
                ("quarantine", "repair") if reason else ("table", "reload")
            ), reason, value_count(r.value)
    for msg in tables.cases:
        if not isinstance(payload := m.payload(msg), dict):
            reason = "invalid_json" if payload is m.INVALID else "not_object"
            yield msg["message_id"], "dead_letter", None, (
                "invalid_utf8" if m.decode(msg["data"]) is None else reason
            ), None


def conform_chat_records(tables):
    schema = tables.schema("crm.chats")
    for r in tables.records:
        if not schema.mismatches(row := r.stamped):
            typed_fields = (
                row.get("wait_seconds"),
                number(row, "response_avg"),
                row.get("is_deleted"),
            )
            postcode = string(row, "visitor.geo.postcode")
            tag_count = None if row.get("tags") is None else len(row["tags"])
            last_transfer = string((row.get("transfers") or [None])[-1], "to_owner")
            yield *r.ref, r.id, stamp(
                r.time
            ), *typed_fields, postcode, tag_count, last_transfer, len(
                schema.unknown(row)
            )


def failed_row_batches(tables):
    for (destination, start), rows in m.sorted_groups(
        tables.failed,
        lambda r: (r["destination"], m.floor_to_window(r["proc_time"], 900)),
    ):
        id_counts = Counter(r["message_id"] for r in rows)
        total_bytes = sum(len((r["record"] or "").encode()) for r in rows)
        first_message_id = min((r["proc_time"], r["message_id"]) for r in rows)[1]
        yield destination, label(start), label(start, 900), len(rows), len(
            id_counts
        ), total_bytes, first_message_id


def batch_row_counts(tables):
    for start, _, repaired, quarantined, added_count, _ in simulate_case_repair(tables):
        if repaired or quarantined:
            yield label(start), len(repaired + quarantined), len(repaired), len(
                quarantined
            ), added_count


def compact_table(tables):
    return realtime_load_restart(tables)


def quarantine_summary(tables):
    schema = tables.schema("crm.chats")
    records_by_error = {}
    for start, batch in m.sorted_groups(
        m.latest_per_window(tables.records), lambda r: m.floor_to_window(r.time)
    ):
        schema.grow([r.stamped for r in batch], windowed=True)
        for r in batch:
            records_by_error.setdefault(schema.verdict(r.stamped), []).append(
                (stamp(start), r.ref[0])
            )
    for (reason, path), occurrences in records_by_error.items():
        if reason:
            yield reason, path, len(occurrences), occurrences[0][0], occurrences[-1][
                0
            ], min(message_id for _, message_id in occurrences)


def retype_empty_columns(tables):
    schema, loaded, quarantined = m.Schema(), [], []
    for _, batch in m.sorted_groups(
        m.latest_per_window(tables.records), lambda r: m.floor_to_window(r.time)
    ):
        schema.grow([r.stamped for r in batch], windowed=True)
        for r in batch:
            (loaded if schema.fits(r.stamped) else quarantined).append(r)
    populated_paths = {path for r in loaded for path, _ in m.scalars(r.stamped)}
    for path, types in m.infer(
        [r.stamped for r in quarantined], keep_nulls=True
    ).items():
        target_type = m.merge(set(types) - {"STRING"})
        if (
            schema.types.get(path) == "STRING"
            and path not in populated_paths
            and target_type in m.SCALARS
        ):
            schema.types[path] = target_type
    yield from ((*r.ref, value_count(r.stamped), False) for r in loaded)
    yield from (
        (*r.ref, value_count(r.stamped), True)
        for r in quarantined
        if schema.fits(r.stamped)
    )
