"""Expected output of the maintenance jobs for the chats table and its archive."""

import math
import re
from collections import Counter
from datetime import UTC, datetime
from itertools import groupby, zip_longest

from tests.brute_force import model as m
from tests.brute_force.model import stamp, string


def nulls_first_key(text):
    return text is not None, text or ""


def pair(row):
    return row["id"], row["publish_time"]


def parse_valid_lines(tables):
    """Return the valid archive lines in file order, each with its parsed record, id, publish time and status."""
    lines = []
    for line in sorted(
        tables.lines, key=lambda line: (line["file_path"], line["line_no"])
    ):
        record = m.parse(line["line_text"])
        fields = {
            name.lower(): string(record, name)
            for name in ("Id", "publish_time", "status")
        }
        if None not in pair(fields):
            lines.append({**line, **fields, "value": record})
    return lines


def latest_lines_by_key(tables):
    return {pair(line): line for line in parse_valid_lines(tables)}


def versions(tables, tiebreak_key):
    """Group existing rows and incoming records by chat id, oldest first."""
    incoming = (
        {
            "id": r.id,
            "publish_time": stamp(r.time),
            "status": string(r.value, "status"),
            "is_deleted": r.value.get("is_deleted"),
            "sent": True,
        }
        for r in tables.records
        if r.id is not None
    )
    ordered = sorted(
        [*sorted(tables.chats, key=tiebreak_key), *incoming],
        key=lambda v: v["publish_time"],
    )
    return m.group_by(ordered, lambda v: v["id"])


def current_state_upsert(tables):
    existing_ids = {row["id"] for row in tables.chats}
    for chat_id, (*_, latest) in versions(
        tables, lambda row: (row["is_deleted"] is True, nulls_first_key(row["status"]))
    ).items():
        if latest["is_deleted"] is not True:
            yield *pair(latest), latest["status"], (
                "inserted"
                if chat_id not in existing_ids
                else "updated" if "sent" in latest else "kept"
            )


def chat_version_history(tables):
    for chat_id, history in versions(
        tables, lambda row: nulls_first_key(row["status"])
    ).items():
        status_changes = [
            next(period) for _, period in groupby(history, lambda v: v["status"])
        ]
        for version_no, (start, end) in enumerate(
            zip_longest(status_changes, status_changes[1:], fillvalue={}), 1
        ):
            yield chat_id, version_no, start["status"], start["publish_time"], end.get(
                "publish_time"
            )


def remove_double_loads(tables):
    for rows in m.group_by(
        tables.chats, lambda row: (row["id"], row["publish_time"][:13])
    ).values():
        latest = max(
            rows, key=lambda row: (row["publish_time"], nulls_first_key(row["status"]))
        )
        yield *pair(latest), latest["status"], len(rows) - 1


def archive_rebuild_table(tables):
    records = [line["value"] for line in latest_lines_by_key(tables).values()]
    schema = m.Schema()
    schema.grow(records, windowed=True)
    for r in filter(schema.fits, records):
        yield r["Id"], r["publish_time"], string(r, "status"), m.number(
            r, "wait_seconds"
        ), m.value_count(r)


def archive_inventory(tables):
    def parse_window_bounds(line):
        match = re.search(r"(\d{4}-.{14}Z)-(\d{4}-.{14}Z)", line["file_path"])
        return match.groups() if match else (None, None)

    valid_by_window = m.group_by(parse_valid_lines(tables), parse_window_bounds)
    for (start, end), lines in m.group_by(tables.lines, parse_window_bounds).items():
        times = [
            line["publish_time"][:19].replace(" ", "T") + "Z"
            for line in valid_by_window.get((start, end), [])
        ]
        out_of_window_count = sum(
            start is None or not start <= time < end for time in times
        )
        files = {line["file_path"] for line in lines}
        size_bytes = sum(len((x["line_text"] or "").encode()) for x in lines)
        yield start, end, len(files), len(lines), size_bytes, len(lines) - len(
            times
        ), out_of_window_count


def archive_table_reconcile(tables):
    archive_lines = m.group_by(parse_valid_lines(tables), pair)
    table_rows = m.group_by(tables.chats, pair)
    for hour, keys in m.group_by(
        archive_lines.keys() | table_rows.keys(), lambda key: key[1][:13]
    ).items():
        statuses = [
            (
                [a["status"] for a in archive_lines.get(key, [])],
                [b["status"] for b in table_rows.get(key, [])],
            )
            for key in keys
        ]
        mismatch_flags = [
            (not b, not a, len(b) > 1, bool(a and b and set(a) != set(b)))
            for a, b in statuses
        ]
        counts = [sum(column) for column in zip(*mismatch_flags)]
        yield hour, sum(len(a) for a, _ in statuses), sum(
            len(b) for _, b in statuses
        ), *counts, not any(counts)


def backfill_lost_rows(tables):
    schema = tables.schema("crm.chats")
    loaded_keys = set(map(pair, tables.chats))
    for key, line in latest_lines_by_key(tables).items():
        if key not in loaded_keys:
            yield *key, line["file_path"], line["line_no"], schema.verdict(
                line["value"]
            )[0] or "appended"


def restore_archive_from_table(tables):
    archived = latest_lines_by_key(tables)
    for row in (row for row in tables.chats if pair(row) not in archived):
        window_start = m.floor_to_window(
            datetime.fromisoformat(row["publish_time"]).replace(tzinfo=UTC)
        )
        values = [value for _, value in m.walk(row)]
        non_finite_count = sum(
            isinstance(value, float) and not math.isfinite(value) for value in values
        )
        counts = (
            m.value_count(row) - non_finite_count,
            sum(value is None for value in values) + non_finite_count,
        )
        yield m.format_date(window_start), m.file_label(window_start), *pair(row), row[
            "status"
        ], *counts


def archive_daily_compaction(tables):
    ordered = sorted(parse_valid_lines(tables), key=lambda line: line["publish_time"])
    for (dt, _), (*older, latest) in m.group_by(
        ordered, lambda line: (line["publish_time"][:10], line["id"])
    ).items():
        yield dt, *pair(latest), latest["line_text"], len(older) + 1


def purge_deleted_chats(tables):
    history = versions(
        tables, lambda row: (row["is_deleted"] is True, nulls_first_key(row["status"]))
    )
    row_counts = Counter(row["id"] for row in tables.chats)
    line_counts = Counter(line["id"] for line in parse_valid_lines(tables))
    for chat_id in row_counts | line_counts:
        is_deleted = chat_id in history and history[chat_id][-1]["is_deleted"] is True
        yield chat_id, is_deleted, row_counts[chat_id], line_counts[chat_id], *(
            (0, 0) if is_deleted else (row_counts[chat_id], line_counts[chat_id])
        )
