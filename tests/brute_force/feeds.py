"""Expected rows for the feed parsing, audit and streaming queries."""

import hashlib
import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np

from tests.brute_force import model as m
from tests.brute_force.loads import with_attributes
from tests.brute_force.model import (
    floor_to_window,
    get,
    label,
    micros,
    number,
    stamp,
    string,
    value_count,
)


def payload_error(message, kind):
    if m.decode(message["data"]) is None:
        return "invalid_utf8"
    if (value := m.payload(message)) is m.INVALID:
        return "invalid_json"
    return (
        None
        if isinstance(value, kind)
        else {list: "not_array", dict: "not_object"}[kind]
    )


def non_object_positions(message):
    values = [] if payload_error(message, list) else m.payload(message)
    return [pos for pos, value in enumerate(values) if not isinstance(value, dict)]


def digest(data):
    return None if data is None else hashlib.sha256(data).hexdigest()


def non_null_fields(record):
    return {
        key: value
        for key, value in record.value.items()
        if value is not None and key != "publish_time"
    }


def payload_gate(tables):
    for message_id, (first, *duplicates) in m.group_by(
        tables.changes, lambda msg: msg["message_id"]
    ).items():
        size = None if first["data"] is None else len(first["data"])
        counts = len(m.array_records([first])), len(non_object_positions(first))
        yield message_id, payload_error(first, list) or "ok", *counts, size, 1 + len(
            duplicates
        )


def dead_letter_store(tables):
    for feed, kind in (("changes", list), ("cases", dict)):
        for msg in m.deduplicate_messages(tables.feeds[feed]):
            errors = (
                [(-1, payload_error(msg, kind))]
                if payload_error(msg, kind)
                else [(pos, "not_object") for pos in non_object_positions(msg)]
            )
            for error in errors:
                yield feed, msg["message_id"], *error, stamp(
                    msg["publish_time"]
                ), digest(msg["data"])


def unwrap_change_records(tables):
    for r in m.array_records(tables.changes):
        yield *r.ref, r.id, string(r.value, "status"), stamp(
            r.time
        ), "publish_time" in r.value, len(r.stamped)


def parse_object_messages(tables):
    for r in m.object_records(tables.cases):
        row, notes = r.value, get(r.value, "notes", "ARRAY")
        string_fields = (
            string(row, path)
            for path in ("Id", "case_number", "subject", "contact.email")
        )
        typed_fields = (
            get(row, "priority", "INTEGER"),
            number(row, "amount"),
            get(row, "is_escalated", "BOOLEAN"),
        )
        yield r.ref[0], *string_fields, *typed_fields, (
            None if notes is None else len(notes)
        ), len(r.message["attributes"] or [])


def merge_message_attributes(tables):
    names = ("source", "event", "trace")
    for r in with_attributes(tables.cases, *names):
        yield r.ref[0], r.id, *(r.value[f"attribute_{name}"] for name in names), len(
            r.value
        ), value_count(r.value)


def window_batches(tables):
    for start, batch in m.sorted_groups(
        tables.records, lambda r: floor_to_window(r.time, m.DAY)
    ):
        yield from (
            (*r.ref, label(start), label(start, m.DAY), seq, len(batch))
            for seq, r in enumerate(batch, 1)
        )


def latest_per_id(tables):
    for *older, latest in m.group_versions_by_window(tables.records):
        yield *latest.ref, label(floor_to_window(latest.time)), latest.id, string(
            latest.value, "status"
        ), stamp(latest.time), len(older) + 1


def window_column_union(tables):
    for start, batch in m.sorted_groups(
        m.latest_per_window(tables.records), lambda r: floor_to_window(r.time)
    ):
        for key in {key for r in batch for key in r.stamped}:
            values = [r.stamped[key] for r in batch if key in r.stamped]
            null_count = sum(value is None for value in values)
            yield label(start), key, len(values) - null_count, null_count, len(
                batch
            ) - len(values)


def merge_partial_updates(tables):
    for versions in m.group_versions_by_window(
        r for r in tables.records if r.id is not None
    ):
        merged = {
            key: value for r in versions for key, value in non_null_fields(r).items()
        }
        latest = versions[-1]
        fields = (
            string(merged, "status"),
            string(merged, "owner_id"),
            number(merged, "response_avg"),
        )
        yield label(floor_to_window(latest.time)), latest.id, *fields, len(merged), len(
            merged
        ) - len(non_null_fields(latest))


def message_accounting(tables):
    for start, deliveries in m.sorted_groups(
        tables.changes, lambda msg: floor_to_window(msg["publish_time"])
    ):
        messages = m.deduplicate_messages(deliveries)
        records = m.array_records(messages)
        invalid_count = sum(bool(payload_error(msg, list)) for msg in messages)
        empty_count = sum(m.payload(msg) == [] for msg in messages)
        non_object_count = sum(len(non_object_positions(msg)) for msg in messages)
        deduped_count = len(m.latest_per_window(records))
        record_counts = len(records), deduped_count, len(records) - deduped_count
        yield label(start), len(deliveries), len(
            messages
        ), invalid_count, empty_count, non_object_count, *record_counts


def dead_letter_salvage(tables):
    recovered = []
    for msg in m.deduplicate_messages(tables.changes):
        if isinstance(value := m.payload(msg), str):
            recovered += [
                (r, "double_encoded") for r in m.extract_records(msg, m.parse(value))
            ]
        elif isinstance(value, dict) and value:
            recovered.append((m.Record(msg, 0, value), "bare_object"))
    latest_refs = {
        r.ref for r in m.latest_per_window(tables.records + [r for r, _ in recovered])
    }
    return [
        (*r.ref, kind, label(floor_to_window(r.time)), r.id, r.ref in latest_refs)
        for r, kind in recovered
    ]


def changed_fields(tables):
    for versions in m.group_by(
        (r for r in tables.records if r.id is not None), lambda r: r.id
    ).values():
        for old, new in pairwise(versions):
            old_fields, new_fields = non_null_fields(old), non_null_fields(new)
            changed_keys = sorted(
                key
                for key in old_fields | new_fields
                if m.frozen(old_fields.get(key)) != m.frozen(new_fields.get(key))
            )
            yield *new.ref, new.id, len(changed_keys), ",".join(changed_keys), micros(
                new.time
            ) - micros(old.time)


def dedup_loss_audit(tables):
    non_null_counts = Counter()
    lost_counts = Counter()
    for versions in m.group_versions_by_window(tables.records):
        for key in {key for r in versions for key in non_null_fields(r)}:
            non_null_counts[m.format_date(versions[0].time), key] += 1
            lost_counts[m.format_date(versions[0].time), key] += (
                versions[-1].value.get(key) is None
            )
    return [
        (*group_key, count, lost_counts[group_key], lost_counts[group_key] / count)
        for group_key, count in non_null_counts.items()
    ]


def stale_winner_audit(tables):
    def get_modified_at(record):
        text = string(record.value, "modified_at") or ""
        return (
            text
            if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text, re.ASCII)
            else ""
        )

    for *older, latest in m.group_versions_by_window(tables.records):
        if get_modified_at(latest) and (
            newer_times := [
                get_modified_at(r)
                for r in older
                if get_modified_at(r) > get_modified_at(latest)
            ]
        ):
            yield *latest.ref, label(
                floor_to_window(latest.time)
            ), latest.id, get_modified_at(latest), max(newer_times), len(newer_times)


def window_size_tradeoff(tables):
    for seconds in (17, 60, 300, 3600, 86400) if tables.records else ():
        input_counts = Counter(floor_to_window(r.time, seconds) for r in tables.records)
        deduped_counts = Counter(
            floor_to_window(r.time, seconds)
            for r in m.latest_per_window(tables.records, seconds)
        )
        max_counts = max(input_counts.values()), max(deduped_counts.values())
        yield seconds, len(
            input_counts
        ), input_counts.total(), deduped_counts.total(), *max_counts, deduped_counts.total() / input_counts.total()


def is_late(message, delay):
    return message["arrival_time"] >= floor_to_window(
        message["publish_time"]
    ) + timedelta(seconds=m.HOUR + delay)


def late_loss_by_delay(tables):
    for delay in (0, 60, 600, 3600, 86400):
        late_flags = [
            [is_late(r.message, delay) for r in versions]
            for versions in m.group_versions_by_window(tables.records)
        ]
        late_message_count = sum(
            is_late(msg, delay) for msg in m.deduplicate_messages(tables.changes)
        )
        stale_count = sum(flags[-1] and not all(flags) for flags in late_flags)
        yield delay, late_message_count, sum(map(sum, late_flags)), sum(
            map(all, late_flags)
        ), stale_count


def out_of_order_arrivals(tables):
    for key, messages in m.group_by(
        m.deduplicate_messages(tables.changes), lambda msg: msg["ordering_key"]
    ).items():
        times = [
            (micros(msg["arrival_time"]), micros(msg["publish_time"]))
            for msg in messages
        ]
        lags = [
            max(
                (
                    other_published - published
                    for other_arrived, other_published in times
                    if other_arrived < arrived
                ),
                default=0,
            )
            for arrived, published in times
        ]
        if key and max(lags) > 0:
            yield key, len(messages), sum(lag > 0 for lag in lags), max(lags)


def feed_gaps(tables):
    for feed, messages in tables.feeds.items():
        gaps = sorted(
            pairwise(sorted({msg["publish_time"] for msg in messages})),
            key=lambda gap: gap[0] - gap[1],
        )
        for rank, (start, end) in enumerate(gaps[:20], 1):
            empty_windows = (
                floor_to_window(end, 300) - floor_to_window(start, 300)
            ) // timedelta(seconds=300) - 1
            yield feed, rank, stamp(start), stamp(end), micros(end) - micros(
                start
            ), max(empty_windows, 0)


def volume_baseline_alerts(tables):
    for feed, messages in tables.feeds.items():
        if counts := Counter(
            floor_to_window(msg["publish_time"])
            for msg in m.deduplicate_messages(messages)
        ):
            step = timedelta(hours=1)
            hours = [
                min(counts) + n * step
                for n in range((max(counts) - min(counts)) // step + 1)
            ]
            one_hot = [
                [h.weekday() == n for n in range(7)] + [h.hour == n for n in range(24)]
                for h in hours
            ]
            design_matrix = np.array(one_hot, float)
            fitted = (
                design_matrix
                @ np.linalg.pinv(design_matrix, 1e-10)
                @ np.log1p([counts[h] for h in hours])
            )
            for h, baseline in zip(hours, np.exp(fitted).tolist()):
                yield feed, label(h), counts[h], baseline, counts[h] + 1 < baseline / 3


def volume_metrics(messages):
    invalid_count = sum(bool(payload_error(msg, list)) for msg in messages)
    total_bytes = sum(len(msg["data"] or b"") for msg in messages)
    return len(messages), len(m.array_records(messages)), invalid_count, total_bytes


def stream_window_counts(tables):
    for start, messages in m.sorted_groups(
        tables.changes, lambda msg: floor_to_window(msg["publish_time"], 300)
    )[:-1]:
        yield label(start), label(start, 300), *volume_metrics(messages)


def daily_steps(tables):
    """Yield one micro-batch per arrival day, flagging records whose hourly window closed before that day."""
    watermark = None
    for _, messages in m.sorted_groups(
        tables.changes, lambda msg: m.format_date(msg["arrival_time"])
    ):
        yield [
            (r, watermark is not None and r.time < watermark)
            for r in m.array_records(messages)
        ]
        latest_window = floor_to_window(max(msg["publish_time"] for msg in messages))
        watermark = max(watermark or latest_window, latest_window)


def stream_late_drop(tables):
    for r in m.latest_per_window(
        r
        for batch in daily_steps(tables)
        for r, window_closed in batch
        if not window_closed
    ):
        yield *r.ref, label(floor_to_window(r.time)), r.id, string(r.value, "status")


def stream_late_correction(tables):
    latest_by_key, corrections = {}, Counter()
    for batch in daily_steps(tables):
        corrected_keys = set()
        for r, window_closed in batch:
            if (
                key := (floor_to_window(r.time), r.key)
            ) not in latest_by_key or r.order > latest_by_key[key].order:
                latest_by_key[key] = r
                corrected_keys |= {key} if window_closed else set()
        corrections.update(corrected_keys)
    return [
        (*r.ref, label(key[0]), r.id, corrections[key])
        for key, r in latest_by_key.items()
    ]


def stream_redelivery_dedup(tables):
    for msg in m.deduplicate_messages(tables.cases):
        yield msg["message_id"], stamp(msg["publish_time"]), digest(msg["data"]), len(
            msg["attributes"] or []
        )


def stream_current_state_upsert(tables):
    latest_by_id = {
        r.id: r
        for r in sorted(m.object_records(tables.cases), key=lambda r: r.order)
        if r.id is not None
    }
    for r in latest_by_id.values():
        fields = (
            string(r.value, "status"),
            string(r.value, "subject"),
            number(r.value, "amount"),
        )
        yield r.id, r.ref[0], stamp(r.time), *fields


def invalid_payloads(tables):
    counts = Counter(
        (feed, published[:10], reason)
        for feed, _, _, reason, published, _ in dead_letter_store(tables)
    )
    return [(*key, count) for key, count in counts.items()]


def fixed_window_counts(tables):
    for start, messages in m.sorted_groups(
        tables.changes, lambda msg: floor_to_window(msg["publish_time"])
    ):
        yield label(start), label(start, m.HOUR), m.format_date(start), m.file_label(
            start
        ), *volume_metrics(messages)


def attribute_spellings(tables):
    attributes = [
        pair
        for msg in m.deduplicate_messages(tables.cases)
        for pair in msg["attributes"] or []
    ]
    for key, pairs in m.group_by(attributes, lambda pair: pair[0]).items():
        yield key, key.strip(" ").lower(), len(pairs), len(
            {value for _, value in pairs} - {None}
        )
