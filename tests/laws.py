"""Invariant checks for named queries with approximate or timing-dependent output."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter

from tests.brute_force import loads
from tests.brute_force import model as m


def _records_with_id(tables):
    return [r for r in m.array_records(tables.changes) if r.id is not None]


def approx_distinct_ids(tables, rows):
    grain_keys = {
        "hour": lambda r: m.label(m.floor_to_window(r.time)),
        "day": lambda r: m.format_date(r.time),
        "all": lambda r: "all",
    }
    groups = {
        (grain, period): rs
        for grain, key in grain_keys.items()
        for period, rs in m.group_by(_records_with_id(tables), key).items()
    }
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for grain, period, record_count, estimate in rows:
        distinct_count = len({r.id for r in groups[grain, period]})
        assert record_count == len(groups[grain, period])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def approx_lag_quantiles(tables, rows):
    daily_messages = {
        (feed, dt): batch
        for feed, messages in tables.feeds.items()
        for dt, batch in m.group_by(
            messages, lambda msg: m.format_date(msg["publish_time"])
        ).items()
    }
    assert sorted(row[:2] for row in rows) == sorted(daily_messages)
    for feed, dt, count, lag_max, *estimates in rows:
        lags = sorted(
            m.micros(msg["arrival_time"]) - m.micros(msg["publish_time"])
            for msg in daily_messages[feed, dt]
        )
        sizes = sorted(len(msg["data"] or b"") for msg in daily_messages[feed, dt])
        assert (count, lag_max) == (len(lags), lags[-1])
        for estimate, values, q in zip(
            estimates, (lags, lags, lags, sizes, sizes), (0.5, 0.95, 0.99, 0.5, 0.99)
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def approx_hot_ids(tables, rows):
    counts = Counter((m.format_date(r.time), r.id) for r in _records_with_id(tables))
    daily_totals = Counter(dt for dt, _ in counts.elements())
    reported_keys = [row[:2] for row in rows]
    assert len(set(reported_keys)) == len(reported_keys)
    assert {
        key for key, count in counts.items() if count >= 0.01 * daily_totals[key[0]]
    } <= set(reported_keys)
    for dt, chat_id, day_records, estimate in rows:
        assert day_records == daily_totals[dt]
        assert (
            counts[dt, chat_id]
            >= 0.005 * day_records
            >= abs(estimate - counts[dt, chat_id])
        )


def stream_processing_time_batches(tables, rows):
    expected = Counter(
        (r["message_id"], r["destination"], r["record"]) for r in tables.failed
    )
    assert Counter(row[:3] for row in rows) == expected
    batch_sizes = Counter((destination, start) for _, destination, _, start, _ in rows)
    assert all(
        start % 3 == 0 and size == batch_sizes[destination, start]
        for _, destination, _, start, size in rows
    )
    assert len({start for _, start in batch_sizes}) == (3 if rows else 0)


def _count_stored_values(value):
    return m.value_count(value) if isinstance(value, dict) else None


def concurrent_loaders_one_table(tables, rows):
    inputs = [("realtime", msg["message_id"], m.payload(msg)) for msg in tables.cases]
    inputs += [
        ("backlog", r["message_id"], m.parse(r["record"]))
        for r in tables.failed
        if r["destination"] == "crm.cases"
    ]
    expected = Counter(
        (loader, message_id, _count_stored_values(value))
        for loader, message_id, value in inputs
    )
    assert (
        Counter(
            (loader, message_id, value_count)
            for loader, message_id, _, _, value_count in rows
        )
        == expected
    )
    assert all((sink == "table") == (reason is None) for _, _, sink, reason, _ in rows)


def realtime_load_wall_clock(tables, rows):
    expected = Counter(
        (msg["message_id"], _count_stored_values(m.payload(msg)))
        for msg in tables.cases
    )
    assert (
        Counter((message_id, value_count) for message_id, *_, value_count in rows)
        == expected
    )
    initial_schema = tables.schema("crm.cases")
    initial_errors = {
        r.ref[0]: initial_schema.verdict(r.value)[0]
        for r in m.object_records(tables.cases)
    }
    for message_id, sink, route, _, _ in rows:
        if message_id not in initial_errors:
            assert sink == "dead_letter"
        elif initial_errors[message_id] != "unknown_field":
            assert (sink, route) == (
                ("quarantine", "repair")
                if initial_errors[message_id]
                else ("table", "direct")
            )
    direct_after_repair = [
        row
        for row in rows
        if row[2] == "direct" and initial_errors[row[0]] == "unknown_field"
    ]
    assert direct_after_repair or not rows


def load_to_bucket(tables, rows):
    assert sorted(row[:4] for row in rows) == sorted(
        row[:4] for row in loads.windowed_load_restart(tables)
    )
    visible_fractions = [
        visible / loaded for _, _, loaded, _, visible in sorted(rows) if loaded
    ]
    assert visible_fractions == sorted(visible_fractions, reverse=True)
    assert set(visible_fractions) == ({0, 1} if rows else set())


def export_warehouse_schemas(tables, rows):
    final_schemas = {
        destination: schema
        for destination, *_, schema in loads.simulate_backlog_repair(tables)
    }
    assert sorted(table_id for table_id, _, _ in rows) == sorted(final_schemas)
    for table_id, paths_added, schema_json in rows:
        types, exported = final_schemas[table_id].types, m.Schema().read(
            json.loads(schema_json)
        )
        array_paths = (path for path, dtype in types.items() if dtype == "ARRAY")
        unsupported = {
            path
            for path in array_paths
            if types.get((*path, m.ELEMENT), "ARRAY") == "ARRAY"
        }
        expected_types = {
            path: dtype
            for path, dtype in types.items()
            if all(path[: len(u)] != u for u in unsupported)
        }
        expected_types |= {
            u: "JSON" for u in unsupported if len(u) == 1 or u[:-1] in expected_types
        }
        assert (exported.types, exported.required) == (
            expected_types,
            final_schemas[table_id].required,
        )
        assert paths_added == len(types) - len(tables.schema(table_id).types)
