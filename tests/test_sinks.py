"""Tests for sink correctness under failed, retried and concurrent writes."""

import gzip
import json
from functools import partial

import pytest
from pyspark.errors import PySparkException

from driftload.files import StagingDirectory, Location, OwnedDirectory
from driftload.jobs.loading import load_windows
from driftload.operators.evolution import ADD_ONLY
from driftload.operators.latest import deduplicate_windows
from driftload.plans.drills import DrillFailure, FailsBeforeLastFile
from driftload.session import run_concurrently
from driftload.sinks import archive
from driftload.sinks.batches import BatchFolder
from driftload.sinks.keyed import InsertOnlyTable, UpsertTable
from driftload.sinks.table import SchemaVersion, Table
from driftload.sources.archive import read_archive, read_numbered_lines
from tests.brute_force import model
from tests.support import assert_rows, field, message, records, schema, collect_tuples


def test_batch_write_is_atomic(spark, folder, tmp_path):
    store = BatchFolder(folder)
    with pytest.raises(PySparkException):
        store.write(
            "one",
            {
                "good": spark.range(2),
                "bad": spark.range(2).selectExpr("1 DIV id AS id"),
            },
        )
    assert not list(tmp_path.iterdir())
    assert store.write("one", {"good": spark.range(2)})
    assert not store.write("one", {"good": spark.range(5)})
    assert store.read("good", "id BIGINT").count() == 2


def test_object_store_batch_commits_atomically_without_directory_rename(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "move_to")
    store = BatchFolder(Location(spark, str(tmp_path), is_bucket=True))
    with pytest.raises(DrillFailure):
        BatchFolder(FailsBeforeLastFile(spark, str(tmp_path), is_bucket=True)).write(
            "one", {"good": spark.range(3)}
        )
    assert list(tmp_path.glob("one/*/good/*.parquet"))
    assert "one" not in store and store.names() == store.holding("good") == []
    assert store.write("one", {"good": spark.range(2)})
    assert not store.write("one", {"good": spark.range(5)})
    monkeypatch.setattr(BatchFolder, "__contains__", lambda *_: False)
    assert not store.write("one", {"good": spark.range(7)})
    assert store.read("good", "id BIGINT").count() == 2


@pytest.mark.parametrize("in_bucket", [False, True])
def test_reopened_table_keeps_storage_layout_regardless_of_bucket_flag(
    spark, tmp_path, in_bucket
):
    stored_schema = schema(field("a", "STRING"))
    Table(spark, str(tmp_path), "a.b", in_bucket).create(stored_schema)
    assert Table(spark, str(tmp_path), "a.b", not in_bucket).schema() == stored_schema


def test_discard_rejects_paths_outside_owned_directory(folder, tmp_path):
    (tmp_path / "other").mkdir()
    owned_dir = OwnedDirectory(folder, "made")
    for path in (f"{folder.path}/other", f"{owned_dir.path}/../other"):
        with pytest.raises(ValueError, match="not inside"):
            owned_dir.discard(path)
    owned_dir.discard()
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_exactly_one_concurrent_publish_succeeds(spark, folder, tmp_path):
    staging_dirs = [StagingDirectory(folder) for _ in range(8)]
    for i, staging_dir in enumerate(staging_dirs):
        (staging_dir / "author").write_text(str(i))
    publish_results = run_concurrently(
        spark, *(partial(staging_dir.publish, "name") for staging_dir in staging_dirs)
    )
    assert sum(publish_results) == 1
    assert [path.read_text() for path in tmp_path.rglob("author")] == [
        str(publish_results.index(True))
    ]


def test_conflicting_schema_commit_is_rejected(table):
    first_schema = schema(field("a", "STRING"))
    second_schema = schema(field("b", "STRING"))
    assert table.store_schema(first_schema, SchemaVersion())
    assert table.store_schema(first_schema, SchemaVersion())
    assert not table.store_schema(second_schema, SchemaVersion())
    assert table.schema() == first_schema


def test_missing_table_has_empty_schema_but_corrupt_table_raises(table, tmp_path):
    assert table.schema() == schema() and table.snapshot().rows().isEmpty()
    (tmp_path / "warehouse/crm.chats/schemas/00000001").mkdir(parents=True)
    with pytest.raises(Exception, match="_note.json"):
        table.schema()


def test_table_names_map_to_distinct_directories_inside_warehouse(spark, tmp_path):
    names = ["a.b", "A.b", "../a.b", "", "a/*"]
    for name in names:
        Table(spark, str(tmp_path), name).create(schema(field("x", "STRING")))
    assert len(list(tmp_path.glob("*/schemas"))) == len(names)


def test_any_json_key_is_valid_column_name(spark, table):
    record = {
        key: i
        for i, key in enumerate(
            ["", "a.b", "`", "_origin", "row", "${env:HOME}", "k,v=(;)"]
        )
    }
    load_windows(table, "load", "test", records(spark, [json.dumps(record)]), ADD_ONLY)
    assert [row.asDict() for row in table.snapshot().columns().collect()] == [record]


def test_existing_parquet_is_registered_in_place_with_nulls_for_added_fields(
    spark, table, tmp_path
):
    spark.sql("SELECT 'old' AS id, named_struct('a', 1L) AS o").write.parquet(
        str(tmp_path / "old")
    )
    stored_schema = schema(
        field("Id", "STRING"), field("o", "RECORD", fields=[field("a", "INTEGER")])
    )
    table.create(stored_schema, adopt=str(tmp_path / "old"))
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))
    load_windows(
        table, "load", "test", records(spark, ['{"Id":"new","o":{"b":true}}']), ADD_ONLY
    )
    assert_rows(
        table.snapshot().columns(),
        "Id, o.a, o.b",
        [("old", 1, None), ("new", None, True)],
    )


def test_small_upserts_do_not_rewrite_large_table(spark, folder):
    upsert_table = UpsertTable(
        folder, "key BIGINT, time INT", ["key"], ["time"], small_layer_bytes=0
    )
    upsert_table.upsert(spark.range(20_000).selectExpr("id AS key", "3 AS time"))
    for value in (1, 2, 4, 6, 6, 5):
        upsert_table.upsert(
            spark.sql(f"SELECT explode(array({value}L, -1L)) AS key, {value} AS time")
        )
    assert (
        upsert_table.layers()[0] == f"{0:012d}" and 1 < len(upsert_table.layers()) <= 4
    )
    assert upsert_table.rows().count() == 20_001
    assert_rows(
        upsert_table.rows().where("time != 3"),
        "key, time",
        [(-1, 6), (4, 4), (5, 5), (6, 6)],
    )


def test_insert_only_table_keeps_first_row_per_key(spark, folder):
    def open_table():
        return InsertOnlyTable(folder, "key BIGINT, run INT", ["key"], part="key DIV 2")

    for run, keys in enumerate(["1, 1, 5", "5, 6", "1, 2, 6"]):
        open_table().insert(
            spark.sql(
                f"SELECT bigint(col) AS key, {run} AS run FROM explode(array({keys}))"
            )
        )
    assert_rows(open_table().rows(), "key, run", [(1, 0), (5, 0), (6, 1), (2, 2)])


def read_archived_files(path):
    contents = {
        file: gzip.decompress(file.read_bytes()) for file in path.rglob("*.json.gz")
    }
    return {
        file: [json.loads(line) for line in content.splitlines()]
        for file, content in contents.items()
    }


@pytest.mark.parametrize("max_broadcast_bytes", ["-1", "10m"])
def test_archive_lines_are_ordered_and_include_all_keys_in_window(
    inbox, tmp_path, settings, max_broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": max_broadcast_bytes})
    inbox.send(
        message(1, 20, [{"Id": "a", "n": 1}]),
        message(2, 10, [{"Id": "b", "n": "x", "N": [{}]}]),
    )
    archive.write_windows(
        deduplicate_windows(inbox.read(), 3600), str(tmp_path), "p", 3600
    )
    ((file, lines),) = read_archived_files(tmp_path).items()
    assert file.parent.parent == tmp_path / "raw/dt=2024-03-04"
    assert lines == [
        {"Id": "b", "n": "x", "N": [{}], "publish_time": "2024-03-04 00:10:00.000000"},
        {"Id": "a", "n": 1, "N": None, "publish_time": "2024-03-04 00:20:00.000000"},
    ]


def test_edge_case_records_archive_identically_with_and_without_broadcast(
    spark, inbox, tmp_path, settings
):
    # Synthetic edge cases: a duplicate message, missing IDs, and empty and corrupt payloads.
    duplicate = message(
        1, 0, [{"Id": "a", "n": 1}, {"Id": "a"}, {"Id": None, "m": None}]
    )
    inbox.send(
        duplicate,
        duplicate,
        message(None, 60, '[{}, {"Id":1e999}]'),
        message(2, 120, "[]"),
        message(3, 0, b"\xff"),
    )
    first_time, second_time = (
        f'"publish_time":"2024-03-04 0{hour}:00:00.000000"' for hour in (0, 1)
    )
    lines = [
        f'"Id":"a",{first_time},"m":null',
        f'"Id":null,"m":null,{first_time}',
        f'{second_time},"Id":null',
        f'"Id":1e999,{second_time}',
    ]
    for threshold in ("-1", "10m"):
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        deduplicated_df = deduplicate_windows(inbox.read(), 3600)
        path = str(tmp_path / threshold)
        archive.write_windows(deduplicated_df, path, "p", 3600)
        assert archive.write_windows(deduplicated_df.limit(0), path, "p", 3600) == []
        assert_rows(
            read_archive(spark, path),
            "text",
            [(f"{{{members}}}",) for members in lines],
        )


def test_archive_preserves_values_that_variant_would_alter(inbox, tmp_path):
    numbers = [
        "1e999",
        "-1E-999",
        "1.2345678901234567891e3",
        "1" * 41,
        "1" * 40 + "2",
        "0." + "3" * 50,
        "[2e0, 7]",
    ]
    strings = [
        r'"x\ud83d"',
        '"x?"',
        r'"\ud83d\ude00\uDE00"',
        r'"\\ud83d"',
        '"\ufdd0n1"',
        r'"\ufdd0uD83D"',
        '": 1e5"',
    ]
    json_records = [
        f'{{"Id":{value},"v":{{"w":{value}}}}}' for value in numbers + strings
    ]
    equivalent_ids = [
        "10E+998",
        "1234.5678901234567891",
        "1." + "1" * 40 + "e40",
        "[2,7.0]",
        r'"x\uD83D"',
    ]
    earlier_messages = [
        message(-i - 1, 0, f'[{{"Id":{value}}}]')
        for i, value in enumerate(equivalent_ids)
    ]
    inbox.send(
        *earlier_messages,
        *(message(i, 1, f"[{text}]") for i, text in enumerate(json_records)),
    )
    archive.write_windows(
        deduplicate_windows(inbox.read(), 3600), str(tmp_path), "p", 3600
    )
    (file,) = tmp_path.rglob("*.json.gz")
    lines = [
        model.parse(line)
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    assert lines == [
        model.parse(text) | {"publish_time": "2024-03-04 00:01:00.000000"}
        for text in json_records
    ]


def test_rearchiving_overwrites_only_affected_window(spark, inbox, tmp_path):
    inbox.send(
        message(1, 0, [{"Id": "a"}]),
        message(2, 60, [{"Id": "a"}]),
        message(3, 61, [{"Id": "b"}]),
    )
    for messages_df in (inbox.read(), inbox.read().where("message_id = 3")):
        archive.write_windows(
            deduplicate_windows(messages_df, 3600), str(tmp_path), "p", 3600
        )
    labels = [
        ("p-2024-03-04T00:00:00Z-2024-03-04T01:00:00Z",),
        ("p-2024-03-04T01:00:00Z-2024-03-04T02:00:00Z",),
    ]
    assert_rows(read_archive(spark, str(tmp_path)), "window", labels)


def test_large_window_is_split_across_files_with_correct_line_numbers(
    spark, inbox, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(archive, "MIN_LINES_PER_FILE", 10)
    inbox.send(*(message(i, i / 10, [{"Id": i}]) for i in range(200)))
    archive.write_windows(
        deduplicate_windows(inbox.read(), 3600), str(tmp_path), "p", 3600
    )
    files = read_archived_files(tmp_path)
    assert len(files) > 1
    numbered_lines = collect_tuples(read_numbered_lines(spark, str(tmp_path)))
    assert (
        len(numbered_lines) == 200
        and read_numbered_lines(spark, str(tmp_path), days="2024-02-*").isEmpty()
    )
    assert all(
        files[tmp_path / path][line_no - 1] == json.loads(text)
        for path, line_no, text in numbered_lines
    )


def test_archiving_window_does_not_list_entire_date_partition(
    inbox, tmp_path, monkeypatch
):
    messages_df = inbox.send(
        *(message(minute, minute, [{"Id": "a"}]) for minute in range(20))
    ).read()
    archive.write_windows(
        deduplicate_windows(messages_df.where("message_id < 19"), 60),
        str(tmp_path),
        "p",
        60,
    )
    listed_paths, original_glob = set(), Location.glob

    def spy_glob(root, pattern):
        listed_paths.update(original_glob(root, "/".join(pattern.split("/")[:2])))
        return original_glob(root, pattern)

    last_window_df = deduplicate_windows(messages_df.where("message_id = 19"), 60)
    with monkeypatch.context() as patch:
        patch.setattr(Location, "glob", spy_glob)
        archive.write_windows(
            last_window_df,
            str(tmp_path),
            "p",
            60,
            archive.Supplement("other", pytest.fail),
        )
    assert len(listed_paths) <= 2
    assert len(read_archived_files(tmp_path)) == 20 and not [
        *tmp_path.rglob("*.txt.gz")
    ]
