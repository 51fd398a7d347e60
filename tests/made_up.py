"""Generate a small edge-case dataset. All messages, chats and malformed text are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.model import stamp
from tests.support import field

# The time range includes a leap day and crosses multiple date boundaries.
START = datetime(2024, 2, 28, 22, tzinfo=UTC)
HOURS = (0, 1, 2, 3, 9, 10, 26, 27, 28, 50)

IDS = (
    ['"a"'] * 9
    + [f'"c{n}"' for n in range(24)]
    + [
        *(
            '"A"',
            '"a "',
            '""',
            '"null"',
            '"1"',
            '"\\u0061"',
            '"\\u00e9"',
            '"e\\u0301"',
            '"\\ud83d\\ude00"',
            '"\\uffff"',
        ),
        *(
            "null",
            "true",
            "1",
            "1.0",
            "1e0",
            "0",
            "-0.0",
            "-0e0",
            "10000000",
            "1e7",
            "0.0001",
            "1E-4",
        ),
        *('{"x":1,"y":[2e0]}', '{"y":[2.0],"x":1}', "[1]", "[]", "{}"),
        *("1" + "0" * 40, "1" + "0" * 39 + "1", "1E+40", "1e999", "10e998", "2e999"),
    ]
)
KEYS = [
    *(
        "",
        " ",
        "a.b",
        "a",
        "b",
        "x[]",
        "`",
        "a`b",
        "é",
        "É",
        "${env:HOME}",
        "it's",
        'q"q',
        "back\\slash",
        "new\nline",
    ),
    *(
        "_origin",
        "__ORIGIN",
        "row",
        "record",
        "route",
        "as_of",
        "element",
        "c0",
        "_metadata",
        "k,v=1;(){}",
    ),
    *(
        "t:INTEGER",
        "ID",
        "Status",
        "publish_time",
        "attribute_source",
        "\U0001f600",
        "￿",
        "discount",
        "origin",
    ),
    *("\u0131d", "t_\u00b5s", "t_\u03bcs", "\u017f", "s", "\u03c2", "\u03c3"),
]
SCALARS = {
    "STRING": [
        *(
            '"s"',
            '""',
            '"7"',
            '" 7"',
            '"7\\n"',
            '"07"',
            '"7.5"',
            '"1e2"',
            '"true"',
            '"True"',
            '"null"',
            '"[]"',
        ),
        *(
            '"a\\"\\\\:{"',
            '"2024-02-29"',
            '"2023-02-29"',
            '"0000-01-01"',
            '"1582-10-10"',
            '"23:59:59.5"',
            '"24:00:00"',
        ),
        *(
            '"2024-03-04T10:00:00.000Z"',
            '"2024-03-04T10:00:01.000Z"',
            '"2024-03-04T10:00:02.000Z\\n"',
        ),
        *('"2024-03-04 10:00:00"', '"9223372036854775808"'),
    ],
    "INTEGER": ["0", "7", "90", "-3", "9223372036854775807", "-9223372036854775808"],
    "FLOAT": [
        "7.0",
        "9e1",
        "90.0",
        "0.1",
        "-2.5E-9",
        "9223372036854775808",
        "1" + "0" * 45,
        "7",
    ],
    "BOOLEAN": ["true", "false"],
}
EMPTY_VALUES = [
    "null",
    "[]",
    "{}",
    "[null]",
    "[[]]",
    "[{}]",
    '{"a":null}',
    '{"b":[],"a":{}}',
]
DESTINATIONS = ["crm.cases"] * 3 + ["crm.chats", "crm.Cases", "../x y/%2F=:", ""]


class JsonGenerator:
    """Generates JSON text that mostly conforms to a schema, with random schema drift."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.extras = [self.invented(key, 0) for key in KEYS]
        nested_field = field("leaf", "INTEGER")
        for level in range(7):
            nested_field = field(
                "deep",
                "RECORD",
                "REPEATED" if level % 3 else "NULLABLE",
                [nested_field],
            )
        survey_field = field("survey", "RECORD", fields=[field("score", "FLOAT")])
        self.extras += [
            nested_field,
            survey_field,
            field("sla", "RECORD", fields=[field("hours_left", "INTEGER")]),
        ]

    def chance(self, probability):
        return self.random.random() < probability

    def invented(self, key, depth):
        mode = self.pick(["NULLABLE", "NULLABLE", "REPEATED"])
        if depth < 2 and self.chance(0.3):
            return field(
                key,
                "RECORD",
                mode,
                [self.invented(k, depth + 1) for k in self.random.sample(KEYS[:10], 3)],
            )
        return field(key, self.pick(["STRING", *SCALARS]), mode)

    def value(self, spec):
        if self.chance(0.04):
            return self.pick(EMPTY_VALUES)
        if self.chance(0.03):
            return self.pick(
                SCALARS[self.pick(list(SCALARS))] + ['{"b":1}', "[[1],[2.5]]"]
            )
        if spec["mode"] == "REPEATED":
            return (
                "["
                + ",".join(
                    self.value(spec | {"mode": "NULLABLE"})
                    for _ in range(self.pick([0, 1, 2]))
                )
                + "]"
            )
        if spec["type"] == "RECORD":
            return self.object(self.members(spec["fields"], 0.7))
        return self.pick(SCALARS[spec["type"]])

    def members(self, fields, fill_rate):
        return [
            (f["name"], self.value(f))
            for f in fields
            if self.chance(0.98 if f["mode"] == "REQUIRED" else fill_rate)
        ]

    def object(self, members):
        return (
            "{"
            + self.pick([",", ", ", ",\r", ",\n"]).join(
                f"{json.dumps(k)}:{v}" for k, v in members
            )
            + "}"
        )

    def record(self, fields, *fixed_members):
        if self.chance(0.02):
            return "{}"
        id_members = [("Id", self.pick(IDS))] if self.chance(0.97) else []
        other_members = self.members(
            [f for f in fields if f["name"] != "Id"], 0.3
        ) + self.members(self.extras, 0.04)
        return self.object([*id_members, *other_members, *fixed_members])

    def damaged(self, text):
        if not self.chance(0.2):
            return text
        suffixed_texts = (
            text + suffix for suffix in ("]", "}", " x", ",1", ",1]", " \t\r\n", "\x00")
        )
        quoted = json.dumps(text)
        replacements = (
            None,
            "",
            "null",
            "3",
            "{}",
            "[]",
            "[NaN]",
            '"[1,{}]"',
            quoted,
            json.dumps(quoted),
        )
        return self.pick(
            [
                *suffixed_texts,
                *replacements,
                text[:-1],
                text[1:-1],
                " " + text,
                "﻿" + text,
                text.replace('"', "'"),
            ]
        )

    def time(self):
        offset_micros = self.pick(
            [0, 0, 1, 3_599_999_999, self.random.randrange(3_600_000_000)]
        )
        return START + timedelta(hours=self.pick(HOURS), microseconds=offset_micros)

    def messages(self, count, payload_factory):
        rows = []
        for message_id in self.random.sample(range(-count, count), count):
            text = self.damaged(payload_factory())
            publish_time = self.time()
            keys = self.random.sample(["source", "Source", "event", "trace"], 2)
            attributes = {key: self.pick(["web", " Web", "", None]) for key in keys}
            row = {
                "message_id": message_id,
                "publish_time": publish_time,
                "arrival_time": publish_time
                + timedelta(
                    seconds=self.pick([0, 0, 0, 1, -1, 60, 3600, 3660, 90_000])
                ),
                "ordering_key": self.pick(["a", "a", "A", "b", " ", "", None]),
                "data": (
                    self.pick([b'["\xff"]', b'["\xed\xa0\x80"]'])
                    if self.chance(0.02)
                    else text and text.encode()
                ),
                "attributes": self.pick([list(attributes.items())] * 4 + [[], None]),
            }
            rows += [row] * self.pick([1] * 9 + [3])
        self.random.shuffle(rows)
        return rows


def write_dataset(output_dir, like, seed=None):
    """Write Parquet tables using the schemas in directory ``like``. Without a seed, only ``table_schemas`` has rows."""
    schema_rows = pq.read_table(Path(like) / "table_schemas.parquet").to_pylist()
    rows_by_table = (
        {"table_schemas": schema_rows}
        if seed is None
        else _rows(JsonGenerator(seed), schema_rows)
    )
    for name in (
        "change_messages",
        "case_messages",
        "failed_rows",
        "table_schemas",
        "loaded_chats",
        "archive_lines",
    ):
        schema = pq.read_schema(Path(like) / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def _rows(generator, schema_rows):
    schemas = {row["table_id"]: json.loads(row["schema_json"]) for row in schema_rows}
    chat_fields = schemas["crm.chats"]
    case_fields = schemas["crm.cases"]
    pick = generator.pick

    def generate_element():
        return (
            generator.record(chat_fields)
            if generator.chance(0.95)
            else pick(["1", "null", "[{}]"])
        )

    def generate_array():
        return "[" + ",".join(generate_element() for _ in range(pick([1, 2, 3]))) + "]"

    def generate_chat():
        return {
            "id": pick(["a", "A", "", "c1", "c2", "gone"]),
            "account_id": "x",
            "modified_at": "y",
            "status": pick([None, "s", "", "Waiting"]),
            "wait_seconds": pick([None, 2**53 + 1]),
            "response_avg": pick([None, 1.5, float("nan"), float("-inf")]),
            "is_deleted": pick([None, False, True]),
            "visitor": pick(
                [None, {}, {"locale": "de", "geo": {"lat": float("inf"), "lon": 1.0}}]
            ),
            "tags": pick([None, [], [None, "t"]]),
            "transfers": pick([None, [], [None, {"to_owner": "o"}]]),
            "publish_time": stamp(generator.time()),
        }

    def generate_archive_line():
        publish_time = (
            pick(['""', "5", '"a/b=c"'])
            if generator.chance(0.1)
            else json.dumps(stamp(generator.time()))
        )
        return generator.damaged(
            generator.record(
                chat_fields if generator.chance(0.3) else [],
                ("publish_time", publish_time),
            )
        )

    def generate_failed_row():
        record = generator.damaged(generator.record(case_fields))
        return {
            "message_id": pick(range(150)),
            "destination": pick(DESTINATIONS),
            "proc_time": generator.time(),
            "record": record,
        }

    edge_case_fields = [
        field("a.b", "RECORD", "REPEATED", [field("`", "RECORD", fields=[])]),
        generator.extras[-3],
    ]
    return {
        "change_messages": generator.messages(300, generate_array),
        "case_messages": generator.messages(400, lambda: generator.record(case_fields)),
        "failed_rows": [generate_failed_row() for _ in range(300)],
        "table_schemas": [
            *schema_rows,
            {"table_id": "", "schema_json": json.dumps(edge_case_fields)},
        ],
        "loaded_chats": [generate_chat() for _ in range(80)],
        "archive_lines": [
            {
                "file_path": f"raw/{n % 7}.json.gz",
                "line_no": n,
                "line_text": generate_archive_line(),
            }
            for n in range(200)
        ],
    }
