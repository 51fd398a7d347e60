"""Parse message payloads into records. All operators support both batch and streaming DataFrames.

Input that cannot be parsed into a ``record`` gets a ``reason`` instead; malformed payloads never raise.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnull, lit, substring, when

from driftload.functions import sql
from driftload.functions.columns import with_costly_column
from driftload.functions.json_values import (
    RECORD_TYPE,
    parse_first_value,
    json_type,
    members,
    with_fields,
)
from driftload.functions.times import format_timestamp
from driftload.functions.verbatim import encode_verbatim, may_need_verbatim
from driftload.schema import STRING

INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_ARRAY = "not_array"
NOT_OBJECT = "not_object"
DEAD_LETTER_REASONS = (INVALID_UTF8, INVALID_JSON, NOT_ARRAY, NOT_OBJECT)

# Sentinel ``pos`` for a row that represents an entire message.
WHOLE_MESSAGE_POS = -1
PUBLISH_TIME_FIELD = "publish_time"
# A record type half the size of a map, for records that are shuffled more often than they are read.
PACKED = "VARIANT"
DEAD_LETTERS = "message_id BIGINT, publish_time TIMESTAMP, reason STRING, positions ARRAY<INT>, data BINARY"


def projected_record_type(*keys: str) -> str:
    """Return a record type with only the given plain top-level keys, for queries that read no other fields."""
    return f"STRUCT<{', '.join(f'`{key}`: VARIANT' for key in keys)}>"


def _is_record(value: str, record_type: str) -> str:
    """Build SQL that checks ``value`` is an object. VARIANT accepts any value; other record types are null for non-objects."""
    return (
        f"try_cast({value} AS {projected_record_type()}) IS NOT NULL"
        if record_type == PACKED
        else f"{value} IS NOT NULL"
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per ``message_id``. Each task drops its own duplicates before the shuffle."""
    return messages.dropDuplicates(["message_id"])


def parse_strictly(
    rows: DataFrame, name: str, as_type: str, verbatim: bool = False
) -> DataFrame:
    """Parse ``text`` into column ``name`` if it matches ``as_type``; ``is_json`` flags whether it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore parsed as
    ``[text,sentinel]`` with its own hash as the sentinel, which is the second element only if the text was
    exactly one value. The generator prevents downstream filters from re-evaluating the parse.

    If requested, the ``verbatim`` column holds the same value in the encoding of
    :mod:`driftload.functions.verbatim`, or null where the encoding makes no difference.
    """
    # Use the last value of a duplicate key; by default Spark rejects the whole document. The setting is
    # read each time the plan executes, so it cannot be restored afterwards.
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_json = "try_variant_get(sealed, '$[1]', 'BIGINT') <=> xxhash64(text)"
    col_indexes = {name: 0, "verbatim": 2} if verbatim else {name: 0}
    values = (
        f"IF({is_json}, try_variant_get(sealed, '$[{index}]', '{as_type}'), NULL)"
        for index in col_indexes.values()
    )
    suffix = (
        f"IF({may_need_verbatim('text')}, concat(',', {encode_verbatim('text')}, ']'), ']')"
        if verbatim
        else "']'"
    )
    wrapped_json = parse_first_value(
        f"concat('[', text, ',', string(xxhash64(text)), {suffix})"
    )
    return (
        rows.selectExpr("*", f"{wrapped_json} AS sealed")
        .selectExpr(
            "*",
            f"inline(array(struct({is_json}, {', '.join(values)}))) AS (is_json, {', '.join(col_indexes)})",
        )
        .drop("sealed")
    )


def _parse_for_comparison(rows: DataFrame, name: str, as_type: str) -> DataFrame:
    """Like :func:`parse_strictly`, but prefer the verbatim value to the plain one. Intended only for comparing values."""
    parsed = parse_strictly(rows, name, as_type, verbatim=True)
    return parsed.withColumn(name, coalesce("verbatim", name)).drop("verbatim")


def _decode_utf8(messages: DataFrame) -> DataFrame:
    """Decode ``data`` into ``text``, or null if a decode/encode round trip shows it is not valid UTF-8.

    The JVM does the round trip in bulk, whereas ``try_validate_utf8`` checks byte by byte.
    """
    return messages.selectExpr(
        "*",
        "IF(format_string('%s', string(data)) = string(data), string(data), NULL) AS text",
    )


def _with_reason(parsed: DataFrame, name: str, wrong_type_reason: str) -> DataFrame:
    reason = f"""
        CASE
            WHEN text IS NULL THEN '{INVALID_UTF8}'
            WHEN NOT is_json THEN '{INVALID_JSON}'
            WHEN {name} IS NULL THEN '{wrong_type_reason}'
        END AS reason
    """
    return parsed.selectExpr("* EXCEPT (is_json)", reason)


def _parse_arrays(
    messages: DataFrame, record_type: str, parse: Callable = parse_strictly
) -> DataFrame:
    """Add the ``elements`` of each message's JSON array, or a ``reason`` if the payload is not a valid array."""
    parsed = parse(_decode_utf8(messages), "elements", f"ARRAY<{record_type}>")
    return _with_reason(parsed, "elements", NOT_ARRAY).drop("text")


def count_elements(messages: DataFrame) -> DataFrame:
    """Add ``reason``, ``record_count`` and ``non_object_count`` to array messages."""
    return (
        _parse_arrays(messages, projected_record_type())
        .selectExpr(
            "*", "bigint(size(array_compact(nvl(elements, array())))) AS record_count"
        )
        .selectExpr(
            "* EXCEPT (elements)",
            "size(nvl(elements, array())) - record_count AS non_object_count",
        )
    )


def explode_records(
    messages: DataFrame, record_type: str = RECORD_TYPE, verbatim: bool = False
) -> DataFrame:
    """Explode valid arrays into one row per object, with its ``pos`` and, if requested and needed, its ``verbatim`` form."""
    parsed = _parse_arrays(
        messages, record_type, partial(parse_strictly, verbatim=verbatim)
    )
    records = _explode_objects(parsed.drop("reason"), "elements", record_type)
    return (
        records.withColumn("verbatim", get("verbatim", "pos")) if verbatim else records
    )


def explode_comparable_records(
    messages: DataFrame, record_type: str = RECORD_TYPE
) -> DataFrame:
    """Like :func:`explode_records`, but in verbatim form: values compare exactly but may lose their JSON type."""
    return _explode_objects(
        _parse_arrays(messages, record_type, _parse_for_comparison).drop("reason"),
        "elements",
        record_type,
    )


def _explode_objects(
    messages: DataFrame, array_sql: str, record_type: str
) -> DataFrame:
    exploded_df = messages.selectExpr(
        "* EXCEPT (data, elements)", f"posexplode({array_sql}) AS (pos, record)"
    )
    return exploded_df.where(_is_record("record", record_type))


def explode_elements(messages: DataFrame, record_type: str = RECORD_TYPE) -> DataFrame:
    """Return one row per array element, with its ``pos`` and, if it is an object, its ``record`` in verbatim form.

    A message with no elements yields one row at :data:`WHOLE_MESSAGE_POS`, with a ``reason`` if it is invalid.
    """
    return (
        _parse_arrays(messages, record_type, _parse_for_comparison)
        .selectExpr(
            "* EXCEPT (data, elements)", "posexplode_outer(elements) AS (pos, record)"
        )
        .fillna(WHOLE_MESSAGE_POS, "pos")
    )


def validate_arrays(messages: DataFrame, verbatim: bool = False) -> DataFrame:
    """Add each array message's ``elements`` as VARIANT, and the ``positions`` that cannot be parsed as records.

    A message with any invalid position gets a ``reason`` and keeps its ``data``.
    """
    invalid_positions = f"transform(elements, (element, pos) -> IF({_is_record('element', PACKED)}, NULL, pos))"
    return (
        _parse_arrays(messages, PACKED, partial(parse_strictly, verbatim=verbatim))
        .transform(
            with_costly_column,
            "positions",
            f"coalesce(array_compact({invalid_positions}), array({WHOLE_MESSAGE_POS}))",
        )
        .selectExpr(
            "* EXCEPT (reason)",
            f"IF(size(positions) > 0, nvl(reason, '{NOT_OBJECT}'), NULL) AS reason",
        )
        .transform(_keep_dead_letter_payloads)
    )


def explode_with_dead_letters(messages: DataFrame) -> DataFrame:
    """Return one row per object in an array, plus a dead letter at :data:`WHOLE_MESSAGE_POS` per message with invalid content.

    Object rows match the :data:`PACKED` output of :func:`explode_records`, including ``verbatim``. Dead letter rows
    have the :func:`validate_arrays` columns in the ``dead`` struct.
    """
    padded_elements = "concat(array(CAST(NULL AS VARIANT)), nvl(elements, array()))"
    return (
        validate_arrays(messages, verbatim=True)
        .selectExpr(
            "* EXCEPT (elements)", f"posexplode({padded_elements}) AS (place, record)"
        )
        .where(f"IF(place = 0, reason IS NOT NULL, {_is_record('record', PACKED)})")
        .selectExpr(
            "* EXCEPT (place, reason, positions, data, verbatim)",
            "place - 1 AS pos",
            "get(verbatim, place - 1) AS verbatim",
            "IF(place = 0, struct(reason, positions, data), NULL) AS dead",
        )
    )


def _keep_dead_letter_payloads(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "* EXCEPT (data)", "IF(reason IS NULL, NULL, data) AS data"
    )


def stamp(records: DataFrame) -> DataFrame:
    """Add the message's publish time to each record, overwriting any existing field of that name."""
    return records.withColumn(
        "record", with_fields({PUBLISH_TIME_FIELD: format_timestamp("publish_time")})
    )


def verbatim_with_publish_time() -> Column:
    """Return the ``verbatim`` record with the publish time added, falling back to ``record``, which must already have it."""
    verbatim_record = with_fields(
        {PUBLISH_TIME_FIELD: format_timestamp("publish_time")}, members("verbatim")
    )
    return when(isnull("verbatim"), col("record")).otherwise(verbatim_record)


def parse_texts(rows: DataFrame, record_type: str = RECORD_TYPE) -> DataFrame:
    """Parse the ``text`` column into ``record``, which is null unless the text is a single JSON object."""
    return parse_strictly(rows, "record", record_type).drop("is_json")


def parse_objects(
    messages: DataFrame, record_type: str = RECORD_TYPE, verbatim: bool = False
) -> DataFrame:
    """Add ``text`` and ``record`` to object messages. Invalid messages get a ``reason`` and keep their ``data``."""
    parsed = parse_strictly(_decode_utf8(messages), "record", record_type, verbatim)
    return _keep_dead_letter_payloads(_with_reason(parsed, "record", NOT_OBJECT))


def parse_object_records(
    messages: DataFrame, record_type: str = RECORD_TYPE
) -> DataFrame:
    """Parse messages and keep those whose payload is a single JSON object."""
    return (
        parse_texts(_decode_utf8(messages), record_type)
        .drop("data")
        .where(_is_record("record", record_type))
    )


def copy_attributes(records: DataFrame, attribute_names: Sequence[str]) -> DataFrame:
    """Copy each named message attribute into the record field ``attribute_NAME``, using null if it is absent.

    ``text`` is dropped when records are modified, since it no longer matches them.
    """
    if not attribute_names:
        return records
    fields = {
        f"attribute_{name}": f"attributes[{sql.string(name)}]"
        for name in attribute_names
    }
    return records.withColumn("record", with_fields(fields)).drop("text")


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the messages that have a ``reason``, using the :data:`DEAD_LETTERS` schema.

    A message's raw payload appears once, regardless of how many of its elements are invalid.
    """
    positions = (
        "positions"
        if "positions" in parsed.columns
        else f"array({WHOLE_MESSAGE_POS}) AS positions"
    )
    return parsed.where("reason IS NOT NULL").selectExpr(
        "message_id", "publish_time", "reason", positions, "data"
    )


def salvage_records(messages: DataFrame, record_type: str = RECORD_TYPE) -> DataFrame:
    """Recover records, in verbatim form, from messages that are valid JSON but not the expected top-level array.

    ``salvage_kind`` is ``bare_object`` for a non-empty object sent without an enclosing array, and
    ``double_encoded`` for an array sent inside a JSON string.
    """
    candidates = messages.where(substring("data", 1, 1) != lit(b"["))
    unwrapped_df = parse_strictly(
        _decode_utf8(candidates), "payload", "VARIANT", verbatim=True
    ).selectExpr(
        "* EXCEPT (text, is_json, payload, verbatim)",
        f"IF(size({members('payload')}) > 0, 'bare_object', 'double_encoded') AS salvage_kind",
        f"IF({json_type('payload')} = '{STRING}', string(payload), NULL) AS text",
        "nvl(verbatim, payload) AS payload",
    )
    decoded_df = _parse_for_comparison(
        unwrapped_df, "elements", f"ARRAY<{record_type}>"
    )
    array_sql = f"IF(salvage_kind = 'bare_object', array(try_cast(payload AS {record_type})), elements)"
    return _explode_objects(decoded_df, array_sql, record_type).drop(
        "payload", "text", "is_json"
    )
