"""Values of the column types that JSON lacks: dates, times, timestamps, exact numbers and bytes.

A date is ``YYYY-MM-DD`` and exists in the calendar. A time is ``hh:mm:ss`` with up to six fraction digits.
A timestamp is a date, ``T`` or a space, and a time; it is in UTC, with or without a closing ``Z``.
A NUMERIC is a number rounded to nine places, halves away from zero. BYTES are padded standard base64.
"""

from driftload.functions import sql
from driftload.functions.verbatim import NUMBER_MARK
from driftload.schema import (
    BYTES,
    DATE,
    FLOAT,
    NUMERIC,
    SCALAR_COLUMNS,
    STRING,
    TIME,
    TIMESTAMP,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


def text_type(text: str) -> str:
    """SQL for the temporal type whose form the whole text has, or else STRING."""

    def has_form(pattern: str) -> str:
        return f"{text} RLIKE {sql.string(rf'^{pattern}\z')}"

    day_exists = f"try_cast(left({text}, {len('YYYY-MM-DD')}) AS DATE) IS NOT NULL"
    return f"""
        CASE
            WHEN {has_form(f"{_DATE}[T ]{_TIME}Z?")} AND {day_exists} THEN '{TIMESTAMP}'
            WHEN {has_form(_DATE)} AND {day_exists} THEN '{DATE}'
            WHEN {has_form(_TIME)} THEN '{TIME}'
            ELSE '{STRING}'
        END
    """


def is_base64(text: str) -> str:
    return f"({text} RLIKE {sql.string(r'^[A-Za-z0-9+/]*+={0,2}\z')} AND octet_length({text}) % 4 = 0)"


def column_value(text: str, kind: str) -> str:
    """SQL for the text of a value as the value of its column; null for a number that is too large for it."""
    number = f"replace({text}, {sql.string(NUMBER_MARK)}, '')"
    # Rounding a number like 1e-999999999 digit by digit would take hours.
    roundable = f"IF(abs(try_cast({number} AS DOUBLE)) < 1e-10, '0', {number})"
    conversions = {
        DATE: f"try_cast({text} AS DATE)",
        TIMESTAMP: f"try_cast(trim(TRAILING 'Z' FROM {text}) || 'Z' AS TIMESTAMP)",
        FLOAT: f"try_cast({number} AS DOUBLE)",
        NUMERIC: f"try_cast({roundable} AS {SCALAR_COLUMNS[NUMERIC].simpleString()})",
        BYTES: f"unbase64({text})",
    }
    return conversions.get(kind, text)
