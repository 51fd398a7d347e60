"""Lossless encoding of JSON values that VARIANT cannot represent exactly.

VARIANT stores numbers with an exponent or over 38 digits as doubles, and unpaired surrogates as question
marks. The rare payloads with such values are parsed a second time in *verbatim* encoding, which represents
them as marked strings: ``1e999`` becomes ``"<marker>n1e999"``, and the marker replaces the backslash in an
unpaired surrogate's escape. The marker itself is escaped in the same way, so it is never ambiguous.
"""

from driftload.functions import sql

# A Unicode noncharacter, reserved for internal use.
MARKER = "\ufdd0"
NUMBER_MARKER = f"{MARKER}n"

_SPECIAL_CODE = "u(?i:d[89a-f][0-9a-f]{2}|fdd0)"
_SURROGATE_OR_MARKER = rf"\\{_SPECIAL_CODE}"
_LONG_OR_EXPONENT = r"-?\d(?:[\d.]{38}|[\d.]*+[eE])"
# This runs on every message. A single leading character class makes the match fail fast at most positions.
_NEEDS_VERBATIM_PATTERN = sql.string(
    rf"[:,\[\\](?:\s*+{_LONG_OR_EXPONENT}|{_SPECIAL_CODE})"
)
# Matches a complete surrogate pair, any other escape sequence, or a run of unescaped characters.
_ESCAPE_TOKEN = sql.string(r"(?s)\\u(?i:d[89ab]..)\\u(?i:d[c-f]..)|\\u....|\\.|[^\\]++")
# Matches a string, a number, or a run of any other characters.
TOKEN = sql.string(r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[^"\d-]++')
_LOSSY_NUMBER_PATTERN = sql.string(f"^{_LONG_OR_EXPONENT}")
# Upper bound on the distance between a double's decimal point and its first significant digit.
_MAX_PLAIN_PLACES = 400


def may_need_verbatim(text: str) -> str:
    """Return a cheap SQL check for JSON arrays or objects that need encoding: no false negatives, few false positives."""
    return f"({text} RLIKE {_NEEDS_VERBATIM_PATTERN} OR contains({text}, {sql.string(MARKER)}))"


def encode_verbatim(text: str) -> str:
    """Return SQL that applies the verbatim encoding to a JSON string."""
    marker = sql.string(MARKER)
    escape_tokens = f"regexp_extract_all(replace({text}, {marker}, {sql.string(r'\ufdd0')}), {_ESCAPE_TOKEN}, 0)"
    is_surrogate_or_marker = f"token RLIKE {sql.string(f'^{_SURROGATE_OR_MARKER}$')}"
    encoded_escape = f"IF({is_surrogate_or_marker}, {marker} || 'u' || hex(unhex(right(token, 4))), token)"
    tokens = f"regexp_extract_all(array_join(transform({escape_tokens}, token -> {encoded_escape}), ''), {TOKEN}, 0)"
    encoded_number = f"""IF(token RLIKE {_LOSSY_NUMBER_PATTERN}, concat('"', {sql.string(NUMBER_MARKER)}, token, '"'), token)"""
    return f"array_join(transform({tokens}, token -> {encoded_number}), '')"


def decode_verbatim(text: str) -> str:
    """Return SQL that reverses :func:`encode_verbatim`."""
    numbers_decoded = f"""regexp_replace({text}, {sql.string(f'"{NUMBER_MARKER}([^"]*+)"')}, {sql.string("$1")})"""
    return f"replace({numbers_decoded}, {sql.string(MARKER)}, {sql.string('\\')})"


def to_plain_notation(number: str) -> str:
    """Return SQL that normalizes a number to a canonical string, in plain decimal notation where practical."""

    def extract(pattern: str) -> str:
        return f"regexp_extract({number}, {sql.string(pattern)}, 1)"

    integer_part = extract(r"(\d++)")
    fractional_part = extract(r"\.(\d++)")
    exponent = f"try_cast(nvl(nullif({extract(r'[eE]([-+]?\d++)')}, ''), '0') AS DECIMAL(30, 0))"
    unsigned = f"""
        CASE
            WHEN abs(point) > {_MAX_PLAIN_PLACES} THEN concat('0.', digits, 'e', string(point))
            WHEN point <= 0 THEN concat('0.', repeat('0', int(-point)), digits)
            WHEN point >= length(digits) THEN rpad(digits, int(point), '0')
            ELSE concat(left(digits, int(point)), '.', substr(digits, int(point) + 1))
        END
    """
    signed = f"IF(digits = '', '0', nvl({extract(r'^[^\d-]*+(-?)')} || {unsigned}, {number}))"
    signed = sql.let("digits", "trim(TRAILING '0' FROM figures)", signed)
    signed = sql.let(
        "point", f"{exponent} + length(figures) - length({fractional_part})", signed
    )
    return sql.let(
        "figures", f"trim(LEADING '0' FROM {integer_part} || {fractional_part})", signed
    )
