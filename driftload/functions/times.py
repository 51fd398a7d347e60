"""Tumbling windows and UTC labels, independent of the session time zone."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring

from driftload.functions import sql

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

EVENT_TIME = "event_time"
# Watermarks start at the Unix epoch, so earlier events would be late. Shift event time forward by this many seconds.
_EVENT_TIME_OFFSET = 1 << 40


def window_seconds(minutes: float) -> int:
    """Convert a window duration from minutes to whole seconds, rounding down."""
    seconds = minutes * MINUTE
    if not math.isfinite(seconds) or seconds < 1:
        raise ValueError(
            f"a window must last at least one second, not {minutes} minutes"
        )
    return int(seconds)


def window_start(timestamp: str, seconds: int | str) -> Column:
    """Return the start of the epoch-aligned window containing ``timestamp``."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {seconds})) AS window_start"
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add :data:`EVENT_TIME`, the watermark column derived from ``publish_time``, if it is missing."""
    if EVENT_TIME in messages.columns:
        return messages
    shifted_time = (
        f"timestamp_micros(unix_micros(publish_time) + {_EVENT_TIME_OFFSET * MICROS})"
    )
    return messages.selectExpr("*", f"{shifted_time} AS {EVENT_TIME}")


def event_window(seconds: int) -> str:
    """Return SQL for a ``window`` over :data:`EVENT_TIME` that matches an epoch-aligned publish time window."""
    duration = f"'{seconds} seconds'"
    return f"window({EVENT_TIME}, {duration}, {duration}, '{_EVENT_TIME_OFFSET % seconds} seconds') AS window"


def event_window_start() -> str:
    """Return SQL for the ``window_start`` of an :func:`event_window`, converted back to publish time."""
    return f"timestamp_seconds(unix_seconds(window.start) - {_EVENT_TIME_OFFSET}) AS window_start"


def to_utc_ntz(timestamp: str, offset_seconds: int = 0) -> str:
    """Return SQL that converts ``timestamp`` to a TIMESTAMP_NTZ in UTC, truncated to the second."""
    return f"timestampadd(SECOND, unix_seconds({timestamp}) + {offset_seconds}, TIMESTAMP_NTZ '1970-01-01')"


def format_timestamp(timestamp: str) -> str:
    """Return SQL that formats ``timestamp`` like ``2024-03-04 10:00:00.000000``, the format used in records."""
    return f"concat(string({to_utc_ntz(timestamp)}), '.', lpad(string(pmod(unix_micros({timestamp}), {MICROS})), 6, '0'))"


def format_timestamp_column(column: str) -> Column:
    """Format a timestamp column with :func:`format_timestamp`, keeping its name."""
    return expr(f"{format_timestamp(column)} AS {column}")


def parse_timestamp(text: str) -> str:
    """Return SQL that parses the output of :func:`format_timestamp`."""
    return f"try_to_timestamp({text} || 'Z')"


def timestamp_date_prefix(text: str) -> Column:
    """Return the date prefix of a formatted timestamp, like ``2024-03-04``."""
    return substring(text, 1, len("YYYY-MM-DD"))


def timestamp_hour_prefix(text: str) -> Column:
    """Return the date and hour prefix of a formatted timestamp, like ``2024-03-04 10``."""
    return substring(text, 1, len("YYYY-MM-DD hh"))


def date_label(timestamp: str = "window_start") -> Column:
    """Return the ``dt`` column: the UTC date formatted like ``2024-03-04``."""
    return expr(f"string(date({to_utc_ntz(timestamp)})) AS dt")


def window_start_label() -> Column:
    """Return ``window_start`` formatted like ``2024-03-04T10:00:00Z``."""
    return expr(f"{_format_window_bound(0)} AS window_start")


def window_end_label(seconds: int) -> Column:
    """Return ``window_end`` in the same format as :func:`window_start_label`."""
    return expr(f"{_format_window_bound(seconds)} AS window_end")


def file_label(prefix: str, seconds: int) -> Column:
    """Return ``file_label``, the window's name in the archive: ``prefix-START-END``."""
    return expr(
        f"concat_ws('-', {sql.string(prefix)}, {_format_window_bound(0)}, {_format_window_bound(seconds)}) AS file_label"
    )


def label_windows(df: DataFrame) -> DataFrame:
    """Replace ``window_start`` with its formatted label."""
    return df.withColumn("window_start", window_start_label())


def _format_window_bound(offset_seconds: int) -> str:
    return f"replace(string({to_utc_ntz('window_start', offset_seconds)}), ' ', 'T') || 'Z'"
