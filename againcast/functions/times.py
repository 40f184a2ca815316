"""Arithmetic, parsing and formatting for UTC timestamps.

This module avoids ``timestampdiff``, ``unix_micros`` and ``date_format`` because they convert
``timestamp_ntz`` values through the session time zone, shifting those in daylight-saving gaps.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
DAY = timedelta(days=1)

# Date, 'T' or space, time with seconds, up to six fractional digits, optional UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def at(dt: datetime) -> Column:
    """Return the datetime as a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"timestamp_ntz '{to_naive_utc(dt).isoformat(' ')}'")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("interval 1 microsecond"))


def to_epoch_micros(timestamp: Column) -> Column:
    return micros_between(at(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return at(EPOCH) + F.expr("interval 1 microsecond") * micros


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return micros_between(start, end) / to_micros(DAY)


def whole_intervals_between(start: Column, end: Column, interval: timedelta) -> Column:
    """Return the number of intervals from start to end, rounded toward negative infinity."""
    elapsed_micros = micros_between(start, end)
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, interval_micros), interval_micros
    )


def tumbling_window_index(timestamp: Column, window_duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return whole_intervals_between(at(EPOCH), timestamp, window_duration)


def parse_iso(text: Column) -> Column:
    """Parse an ISO timestamp to UTC, returning null if invalid. Assume UTC when there is no offset."""
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    local_text = F.when(has_offset, F.left(text, F.length(text) - 6)).otherwise(text)
    offset = F.when(
        has_offset, F.substring(text, -6, 6).try_cast("interval hour to minute")
    )
    utc_timestamp = local_text.try_cast("timestamp_ntz") - F.coalesce(
        offset, F.lit(timedelta(0))
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_timestamp)


def format_iso(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss``, adding six fractional digits if the fraction is nonzero."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
