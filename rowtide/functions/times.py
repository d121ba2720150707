"""SQL expressions for UTC dates and hours, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_datetime(*parts: int) -> datetime:
    """Build a UTC datetime from a year, month, day and optional time components."""
    return datetime(*parts, tzinfo=timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. The datetime must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return (dt - _EPOCH) // timedelta(microseconds=1)


def epoch_millis(dt: datetime) -> int:
    return epoch_micros(dt) // 1000


def ceil_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, rounding up."""
    return (epoch_micros(dt) + 999) // 1000


def timestamp_literal(dt: datetime) -> str:
    return f"timestamp_micros({epoch_micros(dt)}L)"


def valid_epoch_or_null(epoch_time: str, units_per_ms: int = 1) -> str:
    """Return the epoch time if it falls within the years 1970 to 2099, otherwise null."""
    upper_bound = epoch_millis(utc_datetime(2100, 1, 1)) * units_per_ms
    return (
        f"IF({epoch_time} >= 0 AND {epoch_time} < {upper_bound}L, {epoch_time}, NULL)"
    )


def floor_div(value: str, divisor: int) -> str:
    """Divide integers without overflow, rounding toward negative infinity."""
    return f"(({value}) DIV {divisor} - IF(({value}) % {divisor} < 0, 1, 0))"


def millis_to_date(millis: str) -> str:
    return f"date_from_unix_date(CAST({floor_div(millis, DAY_MS)} AS INT))"


def timestamp_to_date(timestamp: str) -> str:
    return millis_to_date(f"unix_millis({timestamp})")


def epoch_hour(millis: str) -> str:
    """Convert epoch milliseconds to whole hours since the epoch."""
    return floor_div(millis, HOUR_MS)


def format_hour(millis: str) -> str:
    """Format epoch milliseconds as an hourly partition value, such as `2025-03-04-07`."""
    hour_of_day = f"lpad(STRING(pmod({epoch_hour(millis)}, 24)), 2, '0')"
    return f"concat(STRING({millis_to_date(millis)}), '-', {hour_of_day})"


def hour_start(hour: str) -> str:
    """Return the start timestamp of an epoch hour."""
    return f"timestamp_millis(({hour}) * {HOUR_MS}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds elapsed between two timestamps, rounded down."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", 1_000_000)
