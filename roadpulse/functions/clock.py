"""Date and time expressions that always use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds at the start of the years 1 and 10000.
_CALENDAR_START = -62_135_596_800
_CALENDAR_END = 253_402_300_800
_SUNDAY, _SATURDAY = 1, 7


def from_epoch(seconds: str) -> Column:
    """Convert epoch ``seconds`` to a timestamp floored to the second, or null outside the years 1 to 9999."""
    in_range = f"{seconds} >= {_CALENDAR_START} AND {seconds} < {_CALENDAR_END}"
    return expr(f"CASE WHEN {in_range} THEN timestamp_seconds(floor({seconds})) END")


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding ``datetime``, which uses the system time zone."""
    return expr(
        "CAST(NULL AS timestamp)" if micros is None else f"timestamp_micros({micros}L)"
    )


def to_epoch(timestamp: str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return expr(f"unix_micros({timestamp}) / {MICROS_PER_SECOND}")


def seconds_between(start: str, end: str) -> Column:
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}")


def add_seconds(timestamp: str, seconds: str | int) -> Column:
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def slot_start(timestamp: str, seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned tumbling window of length ``seconds``."""
    return expr(
        f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"
    )


def utc_date(timestamp: str) -> Column:
    return expr(_date_sql(timestamp))


def utc_hour(timestamp: str) -> Column:
    return expr(f"int({_second_of_day_sql(timestamp)} div {HOUR})")


def format_utc(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return expr(
        f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    )


def day_of_week(timestamp: str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return expr(f"dayofweek({_date_sql(timestamp)})")


def weekend_flag(timestamp: str) -> Column:
    """Return 1 for Saturday or Sunday, and 0 for any other day or a null timestamp."""
    return expr(
        f"if(dayofweek({_date_sql(timestamp)}) IN ({_SUNDAY}, {_SATURDAY}), 1, 0)"
    )


def week_start(timestamp: str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return expr(f"trunc({_date_sql(timestamp)}, 'week')")


def day_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``, or return ``unknown`` if it is null."""
    return coalesce(date.cast("string"), lit("unknown"))


def date_parts(timestamp: str) -> dict[str, Column]:
    """Return the lake's ``year``, ``month`` and ``day`` partition columns."""
    return {
        part: expr(f"{part}({_date_sql(timestamp)})")
        for part in ("year", "month", "day")
    }


def calendar_parts(timestamp: str) -> dict[str, Column]:
    """Return the calendar columns of the gold table."""
    return {
        "hour": utc_hour(timestamp),
        "day_of_week": day_of_week(timestamp),
        "is_weekend": weekend_flag(timestamp),
    }


def time_of_day_angle(timestamp: str) -> Column:
    """Convert the minute of the day to radians for cyclical encoding, so that 23:59 is adjacent to 00:00."""
    return expr(
        f"({_second_of_day_sql(timestamp)} div {MINUTE}) * (2 * pi() * {MINUTE} / {DAY})"
    )


def _date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))"


def _second_of_day_sql(timestamp: str) -> str:
    return f"pmod(unix_seconds({timestamp}), {DAY})"
