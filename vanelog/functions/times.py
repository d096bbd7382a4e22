"""Column expressions for wall-clock timestamps.

Station timestamps are timezone-naive. This module avoids ``date_trunc``, ``date_format`` and ``timestamp_diff``,
which convert through the session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import MAXYEAR, MINYEAR, date
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    translate,
    unix_date,
    when,
    window,
    year,
    zeroifnull,
)

# Group 1 captures the local time, truncated to microseconds. Group 2 captures the optional UTC offset.
_ISO_TIME = (
    r"^((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}|(?!\d)))\d*+"
    r"(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?\z"
)


class OffsetPolicy(StrEnum):
    """How to handle a timestamp's optional UTC offset."""

    DROP = "drop"
    UTC = "utc"


def normalize_offset(text: Column) -> Column:
    """Rewrite a trailing ``±HHMM`` as ``±HH:MM``."""
    return regexp_replace(text, r"([+-]\d\d)(\d\d)\z", "$1:$2")


def offset_minutes(text: Column) -> Column:
    """Return an ISO timestamp's offset in minutes east of UTC: 0 for ``Z``, or null if it has no offset."""
    offset = normalize_offset(regexp_extract(text, _ISO_TIME, 2))
    return (
        replace(offset, lit("Z"), lit("00:00"))
        .try_cast("interval hour to minute")
        .cast("int")
    )


def parse_timestamp(text: Column, offsets: OffsetPolicy = OffsetPolicy.DROP) -> Column:
    """Parse a full ISO date and time as ``timestamp_ntz``, returning null for any other input.

    Depending on ``offsets``, the offset is dropped to keep the station's local time or applied to convert to UTC.
    """
    local_ts = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    if OffsetPolicy(offsets) is OffsetPolicy.DROP:
        return local_ts
    utc_ts = local_ts - minutes(zeroifnull(offset_minutes(text)))
    return when(year(utc_ts).between(MINYEAR, MAXYEAR), utc_ts)


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return expr("INTERVAL '0 00:01:00' DAY TO SECOND") * count


def days(count: Column | int) -> Column:
    """Return an interval of ``count`` days, each 24 wall-clock hours long."""
    return minutes(count * 24 * 60)


def floor_minutes(timestamp: Column | str, width: int) -> Column:
    """Round ``timestamp`` down to the start of its ``width``-minute bucket. Buckets are aligned to midnight.

    Uses a tumbling window, which Spark compiles to integer arithmetic. The usual time window restrictions
    apply: only one is allowed per projection, and rows with a null timestamp are dropped.
    """
    if width < 1 or 24 * 60 % width:
        raise ValueError(f"a day cannot be divided into buckets of {width} minutes")
    return window(timestamp, f"{width} minutes").start


def truncate_time(timestamp: Column | str, unit: str) -> Column:
    """Truncate ``timestamp`` to the minute, hour or day; see :func:`floor_minutes`."""
    minutes_per_unit = {"minute": 1, "hour": 60, "day": 24 * 60}
    if unit not in minutes_per_unit:
        raise ValueError(
            f"unknown unit {unit!r}; choose one of {', '.join(minutes_per_unit)}"
        )
    return floor_minutes(timestamp, minutes_per_unit[unit])


def day_of(time_col: str) -> Column:
    """Cast the named timestamp column to a date."""
    return col(time_col).cast("date")


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit`` fails for the early years that an unset clock can report."""
    return expr(f"DATE '{day}'")


def epoch_hour(time_col: str) -> Column:
    """Convert the named timestamp column to whole hours since the epoch, for range frames over hourly rows."""
    return unix_date(day_of(time_col)) * 24 + hour(time_col)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def date_key(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYYMMDD``, the date format used in log file names."""
    return translate(timestamp.cast("date").cast("string"), "-", "")


def iso_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``."""
    return replace(substring(timestamp.cast("string"), 1, 19), lit(" "), lit("T"))
