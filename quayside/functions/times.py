"""Date and time helpers for timestamps without a time zone (TIMESTAMP_NTZ).

``date_format`` and ``date_trunc`` first convert these timestamps to the session time zone, which
shifts values that fall in a daylight saving gap. These helpers don't depend on that time zone.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

_PARTITION_PREFIX = "p_"


def timestamp_ntz_literal(value: object) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date without a time is treated as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def is_on_day(field: StructField, day: date) -> Column:
    """Return whether a date or timestamp column falls on a day. Supports predicate pushdown."""
    start, end = (
        F.lit(str(bound)).cast(field.dataType)
        for bound in (day, day + timedelta(days=1))
    )
    return (F.col(field.name) >= start) & (F.col(field.name) < end)


def format_day_partition(day: date) -> str:
    """Return the partition name for a date, e.g. ``p_20250301``."""
    return _PARTITION_PREFIX + day.isoformat().replace("-", "")


def day_name_of(time: Column) -> Column:
    # Casting an integer to a string is much faster than formatting a date.
    date_key = (F.year(time).cast("bigint") * 100 + F.month(time)) * 100 + F.day(time)
    digits = date_key.cast("string")
    padding = F.repeat(F.lit("0"), len("yyyyMMdd") - F.length(digits))
    return F.concat(F.lit(_PARTITION_PREFIX), padding, digits)


def matches_day_partition_format(name: str) -> bool:
    return re.fullmatch(f"{_PARTITION_PREFIX}[0-9]{{8}}", name) is not None


def parse_day_partition(name: str) -> date | None:
    """Parse the date from a partition name, returning None if the format or date is invalid."""
    try:
        return (
            date.fromisoformat(name[-8:])
            if matches_day_partition_format(name)
            else None
        )
    except ValueError:
        return None


def hour_start(time: Column) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def seconds_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)
