"""Strict parsing of strings into typed values.

A plain cast trims whitespace, loses extra decimal places and accepts partial dates. That can hide
corrupt data in a warehouse, so strings must fully match a pattern before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

IDENTIFIER_PATTERN = "[0-9]{1,18}"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def get_default_pattern(data_type: DataType) -> str | None:
    """Return the default validation regex for a type, or None if any string is accepted."""
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return "-?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}\.[0-9]{{{scale}}}"
        case FloatType() | DoubleType():
            return r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN|-?Infinity"
        case BooleanType():
            return "(?i)true|false"
        case DateType():
            return _DATE_PATTERN
        case TimestampType() | TimestampNTZType():
            return f"{_DATE_PATTERN} {_TIME_PATTERN}"
    return None


def get_lossless_pattern(data_type: DataType) -> str | None:
    """Like :func:`get_default_pattern`, but allow any fractional part the type stores exactly."""
    match data_type:
        case DecimalType(scale=scale):
            return rf"-?[0-9]+(\.[0-9]{{0,{scale}}}0*)?"
        case TimestampType() | TimestampNTZType():
            return rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.[0-9]{{1,6}}0*)?"
    return get_default_pattern(data_type)


def is_full_match(text: Column, pattern: str) -> Column:
    # Unlike "$", "\z" doesn't match before a trailing newline.
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strictly(
    text: Column, data_type: DataType, pattern: str | None = None
) -> Column:
    """Cast a string to the given type, returning null on a pattern mismatch or failed cast."""
    pattern = pattern or get_default_pattern(data_type)
    value = text.try_cast(data_type)
    return value if pattern is None else F.when(is_full_match(text, pattern), value)
