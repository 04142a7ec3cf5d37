"""Conversions between typed values, strings and UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    TimestampNTZType,
    TimestampType,
)

# Consumers of text messages expect Python's string representation of these values.
NULL_TEXT = "None"
TRUE_TEXT = "True"
FALSE_TEXT = "False"


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value of any type to a non-null string.

    Nulls, booleans and timestamps use Python's formatting; all other values use Spark's.
    """
    text = value.cast("string")
    if isinstance(data_type, BooleanType):
        text = F.when(value, TRUE_TEXT).when(~value, FALSE_TEXT)
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        dot_position = F.instr(text, ".")
        text = F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(
            text
        )
    return F.coalesce(text, F.lit(NULL_TEXT))


def encode_utf8(value: Column, data_type: DataType) -> Column:
    """Encode a value as a UTF-8 text message payload. Binary values pass through unchanged."""
    if isinstance(data_type, BinaryType):
        return F.coalesce(value, F.lit(NULL_TEXT.encode()))
    return as_text(value, data_type).cast("binary")


def is_utf8(data: Column) -> Column:
    """Return whether bytes are valid UTF-8: no overlong, surrogate or truncated sequences."""
    return F.is_valid_utf8(data.cast("string"))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def mend_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal subpart of an invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))
