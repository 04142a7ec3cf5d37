"""Split and join delimited text. The format doesn't support quoting, escaping or nulls."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.errors import InvalidConfiguration

# Used when a table doesn't set a field delimiter. Matches the default for Hive text tables.
DEFAULT_DELIMITER = "\x01"

OK, LOSSY, REFUSED = "ok", "lossy", "refused"

# This charset maps bytes to characters one-to-one, so arbitrary bytes can be split as text.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def _delimiter_pattern(delimiter: str) -> str:
    if not delimiter:
        raise InvalidConfiguration("fields can't be cut at an empty delimiter")
    return re.escape(delimiter)


def split_fields(line: Column | str, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Split a line, keeping empty fields, including trailing ones. An empty line has one field."""
    return F.split(line, _delimiter_pattern(delimiter), -1)


def split_raw_fields(line: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Like :func:`split_fields`, but return binary fields, preserving invalid UTF-8."""
    text = line.cast("string")
    latin1_fields = split_fields(
        F.decode(line.cast("binary"), _BYTE_PRESERVING_CHARSET),
        delimiter.encode().decode(_BYTE_PRESERVING_CHARSET),
    )
    raw_fields = F.transform(
        latin1_fields, lambda field: F.encode(field, _BYTE_PRESERVING_CHARSET)
    )
    utf8_fields = split_fields(text, delimiter).cast("array<binary>")
    return F.when(F.is_valid_utf8(text), utf8_fields).otherwise(raw_fields)


def field_at(
    line: Column | str, position: int, delimiter: str = DEFAULT_DELIMITER
) -> Column:
    """Return the field at a zero-based position, or an empty string if it is missing.

    Avoids splitting the whole line when the delimiter is a single character.
    """
    if len(delimiter) != 1:
        # A multi-character delimiter may overlap itself, so searching from the end is unreliable.
        padding = F.array_repeat(F.lit(""), position)
        return F.concat(split_fields(line, delimiter), padding)[position]
    padded = F.concat(line, F.lit(delimiter * position))
    return F.substring_index(
        F.substring_index(padded, delimiter, position + 1), delimiter, -1
    )


def count_fields(line: Column | str, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Return the number of fields :func:`split_fields` would produce."""
    delimiter_bytes = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(delimiter))
    )
    return (delimiter_bytes / len(delimiter.encode())).cast("bigint") + 1


def is_joinable(fields: Column) -> Column:
    """Return whether the field array is non-null and contains no nulls."""
    return fields.isNotNull() & F.forall(fields, F.isnotnull)


def join_fields(fields: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Join fields into a delimited line.

    Returns null if any field is null, since skipping it would shift the remaining fields.
    """
    return F.when(is_joinable(fields), F.array_join(fields, delimiter))


def join_status(fields: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Return ``refused`` for unjoinable fields, ``lossy`` if they don't round-trip, else ``ok``."""
    line = join_fields(fields, delimiter)
    if len(delimiter) == 1:
        round_trips = count_fields(line, delimiter) == F.size(fields)
    else:
        round_trips = split_fields(line, delimiter) == fields
    return F.when(line.isNull(), REFUSED).when(round_trips, OK).otherwise(LOSSY)


def is_text_file_safe(line: Column) -> Column:
    """Return whether a line round-trips unchanged through a plain text file.

    Readers split on any line break and strip a byte order mark at the start of a file.
    """
    return ~(line.contains("\n") | line.contains("\r") | line.startswith("\ufeff"))
