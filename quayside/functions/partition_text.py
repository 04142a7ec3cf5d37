"""Parse the ``level:name:v1,v2`` partition format used in catalog dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.delimited import field_at, split_fields
from quayside.functions.parsing import is_full_match

_PARTITION_TEXT_PATTERN = " *[-+]?[0-9]{1,9} *:[^:]*:[^:]*"


def is_partition_text(text: Column) -> Column:
    """Return whether a string has exactly three colon-separated fields, the first an integer."""
    return is_full_match(text, _PARTITION_TEXT_PATTERN)


def parse_partition_text(text: Column) -> Column:
    """Return a struct of ``part_level``, ``part_name`` and ``part_values``, or null if malformed.

    The format has no escaping, so a value containing ``:`` makes the string malformed, and a
    value containing ``,`` is parsed as multiple values.
    """
    level = F.substring_index(text, ":", 1)
    values_text = F.substring_index(text, ":", -1)
    values = F.when(text.endswith(":"), F.array()).otherwise(
        split_fields(values_text, ",")
    )
    parsed = F.struct(
        level.try_cast("int").alias("part_level"),
        field_at(text, 1, ":").alias("part_name"),
        values.alias("part_values"),
    )
    return F.when(is_partition_text(text), parsed)
