"""Build SQL literals from declared values.

``lit`` and ``isin`` make several JVM calls per value, which adds up to seconds for a table with
thousands of partitions. A SQL string is passed in a single call.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from quayside.naming import quote_identifier

_STRING_TYPE = StringType()
_SAFE_LITERAL_PATTERN = re.compile(r"[\w .:/+-]*", re.ASCII)


def value_sql(text: str, data_type: DataType = _STRING_TYPE) -> str:
    """Return SQL for a string cast to the given type, evaluating to null if the cast fails.

    Strings with special characters are hex-encoded so they are safe to embed.
    """
    is_safe = _SAFE_LITERAL_PATTERN.fullmatch(text)
    literal = f"'{text}'" if is_safe else f"string(X'{text.encode().hex()}')"
    return (
        literal
        if data_type == _STRING_TYPE
        else f"try_cast({literal} AS {data_type.simpleString()})"
    )


def values_sql(values: Iterable[str], data_type: DataType = _STRING_TYPE) -> str:
    return ", ".join(value_sql(value, data_type) for value in values)


def string_array_literal(values: Iterable[str]) -> Column:
    return F.expr(f"array({values_sql(values)})::array<string>")


def is_one_of(column_name: str, values: Iterable[str]) -> Column:
    """Build an IN predicate that, like ``isin``, supports partition pruning and pushdown.

    An empty list of values matches no rows.
    """
    in_list = values_sql(sorted(set(values)))
    return (
        F.expr(f"{quote_identifier(column_name)} IN ({in_list})")
        if in_list
        else F.lit(False)
    )
