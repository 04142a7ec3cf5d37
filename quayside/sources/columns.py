"""Selecting the content column to write or publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField

from quayside.catalog.description import NAME_COLUMNS
from quayside.errors import SchemaMismatch


def find_content_column(
    df: DataFrame, preferred_name: str, expected_type: type = DataType
) -> StructField:
    """Return the column named ``preferred_name``, or else the only non-partition column."""
    candidates = [column for column in df.schema if column.name == preferred_name] or [
        column for column in df.schema if column.name not in NAME_COLUMNS
    ]
    if len(candidates) != 1:
        raise SchemaMismatch(
            f"expected one column or one named {preferred_name}, got {df.columns}"
        )
    (column,) = candidates
    if not isinstance(column.dataType, expected_type):
        raise SchemaMismatch(
            f"{column.name} must be of {expected_type.__name__}, not {column.dataType}"
        )
    return column


def select_content(df: DataFrame, name: str, expected_type: type) -> DataFrame:
    """Select the content column aliased as ``name``, plus any partition name columns."""
    content = df[find_content_column(df, name, expected_type).name].alias(name)
    return df.select(
        content, *(column for column in df.columns if column in NAME_COLUMNS)
    )
