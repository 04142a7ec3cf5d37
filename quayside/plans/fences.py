"""Optimization fences that stop Catalyst from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but guarantee that each is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It doesn't push such a filter below a generator, so the columns are emitted by a
    single-row generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))
