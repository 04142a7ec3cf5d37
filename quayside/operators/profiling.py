"""Per-partition statistics for every column of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.catalog.table import Table
from quayside.naming import quote_identifier
from quayside.sources.frames import read_frame

# An HLL sketch with 2^14 buckets is nearly exact at low cardinality, with about 1% error otherwise.
_SKETCH_BITS = 14
_RANGES = {
    "number": ("double", NumericType),
    "time": ("timestamp_ntz", (DateType, TimestampType, TimestampNTZType)),
    "text": ("string", StringType),
}


def profile_columns(table: Table) -> DataFrame:
    """Return row, null and distinct counts and min/max values for each partition and column.

    The table is scanned once and only partial aggregates are shuffled. ``n_distinct`` is
    approximate, and null for arrays, maps and structs. Numeric, temporal and string values each
    have their own pair of min/max columns.
    """
    name_columns = table.description.name_columns
    profiles = F.array(*map(_profile_column, table.schema)).alias("_profiles")
    profiles_df = (
        read_frame(table, with_names=True).groupBy(*name_columns).agg(profiles)
    )
    return profiles_df.select(*name_columns, F.inline("_profiles"))


def _profile_column(field: StructField) -> Column:
    value = F.col(quote_identifier(field.name))
    n_distinct = F.lit(None).cast("long")
    if isinstance(field.dataType, AtomicType):
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        n_distinct = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
    min_max_columns = (
        (agg_func(value) if isinstance(field.dataType, input_types) else F.lit(None))
        .cast(output_type)
        .alias(f"{agg_name}_{kind}")
        for kind, (output_type, input_types) in _RANGES.items()
        for agg_name, agg_func in (("min", F.min), ("max", F.max))
    )
    return F.struct(
        F.lit(field.name).alias("col_name"),
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        n_distinct.alias("n_distinct"),
        *min_max_columns,
    )
