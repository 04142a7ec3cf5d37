"""Audits that check a table's stored data against its declared partitions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.catalog.description import NAME_COLUMNS
from quayside.catalog.partitions import PRIMARY
from quayside.catalog.table import Table
from quayside.plans.placement import assign_partition_folder, decode_partition_names
from quayside.sources.folders import scan


def count_rows_by_partition_name(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``part_level`` and ``part_name``. Requires both name columns."""
    pair_counts = df.groupBy(*NAME_COLUMNS).count()
    level_and_name = F.posexplode(F.array(*NAME_COLUMNS)).alias(
        "part_level", "part_name"
    )
    return (
        pair_counts.select(level_and_name, "count")
        .groupBy("part_level", "part_name")
        .agg(F.sum("count").alias("n_rows"))
    )


def detect_partition_drift(
    declared_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Classify each declared or stored partition as ``ok``, ``empty`` or ``undeclared``.

    ``declared_df`` has ``tbl_name``, ``part_level`` and ``part_name``. ``tables`` maps the name of
    each table to audit to its rows, including the partition name columns.
    """
    group_keys = ["tbl_name", "part_level", "part_name"]
    stored_counts = [
        count_rows_by_partition_name(df).withColumns(
            {"tbl_name": F.lit(name), "is_declared": F.lit(False)}
        )
        for name, df in tables.items()
    ]
    expected_df = declared_df.filter(F.col("tbl_name").isin(*tables)).select(
        *group_keys, F.lit(0).alias("n_rows"), F.lit(True).alias("is_declared")
    )
    state = (
        F.when(~F.bool_or("is_declared"), "undeclared")
        .when(F.sum("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    return (
        reduce(DataFrame.unionByName, stored_counts, expected_df)
        .groupBy(*group_keys)
        .agg(state.alias("state"), F.sum("n_rows").alias("n_rows"))
    )


def count_misplaced_rows(table: Table, level: int = PRIMARY) -> DataFrame:
    """Return ``n_rows`` and ``n_misplaced`` for each non-empty partition of a level.

    A row is misplaced if its field value doesn't route to the partition it is stored in. This
    happens when a write names the partition explicitly, or when a matching partition is declared
    later. Only the level's partition field is read.
    """
    field = table.field(level).name
    column = table.description.name_columns[level]
    routed_df = assign_partition_folder(
        scan(table).select(field, F.col(column).alias("_stored")), table, level
    )
    is_misplaced = ~F.col(column).eqNullSafe(F.col("_stored"))
    counts = routed_df.groupBy("_stored").agg(
        F.count("*").alias("n_rows"), F.count_if(is_misplaced).alias("n_misplaced")
    )
    return decode_partition_names(counts.withColumnRenamed("_stored", column), table)
