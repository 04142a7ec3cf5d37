"""Expose partition declarations as a DataFrame for joining with table data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.catalog.table import Table
from quayside.plans.bounded import create_metadata_df


def list_declared_partitions(
    spark: SparkSession, tables: Mapping[str, Table]
) -> DataFrame:
    """Return one row per declared partition with its table, level, name, values and text form."""
    return create_metadata_df(
        spark,
        [
            (name, partition.level, partition.name, partition.values, str(partition))
            for name, table in tables.items()
            for partition in table.partitions()
        ],
        "tbl_name string, part_level int, part_name string, part_values array<string>, "
        "part_text string",
    )
