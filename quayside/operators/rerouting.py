"""Move existing rows to the correct partitions under the current partition declarations."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.catalog.description import BY_NAME
from quayside.catalog.partitions import DEFAULT_PARTITION_NAME, Partition
from quayside.catalog.table import Table
from quayside.functions.literals import is_one_of
from quayside.plans.placement import assign_partition_folder
from quayside.sources.folders import (
    collect_folders,
    rebalance_by_folder,
    scan_folders,
    write_folders,
)


def split_default_partitions(table: Table, *new_partitions: Partition) -> None:
    """Add partitions to a populated table and move matching rows out of its default partitions."""
    table.declare(*new_partitions, if_missing=True)
    reroute(table, [p for p in table.partitions() if p.name == DEFAULT_PARTITION_NAME])


def reroute(table: Table, partitions: Collection[Partition] | None = None) -> None:
    """Reroute the rows in ``partitions``, by default all those that may contain misplaced rows.

    Rows that match no partition stay in place. Only folders that lose or gain rows are rewritten;
    they are found by an initial scan that reads only the partition fields.
    """
    if partitions is None:
        partitions = [p for p in table.partitions() if p.may_hold_strays]
    partitions = [p for p in partitions if table.level(p.level) != BY_NAME]
    source_folders = [
        folder
        for folder in table.folders()
        if any(folder[p.level] == p.folder for p in partitions)
    ]
    if source_folders:
        columns = table.description.folder_columns
        routed_df = _reroute_rows(
            scan_folders(table, source_folders), table, partitions
        )
        moved_df = routed_df.filter(F.col("_from") != F.struct(*columns))
        folders_df = moved_df.select(F.inline(F.array("_from", F.struct(*columns))))
        if affected := collect_folders(folders_df, table):
            df = _reroute_rows(scan_folders(table, affected), table, partitions).drop(
                "_from"
            )
            write_folders(rebalance_by_folder(df, table), table, replacing=affected)
    for level in {p.level for p in partitions}:
        if any(p.name == DEFAULT_PARTITION_NAME for p in table.partitions(level)):
            names = [p.name for p in partitions if p.level == level]
            table.flag_strays(level, names, possible=False)


def _reroute_rows(
    df: DataFrame, table: Table, partitions: Collection[Partition]
) -> DataFrame:
    """Recompute each row's folder columns, keeping the original values in ``_from``."""
    df = df.withColumn("_from", F.struct(*table.description.folder_columns))
    for level in {p.level for p in partitions}:
        column = table.description.name_columns[level]
        folder_names = [p.folder for p in partitions if p.level == level]
        df = assign_partition_folder(
            df.withColumn("_may_move", is_one_of(column, folder_names)), table, level
        )
        folder = F.coalesce(
            F.when(F.col("_may_move"), F.col(column)), F.col("_from")[column]
        )
        df = df.withColumn(column, folder).drop("_may_move")
    return df
