"""Discovering a DataFrame's partition names and deciding whether to shuffle before writing.

Without a shuffle, each task writes one file per table partition in its input. That is the cheapest
way to write, and produces well-sized files as long as each task covers few partitions, as it does
when the table has few or the rows are ordered by time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.catalog.description import BY_NAME
from quayside.catalog.partitions import (
    DEFAULT_PARTITION_NAME,
    Partition,
    default_partition,
    named_partition,
)
from quayside.catalog.table import Folder, Table
from quayside.naming import folder_name
from quayside.plans.bounded import collect_metadata
from quayside.session import MAX_OPEN_FILES_PER_TASK

MIN_ROWS_PER_FILE = 250_000


class PartitionDistribution(NamedTuple):
    """The partitions named in a DataFrame, and whether writing it warrants a shuffle."""

    partitions: list[Partition]
    is_scattered: bool


def count_routable_folders(table: Table) -> int:
    """Count the folders that field-based levels can route to. Any task may write to all of them."""
    levels = enumerate(table.description.levels)
    return math.prod(
        len(table.partitions(level)) for level, spec in levels if spec != BY_NAME
    )


def declare_names(df: DataFrame, table: Table) -> PartitionDistribution:
    """Declare any new partitions in the DataFrame, reading only its partition name columns."""
    fanout = count_routable_folders(table)
    columns = {
        level: column
        for level, column in enumerate(table.description.name_columns)
        if table.level(level) == BY_NAME and column in df.columns
    }
    if not columns:
        return PartitionDistribution([], is_scattered=fanout > MAX_OPEN_FILES_PER_TASK)

    folder_stats = _count_per_folder(df, list(columns.values()))
    names = {
        (level, row[column])
        for level, column in columns.items()
        for row in folder_stats
    }
    return PartitionDistribution(
        _declare_partitions(table, names), _is_fragmented(folder_stats, fanout)
    )


def declare_written_names(
    df: DataFrame, table: Table, folders: Iterable[Folder]
) -> None:
    """Declare any new partitions among the folders that a DataFrame was just written to.

    Intended for micro-batches, which Spark rereads in full for every action. Plain names equal
    their folder names, so the rows are rescanned only when a new name needs encoding.
    """
    depth = len(table.description.levels)
    written = {pair for folder in folders for pair in enumerate(folder[:depth])}
    undeclared = written - {
        (partition.level, partition.folder) for partition in table.partitions()
    }
    if any(folder_name(folder) != folder for _, folder in undeclared):
        declare_names(df, table)
    elif undeclared:
        _declare_partitions(table, undeclared)


def _declare_partitions(table: Table, names: set[tuple[int, str]]) -> list[Partition]:
    partitions = [
        (
            default_partition(level)
            if name == DEFAULT_PARTITION_NAME
            else named_partition(name, level)
        )
        for level, name in sorted(names)
    ]
    table.declare(*partitions, if_missing=True)
    return partitions


def _count_per_folder(df: DataFrame, name_columns: list[str]) -> list[Row]:
    per_task = df.groupBy(*name_columns, F.spark_partition_id().alias("task")).count()
    per_folder = per_task.groupBy(*name_columns).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_tasks"),
        F.min("task").alias("first_task"),
        F.max("task").alias("last_task"),
    )
    return collect_metadata(
        per_folder.fillna(DEFAULT_PARTITION_NAME), "partition names"
    )


def _is_fragmented(folder_stats: list[Row], fanout: int) -> bool:
    """Return whether an unshuffled write would create too many small files per task or folder."""
    n_files = fanout * sum(row.n_tasks for row in folder_stats)
    if sum(row.n_rows for row in folder_stats) >= n_files * MIN_ROWS_PER_FILE:
        return False
    n_tasks = (
        max(row.last_task for row in folder_stats)
        - min(row.first_task for row in folder_stats)
        + 1
    )
    return n_files > MAX_OPEN_FILES_PER_TASK * n_tasks or n_files > 2 * fanout * len(
        folder_stats
    )
