"""Assign rows to a table's folders and convert between partition names and folder names."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.catalog.description import BY_NAME
from quayside.catalog.partitions import DEFAULT_PARTITION_NAME
from quayside.catalog.table import Folder, Table
from quayside.errors import UnroutableRows, raise_row_error
from quayside.functions.literals import is_one_of, string_array_literal
from quayside.naming import folder_name_expr
from quayside.plans.routing import route_to_partitions


def _replace_values(column: str, mapping: dict[str, str]) -> Column:
    """Replace column values using ``mapping``. Unchanged values cost only one hash lookup."""
    replacements = {old: new for old, new in mapping.items() if old != new}
    if not replacements:
        return F.col(column)
    lookup = F.map_from_arrays(
        string_array_literal(replacements), string_array_literal(replacements.values())
    )
    return F.when(is_one_of(column, replacements), lookup[F.col(column)]).otherwise(
        F.col(column)
    )


def assign_partition_folder(df: DataFrame, table: Table, level: int) -> DataFrame:
    """Set a level's name column to each row's folder, or to null if no partition matches.

    A level with a partition field routes by that field. Otherwise it routes by the partition name
    already in the name column, or to the default partition if ``df`` has no such column.
    """
    column = table.description.name_columns[level]
    partitions = table.partitions(level)
    folder_by_name = {partition.name: partition.folder for partition in partitions}
    default_folder = F.lit(folder_by_name.get(DEFAULT_PARTITION_NAME)).cast("string")
    if table.level(level) != BY_NAME:
        kind, field = table.level(level)
        folder_partitions = [
            replace(partition, name=partition.folder) for partition in partitions
        ]
        return route_to_partitions(
            df, field, kind, folder_partitions, into=column, otherwise=default_folder
        )
    if column not in df.columns:
        return df.withColumn(column, default_folder)
    folder = F.when(
        is_one_of(column, folder_by_name), _replace_values(column, folder_by_name)
    )
    return df.withColumn(column, folder.when(F.isnull(column), default_folder))


def place(
    df: DataFrame, table: Table, level: int, only: str | None = None
) -> DataFrame:
    """Apply :func:`assign_partition_folder`, failing on rows with no folder or outside ``only``."""
    column = table.description.name_columns[level]
    folder = F.col(column)
    if only is None:
        is_valid = folder.isNotNull()
        message = f"no partition of {table} at level {level} takes a row"
    else:
        is_valid = folder == only
        message = f"a row doesn't belong in partition {only} of {table}"
    if field := table.level(level).field:
        message = F.concat(F.lit(f"{message}: "), F.to_json(F.struct(field)))
    validated_folder = F.when(is_valid, folder).otherwise(
        raise_row_error(UnroutableRows, message)
    )
    return assign_partition_folder(df, table, level).withColumn(
        column, validated_folder
    )


def encode_partition_name(df: DataFrame, column: str) -> DataFrame:
    """Convert a column's partition names to folder names, whether or not they are declared."""
    folder_exprs = [folder_name_expr(F.col(column))] if column in df.columns else []
    return df.withColumn(
        column, F.coalesce(*folder_exprs, F.lit(DEFAULT_PARTITION_NAME))
    )


def decode_partition_names(df: DataFrame, table: Table) -> DataFrame:
    """Convert the folder names in the name columns back to partition names."""
    if table.description.partition_columns:
        return df
    columns = table.description.name_columns
    partitions = table.partitions() if set(columns) & set(df.columns) else []
    for level, column in enumerate(columns):
        if column in df.columns:
            name_by_folder = {
                partition.folder: partition.name
                for partition in partitions
                if partition.level == level
            }
            df = df.withColumn(column, _replace_values(column, name_by_folder))
    return df


def filter_by_folders(
    df: DataFrame, table: Table, folders: Collection[Folder]
) -> DataFrame:
    """Return the rows stored in, or assigned to, the given folders."""
    columns = table.description.folder_columns
    # The first predicate is simple enough for metastore pushdown; Spark prunes on the second.
    return (
        df.filter(is_one_of(columns[0], (folder[0] for folder in folders)))
        .withColumn("_path", F.concat_ws("/", *columns))
        .filter(is_one_of("_path", ("/".join(folder) for folder in folders)))
        .drop("_path")
    )
