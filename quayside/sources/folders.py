"""Folder-level table reads and writes, used by all saves and maintenance jobs.

DataFrames in this module include the table's folder columns in addition to its data columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import files
from quayside.catalog.table import Folder, Names, Table
from quayside.errors import InvalidConfiguration, raising_refusals
from quayside.parallel import map_concurrently
from quayside.plans.bounded import collect_metadata
from quayside.plans.placement import filter_by_folders

# Load ID used for overwrites in tables that track loads.
BASE_LOAD_ID = "base"


def require_folder_columns(table: Table) -> None:
    if table.description.partition_columns:
        raise InvalidConfiguration(
            f"{table} was made by another tool, which has to maintain it"
        )
    if not table.description.folder_columns:
        raise InvalidConfiguration(f"{table} must be partitioned or track loads")


def generate_load_id() -> str:
    return uuid.uuid4().hex


def with_load_id(df: DataFrame, table: Table, load_id: str) -> DataFrame:
    """Add the load ID column if the table tracks loads."""
    if not table.description.tracks_loads:
        return df
    return df.withColumn(table.description.folder_columns[-1], F.lit(load_id))


def scan(table: Table, pri_parts: Names = None, sub_parts: Names = None) -> DataFrame:
    """Read the given partitions with their folder columns. No other folder is listed or opened."""
    df = table.spark.table(table.sql_name)
    for level, folder_names in table.selection(pri_parts, sub_parts).items():
        df = df.filter(table.lies_in(level, folder_names))
    return df


def scan_folders(table: Table, folders: Collection[Folder]) -> DataFrame:
    return filter_by_folders(scan(table), table, folders)


def collect_folders(df: DataFrame, table: Table) -> set[Folder]:
    """Collect the distinct folders that the rows are assigned to."""
    folders_df = df.select(*table.description.folder_columns).distinct()
    with raising_refusals():
        return {
            tuple(row) for row in collect_metadata(folders_df, f"folders of {table}")
        }


def rebalance_by_folder(df: DataFrame, table: Table) -> DataFrame:
    """Shuffle rows by folder so that each folder gets a few files rather than one per task.

    Adaptive query execution coalesces small folders into one task and splits large ones by
    size, so a skewed partition doesn't become a straggler.
    """
    folder_columns = [
        column for column in table.description.folder_columns if column in df.columns
    ]
    return df.hint("rebalance", *folder_columns)


def write_folders(
    df: DataFrame,
    table: Table,
    *,
    append: bool = False,
    replacing: Collection[Folder] = (),
) -> None:
    """Write rows to their assigned folders, overwriting those folders unless appending.

    The folders in ``replacing`` are cleared even if they receive no new rows. Old rows are deleted
    only after all tasks have succeeded, so a failed write leaves existing data intact, and the
    input may be read from the folders being overwritten.
    """
    spark = table.spark
    # Spark doesn't report which folders it overwrote, so check whether their old files still exist.
    paths = {folder: table.path_of(folder) for folder in replacing}
    sample_files = map_concurrently(
        spark, lambda folder: files.any_data_file(spark, paths[folder]), paths
    )
    old_files = {file: folder for folder, file in sample_files.items() if file}
    columns = dict.fromkeys([*table.schema.names, *table.description.folder_columns])
    with raising_refusals(), table.swapping_folders():
        df.select(*columns).write.insertInto(table.sql_name, overwrite=not append)
    still_exists = map_concurrently(
        spark, lambda file: files.exists(spark, file), old_files
    )
    table.drop_folders(
        folder for file, folder in old_files.items() if still_exists[file]
    )
    if df.sparkSession is not spark:
        # A micro-batch runs in its own session, and the write refreshed the table only there.
        spark.catalog.refreshTable(table.sql_name)
