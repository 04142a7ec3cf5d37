"""Row counts and storage sizes of tables and their partitions.

In this module, an empty list of partition names selects all partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.catalog.partitions import PRIMARY
from quayside.catalog.table import Table
from quayside.plans.bounded import create_metadata_df
from quayside.plans.placement import filter_by_folders, decode_partition_names
from quayside.sources.folders import scan

_FILE_STATUS_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def row_count(
    table: Table, pri_parts: Collection[str] = (), sub_parts: Collection[str] = ()
) -> int:
    """Return the number of rows in the table or in the given partitions."""
    return row_counts(table, pri_parts, sub_parts, by=()).first().n_rows


def row_counts(
    table: Table,
    pri_parts: Collection[str] = (),
    sub_parts: Collection[str] = (),
    *,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``n_rows`` per non-empty partition without reading any data columns.

    Pass ``by`` to group by a subset of the partition name columns.
    """
    by = table.description.name_columns if by is None else by
    df = scan(table, pri_parts or None, sub_parts or None)
    return decode_partition_names(
        df.groupBy(*by).agg(F.count("*").alias("n_rows")), table
    )


def declared_row_counts(table: Table, level: int = PRIMARY) -> DataFrame:
    """Return ``n_rows`` for every declared partition at a level, including empty partitions."""
    column = table.description.name_columns[level]
    ones_df = scan(table).select(F.col(column).cast("string"), F.lit(1).alias("weight"))
    with table.properties.remembering():
        declared = [
            (table.folder_of(partition.name), 0)
            for partition in table.partitions(level)
        ]
        zeros_df = create_metadata_df(
            table.spark, declared, f"{column} string, weight int"
        ).coalesce(1)
        counts_df = (
            ones_df.union(zeros_df).groupBy(column).agg(F.sum("weight").alias("n_rows"))
        )
        return decode_partition_names(counts_df, table)


def table_size(
    table: Table, pri_parts: Collection[str] = (), sub_parts: Collection[str] = ()
) -> int:
    """Return the total size in bytes of the data files in the table or in the given partitions."""
    return (
        list_data_files(table, pri_parts, sub_parts).agg(F.sum("n_bytes")).first()[0]
        or 0
    )


def list_data_files(
    table: Table, pri_parts: Collection[str] = (), sub_parts: Collection[str] = ()
) -> DataFrame:
    """Return the folder columns and ``n_bytes`` of each data file without reading data columns."""
    columns = table.description.folder_columns
    if table.description.partition_columns:
        # External tools may set custom partition locations, so find the files via a table scan.
        df = scan(table, pri_parts or None, sub_parts or None)
        metadata = df.metadataColumn("_metadata")
        files_df = df.select(
            *columns, metadata.file_size.alias("n_bytes"), metadata.file_path
        ).distinct()
        return files_df.select(*columns, "n_bytes")
    folders = table.folders(pri_parts or None, sub_parts or None)
    schema = ", ".join(
        [_FILE_STATUS_SCHEMA, *(f"{column} string" for column in columns)]
    )
    reader = table.spark.read.format("binaryFile").schema(schema)
    if not columns:
        listing_df = reader.load(table.location)
    elif folders:
        roots = sorted({table.path_of(folder[:1]) for folder in folders})
        listing_df = filter_by_folders(
            reader.option("basePath", table.location).load(roots), table, folders
        )
    else:
        listing_df = create_metadata_df(table.spark, [], schema)
    return listing_df.select(*columns, F.col("length").alias("n_bytes"))


def file_sizes(
    table: Table, pri_parts: Collection[str] = (), sub_parts: Collection[str] = ()
) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` for each partition that has data files."""
    sizes_df = (
        list_data_files(table, pri_parts, sub_parts)
        .groupBy(*table.description.name_columns)
        .agg(F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    )
    return decode_partition_names(sizes_df, table)


def build_size_report(table: Table) -> DataFrame:
    """Report a two-level table's rows and bytes by primary partition, subpartition, pair and total."""
    pri, sub = table.description.name_columns
    scope = F.get(
        F.lit(["pair", "primary", "sub", "table"]), F.grouping_id().cast("int")
    )
    stats_df = row_counts(table).unionByName(
        file_sizes(table), allowMissingColumns=True
    )
    # A cube over no rows is empty, so add a zero row to report a total even for an empty table.
    zero_row_df = create_metadata_df(
        table.spark, [(0, 0)], "n_rows bigint, n_bytes bigint"
    )
    return (
        stats_df.unionByName(zero_row_df, allowMissingColumns=True)
        .cube(pri, sub)
        .agg(
            scope.alias("scope"),
            *(F.sum(name).alias(name) for name in zero_row_df.columns),
        )
        .filter((F.col("scope") == "table") | (F.col("n_rows") > 0))
        .fillna("", [pri, sub])
        .select("scope", pri, sub, "n_rows", "n_bytes")
    )
