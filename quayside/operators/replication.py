"""Keep a replica in sync with its source table by copying only the partitions that differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from quayside.catalog.table import Table
from quayside.errors import InvalidConfiguration
from quayside.plans.bounded import collect_metadata
from quayside.plans.placement import decode_partition_names
from quayside.scratch import materialize_snapshot
from quayside.sources.folders import (
    require_folder_columns,
    scan,
    scan_folders,
    write_folders,
)

SAME = "same"
DIFFERS = "differs"
MISSING = "missing"
SURPLUS = "surplus"

_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def compare_tables(source: Table, replica: Table) -> DataFrame:
    """Return each non-empty partition's ``state`` in the replica: same, differs, missing or surplus.

    A partition's checksum is its row count and the sum of its 64-bit row hashes, so it is
    independent of row order and file layout. Only these aggregates are shuffled.
    """
    return _with_names(_compare_partitions(source, replica), source, replica)


def sync_replica(source: Table, replica: Table) -> DataFrame:
    """Make the replica's rows and partition declarations match the source, without shuffling rows.

    Returns the :func:`compare_tables` result from before the sync. Matching partitions are skipped.
    """
    comparison_df = materialize_snapshot(_compare_partitions(source, replica))
    mismatched_df = comparison_df.filter(F.col("state") != SAME).drop("state")
    stale = {
        tuple(row) for row in collect_metadata(mismatched_df, f"partitions of {source}")
    }
    report_df = _with_names(comparison_df, source, replica)
    replica.declare_like(source)
    if stale:
        depth = len(source.description.levels)
        source_folders, replica_folders = (
            [folder for folder in table.folders() if folder[:depth] in stale]
            for table in (source, replica)
        )
        write_folders(
            scan_folders(source, source_folders), replica, replacing=replica_folders
        )
    replica.declare_exactly_like(source)
    return report_df


def _compare_partitions(source: Table, replica: Table) -> DataFrame:
    require_folder_columns(source)
    require_folder_columns(replica)
    replica.require_layout(source.description)
    name_columns = source.description.name_columns
    if not name_columns:
        raise InvalidConfiguration(f"{source} has no partitions to compare")
    state = (
        F.when(F.isnull("copy"), MISSING)
        .when(F.isnull("original"), SURPLUS)
        .when(F.col("original") == F.col("copy"), SAME)
        .otherwise(DIFFERS)
    )
    joined_df = _checksum_partitions(source, "original").join(
        _checksum_partitions(replica, "copy"), name_columns, "full"
    )
    return joined_df.select(*name_columns, state.alias("state"))


def _checksum_partitions(table: Table, output_column: str) -> DataFrame:
    hash_sum = F.sum(_row_hash(table.schema).cast("decimal(28,0)"))
    by_partition = scan(table).groupBy(*table.description.name_columns)
    return by_partition.agg(F.struct(F.count("*"), hash_sum).alias(output_column))


def _row_hash(schema: StructType) -> Column:
    """Hash a row with a null indicator per column, because Spark's hash functions skip nulls."""
    values = (
        (
            F.col(field.name)
            if isinstance(field.dataType, AtomicType)
            else F.to_json(field.name, _MICROSECOND_FORMAT_OPTIONS)
        )
        for field in schema
    )
    return F.xxhash64(*values, *map(F.isnull, schema.names))


def _with_names(comparison_df: DataFrame, source: Table, replica: Table) -> DataFrame:
    is_surplus = F.col("state") == SURPLUS
    source_df = decode_partition_names(comparison_df.filter(~is_surplus), source)
    return source_df.unionByName(
        decode_partition_names(comparison_df.filter(is_surplus), replica)
    )
