"""Listing, finding, counting, measuring, truncating and dropping partitions."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.description import NAME_COLUMNS
from quayside.catalog.listing import list_declared_partitions
from quayside.catalog.partitions import PRIMARY, SUB, Partition
from quayside.catalog.requests import parse_partition_specs
from quayside.catalog.table import Table
from quayside.errors import PartitionNotFound
from quayside.functions.literals import is_one_of
from quayside.naming import digest, is_catalog_name
from quayside.operators.statistics import (
    declared_row_counts,
    row_counts,
    build_size_report,
)
from quayside.queries.layouts import TWO_NAMED_LEVELS, stored_by_own_names
from quayside.queries.workspace import Workspace, union_with_labels
from quayside.scratch import materialize_snapshot
from quayside.sources.rows import row_table


def _create_mirror_table(
    workspace: Workspace, name: str, partitions: Iterable[Partition]
) -> Table:
    """Create an empty table with another catalog's partitions, keeping the first of each name."""
    table_name = name if is_catalog_name(name) else f"table_{digest(name)}"
    table = workspace.warehouse.create_table(row_table(table_name, **TWO_NAMED_LEVELS))
    table.declare(*partitions, if_missing=True, check=False)
    return table


def _get_partition_names(table: Table, level: int | None = None) -> list[str]:
    return [partition.name for partition in table.partitions(level)]


DECLARED_PARTITIONS_SQL = """
SELECT tbl_name, part_level, part_name,
       coalesce([v FOR v IN CASE kind WHEN 'range' THEN [upper_bound]
                                      WHEN 'list' THEN list_values END
                 IF v IS NOT NULL], []) AS part_values,
       concat(part_level, ':', part_name, ':', array_to_string(part_values, ',')) AS part_text
FROM partition_specs
QUALIFY spec_id = min(spec_id) OVER (PARTITION BY tbl_name, part_level, part_name)
"""


def declared_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare all requested partitions on their tables, then list them from the catalog."""
    workspace = Workspace(spark, data_dir)
    specs_by_table = parse_partition_specs(workspace.source("partition_specs"))
    tables = {
        name: _create_mirror_table(workspace, name, partitions)
        for name, partitions in specs_by_table.items()
    }
    return list_declared_partitions(spark, tables)


PARTITION_NAMES_FOUND_SQL = """
WITH names AS (
    SELECT unnest([pri_part, sub_part]) AS part_name FROM row_lines
    UNION SELECT unnest([pri_part, sub_part]) FROM binary_records
),
asked AS (SELECT unnest(['row_lines', 'binary_records']) AS tbl_name, part_name FROM names)
SELECT tbl_name, part_name, count(spec_id) > 0 AS part_exists
FROM asked LEFT JOIN partition_specs USING (tbl_name, part_name)
GROUP BY ALL
"""


def partition_names_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which partition names in the source data exist in two tables before loading them."""
    workspace = Workspace(spark, data_dir)
    specs_by_table = parse_partition_specs(workspace.source("partition_specs"))
    lines_df, records_df = (
        workspace.source(name).select(*NAME_COLUMNS)
        for name in ("row_lines", "binary_records")
    )
    names_df = lines_df.union(records_df).select(
        F.explode(F.array(*NAME_COLUMNS)).alias("part_name")
    )
    result_structs = []
    for table_name in ("row_lines", "binary_records"):
        table = _create_mirror_table(
            workspace, table_name, specs_by_table.get(table_name, [])
        )
        exists = table.has_partition_named_in("part_name").alias("part_exists")
        result_structs.append(
            F.struct(F.lit(table_name).alias("tbl_name"), "part_name", exists)
        )
    return names_df.distinct().select(F.inline(F.array(*result_structs)))


DROPPED_PARTITIONS_SQL = """
WITH lines AS (
    SELECT *, pri_part NOT IN ('p_20250303', 'redo:07,08/v=2', 'default') AS primary_kept,
           sub_part <> 'tv' AS sub_kept
    FROM row_lines
)
SELECT 0 AS part_level, pri_part AS part_name, primary_kept AS still_declared,
       count(*) FILTER (primary_kept AND sub_kept) AS n_rows
FROM lines GROUP BY ALL
UNION ALL
SELECT 1, sub_part, sub_kept, count(*) FILTER (primary_kept AND sub_kept) FROM lines GROUP BY ALL
"""


def dropped_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop three primary partitions and a subpartition; report per-partition status and counts."""
    table = stored_by_own_names(Workspace(spark, data_dir), "row_lines")
    initial_partitions_df = list_declared_partitions(spark, {table.name: table})
    for name in ("p_20250303", "redo:07,08/v=2", "default"):
        with suppress(PartitionNotFound):
            table.drop_partition(name)
    with suppress(PartitionNotFound):
        table.drop_partition("tv", SUB)

    counts_by_level = {
        level: declared_row_counts(table, level).toDF("part_name", "n_rows")
        for level in (PRIMARY, SUB)
    }
    join_keys = ["part_level", "part_name"]
    return initial_partitions_df.join(
        union_with_labels("part_level", counts_by_level), join_keys, "left"
    ).select(
        *join_keys,
        F.isnotnull("n_rows").alias("still_declared"),
        F.zeroifnull("n_rows").alias("n_rows"),
    )


TRUNCATED_PARTITIONS_SQL = """
SELECT pri_part, sub_part, count(*) AS n_before,
       if(pri_part IN ('p_20250304', 'p_19990101')
          OR pri_part = 'p_20250308' AND sub_part = 'mobile', 0, n_before) AS n_after,
       true AS still_declared
FROM row_lines GROUP BY pri_part, sub_part
"""


def truncated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a daily partition and another day's subpartition; an undeclared day is rejected."""
    table = stored_by_own_names(Workspace(spark, data_dir), "row_lines")
    initial_counts_df = materialize_snapshot(row_counts(table)).withColumnRenamed(
        "n_rows", "n_before"
    )
    for name, sub_name in (
        ("p_20250304", None),
        ("p_20250308", "mobile"),
        ("p_19990101", None),
    ):
        with suppress(PartitionNotFound):
            table.truncate_partition(name, sub_name)

    has_primary = is_one_of("pri_part", _get_partition_names(table, PRIMARY))
    has_sub = is_one_of("sub_part", _get_partition_names(table, SUB))
    return initial_counts_df.join(row_counts(table), list(NAME_COLUMNS), "left").select(
        *NAME_COLUMNS,
        "n_before",
        F.zeroifnull("n_rows").alias("n_after"),
        (has_primary & has_sub).alias("still_declared"),
    )


REQUESTED_ROW_COUNTS_SQL = """
UNPIVOT (
    SELECT count(*) AS whole,
           count(*) FILTER (pri_part IN ('p_20250307', 'p_20250308')) AS "primary",
           count(*) FILTER (sub_part IN ('tv', 'default')) AS sub,
           count(*) FILTER (pri_part IN ('p_20250308', 'default')
                            AND sub_part IN ('mobile', 'browser')) AS "both",
           count(*) FILTER (pri_part = 'redo:07,08/v=2') AS odd_name,
           count(*) FILTER (pri_part = 'p_19990101') AS unknown
    FROM row_lines
) ON * INTO NAME request VALUE n_rows
"""


def requested_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a row table's rows, in total and filtered by primary and subpartition names."""
    table = stored_by_own_names(Workspace(spark, data_dir), "row_lines")
    partition_filters = {
        "whole": ([], []),
        "primary": (["p_20250307", "p_20250308", "p_20250307"], []),
        "sub": ([], ["tv", "default"]),
        "both": (["p_20250308", "default"], ["mobile", "browser"]),
        "odd_name": (["redo:07,08/v=2"], []),
        "unknown": (["p_19990101"], []),
    }
    counts = {
        label: row_counts(table, *names, by=())
        for label, names in partition_filters.items()
    }
    return union_with_labels("request", counts)


def stored_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and stored bytes in total, per partition at each level, and per pair."""
    return build_size_report(
        stored_by_own_names(Workspace(spark, data_dir), "row_lines")
    )
