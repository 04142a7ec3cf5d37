"""Data maintenance queries: foreign tables, archiving, erasure and column statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quayside.catalog.description import NAME_COLUMNS, TableDescription, columns_of
from quayside.catalog.partitions import DEFAULT_PARTITION_NAME, PRIMARY
from quayside.catalog.table import Table
from quayside.functions.delimited import field_at
from quayside.functions.parsing import IDENTIFIER_PATTERN, parse_strictly
from quayside.naming import quote_identifier
from quayside.operators.archiving import archive_partitions
from quayside.operators.erasure import Erasure
from quayside.operators.loading import load_table
from quayside.operators.profiling import profile_columns
from quayside.operators.statistics import file_sizes, row_counts
from quayside.queries.layouts import (
    TWO_NAMED_LEVELS,
    create_table_by_load_day,
    stored_by_own_names,
)
from quayside.queries.workspace import Workspace, union_with_labels
from quayside.scratch import materialize_snapshot
from quayside.sources.frames import read_frame, save_frame
from quayside.sources.rows import LINE, row_table

_PARTITION_COLUMNS = list(NAME_COLUMNS)


def foreign_table_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a subpartition, a primary partition and then all of a native Spark table."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.source("account_snapshots")
    native_columns = ["snap", "segment"]
    accounts = source_df.replace(
        "", DEFAULT_PARTITION_NAME, _PARTITION_COLUMNS
    ).withColumnsRenamed(dict(zip(_PARTITION_COLUMNS, native_columns)))
    workspace.warehouse.create_database()
    accounts.write.partitionBy(*native_columns).saveAsTable(
        quote_identifier(workspace.warehouse.database, "accounts")
    )
    table = workspace.warehouse.table("accounts")

    def snapshot_partition_stats() -> DataFrame:
        names = [partition.name for partition in table.partitions(PRIMARY)]
        totals = (
            read_frame(table, names)
            .groupBy(*native_columns)
            .agg(F.sum("balance").alias("total_balance"))
        )
        sizes = file_sizes(table, names).drop("n_files")
        return materialize_snapshot(
            row_counts(table, names)
            .join(totals, native_columns)
            .join(sizes, native_columns)
        )

    def get_latest_snapshot(*segments: str) -> DataFrame:
        return accounts.filter(
            (F.col("snap") == "p_20250314") & F.col("segment").isin(*segments)
        )

    overwrites = {
        "pair": (get_latest_snapshot("business"), ["p_20250308", "business"]),
        "primary": (get_latest_snapshot("personal", "trial"), ["p_20250301"]),
        "table": (accounts.filter(F.col("snap") == "p_20250308"), []),
    }
    stages = {"found": snapshot_partition_stats()}
    for stage, (df, target) in overwrites.items():
        if all(map(table.has_partition, target)) or not df.isEmpty():
            save_frame(df, table, *target)
        stages[stage] = snapshot_partition_stats()
    return union_with_labels("stage", stages).withColumnsRenamed(
        dict(zip(native_columns, _PARTITION_COLUMNS))
    )


def archived_partitions(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 8)
) -> DataFrame:
    """Move old daily partitions to a compressed archive, twice, and report stats for both tables."""
    workspace = Workspace(spark, data_dir)
    live_description = row_table("live", **TWO_NAMED_LEVELS | {"compressed": False})
    live = load_table(workspace.lines(), workspace.warehouse, live_description)
    archive = workspace.warehouse.create_table(
        row_table("archive", tracks_loads=True, **TWO_NAMED_LEVELS)
    )

    def get_partition_sizes(table: Table, alias: str) -> DataFrame:
        return file_sizes(table).select(
            *_PARTITION_COLUMNS, F.col("n_bytes").alias(alias)
        )

    def get_partition_stats(table: Table) -> DataFrame:
        return (
            read_frame(table, with_names=True)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("n_rows"),
                F.sum(F.octet_length(LINE)).alias("line_bytes"),
            )
            .join(get_partition_sizes(table, "size_after"), _PARTITION_COLUMNS)
        )

    sizes_before = materialize_snapshot(get_partition_sizes(live, "size_before"))
    freed_bytes = sum(archive_partitions(live, archive, cutoff) for _run in range(2))
    return (
        union_with_labels(
            "stored_in",
            {table.name: get_partition_stats(table) for table in (live, archive)},
        )
        .join(sizes_before, _PARTITION_COLUMNS)
        .select(
            *_PARTITION_COLUMNS,
            "stored_in",
            "n_rows",
            "line_bytes",
            "size_before",
            "size_after",
        )
        .withColumn("freed_bytes", F.lit(freed_bytes).cast("bigint"))
    )


ERASED_ACCOUNTS_SQL = r"""
WITH closed AS (
    SELECT account_id, true AS is_closed FROM account_snapshots
    GROUP BY account_id HAVING NOT bool_or(pri_part = 'p_20250314')
),
stored AS (
    SELECT 'row_lines' AS tbl_name, pri_part, sub_part,
           CASE WHEN field SIMILAR TO '\d{1,18}' THEN field::BIGINT END AS account_id
    FROM (SELECT *, string_split(line, chr(1))[3] AS field FROM row_lines)
    UNION ALL
    SELECT 'activity_log', strftime(loaded_at, 'p_%Y%m%d'), '', account_id FROM activity_log
)
SELECT tbl_name, pri_part, sub_part, count(*) AS n_before,
       count(*) FILTER (is_closed IS NULL) AS n_after,
       count(DISTINCT account_id) FILTER (is_closed IS NULL) AS n_accounts_after
FROM stored LEFT JOIN closed USING (account_id) GROUP BY ALL
"""


def erased_accounts(
    spark: SparkSession, data_dir: str, latest_snapshot: str = "p_20250314"
) -> DataFrame:
    """Erase accounts missing from the latest snapshot, in both a row table and a typed table."""
    workspace = Workspace(spark, data_dir)
    is_open = F.bool_or(F.col("pri_part") == latest_snapshot).alias("is_open")
    accounts = workspace.source("account_snapshots").groupBy("account_id").agg(is_open)
    erasure = Erasure(accounts.filter("NOT is_open").select("account_id"))

    def erase_and_count(table: Table, account_id: Column) -> DataFrame:
        partition_columns = table.description.name_columns
        counts_before = materialize_snapshot(row_counts(table)).withColumnRenamed(
            "n_rows", "n_before"
        )
        erasure.apply(table, account_id)
        counts_after = (
            read_frame(table, with_names=True)
            .groupBy(*partition_columns)
            .agg(
                F.count("*").alias("n_after"),
                F.count_distinct(account_id).alias("n_accounts_after"),
            )
        )
        return counts_before.join(counts_after, partition_columns, "left").fillna(0)

    lines = stored_by_own_names(workspace, "row_lines")
    activity = create_table_by_load_day(
        workspace, workspace.source("activity_log"), "activity_log"
    )
    counts = {
        lines.name: erase_and_count(
            lines, parse_strictly(field_at(LINE, 2), LongType(), IDENTIFIER_PATTERN)
        ),
        activity.name: erase_and_count(activity, F.col("account_id")).withColumn(
            "sub_part", F.lit("")
        ),
    }
    return union_with_labels("tbl_name", counts)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the activity table per load day and save the result as a table."""
    workspace = Workspace(spark, data_dir)
    profile = profile_columns(
        create_table_by_load_day(
            workspace, workspace.source("activity_log"), "activity"
        )
    )
    description = TableDescription(
        "statistics", columns_of(profile.schema), compressed=True
    )
    return read_frame(load_table(profile, workspace.warehouse, description))
