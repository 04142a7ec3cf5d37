"""Queries that overwrite or append to typed tables, in full or by partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.partitions import SUB, named_partition
from quayside.catalog.table import Table
from quayside.functions.times import timestamp_ntz_literal
from quayside.queries.layouts import (
    PLACED_ACTIVITY_SQL,
    create_activity_table,
    create_empty_activity_table,
    stored_by_own_names,
)
from quayside.queries.workspace import Workspace
from quayside.sources.frames import read_frame, save_frame


def _read_amounts(table: Table) -> DataFrame:
    return read_frame(table, with_names=True).select(
        "pri_part", "sub_part", "record_id", "amount"
    )


PRIMARY_PARTITION_REPLACED_SQL = f"""
WITH placed AS ({PLACED_ACTIVITY_SQL})
SELECT pri_part, sub_part, record_id, amount FROM placed WHERE pri_part <> 'p2'
UNION ALL
SELECT 'p2', sub_part, record_id, amount FROM placed
WHERE loaded_at::DATE = DATE '2025-03-08' AND channel IN ('android', 'ios', 'tv')
"""


def primary_partition_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite partition p2 with a daily batch. Rows go to p2 regardless of their event time."""
    workspace = Workspace(spark, data_dir)
    table = create_activity_table(workspace)
    loaded_at = F.col("loaded_at")
    batch_df = (
        workspace.source("activity_log")
        .filter(
            (loaded_at >= timestamp_ntz_literal("2025-03-08"))
            & (loaded_at < timestamp_ntz_literal("2025-03-09"))
        )
        .filter(F.col("channel").isin("android", "ios", "tv"))
    )
    save_frame(batch_df, table, "p2", gather=False)
    return _read_amounts(table)


SUB_PARTITIONS_REPLACED_SQL = """
SELECT * FROM account_snapshots
WHERE NOT (pri_part = 'p_20250314' AND sub_part = 'business')
  AND NOT (pri_part = 'p_20250308' AND sub_part = 'personal' AND tier IS NULL)
  AND NOT (pri_part = 'p_20250301' AND sub_part = 'trial')
UNION ALL
SELECT * REPLACE ('p_20250314' AS pri_part) FROM account_snapshots
WHERE pri_part = 'p_20250308' AND sub_part = 'business'
"""


def sub_partitions_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite subpartitions with another partition's rows, a subset of their own, and no rows."""
    table = stored_by_own_names(Workspace(spark, data_dir), "account_snapshots")

    def overwrite_partition(pri_part: str, sub_part: str, df: DataFrame) -> None:
        table.declare(
            named_partition(pri_part), named_partition(sub_part, SUB), if_missing=True
        )
        save_frame(df, table, pri_part, sub_part)

    overwrite_partition(
        "p_20250314", "business", read_frame(table, ["p_20250308"], ["business"])
    )
    personal_df = read_frame(table, ["p_20250308"], ["personal"])
    overwrite_partition(
        "p_20250308", "personal", personal_df.filter(F.isnotnull("tier"))
    )
    overwrite_partition("p_20250301", "trial", read_frame(table, pri_parts=[]))
    return read_frame(table, with_names=True)


WHOLE_TABLE_REPLACED_SQL = f"""
SELECT pri_part, sub_part, record_id, amount FROM ({PLACED_ACTIVITY_SQL})
WHERE event_time >= TIMESTAMP '2025-03-09'
"""


def whole_table_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the whole table with recent events, leaving the earlier partitions empty."""
    workspace = Workspace(spark, data_dir)
    table = create_activity_table(workspace)
    recent_df = workspace.source("activity_log").filter(
        F.col("event_time") >= timestamp_ntz_literal("2025-03-09")
    )
    save_frame(recent_df, table, gather=False)
    return _read_amounts(table)


ROWS_APPENDED_SQL = f"""
SELECT pri_part, sub_part, record_id, amount FROM ({PLACED_ACTIVITY_SQL})
UNION ALL
SELECT 'p1', 'mobile', record_id, amount FROM activity_log WHERE is_test
"""


def rows_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two weekly batches with dynamic partitioning, then test rows to a static partition."""
    workspace = Workspace(spark, data_dir)
    table = create_empty_activity_table(workspace)
    activity_df = workspace.source("activity_log")
    in_first_week = F.col("loaded_at") < timestamp_ntz_literal("2025-03-08")
    for week_filter in (in_first_week, ~in_first_week):
        save_frame(
            activity_df.filter(week_filter), table, overwrite=False, gather=False
        )
    save_frame(activity_df.filter("is_test"), table, "p1", "mobile", overwrite=False)
    return _read_amounts(table)
