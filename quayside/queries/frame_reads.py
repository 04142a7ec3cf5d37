"""Queries that load typed tables and read them by partition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from quayside.catalog.description import TableDescription, by_list, by_range, columns_of
from quayside.catalog.partitions import LIST, PRIMARY, RANGE, SUB, list_partition
from quayside.catalog.requests import merge_duplicate_partitions, parse_partition_specs
from quayside.functions.parsing import parse_strictly
from quayside.operators.loading import load_table
from quayside.operators.rollup import roll_up_partition
from quayside.parallel import run_concurrently
from quayside.queries.layouts import (
    DEFAULT_PARTITIONS,
    ONE_NAMED_LEVEL,
    PLACED_ACTIVITY_SQL,
    build_activity_description,
    create_activity_table,
    stored_by_own_names,
)
from quayside.queries.workspace import Workspace, union_with_labels
from quayside.sources.frames import read_frame, read_range

PARTITION_TOTALS_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS n_rows, sum(l_quantity) AS sum_qty
FROM lineitem
WHERE l_returnflag IN ('A', 'R') AND l_linestatus = 'F'
GROUP BY ALL
"""


def partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition line items by return flag and status, then aggregate status F for flags A and R."""
    workspace = Workspace(spark, data_dir)
    lineitem_df = workspace.source("lineitem")
    description = TableDescription(
        "lineitem",
        columns_of(lineitem_df.schema),
        compressed=True,
        primary=by_list("l_returnflag"),
        sub=by_list("l_linestatus"),
    )
    flag_partitions = [list_partition(flag, [flag]) for flag in "ANR"]
    status_partitions = [list_partition(status, [status], SUB) for status in "FO"]
    table = load_table(
        lineitem_df,
        workspace.warehouse,
        description,
        [*flag_partitions, *status_partitions, *DEFAULT_PARTITIONS],
    )
    return (
        read_frame(table, ["A", "R"], ["F"])
        .groupBy("l_returnflag", "l_linestatus")
        .agg(F.count("*").alias("n_rows"), F.sum("l_quantity").alias("sum_qty"))
    )


LOAD_BY_REQUESTED_PARTITIONS_SQL = r"""
WITH specs AS (SELECT * FROM partition_specs WHERE tbl_name = 'activity_log'),
bounds AS (
    SELECT spec_id, part_name, TRY_CAST(upper_bound AS DATE) AS bound
    FROM specs
    WHERE part_level = 0 AND kind = 'range' AND upper_bound SIMILAR TO '\d{4}-\d\d-\d\d'
),
placed AS (
    SELECT amount,
           (SELECT first(part_name ORDER BY bound, spec_id) FROM bounds
            WHERE bound > event_time) AS by_range,
           (SELECT first(part_name ORDER BY spec_id) FROM specs
            WHERE part_level = 1 AND kind = 'list' AND list_contains(list_values, channel)
           ) AS by_list
    FROM activity_log
)
SELECT coalesce(by_range, 'default') AS pri_part, coalesce(by_list, 'default') AS sub_part,
       count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM placed
GROUP BY ALL
"""


def load_by_requested_partitions(
    spark: SparkSession,
    data_dir: str,
    database: str = "raw",
    table_name: str = "activity_log",
) -> DataFrame:
    """Load the activity log using its partition specs and return per-partition counts and totals.

    Range specs are used only if their bound is a valid date. Both levels get a default partition.
    """
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.open_warehouse(database)
    level, kind = F.col("part_level"), F.col("kind")
    has_date_bound = parse_strictly(F.col("upper_bound"), DateType()).isNotNull()
    is_valid_spec = ((level == PRIMARY) & (kind == RANGE) & has_date_bound) | (
        (level == SUB) & (kind == LIST)
    )
    partitions_by_table = parse_partition_specs(
        workspace.source("partition_specs").filter(is_valid_spec)
    )
    partitions = [
        *merge_duplicate_partitions(partitions_by_table.get("activity_log", [])),
        *DEFAULT_PARTITIONS,
    ]

    levels = {"primary": by_range("event_time"), "sub": by_list("channel")}
    description = build_activity_description(workspace, table_name, **levels)
    table = load_table(
        workspace.source("activity_log"), warehouse, description, partitions
    )
    return (
        read_frame(table, with_names=True)
        .groupBy("pri_part", "sub_part")
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
    )


WHOLE_TYPED_TABLE_SQL = "SELECT * FROM activity_log"


def whole_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity log to a partitioned table and read it back unchanged by table name."""
    workspace = Workspace(spark, data_dir)
    return read_frame(workspace.warehouse.table(create_activity_table(workspace).name))


NAMED_PRIMARY_PARTITIONS_SQL = """
SELECT 'latest' AS request, * FROM account_snapshots WHERE pri_part = 'p_20250314'
UNION ALL
SELECT 'earlier', * FROM account_snapshots WHERE pri_part IN ('p_20250301', 'p_20250308')
UNION ALL
SELECT 'with_unknown', * FROM account_snapshots WHERE pri_part IN ('p_20250308', 'p_2025')
"""


def named_primary_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read account snapshots by primary partition name, ignoring duplicate and unknown names."""
    table = stored_by_own_names(Workspace(spark, data_dir), "account_snapshots")
    partition_filters = {
        "latest": ["p_20250314"],
        "earlier": ["p_20250301", "p_20250308", "p_20250301"],
        "with_unknown": ["p_20250308", "p_2025"],
    }
    dfs = {
        label: read_frame(table, names, with_names=True)
        for label, names in partition_filters.items()
    }
    return union_with_labels("request", dfs)


NAMED_SUB_PARTITIONS_SQL = """
SELECT 'subs_only' AS request, * FROM account_snapshots WHERE sub_part IN ('business', 'default')
UNION ALL
SELECT 'both_levels', * FROM account_snapshots
WHERE pri_part IN ('p_20250301', 'p_20250314') AND sub_part IN ('personal', 'trial')
"""


def named_sub_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read account-type subpartitions across all snapshots and within two specific snapshots."""
    table = stored_by_own_names(Workspace(spark, data_dir), "account_snapshots")
    partition_filters = {
        "subs_only": (None, ["business", "default"]),
        "both_levels": (["p_20250301", "p_20250314"], ["personal", "trial"]),
    }
    dfs = {
        label: read_frame(table, *names, with_names=True)
        for label, names in partition_filters.items()
    }
    return union_with_labels("request", dfs)


EVENT_TIME_RANGES_SQL = f"""
WITH placed AS (SELECT pri_part, record_id, event_time FROM ({PLACED_ACTIVITY_SQL}))
SELECT 'closed' AS request, * FROM placed
WHERE event_time BETWEEN TIMESTAMP '2025-03-07 12:00:00' AND TIMESTAMP '2025-03-09'
UNION ALL
SELECT 'open_ended', * FROM placed WHERE event_time >= TIMESTAMP '2025-03-12'
"""


def event_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event-time ranges using partition pruning instead of explicit partition names."""
    table = create_activity_table(Workspace(spark, data_dir))
    time_ranges = {
        "closed": ("2025-03-07 12:00:00", "2025-03-09 00:00:00"),
        "open_ended": ("2025-03-12 00:00:00", None),
    }
    dfs = {
        label: read_range(table, *bounds, with_names=True)
        for label, bounds in time_ranges.items()
    }
    return union_with_labels("request", dfs).select(
        "request", "pri_part", "record_id", "event_time"
    )


ACCOUNT_TOTALS_PER_PERIOD_SQL = f"""
SELECT pri_part, account_id, count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount,
       max(event_time) AS last_event_time
FROM ({PLACED_ACTIVITY_SQL})
WHERE pri_part <> 'default' AND sub_part <> 'default'
GROUP BY ALL
"""


def account_totals_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mobile and browser activity by period and account. The rollup is idempotent."""
    workspace = Workspace(spark, data_dir)
    activity_table = create_activity_table(workspace)
    columns = columns_of(
        "account_id bigint, n_rows bigint, total_amount decimal(22,2), "
        "last_event_time timestamp_ntz"
    )
    summary_table = workspace.warehouse.create_table(
        TableDescription("summary", columns, **ONE_NAMED_LEVEL)
    )
    aggregations = [
        F.count("*").alias("n_rows"),
        F.sum("amount").alias("total_amount"),
        F.max("event_time").alias("last_event_time"),
    ]
    options = {
        "sub_parts": ["mobile", "browser"],
        "by": ["account_id"],
        "totals": aggregations,
    }
    roll_up = partial(roll_up_partition, activity_table, summary_table, **options)
    run_concurrently(spark, (partial(roll_up, period) for period in ("p1", "p2", "p3")))
    roll_up("p2")
    return read_frame(summary_table, with_names=True).select(
        "pri_part", *summary_table.schema.names
    )
