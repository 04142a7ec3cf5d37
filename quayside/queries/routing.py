"""Routing rows to range, list and default partitions, and deriving partitions from the data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.description import TableDescription, by_list, by_range, columns_of
from quayside.catalog.partitions import (
    DEFAULT_PARTITION_NAME,
    LIST,
    PRIMARY,
    RANGE,
    SUB,
    default_partition,
    list_partition,
    range_partition,
)
from quayside.catalog.requests import parse_partition_specs
from quayside.catalog.table import Table
from quayside.errors import UnroutableRows
from quayside.functions.parsing import is_full_match
from quayside.operators.layout import compute_balanced_bounds, find_heavy_hitters
from quayside.operators.loading import load_table
from quayside.operators.statistics import row_counts
from quayside.plans.bounded import create_metadata_df
from quayside.plans.routing import route_to_partitions
from quayside.queries.layouts import (
    AREA_PARTITIONS,
    CHANNEL_PARTITIONS,
    build_activity_description,
)
from quayside.queries.workspace import Workspace, union_with_labels, source
from quayside.scratch import materialize_snapshot
from quayside.sources.frames import read_frame, save_frame, find_unroutable_rows

_AMOUNT_BOUND_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"

AMOUNT_RANGES_SQL = f"""
WITH bounds AS (
    SELECT spec_id, part_name, TRY_CAST(upper_bound AS DECIMAL(12, 2)) AS bound
    FROM partition_specs
    WHERE tbl_name = 'activity_by_amount' AND part_level = 0 AND kind = 'range'
      AND upper_bound SIMILAR TO '{_AMOUNT_BOUND_PATTERN}'
)
SELECT record_id, amount,
       (SELECT first(part_name ORDER BY bound, spec_id) FROM bounds WHERE bound > amount
       ) AS part_name
FROM activity_log
"""


def amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a range partition by amount; with no default, unmatched rows get null."""
    specs_df = source(spark, data_dir, "partition_specs").filter(
        F.col("part_level") == PRIMARY
    )
    valid_specs_df = specs_df.filter(
        is_full_match(F.col("upper_bound"), _AMOUNT_BOUND_PATTERN)
    )
    partitions = parse_partition_specs(valid_specs_df).get("activity_by_amount", [])
    activity_df = source(spark, data_dir, "activity_log").select("record_id", "amount")
    return route_to_partitions(
        activity_df, "amount", RANGE, partitions, into="part_name"
    )


TID_LISTS_SQL = """
WITH members AS (
    SELECT tid, first(part_name ORDER BY spec_id) AS part_name
    FROM (SELECT spec_id, part_name, unnest(list_values) AS tid FROM partition_specs
          WHERE tbl_name = 'bus_archive' AND part_level = 0 AND kind = 'list')
    GROUP BY tid
)
SELECT seq, tid, coalesce(part_name, 'default') AS part_name
FROM bus_messages LEFT JOIN members USING (tid)
"""


def tid_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message a list partition by tid, falling back to the default partition."""
    specs_df = source(spark, data_dir, "partition_specs").filter(
        F.col("part_level") == PRIMARY
    )
    partitions = parse_partition_specs(specs_df).get("bus_archive", [])
    messages_df = source(spark, data_dir, "bus_messages").select("seq", "tid")
    return route_to_partitions(
        messages_df,
        "tid",
        LIST,
        partitions,
        into="part_name",
        otherwise=DEFAULT_PARTITION_NAME,
    )


SAVES_WITH_AND_WITHOUT_DEFAULTS_SQL = """
WITH tried AS (
    SELECT unnest([1, 2, 3]) AS attempt,
           (area IN ('north', 'west', 'south', 'east')) IS NOT TRUE AS no_primary,
           (channel IN ('android', 'ios', 'web', 'h5')) IS NOT TRUE AS no_sub
    FROM activity_log
),
counted AS (
    SELECT attempt, count(no_sub) AS n_rows,
           count(*) FILTER (no_primary) AS n_no_primary, count(*) FILTER (no_sub) AS n_no_sub,
           count(*) FILTER (attempt < 2 AND no_primary OR attempt < 3 AND no_sub) AS n_unroutable
    FROM (VALUES (1), (2), (3)) attempts(attempt) LEFT JOIN tried USING (attempt)
    GROUP BY attempt
)
SELECT attempt, n_unroutable = 0 AS saved, n_unroutable, if(saved, n_rows, 0) AS n_stored,
       if(saved, n_no_primary, 0) AS n_pri_default, if(saved, n_no_sub, 0) AS n_sub_default
FROM counted
"""


def saves_with_and_without_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a save with no default partition, a primary default, and defaults at both levels."""
    workspace = Workspace(spark, data_dir)
    activity_df = workspace.source("activity_log")
    levels = {"primary": by_list("area"), "sub": by_list("channel")}
    table = workspace.warehouse.create_table(
        build_activity_description(workspace, "by_area", **levels)
    )
    declarations = (
        [*AREA_PARTITIONS, *CHANNEL_PARTITIONS],
        [default_partition()],
        [default_partition(SUB)],
    )
    results_by_attempt = {}
    for attempt, partitions in enumerate(declarations, start=1):
        table.declare(*partitions)
        results_by_attempt[attempt] = _try_saving(activity_df, table)
    return union_with_labels("attempt", results_by_attempt)


def _try_saving(df: DataFrame, table: Table) -> DataFrame:
    try:
        save_frame(df, table, gather=False)
    except UnroutableRows:
        saved, n_unroutable = False, find_unroutable_rows(df, table).count()
    else:
        saved, n_unroutable = True, 0
    summary_df = read_frame(table, with_names=True).agg(
        F.lit(saved).alias("saved"),
        F.lit(n_unroutable).cast("bigint").alias("n_unroutable"),
        F.count("*").alias("n_stored"),
        F.count_if(F.col("pri_part") == DEFAULT_PARTITION_NAME).alias("n_pri_default"),
        F.count_if(F.col("sub_part") == DEFAULT_PARTITION_NAME).alias("n_sub_default"),
    )
    return materialize_snapshot(summary_df)


def balanced_time_ranges(
    spark: SparkSession, data_dir: str, n_partitions: int = 8
) -> DataFrame:
    """Load the activity log into event-time range partitions with roughly equal row counts."""
    workspace = Workspace(spark, data_dir)
    activity_df = workspace.source("activity_log")
    partition_names = [
        *(f"part_{number}" for number in range(1, n_partitions)),
        DEFAULT_PARTITION_NAME,
    ]
    bounds = dict(
        zip(
            partition_names,
            compute_balanced_bounds(activity_df, "event_time", n_partitions),
        )
    )
    description = build_activity_description(
        workspace, "balanced", primary=by_range("event_time")
    )
    partitions = [*map(range_partition, bounds, bounds.values()), default_partition()]
    table = load_table(activity_df, workspace.warehouse, description, partitions)

    partition_rows = [
        (number, name, bounds.get(name))
        for number, name in enumerate(partition_names, start=1)
    ]
    return (
        create_metadata_df(
            spark, partition_rows, "part_no int, pri_part string, upper_bound string"
        )
        .join(row_counts(table), "pri_part", "left")
        .select(
            "part_no",
            F.col("upper_bound").cast("timestamp_ntz"),
            F.zeroifnull("n_rows").alias("n_rows"),
        )
    )


HEAVY_TID_PARTITIONS_SQL = """
SELECT tid, count(*) AS est_messages, count(*) AS n_rows
FROM bus_messages WHERE tid IS NOT NULL
GROUP BY tid
HAVING count(*) * 50 >= (SELECT count(*) FROM bus_messages)
"""


def heavy_tid_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bus messages, giving each tid with at least 2% of messages its own partition."""
    workspace = Workspace(spark, data_dir)
    messages_df = workspace.source("bus_messages")
    heavy_hitters = find_heavy_hitters(messages_df, "tid", Fraction(2, 100))
    partition_rows = [
        (f"tid_{tid}", tid, count) for tid, count in heavy_hitters.items()
    ]
    description = TableDescription(
        "bus_archive",
        columns_of(messages_df.schema),
        compressed=True,
        primary=by_list("tid"),
    )
    partitions = [
        *(list_partition(name, [tid]) for name, tid, _ in partition_rows),
        default_partition(),
    ]
    table = load_table(messages_df, workspace.warehouse, description, partitions)
    return (
        create_metadata_df(
            spark, partition_rows, "pri_part string, tid string, est_messages bigint"
        )
        .join(row_counts(table), "pri_part", "left")
        .drop("pri_part")
    )
