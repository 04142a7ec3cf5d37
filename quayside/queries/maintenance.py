"""Table maintenance queries: retention, upserts, partition splits, compaction and migration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.description import TableDescription, by_list, by_range, columns_of
from quayside.catalog.partitions import (
    SUB,
    default_partition,
    list_partition,
    range_partition,
)
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.compaction import compact
from quayside.operators.loading import load_table
from quayside.operators.migration import migrate_table
from quayside.operators.rerouting import split_default_partitions
from quayside.operators.retention import roll_over, split_by_day
from quayside.operators.statistics import declared_row_counts, file_sizes, row_counts
from quayside.operators.upsert import upsert
from quayside.queries.layouts import (
    AREA_PARTITIONS,
    DEFAULT_PARTITIONS,
    PERIOD_PARTITIONS,
    PLACED_ACTIVITY_SQL,
    build_activity_description,
    create_activity_table,
    create_empty_activity_table,
)
from quayside.queries.workspace import Workspace, union_with_labels
from quayside.scratch import materialize_snapshot
from quayside.sources.frames import read_frame, save_frame

_PARTITION_COLUMNS = ["pri_part", "sub_part"]

NIGHTLY_PARTITIONS_SQL = """
WITH kept AS (
    SELECT DATE '2025-03-01' + run::INT AS run_day,
           DATE '2025-03-01' + unnest(range(greatest(run - 6, 0), run + 1))::INT AS day
    FROM range(14) runs(run)
),
loaded AS (SELECT loaded_at::DATE AS day, count(*) AS n_rows FROM activity_log GROUP BY ALL)
SELECT run_day, strftime(day, 'p_%Y%m%d') AS pri_part, coalesce(n_rows, 0) AS n_rows
FROM kept LEFT JOIN loaded USING (day)
"""


def nightly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two weeks of nightly loads with seven-day retention, including a rerun of 10 March."""
    workspace = Workspace(spark, data_dir)
    description = build_activity_description(
        workspace, "last_week", primary=by_range("loaded_at")
    )
    table = workspace.warehouse.create_table(description)
    run_days = [date(2025, 3, day) for day in sorted([*range(1, 15), 10])]
    counts_by_day = {}
    with split_by_day(
        workspace.source("activity_log"), "loaded_at", run_days
    ) as daily_batches:
        for run_day in run_days:
            roll_over(table, daily_batches[run_day], run_day)
            counts_by_day[run_day] = materialize_snapshot(declared_row_counts(table))
    return union_with_labels("run_day", counts_by_day)


LATEST_RECORD_VERSIONS_SQL = f"""
SELECT record_id, pri_part, event_time, channel, amount, loaded_at
FROM ({PLACED_ACTIVITY_SQL})
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY loaded_at DESC, amount DESC NULLS LAST, event_time DESC NULLS LAST,
             channel DESC NULLS LAST) = 1
"""


def latest_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an initial load, then new rows and corrections, keeping the latest row per record."""
    workspace = Workspace(spark, data_dir)
    activity_df = workspace.source("activity_log")
    description = build_activity_description(
        workspace, "records", primary=by_range("event_time")
    )
    table = workspace.warehouse.create_table(description)
    table.declare(*PERIOD_PARTITIONS, default_partition())
    in_initial_load = F.col("loaded_at") < timestamp_ntz_literal("2025-03-11")
    for batch_df in (
        activity_df.filter(in_initial_load),
        activity_df.filter(~in_initial_load),
    ):
        upsert(
            batch_df,
            table,
            ["record_id"],
            ["loaded_at", "amount", "event_time", "channel"],
        )
    return read_frame(table, with_names=True).select(
        "record_id", "pri_part", "event_time", "channel", "amount", "loaded_at"
    )


DEFAULTS_SPLIT_SQL = f"""
WITH placed AS ({PLACED_ACTIVITY_SQL}),
before AS (SELECT pri_part, sub_part, count(*) AS n_rows FROM placed GROUP BY ALL),
after AS (
    SELECT if(pri_part = 'default' AND event_time < '2025-03-15', 'p4', pri_part) AS pri_part,
           if(channel = 'tv', 'tv', sub_part) AS sub_part,
           count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS amount_after
    FROM placed GROUP BY 1, 2
)
SELECT pri_part, sub_part, coalesce(before.n_rows, 0) AS n_before,
       coalesce(after.n_rows, 0) AS n_after, amount_after
FROM before FULL JOIN after USING (pri_part, sub_part)
"""


def defaults_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a new period and the tv channel out of the default partitions and compare counts."""
    table = create_activity_table(Workspace(spark, data_dir))
    before_df = materialize_snapshot(row_counts(table)).withColumnRenamed(
        "n_rows", "n_before"
    )
    split_default_partitions(
        table, range_partition("p4", "2025-03-15"), list_partition("tv", ["tv"], SUB)
    )
    after_df = (
        read_frame(table, with_names=True)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.count("*").alias("n_after"), F.sum("amount").alias("amount_after"))
    )
    return before_df.join(after_df, _PARTITION_COLUMNS, "full").fillna(
        0, ["n_before", "n_after"]
    )


def compacted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch per day of the week, then count files before and after compaction."""
    workspace = Workspace(spark, data_dir)
    table = create_empty_activity_table(workspace)
    activity_df = workspace.source("activity_log")
    for weekday in range(7):
        batch_df = activity_df.filter(F.weekday("loaded_at") == weekday)
        save_frame(batch_df, table, overwrite=False, gather=False)

    def get_file_counts(alias: str) -> DataFrame:
        return file_sizes(table).select(
            *_PARTITION_COLUMNS, F.col("n_files").alias(alias)
        )

    before_df = materialize_snapshot(get_file_counts("files_before"))
    compact(table)
    return (
        read_frame(table, with_names=True)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
        .join(before_df, _PARTITION_COLUMNS)
        .join(get_file_counts("files_after"), _PARTITION_COLUMNS)
    )


MIGRATED_ROWS_SQL = """
SELECT CASE WHEN area IN ('north', 'west') THEN 'inland'
            WHEN area IN ('south', 'east') THEN 'coast' ELSE 'default' END AS pri_part,
       CASE WHEN amount < 0 THEN 'refund' WHEN amount < 20 THEN 'small'
            WHEN amount < 1000 THEN 'large' ELSE 'default' END AS sub_part,
       record_id, event_time, amount, note
FROM activity_log
"""


def migrated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an unpartitioned Parquet table to compressed ORC, partitioned by area and amount."""
    workspace = Workspace(spark, data_dir)
    activity_df = workspace.source("activity_log")
    load_table(
        activity_df,
        workspace.warehouse,
        TableDescription("flat", columns_of(activity_df.schema)),
    )
    bounds = {"refund": 0, "small": 20, "large": 1000}
    table = migrate_table(
        workspace.warehouse,
        "flat",
        "by_area",
        [
            *AREA_PARTITIONS,
            *(range_partition(name, bounds[name], SUB) for name in bounds),
            *DEFAULT_PARTITIONS,
        ],
        file_format="orc",
        compressed=True,
        primary=by_list("area"),
        sub=by_range("amount"),
    )
    migrated_df = read_frame(table, with_names=True)
    return migrated_df.select(
        *_PARTITION_COLUMNS, "record_id", "event_time", "amount", "note"
    )
