"""Creating, describing, truncating and dropping tables."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.description import (
    ColumnDescription,
    TableDescription,
    by_list,
    by_range,
)
from quayside.catalog.partitions import PRIMARY, SUB, list_partition, range_partition
from quayside.catalog.requests import RequestResult, create_requested_tables
from quayside.catalog.warehouse import Warehouse
from quayside.errors import TableNotFound
from quayside.operators.loading import load_table
from quayside.operators.statistics import declared_row_counts, row_count
from quayside.parallel import run_concurrently
from quayside.plans.bounded import create_metadata_df
from quayside.queries.layouts import DEFAULT_PARTITIONS, stored_by_own_names
from quayside.queries.workspace import Workspace, union_with_labels
from quayside.scratch import materialize_snapshot
from quayside.sources.frames import save_frame

TABLE_REQUEST_OUTCOMES_SQL = """
WITH checked AS (
    SELECT *, [c.col_name FOR c IN cols] AS names,
           [c FOR c IN cols IF c.col_name SIMILAR TO '[a-z][a-z0-9_]{0,63}' AND c.col_type IN
                ('string', 'int', 'bigint', 'double', 'boolean', 'binary', 'date')] AS good_cols,
           coalesce(part_type, part_field) IS NOT NULL AS has_primary,
           coalesce(sub_part_type, sub_part_field) IS NOT NULL AS has_sub,
           CASE WHEN (db_name SIMILAR TO '[a-z][a-z0-9_]{0,63}'
                      AND tbl_name SIMILAR TO '[a-z][a-z0-9_]{0,63}') IS NOT TRUE THEN 'bad_name'
                WHEN (len(cols) > 0 AND len(good_cols) = len(cols)
                      AND list_unique(names) = len(cols)) IS NOT TRUE THEN 'bad_columns'
                WHEN file_format NOT IN ('parquet', 'orc') THEN 'bad_format'
                WHEN has_primary AND (part_type IN ('range', 'list')
                                      AND list_contains(names, part_field)) IS NOT TRUE
                  OR has_sub AND (has_primary AND sub_part_type IN ('range', 'list')
                                  AND list_contains(names, sub_part_field)) IS NOT TRUE
                    THEN 'bad_partitioning' END AS fault
    FROM table_descs
),
created AS (
    SELECT desc_id, len(cols)::INT AS n_cols, coalesce(file_format, 'parquet') AS file_format,
           coalesce(compressed, false) AS compressed, has_primary::INT + has_sub::INT AS n_levels,
           coalesce(field_delimiter, chr(1)) AS field_delimiter, tbl_comment
    FROM checked WHERE fault IS NULL
    QUALIFY desc_id = min(desc_id) OVER (PARTITION BY db_name, tbl_name)
)
SELECT desc_id, coalesce(fault, if(n_cols IS NULL, 'exists', 'created')) AS outcome,
       created.* EXCLUDE (desc_id)
FROM checked LEFT JOIN created USING (desc_id)
"""


def table_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process table requests and return their outcomes, with catalog metadata for new tables."""
    workspace = Workspace(spark, data_dir)
    outcomes = create_requested_tables(
        workspace.source("table_descs"), workspace.open_warehouse
    )
    return create_metadata_df(
        spark,
        map(_build_outcome_row, outcomes),
        "desc_id bigint, outcome string, n_cols int, file_format string, compressed boolean, "
        "n_levels int, field_delimiter string, tbl_comment string",
    )


def _build_outcome_row(request: RequestResult) -> tuple:
    if request.table is None:
        return request.desc_id, request.outcome, *[None] * 6
    description = request.table.description
    return (
        request.desc_id,
        request.outcome,
        len(description.columns),
        description.file_format,
        description.compressed,
        len(description.levels),
        description.field_delimiter,
        description.comment,
    )


def described_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a default table and a fully configured one, and return their catalog metadata."""
    workspace = Workspace(spark, data_dir)
    columns = [
        ColumnDescription("account_id", "bigint", "owner"),
        ColumnDescription("tier", "string"),
        ColumnDescription("balance", "decimal(12,2)", "closing balance"),
    ]
    partitioned_description = TableDescription(
        "banded",
        columns,
        file_format="orc",
        compressed=True,
        field_delimiter="|",
        primary=by_list("tier"),
        sub=by_range("balance"),
    )
    partitions = [
        list_partition("paid", ["plus", "gold"]),
        range_partition("low", 100, SUB),
        *DEFAULT_PARTITIONS,
    ]
    accounts = workspace.source("account_snapshots").select(
        *partitioned_description.column_names
    )
    load_table(accounts, workspace.warehouse, TableDescription("plain", columns))
    load_table(accounts, workspace.warehouse, partitioned_description, partitions)

    table_infos = map(workspace.warehouse.table_info, ["plain", "banded"])
    metadata_df = create_metadata_df(
        spark,
        [
            info._replace(partitions=sorted(map(str, info.partitions)))
            for info in table_infos
        ],
        "db_name string, tbl_name string, input_format string, output_format string, "
        "col_names array<string>, col_types array<string>, col_comments array<string>, "
        "compressed boolean, pri_part_field string, pri_part_type string, sub_part_field string, "
        "sub_part_type string, part_texts array<string>, field_delimiter string",
    )
    return metadata_df.select("tbl_name", *metadata_df.drop("tbl_name").columns)


DROPPED_TABLE_STAGES_SQL = """
WITH loaded AS (
    SELECT true AS table_exists, count(*) AS n_rows, count(DISTINCT pri_part) AS n_pri_parts
    FROM row_lines
)
SELECT unnest(['loaded', 'dropped', 'recreated']) AS stage, 'logs_old' AS tbl_name, * FROM loaded
UNION ALL SELECT 'loaded', 'logs', * FROM loaded
UNION ALL VALUES ('start', 'logs', false, NULL, NULL), ('start', 'logs_old', false, NULL, NULL),
                 ('dropped', 'logs', false, NULL, NULL), ('recreated', 'logs', true, 0, 0)
"""


def dropped_table_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate one of two tables. It loses all rows and partitions; the other is intact."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse
    table_names = ("logs", "logs_old")
    states = []

    def record_states(stage: str) -> None:
        states.extend(
            (stage, name, *_get_table_state(warehouse, name)) for name in table_names
        )

    with suppress(TableNotFound):
        warehouse.drop_table("logs")
    record_states("start")
    load_tasks = (
        partial(stored_by_own_names, workspace, "row_lines", name)
        for name in table_names
    )
    logs, _ = run_concurrently(spark, load_tasks)
    record_states("loaded")
    warehouse.drop_table("logs")
    record_states("dropped")
    warehouse.create_table(logs.description)
    record_states("recreated")
    return create_metadata_df(
        spark,
        states,
        "stage string, tbl_name string, table_exists boolean, n_rows bigint, n_pri_parts bigint",
    )


def _get_table_state(
    warehouse: Warehouse, name: str
) -> tuple[bool, int | None, int | None]:
    if not warehouse.table_exists(name):
        return False, None, None
    table = warehouse.table(name)
    return True, row_count(table), len(table.partitions(PRIMARY))


TRUNCATED_TABLE_STAGES_SQL = """
SELECT unnest(['loaded', 'truncated', 'refilled']) AS stage, pri_part,
       unnest([count(*), 0, count(*) FILTER (sub_part = 'browser')]) AS n_rows
FROM row_lines GROUP BY pri_part
"""


def truncated_table_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a row table and reload part of it. Its partitions stay declared throughout."""
    workspace = Workspace(spark, data_dir)
    with suppress(TableNotFound):
        workspace.warehouse.truncate_table("row_lines")
    table = stored_by_own_names(workspace, "row_lines")
    stages = {"loaded": materialize_snapshot(declared_row_counts(table))}
    workspace.warehouse.truncate_table("row_lines")
    stages["truncated"] = materialize_snapshot(declared_row_counts(table))
    browser_lines = workspace.source("row_lines").filter(F.col("sub_part") == "browser")
    save_frame(browser_lines, table, overwrite=False)
    stages["refilled"] = declared_row_counts(table)
    return union_with_labels("stage", stages)
