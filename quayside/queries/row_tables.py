"""Reading, saving and converting delimited row tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.description import TableDescription, by_list, columns_of
from quayside.catalog.partitions import (
    SUB,
    default_partition,
    list_partition,
    named_partition,
)
from quayside.errors import UnsavableFields
from quayside.functions.delimited import is_joinable
from quayside.functions.line_format import GOOD, STATUS_COLUMN
from quayside.functions.times import format_day_partition, day_name_of
from quayside.operators.conversion import lines_to_typed, typed_to_lines
from quayside.queries.layouts import (
    LOG_LINE_FORMAT,
    ONE_NAMED_LEVEL,
    PARSED_LOG_LINES_SQL,
    TWO_NAMED_LEVELS,
    stored_by_own_names,
)
from quayside.queries.workspace import Workspace
from quayside.sources.frames import read_frame
from quayside.sources.rows import FIELDS, LINE, read_rows, row_table, save_rows

_log = logging.getLogger(__name__)

WHOLE_ROW_TABLE_SQL = """
SELECT string_split(line, chr(1)) AS field_values, len(field_values) AS n_fields FROM row_lines
"""


def whole_row_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of a row table as a variable-length array of fields."""
    table = stored_by_own_names(Workspace(spark, data_dir), "row_lines")
    return read_rows(table).withColumn("n_fields", F.size(FIELDS).cast("bigint"))


UNDECODED_ROWS_SQL = """
SELECT [hex(encode(field)) FOR field IN string_split(line, chr(1))] AS fields_hex,
       strlen(replace(line, chr(1), '')) AS n_bytes
FROM row_lines
"""


def undecoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a row table with decoding disabled, so each field is read as raw bytes."""
    table = stored_by_own_names(Workspace(spark, data_dir), "row_lines")
    n_bytes = F.octet_length(F.concat_ws("", F.col(FIELDS).cast("array<string>")))
    return read_rows(table, decode=False).select(
        F.transform(FIELDS, F.hex).alias("fields_hex"),
        n_bytes.cast("bigint").alias("n_bytes"),
    )


REARRANGED_WEEK_SQL = """
SELECT 'week_10' AS pri_part, concat(f[3], chr(1), f[1], chr(1), f[5]) AS line
FROM (SELECT string_split(line, chr(1)) AS f FROM row_lines
      WHERE pri_part SIMILAR TO 'p_2025030[3-9]')
"""


def rearranged_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a week's account, record ID and amount fields to one partition of another table."""
    workspace = Workspace(spark, data_dir)
    daily_table = stored_by_own_names(workspace, "row_lines")
    weekly_table = workspace.warehouse.create_table(
        row_table("weekly", **ONE_NAMED_LEVEL)
    )
    weekly_table.declare(named_partition("week_10"))

    partition_names = [
        format_day_partition(date.fromisocalendar(2025, 10, weekday))
        for weekday in range(1, 8)
    ]
    selected_fields = F.array(
        *(F.coalesce(F.get(FIELDS, position), F.lit("")) for position in (2, 0, 4))
    )
    for _attempt in range(2):
        save_rows(
            read_rows(daily_table, partition_names).select(
                selected_fields.alias(FIELDS)
            ),
            weekly_table,
            "week_10",
        )
    return read_frame(weekly_table, with_names=True).select("pri_part", LINE)


PIPE_DELIMITED_ROWS_SQL = """
SELECT coalesce(list_aggregate(field_values, 'string_agg', '|'), '') AS line,
       string_split(line, '|') AS field_values
FROM field_rows
WHERE list_count(field_rows.field_values) = len(field_rows.field_values)
"""


def pipe_delimited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip a row table whose ``|`` delimiter is configured only in its table description."""
    workspace = Workspace(spark, data_dir)
    workspace.warehouse.create_table(
        row_table("piped", compressed=True, field_delimiter="|")
    )
    table = workspace.warehouse.table("piped")
    save_rows(workspace.source("field_rows").filter(is_joinable(F.col(FIELDS))), table)
    line = F.array_join(FIELDS, table.description.field_delimiter)
    return read_rows(table).select(line.alias(LINE), FIELDS)


ROW_PARTITIONS_REPLACED_SQL = """
WITH savable AS (
    SELECT coalesce(list_aggregate(field_values, 'string_agg', chr(1)), '') AS line
    FROM field_rows WHERE list_count(field_values) = len(field_values)
),
first_save AS (
    SELECT count(*) = (SELECT count(*) FROM field_rows) AS succeeded FROM savable
)
SELECT pri_part, sub_part, line FROM row_lines
WHERE NOT (sub_part = 'mobile'
           AND (pri_part = 'p_20250306' OR pri_part = 'p_20250305' AND (FROM first_save)))
UNION ALL SELECT 'p_20250305', 'mobile', line FROM savable WHERE (FROM first_save)
UNION ALL SELECT 'p_20250306', 'mobile', line FROM savable
"""


def row_partitions_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one partition with unfiltered rows, and another with rows that have no nulls.

    Any null fails the first save, leaving its partition unchanged.
    """
    workspace = Workspace(spark, data_dir)
    table = stored_by_own_names(workspace, "row_lines")
    day_partitions = map(named_partition, ["p_20250305", "p_20250306"])
    table.declare(*day_partitions, named_partition("mobile", SUB), if_missing=True)
    source_df = workspace.source("field_rows")
    try:
        save_rows(source_df, table, "p_20250305", "mobile")
    except UnsavableFields as exc:
        _log.info("p_20250305 keeps its lines: %s", exc)
    save_rows(
        source_df.filter(is_joinable(F.col(FIELDS))), table, "p_20250306", "mobile"
    )
    return read_frame(table, with_names=True).select("pri_part", "sub_part", LINE)


LINES_AS_TYPED_ROWS_SQL = f"""
WITH lines AS (FROM row_lines)
SELECT pri_part, sub_part, status, record_id, event_time, account_id, channel, amount, note,
       CASE WHEN status <> 'good' THEN line END AS bad_line
FROM ({PARSED_LOG_LINES_SQL})
"""


def lines_as_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into a typed table, and quarantine malformed lines with a failure reason."""
    workspace = Workspace(spark, data_dir)
    schemas = {
        "typed": LOG_LINE_FORMAT.schema,
        "quarantine": "status string, line string",
    }
    typed_table, quarantine = (
        workspace.warehouse.create_table(
            TableDescription(name, columns_of(schema), **TWO_NAMED_LEVELS)
        )
        for name, schema in schemas.items()
    )
    lines_to_typed(workspace.lines(), LOG_LINE_FORMAT, typed_table, quarantine)
    valid_df = read_frame(typed_table, with_names=True).withColumn(
        STATUS_COLUMN, F.lit(GOOD)
    )
    quarantined_df = read_frame(quarantine, with_names=True).withColumnRenamed(
        LINE, "bad_line"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "pri_part", "sub_part", STATUS_COLUMN, *LOG_LINE_FORMAT.schema.names, "bad_line"
    )


TYPED_ROWS_AS_LINES_SQL = """
SELECT record_id, strftime(loaded_at, 'p_%Y%m%d') AS pri_part,
       CASE WHEN contains(concat(channel, note), chr(1)) THEN 'quarantined'
            ELSE 'saved' END AS status,
       CASE WHEN status = 'saved' THEN
           concat(record_id, chr(1), strftime(event_time, '%x %X'), chr(1), account_id, chr(1),
                  channel, chr(1), amount, chr(1), note) END AS line
FROM activity_log
"""


def typed_rows_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the activity log as lines by load date, quarantining rows containing the delimiter."""
    workspace = Workspace(spark, data_dir)
    activity_df = workspace.source("activity_log")
    export_table = workspace.warehouse.create_table(
        row_table("exported", **ONE_NAMED_LEVEL)
    )
    quarantine = workspace.warehouse.create_table(
        TableDescription(
            "quarantine", columns_of(LOG_LINE_FORMAT.schema), **ONE_NAMED_LEVEL
        )
    )
    routed_df = activity_df.withColumn("pri_part", day_name_of(F.col("loaded_at")))
    typed_to_lines(routed_df, LOG_LINE_FORMAT, export_table, quarantine)

    record_id = F.substring_index(LINE, LOG_LINE_FORMAT.delimiter, 1).cast("bigint")
    saved_df = read_frame(export_table, with_names=True).select(
        record_id.alias("record_id"), "pri_part", F.lit("saved").alias("status"), LINE
    )
    quarantined_df = read_frame(quarantine, with_names=True).select(
        "record_id", "pri_part", F.lit("quarantined").alias("status")
    )
    return saved_df.unionByName(quarantined_df, allowMissingColumns=True)


TYPED_TABLE_THROUGH_ROWS_SQL = """
SELECT account_id, nullif(nickname, '') AS nickname, nullif(tier, '') AS tier, balance, opened_on,
       if(account_snapshots.tier IN ('plus', 'gold'), 'paid', 'default') AS pri_part
FROM account_snapshots
"""


def typed_table_through_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a typed table as string fields and save them to a table partitioned by tier.

    All values are preserved except empty strings, which the row format can't distinguish from null.
    """
    workspace = Workspace(spark, data_dir)
    snapshot_table = stored_by_own_names(workspace, "account_snapshots")
    description = replace(
        snapshot_table.description, name="by_tier", primary=by_list("tier"), sub=None
    )
    target_table = workspace.warehouse.create_table(description)
    target_table.declare(list_partition("paid", ["plus", "gold"]), default_partition())
    save_rows(read_rows(snapshot_table), target_table, gather=False)
    return read_frame(target_table, with_names=True)
