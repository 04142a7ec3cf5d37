"""Table layouts and record formats shared across queries."""

from __future__ import annotations

from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from quayside.catalog.description import (
    BY_NAME,
    NAME_COLUMNS,
    PartitionLevel,
    TableDescription,
    by_list,
    by_range,
    columns_of,
)
from quayside.catalog.partitions import (
    SUB,
    default_partition,
    list_partition,
    range_partition,
)
from quayside.catalog.table import Table
from quayside.functions.line_format import LineField, LineFormat
from quayside.functions.parsing import IDENTIFIER_PATTERN
from quayside.functions.times import day_name_of
from quayside.operators.loading import load_table
from quayside.queries.workspace import Workspace
from quayside.sources.frames import save_frame

ONE_NAMED_LEVEL = {"compressed": True, "primary": BY_NAME}
TWO_NAMED_LEVELS = {**ONE_NAMED_LEVEL, "sub": BY_NAME}

DEFAULT_PARTITIONS = (default_partition(), default_partition(SUB))
PERIOD_PARTITIONS = (
    range_partition("p1", "2025-03-05"),
    range_partition("p2", "2025-03-09"),
    range_partition("p3", "2025-03-13"),
)
AREA_PARTITIONS = (
    list_partition("inland", ["north", "west"]),
    list_partition("coast", ["south", "east"]),
)
CHANNEL_PARTITIONS = (
    list_partition("mobile", ["android", "ios"], SUB),
    list_partition("browser", ["web", "h5"], SUB),
)

PLACED_ACTIVITY_SQL = """
SELECT *,
       CASE WHEN event_time < TIMESTAMP '2025-03-05' THEN 'p1'
            WHEN event_time < TIMESTAMP '2025-03-09' THEN 'p2'
            WHEN event_time < TIMESTAMP '2025-03-13' THEN 'p3' ELSE 'default' END AS pri_part,
       CASE WHEN channel IN ('android', 'ios') THEN 'mobile'
            WHEN channel IN ('web', 'h5') THEN 'browser' ELSE 'default' END AS sub_part
FROM activity_log
"""

LOG_LINE_FORMAT = LineFormat(
    [
        LineField("record_id", LongType(), IDENTIFIER_PATTERN, required=True),
        LineField("event_time", TimestampNTZType()),
        LineField("account_id", LongType(), IDENTIFIER_PATTERN),
        LineField("channel", StringType()),
        LineField("amount", DecimalType(12, 2)),
        LineField("note", StringType()),
    ]
)

# Expects a relation named "lines" with a "line" column.
PARSED_LOG_LINES_SQL = r"""
SELECT * EXCLUDE (f),
       CASE WHEN status = 'good' THEN f[1]::BIGINT END AS record_id,
       CASE WHEN status = 'good' THEN nullif(f[2], '')::TIMESTAMP END AS event_time,
       CASE WHEN status = 'good' THEN nullif(f[3], '')::BIGINT END AS account_id,
       CASE WHEN status = 'good' THEN nullif(f[4], '') END AS channel,
       CASE WHEN status = 'good' THEN nullif(f[5], '')::DECIMAL(12, 2) END AS amount,
       CASE WHEN status = 'good' THEN nullif(f[6], '') END AS note
FROM (
    SELECT *, string_split(line, chr(1)) AS f,
           CASE WHEN line IS NULL THEN 'bad_utf8'
                WHEN len(f) <> 6 THEN 'field_count'
                WHEN f[1] SIMILAR TO '\d{1,18}'
                     AND (f[2] = '' OR strftime(TRY_CAST(f[2] AS TIMESTAMP), '%x %X') = f[2]
                          AND f[2] SIMILAR TO '\d{4}-.*' AND f[2] >= '0001')
                     AND f[3] SIMILAR TO '\d{0,18}'
                     AND f[5] SIMILAR TO '(-?\d{1,10}\.\d\d)?' THEN 'good'
                ELSE 'bad_value' END AS status
    FROM lines
)
"""


def build_activity_description(
    work: Workspace, name: str, **levels: PartitionLevel
) -> TableDescription:
    """Build the description of a compressed table with the activity log schema."""
    columns = columns_of(work.source("activity_log").schema)
    return TableDescription(name, columns, compressed=True, **levels)


def create_empty_activity_table(work: Workspace) -> Table:
    """Create an empty activity table partitioned by event-time range and channel type.

    With only twelve partition combinations, writes do not need a shuffle.
    """
    levels = {"primary": by_range("event_time"), "sub": by_list("channel")}
    table = work.warehouse.create_table(
        build_activity_description(work, "activity", **levels)
    )
    table.declare(*PERIOD_PARTITIONS, *CHANNEL_PARTITIONS, *DEFAULT_PARTITIONS)
    return table


def create_activity_table(work: Workspace) -> Table:
    table = create_empty_activity_table(work)
    save_frame(work.source("activity_log"), table, gather=False)
    return table


def stored_by_own_names(
    work: Workspace, source_name: str, table_name: str | None = None
) -> Table:
    """Load a source into a table, declaring exactly the partitions in its partition columns."""
    source_df = work.source(source_name)
    columns = columns_of(source_df.drop(*NAME_COLUMNS).schema)
    description = TableDescription(
        table_name or source_name, columns, **TWO_NAMED_LEVELS
    )
    return load_table(source_df, work.warehouse, description)


def create_table_by_load_day(work: Workspace, df: DataFrame, table_name: str) -> Table:
    """Load a DataFrame into a table with one primary partition per ``loaded_at`` date."""
    description = TableDescription(table_name, columns_of(df.schema), **ONE_NAMED_LEVEL)
    with_partition_df = df.withColumn("pri_part", day_name_of(df["loaded_at"]))
    return load_table(with_partition_df, work.warehouse, description)
