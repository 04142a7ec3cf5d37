"""Streaming ingestion into warehouse tables. Each job can be stopped and restarted at any time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.description import ColumnDescription, TableDescription, columns_of
from quayside.catalog.partitions import DEFAULT_PARTITION_NAME
from quayside.functions.line_format import GOOD, STATUS_COLUMN
from quayside.functions.times import day_name_of
from quayside.queries.layouts import (
    LOG_LINE_FORMAT,
    ONE_NAMED_LEVEL,
    PARSED_LOG_LINES_SQL,
    TWO_NAMED_LEVELS,
)
from quayside.queries.workspace import JobRunner, Workspace, run_to_end
from quayside.sources.frames import read_frame
from quayside.sources.records import PAYLOAD, read_records, record_table
from quayside.sources.rows import LINE, row_table
from quayside.streaming import traffic
from quayside.streaming.config import AttributeReceiver, BatchedReceiver, Topics
from quayside.streaming.jobs import StreamJob
from quayside.streaming.landing import land_lines, land_records, land_typed_rows
from quayside.streaming.merging import merge_buses, build_merged_table_description

LANDED_LINES_SQL = """
SELECT strftime(ts, 'p_%Y%m%d') AS pri_part, topic AS sub_part, try(decode(body)) AS line
FROM bus_messages WHERE topic IN ('app_log', 'pay_log') AND line IS NOT NULL
"""


def landed_lines(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Ingest both log topics unparsed into a row table partitioned by arrival date and topic."""
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.create_table(
        row_table("lines", tracks_loads=True, **TWO_NAMED_LEVELS)
    )
    quarantine_table = workspace.rejects("undecodable")
    receiver = AttributeReceiver("lander", ["app_log", "pay_log"], from_max=False)
    bus = workspace.bus_of(receiver)
    run(lambda: land_lines(bus.text_stream(receiver), table, quarantine_table))
    return read_frame(table, with_names=True).select("pri_part", "sub_part", LINE)


LANDED_PAYMENTS_SQL = f"""
WITH lines AS (SELECT seq, try(decode(body)) AS line FROM bus_messages WHERE topic = 'pay_log')
SELECT seq, status,
       CASE WHEN event_time::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-03-14'
                THEN strftime(event_time, 'p_%Y%m%d')
            WHEN status = 'good' THEN 'default' END AS pri_part,
       record_id, event_time, account_id, channel, amount, note
FROM ({PARSED_LOG_LINES_SQL})
"""


def landed_payments(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 1),
    end_date: date = date(2025, 3, 14),
    run: JobRunner = run_to_end,
) -> DataFrame:
    """Parse payments into a typed table partitioned by event date, quarantining invalid messages.

    Events outside the expected date range go to the default partition, so that clock errors
    cannot create spurious partitions.
    """
    workspace = Workspace(spark, data_dir)
    columns = [ColumnDescription("seq", "bigint"), *columns_of(LOG_LINE_FORMAT.schema)]
    table = workspace.warehouse.create_table(
        TableDescription("payments", columns, tracks_loads=True, **ONE_NAMED_LEVEL)
    )
    quarantine_table = workspace.rejects("quarantine")
    event_date = F.col("event_time").cast("date")
    date_partition = F.when(
        event_date.between(start_date, end_date), day_name_of(event_date)
    )
    receiver = AttributeReceiver("lander", "pay_log", from_max=False)
    bus = workspace.bus_of(receiver)

    def build_job() -> StreamJob:
        text_stream = bus.text_stream(receiver)
        partition_name = date_partition.otherwise(DEFAULT_PARTITION_NAME)
        return land_typed_rows(
            text_stream,
            LOG_LINE_FORMAT,
            table,
            quarantine_table,
            pri_part=partition_name,
        )

    run(build_job)
    valid_df = read_frame(table, with_names=True).withColumn(STATUS_COLUMN, F.lit(GOOD))
    rejected_df = read_frame(quarantine_table).select(
        "seq", F.col("reason").alias(STATUS_COLUMN)
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "seq", STATUS_COLUMN, "pri_part", *LOG_LINE_FORMAT.schema.names
    )


ARCHIVED_BUS_SQL = """
SELECT strftime(ts, 'p_%Y%m%d') AS pri_part, topic AS sub_part, hex(body) AS payload_hex
FROM bus_messages
"""


def archived_bus(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Archive all topics as raw bytes in a record table partitioned by arrival date and topic."""
    workspace = Workspace(spark, data_dir)
    description = record_table("archive", tracks_loads=True, **TWO_NAMED_LEVELS)
    table = workspace.warehouse.create_table(description)
    receiver = AttributeReceiver("archiver", Topics.ALL, from_max=False)
    bus = workspace.bus_of(receiver)
    run(lambda: land_records(bus.byte_stream(receiver), table))
    archived_df = read_records(table, with_names=True)
    return archived_df.select(
        "pri_part", "sub_part", F.hex(PAYLOAD).alias("payload_hex")
    )


HOURLY_TRAFFIC_SQL = """
SELECT topic, tid, date_trunc('hour', coalesce(sent_at, ts)) AS hour_start, count(*) AS n_messages,
       sum(octet_length(body))::BIGINT AS n_bytes,
       count(*) FILTER (ts > sent_at + INTERVAL 1 HOUR) AS n_late
FROM bus_messages GROUP BY ALL
"""


def hourly_traffic(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Maintain a table of message, byte and late-arrival counts per topic, tid and hour."""
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.create_table(
        traffic.build_traffic_table_description("traffic")
    )
    receiver = AttributeReceiver("meter", Topics.ALL, from_max=False)
    bus = workspace.bus_of(receiver)
    run(lambda: traffic.track_hourly_traffic(bus.byte_stream(receiver), table))
    return read_frame(table).select(*traffic.KEY_COLUMNS, *traffic.METRIC_COLUMNS)


FIRST_COPIES_SQL = """
SELECT bus, seq, msg_id, ts, hex(body) AS body_hex
FROM (
    SELECT 'attribute' AS bus, seq, msg_id, ts, body FROM bus_messages WHERE topic = 'pay_log'
    UNION
    SELECT 'batched', seq, msg_id, ts, body FROM batch_messages WHERE topic = 'pay_log'
)
QUALIFY msg_id IS NULL OR row_number() OVER (PARTITION BY msg_id ORDER BY ts, bus, seq) = 1
"""


def first_copies(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Merge the payment topic from both buses into one table, deduplicating by message ID."""
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.create_table(build_merged_table_description("payments"))
    receivers = {
        "attribute": AttributeReceiver("merger", "pay_log", from_max=False),
        "batched": BatchedReceiver("merger", "pay_log", from_max=False),
    }

    def build_job() -> StreamJob:
        streams = {
            name: workspace.bus_of(receiver).byte_stream(receiver)
            for name, receiver in receivers.items()
        }
        return merge_buses(streams, table)

    run(build_job)
    return read_frame(table).select(
        "bus", "seq", "msg_id", "ts", F.hex("body").alias("body_hex")
    )
