"""Copying, saving, decoding and producing tables of serialized records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.description import TableDescription, columns_of
from quayside.catalog.partitions import SUB, named_partition
from quayside.catalog.table import Table
from quayside.functions.times import day_name_of
from quayside.functions.wire_format import WireField, record_schema
from quayside.operators.conversion import records_to_typed, typed_to_records
from quayside.queries.layouts import (
    ONE_NAMED_LEVEL,
    TWO_NAMED_LEVELS,
    stored_by_own_names,
)
from quayside.queries.workspace import Workspace
from quayside.sources.frames import read_frame
from quayside.sources.records import PAYLOAD, read_records, record_table, save_records

DEVICE_READING_FIELDS = (
    WireField(1, "device_id", "int64"),
    WireField(2, "time_ms", "int64"),
    WireField(3, "metric", "string"),
    WireField(4, "reading", "sint64"),
    WireField(5, "blob", "bytes"),
)
ACTIVITY_RECORD_FIELDS = (
    WireField(1, "record_id", "int64"),
    WireField(2, "account_id", "int64"),
    WireField(3, "channel", "string"),
    WireField(4, "hundredths", "sint64"),
    WireField(5, "tags", "string", repeated=True),
)


def _read_payload_hex(table: Table) -> DataFrame:
    records_df = read_records(table, with_names=True)
    return records_df.select(
        *table.description.name_columns, F.hex(PAYLOAD).alias("payload_hex")
    )


COPIED_RECORDS_SQL = """
SELECT 'march' AS pri_part, sub_part, hex(payload) AS payload_hex, octet_length(payload) AS n_bytes
FROM binary_records WHERE sub_part IN ('plant', 'fleet')
"""


def copied_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy plant and fleet records from all daily partitions to a monthly table, byte for byte."""
    workspace = Workspace(spark, data_dir)
    daily_table = stored_by_own_names(workspace, "binary_records")
    monthly_table = workspace.warehouse.create_table(
        record_table("monthly", **TWO_NAMED_LEVELS)
    )
    sites = ("plant", "fleet")
    monthly_table.declare(
        named_partition("march"), *(named_partition(site, SUB) for site in sites)
    )
    for site in sites:
        save_records(
            read_records(daily_table, sub_parts=[site]), monthly_table, "march", site
        )
    return read_records(monthly_table, with_names=True).select(
        "pri_part",
        "sub_part",
        F.hex(PAYLOAD).alias("payload_hex"),
        F.octet_length(PAYLOAD).cast("bigint").alias("n_bytes"),
    )


RECORDS_REPLACED_AND_APPENDED_SQL = """
SELECT pri_part, sub_part, hex(payload) AS payload_hex FROM binary_records
WHERE NOT (pri_part = 'p_20250308' AND sub_part = 'plant')
UNION ALL SELECT 'p_20250308', 'plant', hex(payload) FROM binary_records WHERE sub_part = 'home'
UNION ALL SELECT 'p_20250309', 'fleet', hex(payload) FROM binary_records WHERE sub_part = 'default'
"""


def records_replaced_and_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one partition of a record table and append to another."""
    workspace = Workspace(spark, data_dir)
    table = stored_by_own_names(workspace, "binary_records")
    day_partitions = map(named_partition, ["p_20250308", "p_20250309"])
    site_partitions = (named_partition(site, SUB) for site in ("plant", "fleet"))
    table.declare(*day_partitions, *site_partitions, if_missing=True)

    def read_payloads(site: str) -> DataFrame:
        return workspace.records().filter(F.col("sub_part") == site).select(PAYLOAD)

    save_records(read_payloads("home"), table, "p_20250308", "plant")
    save_records(
        read_payloads("default"), table, "p_20250309", "fleet", overwrite=False
    )
    return _read_payload_hex(table)


def decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode device readings into a typed table, and quarantine the corrupt records."""
    workspace = Workspace(spark, data_dir)
    columns = columns_of(record_schema(DEVICE_READING_FIELDS))
    typed_table = workspace.warehouse.create_table(
        TableDescription("readings", columns, **TWO_NAMED_LEVELS)
    )
    quarantine = workspace.warehouse.create_table(
        record_table("quarantine", **TWO_NAMED_LEVELS)
    )
    records_to_typed(
        workspace.records(), DEVICE_READING_FIELDS, typed_table, quarantine
    )

    valid_df = read_frame(typed_table, with_names=True).withColumn(
        "is_good", F.lit(True)
    )
    quarantined_df = read_records(quarantine, with_names=True).withColumn(
        "is_good", F.lit(False)
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        *(
            "pri_part",
            "sub_part",
            "is_good",
            "device_id",
            "time_ms",
            "metric",
            "reading",
        ),
        F.octet_length("blob").cast("bigint").alias("blob_bytes"),
        F.hex(PAYLOAD).alias("bad_hex"),
    )


def serialized_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the activity log into a record table partitioned by load date."""
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.create_table(
        record_table("serialized", **ONE_NAMED_LEVEL)
    )
    activity_df = workspace.source("activity_log").withColumns(
        {
            "hundredths": (F.col("amount") * 100).cast("bigint"),
            "pri_part": day_name_of(F.col("loaded_at")),
        }
    )
    typed_to_records(activity_df, ACTIVITY_RECORD_FIELDS, table)
    return _read_payload_hex(table)
