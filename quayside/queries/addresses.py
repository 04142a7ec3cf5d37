"""Queries that write and read data using only a folder or table address."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.partitions import SUB, named_partition
from quayside.functions.delimited import split_fields
from quayside.operators.conversion import lines_to_text_files
from quayside.parallel import run_concurrently
from quayside.queries.layouts import stored_by_own_names
from quayside.queries.workspace import Workspace, union_with_labels
from quayside.sources import addresses
from quayside.sources.records import PAYLOAD
from quayside.sources.rows import FIELDS, LINE, row_table


def _round_trip_by_address(
    workspace: Workspace,
    df: DataFrame,
    is_first_batch: Column,
    store: Callable,
    load: Callable,
) -> DataFrame:
    """Write all rows, overwrite with the first batch, append the rest, and read back the result."""
    workspace.warehouse.create_database()
    targets = {
        "folder": f"{workspace.path}/saved",
        "table": f"{workspace.warehouse.database}.saved",
    }

    def save_and_load(address: str) -> DataFrame:
        store(df, address)
        store(df.filter(is_first_batch), address)
        store(df.filter(~is_first_batch), address, overwrite=False)
        return load(workspace.spark, address)

    loaded_dfs = run_concurrently(
        workspace.spark,
        (partial(save_and_load, address) for address in targets.values()),
    )
    return union_with_labels("address_kind", dict(zip(targets, loaded_dfs)))


ROWS_BY_ADDRESS_SQL = """
SELECT unnest(['folder', 'table']) AS address_kind, string_split(line, chr(1)) AS field_values
FROM row_lines
"""


def rows_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip delimited rows through a folder and a table, preserving special characters."""
    workspace = Workspace(spark, data_dir)
    df = workspace.source("row_lines").withColumn(FIELDS, split_fields(LINE))
    is_mobile = F.col("sub_part") == "mobile"
    return _round_trip_by_address(
        workspace, df, is_mobile, addresses.store_rows, addresses.load_rows
    )


FRAME_BY_ADDRESS_SQL = """
SELECT unnest(['folder', 'table']) AS address_kind, * FROM account_snapshots
"""


def frame_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip a typed DataFrame through a folder and a table, preserving its schema."""
    workspace = Workspace(spark, data_dir)
    df = workspace.source("account_snapshots")
    is_latest = F.col("pri_part") == "p_20250314"
    return _round_trip_by_address(
        workspace, df, is_latest, addresses.store_frame, addresses.load_frame
    )


RECORDS_BY_ADDRESS_SQL = """
SELECT unnest(['folder', 'table']) AS address_kind, hex(payload) AS payload_hex FROM binary_records
"""


def records_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip serialized records through a folder and a table, byte for byte."""
    workspace = Workspace(spark, data_dir)
    records_df = workspace.source("binary_records")
    is_plant = F.col("sub_part") == "plant"
    loaded_df = _round_trip_by_address(
        workspace, records_df, is_plant, addresses.store_records, addresses.load_records
    )
    return loaded_df.select("address_kind", F.hex(PAYLOAD).alias("payload_hex"))


ROWS_OF_ADDRESSED_PARTITIONS_SQL = """
WITH lines AS (SELECT *, string_split(line, chr(1)) AS field_values FROM row_lines)
SELECT 'two_days' AS request, field_values FROM lines
WHERE pri_part IN ('p_20250305', 'p_20250308') AND sub_part = 'mobile'
UNION ALL SELECT 'one_channel', field_values FROM lines WHERE sub_part = 'tv'
UNION ALL SELECT 'odd_name', field_values FROM lines WHERE pri_part = 'redo:07,08/v=2'
"""


def rows_of_addressed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the row table partitions named in each address, pruning all others."""
    table = stored_by_own_names(Workspace(spark, data_dir), "row_lines")
    requests = {
        "two_days": f"{table}/p_20250305,p_20250308/mobile",
        "one_channel": f"{table}/*/tv",
        "odd_name": f"{table}/{quote('redo:07,08/v=2', safe='')}",
    }
    loaded_dfs = {
        label: addresses.load_rows(spark, address)
        for label, address in requests.items()
    }
    return union_with_labels("request", loaded_dfs)


PARTITIONS_SAVED_BY_ADDRESS_SQL = """
SELECT * FROM account_snapshots WHERE NOT (pri_part = 'p_20250314' AND sub_part = 'business')
UNION ALL
SELECT * REPLACE ('p_20250314' AS pri_part, 'business' AS sub_part) FROM account_snapshots
WHERE pri_part = 'p_20250308' AND sub_part IN ('business', 'trial')
"""


def partitions_saved_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a partition from an earlier snapshot and append another to it, using addresses."""
    table = stored_by_own_names(Workspace(spark, data_dir), "account_snapshots")
    table.declare(
        named_partition("p_20250314"), named_partition("business", SUB), if_missing=True
    )
    for subpartition, overwrite in (("business", True), ("trial", False)):
        snapshot_df = addresses.load_frame(spark, f"{table}/p_20250308/{subpartition}")
        addresses.store_frame(
            snapshot_df, f"{table}/p_20250314/business", overwrite=overwrite
        )
    return addresses.load_frame(spark, str(table), with_names=True)


LINES_THROUGH_TEXT_FILES_SQL = r"""
SELECT if(regexp_matches(line, '^\x{FEFF}|[\n\r]'), 'quarantined', 'exported') AS status, line
FROM row_lines
"""


def lines_through_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a row table as plain text files, quarantining lines that the format would corrupt."""
    workspace = Workspace(spark, data_dir)
    export_path = f"{workspace.path}/exported"
    quarantine = workspace.warehouse.create_table(
        row_table("quarantine", compressed=True)
    )
    lines_to_text_files(workspace.lines(), export_path, quarantine)
    outputs = {"exported": export_path, "quarantined": str(quarantine)}
    return union_with_labels(
        "status",
        {
            status: addresses.load_lines(spark, address)
            for status, address in outputs.items()
        },
    )
