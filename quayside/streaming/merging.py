"""Merge the same topic from multiple buses into one deduplicated table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.catalog.description import BY_NAME, TableDescription, columns_of
from quayside.catalog.table import Table
from quayside.functions.times import day_name_of
from quayside.operators.upsert import upsert
from quayside.streaming.jobs import StreamJob
from quayside.streaming.receiving import Subscription


def build_merged_table_description(name: str) -> TableDescription:
    """Describe a table holding the earliest copy of each message, partitioned by arrival date.

    Messages with and without an ID go to separate subpartitions. This keeps each file's key range
    narrow, so a micro-batch can skip files from earlier days when checking for duplicates.
    """
    columns = columns_of(
        "bus string, seq bigint, msg_id bigint, ts timestamp_ntz, body binary, "
        "identity bigint COMMENT 'msg_id, or seq for a message without one', "
        "identity_scope string COMMENT 'empty for a msg_id; for a seq, its bus'"
    )
    partition_levels = {"primary": BY_NAME, "sub": BY_NAME}
    return TableDescription(
        name, columns, compressed=True, tracks_loads=True, **partition_levels
    )


def merge_buses(buses: Mapping[str, Subscription], table: Table) -> StreamJob:
    """Deduplicate by ``msg_id``, keeping the earliest and breaking ties by bus name, then offset.

    Duplicates are matched against the target table rather than windowed state, so they can arrive
    in any order and with any delay. Messages without an ID are deduplicated by bus and offset.
    Each bus is checkpointed independently.
    """
    keyed_buses = (
        bus.transform(partial(_with_dedup_keys, bus=name))
        for name, bus in buses.items()
    )
    streams = tuple(stream for bus in keyed_buses for stream in bus.readings)

    def upsert_batch(batch_df: DataFrame, _batch_id: str) -> None:
        upsert(
            batch_df,
            table,
            ["identity", "identity_scope"],
            ["ts", "bus", "seq"],
            keep="least",
        )

    return StreamJob(
        Subscription(streams, max(bus.receivers for bus in buses.values())),
        upsert_batch,
    )


def _with_dedup_keys(messages: DataFrame, bus: str) -> DataFrame:
    return messages.select(
        F.lit(bus).alias("bus"),
        "seq",
        "msg_id",
        "ts",
        "body",
        F.coalesce("msg_id", "seq").alias("identity"),
        F.when(F.isnull("msg_id"), bus).otherwise("").alias("identity_scope"),
        day_name_of(F.col("ts")).alias("pri_part"),
        F.when(F.isnull("msg_id"), "without_id").otherwise("with_id").alias("sub_part"),
    )
