"""Incrementally maintain a table of hourly message counts and volumes from a stream.

The table itself holds the aggregation state. A watermark would drop late messages, and without one
Spark's state store would grow unbounded. Here a message updates its hour however late it arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.catalog.description import BY_NAME, TableDescription, columns_of
from quayside.catalog.table import Table
from quayside.functions.times import day_name_of, hour_start
from quayside.scratch import cached
from quayside.sources.folders import write_folders
from quayside.sources.frames import assign_partitions, read_frame
from quayside.sources.names import declare_names
from quayside.streaming.jobs import StreamJob
from quayside.streaming.receiving import Subscription

KEY_COLUMNS = ("topic", "tid", "hour_start")
METRIC_COLUMNS = ("n_messages", "n_bytes", "n_late")
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)


def build_traffic_table_description(name: str) -> TableDescription:
    """Describe a table with one row per topic, tid and hour, partitioned by day."""
    columns = columns_of(
        "topic string, tid string, hour_start timestamp_ntz, "
        "n_messages bigint, n_bytes bigint, n_late bigint, "
        "last_batch string COMMENT 'the latest micro-batch that the totals include'"
    )
    return TableDescription(name, columns, compressed=True, primary=BY_NAME)


def track_hourly_traffic(subscription: Subscription, table: Table) -> StreamJob:
    """Build a job that aggregates a byte stream hourly by send time, falling back to storage time."""
    metrics = subscription.select(
        "topic",
        "tid",
        hour_start(F.coalesce("sent_at", "ts")).alias("hour_start"),
        F.octet_length("body").alias("size"),
        (F.col("ts") > F.col("sent_at") + LATE_ARRIVAL_THRESHOLD).alias("is_late"),
    )
    return StreamJob(
        metrics, lambda batch_df, batch_id: _upsert_batch(batch_df, batch_id, table)
    )


def _upsert_batch(batch_df: DataFrame, batch_id: str, table: Table) -> None:
    hourly_df = batch_df.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_messages"),
        F.sum("size").alias("n_bytes"),
        F.count_if("is_late").alias("n_late"),
    )
    with cached(
        hourly_df.withColumn("pri_part", day_name_of(F.col("hour_start")))
    ) as updates_df:
        days = [
            partition.name for partition in declare_names(updates_df, table).partitions
        ]
        existing_df = read_frame(table, days, with_names=True)
        # Rows of other topics keep their last_batch, as their own stream may still replay that batch.
        last_batch = F.when(F.bool_or(F.isnull("last_batch")), batch_id).otherwise(
            F.max("last_batch")
        )
        # With only 24 rows per tid per day, one shuffle by day serves both the aggregation and the write.
        merged_df = (
            existing_df.unionByName(updates_df, allowMissingColumns=True)
            .repartition("pri_part")
            .groupBy(*KEY_COLUMNS, "pri_part")
            .agg(
                *(_accumulate_total(metric, batch_id) for metric in METRIC_COLUMNS),
                last_batch.alias("last_batch"),
            )
        )
        write_folders(assign_partitions(merged_df, table), table)


def _accumulate_total(metric: str, batch_id: str) -> Column:
    """Add the batch's value to the stored total, unless an earlier attempt already applied it."""
    applied_total = F.sum(F.when(F.col("last_batch") == batch_id, F.col(metric)))
    return F.coalesce(applied_total, F.sum(metric)).alias(metric)
