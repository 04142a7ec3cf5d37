"""Reconciliation and consumer lag reports for message buses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.catalog.partitions import RANGE, range_partition
from quayside.plans.bounded import collect_metadata
from quayside.plans.routing import route_to_partitions


def reconcile_mirrors(attribute_df: DataFrame, batched_df: DataFrame) -> DataFrame:
    """Return a topic's message IDs that are missing from one bus or have different sets of bodies.

    Each row has the ``finding``, the offset count on each bus and the earliest timestamp. The
    batched bus may redeliver an offset and is deduplicated; the attribute bus stores each once.
    Bodies are hashed with SHA-256 before the shuffle and every step uses partial aggregation, so
    even a constantly resent ID costs only one row per task.
    """

    def hash_bodies(df: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2("body", 256)).alias("digest")
        return df.filter(F.isnotnull("msg_id")).select("msg_id", "seq", "ts", digest)

    union_df = hash_bodies(attribute_df).withColumn("is_batched", F.lit(False))
    union_df = union_df.unionByName(
        hash_bodies(batched_df).distinct().withColumn("is_batched", F.lit(True))
    )
    body_counts_df = union_df.groupBy("msg_id", "digest").agg(
        F.count_if(~F.col("is_batched")).alias("n_attribute"),
        F.count_if("is_batched").alias("n_batched"),
        F.min("ts").alias("first_ts"),
    )
    finding = (
        F.when(F.sum("n_batched") == 0, "only_attribute")
        .when(F.sum("n_attribute") == 0, "only_batched")
        .when(F.min(F.least("n_attribute", "n_batched")) == 0, "body_differs")
    )
    findings_df = body_counts_df.groupBy("msg_id").agg(
        finding.alias("finding"),
        F.sum("n_attribute").alias("n_attribute"),
        F.sum("n_batched").alias("n_batched"),
        F.min("first_ts").alias("first_ts"),
    )
    return findings_df.filter(F.isnotnull("finding"))


def compute_consumer_lag(messages_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the count, total bytes and earliest timestamp of unread messages per consumer group.

    A group has consumed everything up to and including ``read_until``. A group with no committed
    position starts at ``joined_at`` if it reads from the latest offset, and otherwise at the
    beginning of its topic.

    The groups' positions define time buckets. Messages are aggregated by topic and bucket in a
    single pass, and only that small result is joined to the groups.
    """
    position = F.coalesce(
        F.timestamp_add("MICROSECOND", F.lit(1), "read_until"),
        F.when(F.coalesce("from_max", F.lit(True)), F.col("joined_at")),
    )
    positions_df = groups_df.select(
        "group_name", "topic", position.alias("unread_from")
    )
    bounds_df = positions_df.select(F.col("unread_from").cast("string")).dropna()
    buckets = [
        range_partition(ts, ts)
        for (ts,) in collect_metadata(bounds_df, "consumer groups")
    ]
    totals_df = (
        route_to_partitions(messages_df, "ts", RANGE, buckets, into="span")
        .groupBy(F.col("topic").alias("span_topic"), "span")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.octet_length("body")).alias("bytes"),
            F.min("ts").alias("first_ts"),
        )
    )
    is_unread = F.isnull("unread_from") | (F.col("first_ts") >= F.col("unread_from"))
    return (
        positions_df.join(
            totals_df, (F.col("topic") == F.col("span_topic")) & is_unread, "left"
        )
        .groupBy("group_name", "topic")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_unread"),
            F.zeroifnull(F.sum("bytes")).alias("unread_bytes"),
            F.min("first_ts").alias("oldest_unread_ts"),
        )
    )
