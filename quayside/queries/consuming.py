"""Queries that consume topics as text and byte streams, with filters and included attributes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.parallel import run_concurrently
from quayside.plans.bounded import create_metadata_df
from quayside.queries.workspace import Workspace, union_with_labels
from quayside.streaming.config import AttributeReceiver, BatchedReceiver
from quayside.streaming.groups import load_receiver_configs
from quayside.streaming.receiving import Subscription


def _receiver_from_earliest(group: str, topic: str, **options) -> AttributeReceiver:
    return AttributeReceiver(group, topic, from_max=False, **options)


def _texts(
    workspace: Workspace, receiver: AttributeReceiver, *extra_columns: str
) -> Subscription:
    return (
        workspace.bus_of(receiver)
        .text_stream(receiver)
        .select("seq", *extra_columns, "body")
    )


def _receive(workspace: Workspace, subscription: Subscription) -> DataFrame:
    delivery = workspace.delivery(subscription, "group")
    delivery.run_available()
    return delivery.delivered()


def _receive_all(
    workspace: Workspace,
    label_column: str,
    subscriptions: Mapping[object, Subscription],
    runs: int = 1,
) -> DataFrame:
    """Run consumer groups concurrently and union their messages, labeled by subscription key."""
    deliveries = {
        key: workspace.delivery(subscription, str(key))
        for key, subscription in subscriptions.items()
    }
    for _run in range(runs):
        run_concurrently(
            workspace.spark,
            (delivery.run_available for delivery in deliveries.values()),
        )
    return union_with_labels(
        label_column,
        {key: delivery.delivered() for key, delivery in deliveries.items()},
    )


TOPIC_AS_TEXT_SQL = """
SELECT seq, try(decode(body)) AS body FROM bus_messages WHERE topic = 'ops_text'
"""


def topic_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all messages in a topic as text. Invalid UTF-8 bodies are returned as null."""
    workspace = Workspace(spark, data_dir)
    return _receive(
        workspace, _texts(workspace, _receiver_from_earliest("reader", "ops_text"))
    )


BATCHED_TEXT_SQL = """
SELECT unnest([5, 2]) AS batch_count, seq, try(decode(body)) AS body
FROM batch_messages WHERE topic = 'notice'
"""


def batched_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a topic with micro-batch limits of five fetches (the default) and two fetches.

    The fetch size is a tenth of the log, but each fetch reads at least one whole file.
    """
    workspace = Workspace(spark, data_dir)
    default_receiver = BatchedReceiver("usual", "notice", from_max=False)
    bus = workspace.bus_of(default_receiver)
    default_receiver = replace(
        default_receiver, fetch_bytes=bus.log.stored_bytes() // 10 + 1
    )
    streams = {
        receiver.batch_count: bus.text_stream(receiver).select("seq", "body")
        for receiver in (
            default_receiver,
            replace(default_receiver, group="cautious", batch_count=2),
        )
    }
    return _receive_all(workspace, "batch_count", streams)


BYTES_BY_PARALLEL_RECEIVERS_SQL = """
SELECT unnest([1, 4]) AS num_receivers, seq, hex(body) AS body_hex
FROM bus_messages WHERE topic = 'sensor_raw'
"""


def bytes_by_parallel_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a topic as bytes with one and four receivers; each group gets every message once."""
    workspace = Workspace(spark, data_dir)
    streams = {}
    for num_receivers in (1, 4):
        config = _receiver_from_earliest(f"with_{num_receivers}", "sensor_raw")
        messages = workspace.bus_of(config).byte_stream(config, num_receivers)
        streams[num_receivers] = messages.select("seq", "body")
    received_df = _receive_all(workspace, "num_receivers", streams)
    return received_df.select("num_receivers", "seq", F.hex("body").alias("body_hex"))


TEXT_OF_SOME_AREAS_SQL = """
SELECT seq, try(decode(body)) AS body FROM bus_messages
WHERE topic = 'app_log'
  AND [piece FOR piece IN string_split(attrs, '&') IF starts_with(piece, 'area=')][1]
      IN ('area=north', 'area=isles', 'area=远山')
"""


def text_of_some_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume only messages whose ``area`` attribute matches one of three values."""
    workspace = Workspace(spark, data_dir)
    receiver = _receiver_from_earliest("regional", "app_log").with_filter(
        "area", ["north", "isles", "远山"]
    )
    return _receive(workspace, _texts(workspace, receiver))


LAST_FILTER_WINS_SQL = """
SELECT 'inames_last' AS group_name, seq, try(decode(body)) AS body FROM bus_messages
WHERE topic = 'app_log' AND iname IN ('gate_login', 'gate_cart')
UNION ALL
SELECT 'tids_last', seq, try(decode(body)) FROM bus_messages
WHERE topic = 'app_log' AND tid = 'app_search'
"""


def last_filter_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set tid and interface filters in opposite orders on two groups; only the last one applies."""
    workspace = Workspace(spark, data_dir)
    tids = ["app_search"]
    inames = ["gate_login", "gate_cart"]
    inames_last, tids_last = (
        _receiver_from_earliest(group, "app_log", filter_at_source=True)
        for group in ("inames_last", "tids_last")
    )
    receivers = (
        inames_last.with_tids(tids).with_inames(inames),
        tids_last.with_inames(inames).with_tids(tids),
    )
    return _receive_all(
        workspace,
        "group_name",
        {receiver.group: _texts(workspace, receiver) for receiver in receivers},
    )


FILTERED_AT_EITHER_END_SQL = """
SELECT unnest([false, true]) AS filter_on_remote, seq, try(decode(body)) AS body
FROM bus_messages WHERE topic = 'pay_log' AND tid IN ('pay_refund', 'pay_topup')
"""


def filtered_at_either_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a tid filter at the receiver and at the source; both return the same messages."""
    workspace = Workspace(spark, data_dir)
    local = _receiver_from_earliest("local", "pay_log").with_tids(
        ["pay_refund", "pay_topup", "pay_refund"]
    )
    remote = replace(local, group="remote", filter_at_source=True)
    streams = {
        receiver.filter_at_source: _texts(workspace, receiver)
        for receiver in (local, remote)
    }
    return _receive_all(workspace, "filter_on_remote", streams)


TEXT_WITH_VERSION_SQL = """
SELECT seq,
       [piece[5:] FOR piece IN string_split(attrs, '&') IF starts_with(piece, 'ver=')][1] AS attr,
       try(decode(body)) AS body
FROM bus_messages WHERE topic = 'ops_text'
"""


def text_with_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all messages in a topic, including the ``ver`` attribute where present."""
    workspace = Workspace(spark, data_dir)
    receiver = _receiver_from_earliest("versions", "ops_text").with_included("ver")
    return _receive(workspace, _texts(workspace, receiver, "attr"))


LAST_INCLUSION_WINS_SQL = """
SELECT unnest(['iname_wins', 'tid_stays', 'neither']) AS group_name, seq,
       unnest([iname, tid, NULL]) AS attr, try(decode(body)) AS body
FROM bus_messages WHERE topic = 'pay_log'
"""


def last_inclusion_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toggle tid and interface name inclusion on three groups; passing ``False`` is a no-op."""
    workspace = Workspace(spark, data_dir)
    iname_receiver, tid_receiver, no_attr_receiver = (
        _receiver_from_earliest(group, "pay_log")
        for group in ("iname_wins", "tid_stays", "neither")
    )
    receivers = (
        iname_receiver.with_tid_included().with_iname_included(),
        tid_receiver.with_tid_included()
        .with_iname_included(False)
        .with_tid_included(False),
        no_attr_receiver.with_tid_included(False).with_iname_included(False),
    )
    streams = {
        receiver.group: _texts(workspace, receiver, "attr") for receiver in receivers
    }
    return _receive_all(workspace, "group_name", streams)


CONFIGURED_GROUP_DELIVERIES_SQL = """
WITH offered AS (
    SELECT group_name, seq, body, filter_key, filter_values, from_max,
           max(seq) FILTER (ts < joined_at) OVER (PARTITION BY group_name) AS last_before_joining,
           [CASE key WHEN 'tid' THEN tid WHEN 'iname' THEN iname
                 ELSE [piece[length(key) + 2:] FOR piece IN string_split(attrs, '&')
                       IF starts_with(piece, key || '=')][1] END
            FOR key IN [filter_key, include_key]] AS attributes
    FROM receiver_configs JOIN bus_messages USING (topic)
)
SELECT group_name, seq, attributes[2] AS attr, octet_length(body) AS n_bytes
FROM offered
WHERE (from_max IS FALSE OR last_before_joining IS NULL OR seq > last_before_joining)
  AND (filter_key IS NULL OR filter_values IS NULL OR list_contains(filter_values, attributes[1]))
"""


def configured_group_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured consumer group twice; the second run redelivers no messages."""
    workspace = Workspace(spark, data_dir)
    n_bytes = F.octet_length("body").cast("bigint").alias("n_bytes")
    streams = {
        receiver.group: workspace.bus_of(receiver)
        .byte_stream(receiver)
        .select("seq", "attr", n_bytes)
        for receiver in load_receiver_configs(workspace.source("receiver_configs"))
    }
    if not streams:
        schema = "group_name string, seq bigint, attr string, n_bytes bigint"
        return create_metadata_df(spark, [], schema)
    return _receive_all(workspace, "group_name", streams, runs=2)
