"""Publishing tables and streams to the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quayside.catalog.table import Table
from quayside.errors import SendRefused
from quayside.functions.delimited import DEFAULT_DELIMITER, field_at
from quayside.functions.parsing import IDENTIFIER_PATTERN, parse_strictly
from quayside.functions.text import mend_utf8
from quayside.operators.snapshots import publish_snapshot_changes
from quayside.parallel import run_concurrently
from quayside.plans.lookup import Lookup
from quayside.queries.layouts import stored_by_own_names
from quayside.queries.workspace import JobRunner, Workspace, run_to_end
from quayside.sources.frames import read_frame
from quayside.sources.records import PAYLOAD
from quayside.sources.rows import LINE
from quayside.streaming.config import AttributeReceiver, BatchedReceiver, Sender, Topics
from quayside.streaming.logs import Topic
from quayside.streaming.receiving import ConsumerGroups
from quayside.streaming.relays import (
    make_lookup_enricher,
    load_routes,
    fan_out,
    relay_text,
)
from quayside.streaming.sending import Publisher

_MAX_BODY_BYTES = 4096


def _read_published_text(topic: Topic) -> DataFrame:
    return topic.read().select("bid", "tid", F.col("body").cast("string"))


def _read_published_hex(topic: Topic) -> DataFrame:
    return topic.read().select("bid", "tid", F.hex("body").alias("body_hex"))


SENT_LINES_SQL = """
SELECT 'b_export' AS bid, 'log_line' AS tid, line AS body, strlen(line) AS n_bytes FROM row_lines
"""


def sent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each line of a row table as a text message, in two disjoint batches."""
    workspace = Workspace(spark, data_dir)
    publisher = Publisher(workspace.topic("exported"), Sender("b_export", "log_line"))
    lines_df = workspace.lines()
    is_mobile = F.col("sub_part") == "mobile"
    publisher.send_text(lines_df.filter(is_mobile).select(LINE))
    publisher.send_text(lines_df.filter(~is_mobile).select(LINE))
    n_bytes = F.octet_length("body").cast("bigint")
    return _read_published_text(publisher.topic).withColumn("n_bytes", n_bytes)


SENT_RECORDS_SQL = """
SELECT 'b_export' AS bid, if(sub_part = 'plant', 'plant_reading', 'other_reading') AS tid,
       hex(payload) AS body_hex
FROM binary_records
"""


def sent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a record table's payloads unchanged, using a separate tid for plant records."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("exported")
    records_df = workspace.records()
    is_plant = F.col("sub_part") == "plant"
    for tid, condition in (("plant_reading", is_plant), ("other_reading", ~is_plant)):
        Publisher(topic, Sender("b_export", tid)).send_bytes(
            records_df.filter(condition).select(PAYLOAD)
        )
    return _read_published_hex(topic)


SENT_ACCOUNT_CHANGES_SQL = """
WITH states AS (
    SELECT account_id,
           list_sort(list(DISTINCT (tier, balance)) FILTER (pri_part = 'p_20250308')) AS old,
           list_sort(list(DISTINCT (tier, balance)) FILTER (pri_part = 'p_20250314')) AS new
    FROM account_snapshots GROUP BY account_id
)
SELECT 'b_accounts' AS bid, 'account_change' AS tid,
       account_id || chr(1) || CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                                    ELSE 'changed' END AS body
FROM states WHERE old IS DISTINCT FROM new
"""


def sent_account_changes(
    spark: SparkSession, data_dir: str, old: str = "p_20250308", new: str = "p_20250314"
) -> DataFrame:
    """Publish account additions, removals and tier or balance changes between two snapshots."""
    workspace = Workspace(spark, data_dir)
    snapshot_table = stored_by_own_names(workspace, "account_snapshots")
    publisher = Publisher(
        workspace.topic("accounts"), Sender("b_accounts", "account_change")
    )
    publish_snapshot_changes(
        snapshot_table, old, new, "account_id", ["tier", "balance"], publisher
    )
    return _read_published_text(publisher.topic)


RELAYED_TEXT_SQL = """
SELECT 'b_relay' AS bid, 'app_feed' AS tid, text AS body
FROM (SELECT tid || chr(1) || try(decode(body)) AS text FROM bus_messages
      WHERE topic = 'app_log' AND tid IN ('app_open', 'app_view', 'app_share'))
WHERE text IS NOT NULL
"""


def relayed_text(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Relay three tids via one sender across a restart, prefixing bodies with their source tid."""
    workspace = Workspace(spark, data_dir)
    receiver = AttributeReceiver(
        "relay", "app_log", from_max=False, filter_at_source=True
    )
    receiver = receiver.with_tids(
        ["app_open", "app_view", "app_share"]
    ).with_tid_included()
    bus = workspace.bus_of(receiver)
    publisher = Publisher(workspace.topic("feed"), Sender("b_relay", "app_feed"))
    quarantine = workspace.rejects("undecodable")

    def prepend_tid(df: DataFrame) -> DataFrame:
        return df.withColumn("body", F.concat_ws(DEFAULT_DELIMITER, "attr", "body"))

    run(
        lambda: relay_text(
            bus.text_stream(receiver), prepend_tid, publisher, quarantine
        )
    )
    return _read_published_text(publisher.topic)


BRIDGED_BYTES_SQL = """
SELECT 'b_relay' AS bid, 'blob_in' AS tid, hex(body) AS body_hex
FROM batch_messages WHERE topic = 'blob_feed'
"""


def bridged_bytes(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Copy a topic unchanged from the batched bus to the attribute bus, across a restart."""
    workspace = Workspace(spark, data_dir)
    receiver = BatchedReceiver("bridge", "blob_feed", from_max=False)
    bus = workspace.bus_of(receiver)
    publisher = Publisher(workspace.topic("blobs"), Sender("b_relay", "blob_in"))
    run(lambda: publisher.bytes_job(bus.byte_stream(receiver)))
    return _read_published_hex(publisher.topic)


SENT_AND_DEAD_LETTERS_SQL = f"""
SELECT if(octet_length(body) > {_MAX_BODY_BYTES}, 'dead', 'sent') AS outcome,
       CASE WHEN outcome = 'dead' THEN seq END AS source_seq, hex(body) AS body_hex
FROM bus_messages WHERE topic = 'ops_text'
"""


def _copy_with_dead_letters(
    workspace: Workspace, run: JobRunner
) -> tuple[Topic, Table]:
    """Copy messages to a topic with a body size limit; return it and the dead-letter table."""
    receiver = AttributeReceiver("copier", "ops_text", from_max=False)
    bus = workspace.bus_of(receiver)
    topic = workspace.topic("copy", _MAX_BODY_BYTES)
    dead_letters = workspace.rejects("dead_letters")
    sender = Sender("b_relay", "ops_copy", exit_on_exception=False)
    publisher = Publisher(topic, sender, dead_letters)
    run(lambda: publisher.bytes_job(bus.byte_stream(receiver)))
    return topic, dead_letters


def sent_and_dead_letters(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Copy a topic, routing messages over the target's size limit to a dead-letter table."""
    topic, dead_letters = _copy_with_dead_letters(Workspace(spark, data_dir), run)
    sent_df = topic.read().select(F.lit("sent").alias("outcome"), "body")
    dead_letter_df = read_frame(dead_letters).select(
        F.lit("dead").alias("outcome"), "seq", "body"
    )
    return sent_df.unionByName(dead_letter_df, allowMissingColumns=True).select(
        "outcome", F.col("seq").alias("source_seq"), F.hex("body").alias("body_hex")
    )


RESENT_DEAD_LETTERS_SQL = f"""
SELECT 'b_relay' AS bid, if(octet_length(body) > {_MAX_BODY_BYTES}, 'ops_resent', 'ops_copy') AS tid,
       hex(body) AS body_hex
FROM bus_messages WHERE topic = 'ops_text'
"""


def resent_dead_letters(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Resend dead letters after removing the topic's size limit; a second attempt is a no-op."""
    workspace = Workspace(spark, data_dir)
    limited_topic, dead_letters = _copy_with_dead_letters(workspace, run)
    publisher = Publisher(
        workspace.topic(limited_topic.name), Sender("b_relay", "ops_resent")
    )
    for _attempt in range(2):
        publisher.resend(dead_letters)
    return _read_published_hex(publisher.topic)


SENT_AFTER_FAILURE_SQL = f"""
SELECT 'b_relay' AS bid, 'sensor_copy' AS tid, hex(body) AS body_hex,
       max(octet_length(body)) OVER () > {_MAX_BODY_BYTES} AS first_run_failed
FROM bus_messages WHERE topic = 'sensor_raw'
"""


def sent_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a copy on an oversized message, then resume its consumer group with no size limit."""
    workspace = Workspace(spark, data_dir)
    receiver = AttributeReceiver("copier", "sensor_raw", from_max=False)

    def copy_to(topic: Topic) -> None:
        publisher = Publisher(topic, Sender("b_relay", "sensor_copy"))
        publisher.bytes_job(
            workspace.bus_of(receiver).byte_stream(receiver)
        ).run_available()

    first_run_failed = False
    try:
        copy_to(workspace.topic("copy", _MAX_BODY_BYTES))
    except SendRefused:
        first_run_failed = True
    unlimited_topic = workspace.topic("copy")
    copy_to(unlimited_topic)
    return _read_published_hex(unlimited_topic).withColumn(
        "first_run_failed", F.lit(first_run_failed)
    )


FANNED_OUT_SQL = """
SELECT sender_name, s.bid, s.tid, hex(body) AS body_hex
FROM sender_configs s JOIN bus_messages m ON m.topic = source_topic
WHERE s.bid IS NOT NULL AND s.tid IS NOT NULL
  AND (source_tids IS NULL OR list_contains(source_tids, m.tid))
"""


def fanned_out(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Fan out bus messages to all configured senders in one pass, across a restart."""
    workspace = Workspace(spark, data_dir)
    routes = load_routes(workspace.source("sender_configs"))
    receiver = AttributeReceiver("fan_out", Topics.ALL, from_max=False)
    bus = workspace.bus_of(receiver)
    target_topic = workspace.topic("forwarded")
    run(lambda: fan_out(bus.byte_stream(receiver), routes, target_topic))
    return target_topic.read().select(
        F.col("iname").alias("sender_name"),
        "bid",
        "tid",
        F.hex("body").alias("body_hex"),
    )


TEXT_WITH_ACCOUNT_TIER_SQL = r"""
WITH texts AS (
    SELECT try(decode(body)) AS text, string_split(text, chr(1))[3] AS account,
           CASE WHEN account SIMILAR TO '\d{1,18}' THEN account::BIGINT END AS account_id
    FROM bus_messages WHERE topic = 'app_log'
),
tiers AS (
    SELECT account_id, max(tier) AS tier FROM account_snapshots
    WHERE pri_part = 'p_20250314' GROUP BY account_id
)
SELECT 'b_relay' AS bid, 'app_tiered' AS tid, text || chr(1) || coalesce(tier, 'unknown') AS body
FROM texts LEFT JOIN tiers USING (account_id)
WHERE text IS NOT NULL
"""


def text_with_account_tier(
    spark: SparkSession,
    data_dir: str,
    snapshot: str = "p_20250314",
    run: JobRunner = run_to_end,
) -> DataFrame:
    """Relay log lines enriched with the account tier from one snapshot, across a restart."""
    workspace = Workspace(spark, data_dir)
    accounts_df = read_frame(
        stored_by_own_names(workspace, "account_snapshots"), [snapshot]
    )
    tier_lookup = Lookup(
        accounts_df.groupBy("account_id").agg(F.max("tier").alias("tier")), "account_id"
    )
    enrich_with_tier = make_lookup_enricher(
        tier_lookup,
        key=parse_strictly(field_at("body", 2), LongType(), IDENTIFIER_PATTERN),
        field=F.coalesce("tier", F.lit("unknown")),
    )

    receiver = AttributeReceiver("enricher", "app_log", from_max=False)
    bus = workspace.bus_of(receiver)
    publisher = Publisher(workspace.topic("tiered"), Sender("b_relay", "app_tiered"))
    quarantine = workspace.rejects("undecodable")
    run(
        lambda: relay_text(
            bus.text_stream(receiver), enrich_with_tier, publisher, quarantine
        )
    )
    return _read_published_text(publisher.topic)


def mended_text(
    spark: SparkSession, data_dir: str, run: JobRunner = run_to_end
) -> DataFrame:
    """Read a text topic as raw bytes, repair invalid UTF-8, and publish every message as text."""
    workspace = Workspace(spark, data_dir)
    receiver = AttributeReceiver("mender", "app_log", from_max=False)
    bus = workspace.bus_of(receiver)
    repaired_body = mend_utf8(F.col("body")).alias("body")
    publisher = Publisher(workspace.topic("mended"), Sender("b_relay", "app_mended"))
    run(
        lambda: publisher.text_job(
            bus.text_stream(receiver, decode=False).select(repaired_body)
        )
    )
    n_bytes = F.octet_length("body").cast("bigint")
    return _read_published_text(publisher.topic).withColumn("n_bytes", n_bytes)


def received_from_shared_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three concurrent producers on a topic while a consumer group reads, stops and resumes."""
    workspace = Workspace(spark, data_dir)
    relay_receiver = AttributeReceiver("relay", "ops_text", from_max=False)
    consumer_groups = ConsumerGroups(
        workspace.topic("shared"), f"{workspace.path}/progress/shared"
    )
    stream = consumer_groups.byte_stream(
        AttributeReceiver("reader", "shared", from_max=False)
    )
    delivery = workspace.delivery(stream.select("seq", "bid", "tid", "body"), "reader")

    def make_publisher(tid: str) -> Publisher:
        return Publisher(workspace.topic("shared"), Sender("b_shared", tid))

    producers = [
        lambda: make_publisher("log_line").send_text(workspace.lines().select(LINE)),
        lambda: make_publisher("reading").send_bytes(
            workspace.records().select(PAYLOAD)
        ),
        make_publisher("ops_copy")
        .bytes_job(workspace.bus_of(relay_receiver).byte_stream(relay_receiver))
        .run_available,
    ]
    consumer = delivery.start(every="200 milliseconds")
    try:
        run_concurrently(spark, producers)
        consumer.catch_up()
    finally:
        consumer.stop()
    delivery.run_available()
    return delivery.delivered().select(
        "seq", "bid", "tid", F.hex("body").alias("body_hex")
    )
