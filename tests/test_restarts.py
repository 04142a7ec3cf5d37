"""Test each sink's recovery from a crash after a batch is written but before Spark commits it."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import (
    BY_NAME,
    SUB,
    FolderDelivery,
    Publisher,
    Sender,
    StreamJob,
    Topic,
    Topics,
    errors,
    record_table,
    reject_table,
    row_table,
)
from quayside.functions.line_format import LineFormat
from quayside.operators.compaction import compact
from quayside.operators.upsert import compute_covering_ranges
from quayside.streaming.landing import land_lines, land_records, land_typed_rows
from quayside.streaming.merging import merge_buses, build_merged_table_description
from quayside.streaming.relays import Route, fan_out, relay_text
from quayside.streaming.traffic import (
    track_hourly_traffic,
    build_traffic_table_description,
)
from tests.events import EVENT_PARTITIONS, EVENT_SCHEMA, make_event_description
from tests.feeds import SINGLE_FILE_RECEIVER, Feed
from tests.helpers import (
    SimulatedCrash,
    to_multiset,
    crashing_at,
    list_table_data_files,
    read_stored_rows,
)
from tests.odd_tables import EDGE_CASE_NAMES

PARTITIONED_TABLE_OPTIONS = {"primary": BY_NAME, "sub": BY_NAME, "tracks_loads": True}
# Three message files; some bodies are deliberately malformed.
FILES = [
    [b"1|9|a", b"\xff"],
    [b"1|9|a", b"2||z", b"3|x|a", b"\xfe"],
    [b"too many bytes"],
]
BODIES = [body for file in FILES for body in file]
ASCII_BODIES = [body for body in BODIES if body.isascii()]


def crash_after_second_batch(job: StreamJob) -> None:
    processed_batch_ids = []

    def handle_then_crash(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if len(processed_batch_ids) == 2:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        StreamJob(job.subscription, handle_then_crash).run_available()


def run_with_crash_and_restart(job: StreamJob) -> None:
    crash_after_second_batch(job)
    job.run_available()


@pytest.fixture
def groups(feed):
    for file in FILES:
        feed.add(*file)
    return feed.groups


@pytest.fixture
def rejects(warehouse):
    return warehouse.create_table(reject_table("rejects"))


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, f"{tmp_path}/bus", "out")


def test_folder_delivery_is_idempotent(groups, tmp_path):
    delivery = FolderDelivery(
        groups.byte_stream(SINGLE_FILE_RECEIVER).select("body"), f"{tmp_path}/out"
    )
    run_with_crash_and_restart(delivery)
    assert to_multiset(delivery.delivered()) == to_multiset(BODIES)


def test_publishing_with_dead_letters_is_idempotent(groups, topic, rejects):
    topic.max_body_bytes = 4
    publisher = Publisher(topic, Sender("b", "t", exit_on_exception=False), rejects)
    run_with_crash_and_restart(
        publisher.bytes_job(groups.byte_stream(SINGLE_FILE_RECEIVER))
    )
    assert to_multiset(topic.read().select("body")) == to_multiset(
        [b"\xff", b"2||z", b"\xfe"]
    )
    assert read_stored_rows(rejects, "seq") == to_multiset([1, 3, 5, 7])


def test_relay_text_is_idempotent(groups, topic, rejects):
    def uppercase_body(df):
        return df.select(F.upper("body"))

    publisher = Publisher(topic, Sender("b", "t"))
    run_with_crash_and_restart(
        relay_text(
            groups.text_stream(SINGLE_FILE_RECEIVER), uppercase_body, publisher, rejects
        )
    )
    assert to_multiset(topic.read().select("body")) == to_multiset(
        map(bytes.upper, ASCII_BODIES)
    )
    assert read_stored_rows(rejects) == to_multiset(
        [("t", 2, "bad_utf8", b"\xff"), ("t", 6, "bad_utf8", b"\xfe")]
    )


def test_fan_out_is_idempotent(groups, topic):
    tids_by_route = {"all": None, "all_again": None, "none": [], "null": [None]}
    routes = [
        Route(name, "t", tids, Sender("b", "t")) for name, tids in tids_by_route.items()
    ]
    run_with_crash_and_restart(
        fan_out(groups.byte_stream(SINGLE_FILE_RECEIVER), routes, topic)
    )
    expected = [(name, body) for name in ("all", "all_again") for body in BODIES]
    assert to_multiset(topic.read().select("iname", "body")) == to_multiset(expected)


def test_land_lines_is_idempotent(groups, warehouse, rejects):
    table = warehouse.create_table(row_table("lines", **PARTITIONED_TABLE_OPTIONS))
    run_with_crash_and_restart(
        land_lines(groups.text_stream(SINGLE_FILE_RECEIVER), table, rejects)
    )
    assert read_stored_rows(table) == to_multiset(
        (body.decode(), "p_20250301", "t") for body in ASCII_BODIES
    )
    assert read_stored_rows(rejects, "seq") == to_multiset([2, 6])


def test_landing_declares_partition_for_every_topic_after_crash(feed, warehouse):
    table = warehouse.create_table(record_table("archive", **PARTITIONED_TABLE_OPTIONS))
    feed.add({"topic": "plain"})
    feed.add(*({"topic": name} for name in EDGE_CASE_NAMES))
    job = land_records(
        feed.groups.byte_stream(replace(SINGLE_FILE_RECEIVER, topic=Topics.ALL)), table
    )
    with crashing_at(table, "declare"):
        job.run_available()
    job.run_available()
    topics = to_multiset(["plain", *EDGE_CASE_NAMES])
    assert (
        read_stored_rows(table, "sub_part")
        == to_multiset(partition.name for partition in table.partitions(SUB))
        == topics
    )


def test_land_typed_rows_partitions_by_field_values_across_restart(
    groups, warehouse, rejects
):
    table = warehouse.create_table(make_event_description(tracks_loads=True))
    table.declare(*EVENT_PARTITIONS)
    line_format = LineFormat.of(StructType.fromDDL(EVENT_SCHEMA), "|")
    text_stream = groups.text_stream(SINGLE_FILE_RECEIVER)
    run_with_crash_and_restart(
        land_typed_rows(text_stream, line_format, table, rejects)
    )
    assert read_stored_rows(table, "id", "pri_part") == to_multiset(
        [(1, "early"), (1, "early"), (2, "default")]
    )
    assert read_stored_rows(rejects, "reason", "body") == to_multiset(
        [
            ("bad_utf8", b"\xff"),
            ("bad_utf8", b"\xfe"),
            ("bad_value", b"3|x|a"),
            ("field_count", b"too many bytes"),
        ]
    )


def test_compaction_between_crash_and_restart(groups, warehouse):
    table = warehouse.create_table(record_table("archive", **PARTITIONED_TABLE_OPTIONS))
    job = land_records(groups.byte_stream(SINGLE_FILE_RECEIVER), table)
    crash_after_second_batch(job)
    compact(table)
    job.run_available()
    compact(table)
    assert read_stored_rows(table, "payload") == to_multiset(BODIES)
    assert len(list_table_data_files(table)) == 2


@pytest.mark.parametrize("kind", ["landing", "merging"])
def test_partitions_listed_per_batch_do_not_grow_with_table(feed, warehouse, kind):
    for day in range(50):
        feed.add({"msg_id": day, "ts": datetime(2025, 3, 1) + timedelta(days=day)})
    stream = feed.groups.byte_stream(SINGLE_FILE_RECEIVER)
    partition_counts = []
    if kind == "landing":
        table = warehouse.create_table(
            record_table("archive", **PARTITIONED_TABLE_OPTIONS)
        )
        job = land_records(stream, table)
    else:
        table = warehouse.create_table(build_merged_table_description("merged"))
        job = merge_buses({"a": stream}, table)

    def list_and_count_folders(*args, list_folders=table.folders, **kwargs):
        folders = list_folders(*args, **kwargs)
        partition_counts[-1] += len(folders)
        return folders

    def handle_batch(batch_df, batch_id):
        partition_counts.append(0)
        job.handle(batch_df, batch_id)

    with mock.patch.object(table, "folders", list_and_count_folders):
        StreamJob(job.subscription, handle_batch).run_available()
    assert len(partition_counts) == 50 and max(partition_counts) <= 1


def test_landing_compacts_committed_loads(groups, warehouse):
    table = warehouse.create_table(record_table("archive", **PARTITIONED_TABLE_OPTIONS))
    run_with_crash_and_restart(
        land_records(groups.byte_stream(SINGLE_FILE_RECEIVER), table, compact_every=3)
    )
    assert (
        read_stored_rows(table, "payload") == to_multiset(BODIES)
        and len(table.folders()) == 2
    )


def test_late_message_rewrites_only_its_date_partition(feed, warehouse):
    table = warehouse.create_table(build_traffic_table_description("traffic"))
    job = track_hourly_traffic(feed.groups.byte_stream(SINGLE_FILE_RECEIVER), table)
    feed.add(*({"sent_at": datetime(2025, 3, day)} for day in (1, 2, 3)))
    job.run_available()
    files_before = list_table_data_files(table)
    feed.add({"sent_at": datetime(2025, 3, 2)})
    job.run_available()
    assert {
        file.parent.name for file in files_before ^ list_table_data_files(table)
    } == {"pri_part=p_20250302"}


def test_replay_after_batch_from_other_topic_does_not_double_count(feed, warehouse):
    table = warehouse.create_table(build_traffic_table_description("traffic"))
    for _ in range(2):
        feed.add({}, {"topic": "u"})
    first_job, second_job = (
        track_hourly_traffic(
            feed.groups.byte_stream(replace(SINGLE_FILE_RECEIVER, topic=topic)), table
        )
        for topic in "tu"
    )
    crash_after_second_batch(first_job)
    second_job.run_available()
    first_job.run_available()
    assert read_stored_rows(table, "topic", "n_messages") == to_multiset(
        [("t", 2), ("u", 2)]
    )


def test_outlier_key_gets_separate_covering_range(spark):
    keys_df = spark.range(1_000_000, 1_000_500).union(spark.range(7, 8))
    assert compute_covering_ranges(keys_df, "id") == [(7, 7), (1_000_000, 1_000_499)]


def test_landing_requires_load_tracking(groups, warehouse):
    table = warehouse.create_table(
        record_table("archive", primary=BY_NAME, sub=BY_NAME)
    )
    with pytest.raises(errors.InvalidConfiguration):
        land_records(groups.byte_stream(SINGLE_FILE_RECEIVER), table)


def test_hourly_traffic_includes_late_messages(feed, warehouse):
    on_time = {"body": b"ab"}
    late = {"body": b"c", "sent_at": datetime(1970, 1, 1, 0, 59)}
    for file in ([on_time, late], [on_time, {**on_time, "tid": "x"}], [late]):
        feed.add(*file)
    table = warehouse.create_table(build_traffic_table_description("traffic"))
    run_with_crash_and_restart(
        track_hourly_traffic(feed.groups.byte_stream(SINGLE_FILE_RECEIVER), table)
    )
    assert read_stored_rows(
        table, "tid", "hour_start", "n_messages", "n_bytes", "n_late"
    ) == to_multiset(
        [
            (None, datetime(2025, 3, 1), 2, 4, 0),
            ("x", datetime(2025, 3, 1), 1, 2, 0),
            (None, datetime(1970, 1, 1), 2, 2, 2),
        ]
    )


def test_merge_buses_keeps_earliest_duplicate_when_it_arrives_late(
    spark, tmp_path, warehouse
):
    def make_message(msg_id, day):
        return {"msg_id": msg_id, "ts": datetime(2025, 3, day)}

    first_feed = Feed(spark, tmp_path / "first")
    second_feed = Feed(spark, tmp_path / "second")
    for file in (
        [make_message(1, 5), make_message(None, 5)],
        [make_message(2, 5)],
        [make_message(3, 5)],
    ):
        first_feed.add(*file)
    for file in (
        [make_message(2, 5), make_message(None, 5)],
        [make_message(1, 4)],
        [{**make_message(None, 5), "seq": 2}],
    ):
        second_feed.add(*file)
    table = warehouse.create_table(build_merged_table_description("merged"))
    buses = {
        "a": first_feed.groups.byte_stream(SINGLE_FILE_RECEIVER),
        "b": second_feed.groups.byte_stream(SINGLE_FILE_RECEIVER),
    }
    run_with_crash_and_restart(merge_buses(buses, table))
    assert read_stored_rows(table, "msg_id", "bus", "seq") == to_multiset(
        [(1, "b", 3), (2, "a", 3), (3, "a", 4), (None, "a", 2), (None, "b", 2)]
    )
