from __future__ import annotations

import io
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayside import AttributeReceiver, BatchedReceiver, Sender, StreamJob, Topics
from quayside.errors import InvalidConfiguration
from quayside.queries.consuming import batched_text
from tests.feeds import SINGLE_FILE_RECEIVER, EARLIEST_RECEIVER
from tests.helpers import to_multiset, settings


def collect_micro_batches(subscription, *columns, run=StreamJob.run_available):
    """Consume a subscription and return the rows of each micro-batch."""
    batches = []
    run(
        StreamJob(
            subscription,
            lambda batch_df, _: batches.append(to_multiset(batch_df.select(*columns))),
        )
    )
    return batches


def collect_received_seqs(feed, config):
    batches = collect_micro_batches(feed.groups.byte_stream(config), "seq")
    return sorted(seq for batch in batches for seq in batch)


class TestSettings:
    def test_defaults(self):
        receiver = AttributeReceiver("g", "t")
        assert (receiver.from_max, receiver.filter_at_source) == (True, False)
        assert BatchedReceiver("g", "t").batch_count == 5
        assert Sender("b", "t").exit_on_exception

    def test_last_filter_overrides_previous_filter(self):
        receiver = EARLIEST_RECEIVER.with_tids(["a"]).with_inames("gate")
        assert (receiver.filter_key, receiver.filter_values) == ("iname", ("gate",))

    def test_disabling_attribute_inclusion_is_noop(self):
        receiver = EARLIEST_RECEIVER.with_iname_included().with_tid_included()
        assert (
            receiver.with_tid_included(False).with_iname_included(False).include_key
            == "tid"
        )

    @pytest.mark.parametrize(
        "make",
        [
            lambda: AttributeReceiver(None, "t"),
            lambda: AttributeReceiver("g", None),
            lambda: AttributeReceiver("g", []),
            lambda: AttributeReceiver("g", "t", fetch_bytes=0),
            lambda: BatchedReceiver("g", "t", batch_count=0),
            lambda: Sender(None, "t"),
            lambda: Sender("b", None),
        ],
    )
    def test_rejects_invalid_settings(self, make):
        with pytest.raises(InvalidConfiguration):
            make()

    def test_stream_requires_receiver(self, feed):
        with pytest.raises(InvalidConfiguration):
            feed.groups.text_stream(Sender("b", "t"))
        with pytest.raises(InvalidConfiguration):
            feed.groups.byte_stream(EARLIEST_RECEIVER, receivers=0)


def test_text_stream_with_and_without_decoding(feed):
    feed.add("é\n".encode(), b"\xff")
    text_stream = feed.groups.text_stream(EARLIEST_RECEIVER)
    assert collect_micro_batches(text_stream, "body", "undecoded") == [
        to_multiset([("é\n", None), (None, b"\xff")])
    ]
    raw_stream = feed.groups.text_stream(
        replace(EARLIEST_RECEIVER, group="raw"), decode=False
    )
    assert collect_micro_batches(raw_stream, "body") == [
        to_multiset(["é\n".encode(), b"\xff"])
    ]


def test_progress_is_tracked_per_topic_and_group(feed):
    feed.add({}, {"topic": "u"})
    assert collect_received_seqs(feed, EARLIEST_RECEIVER) == [1]
    feed.add({})
    assert collect_received_seqs(feed, EARLIEST_RECEIVER) == [3]
    assert collect_received_seqs(feed, EARLIEST_RECEIVER) == []
    assert collect_received_seqs(feed, replace(EARLIEST_RECEIVER, topic="u")) == [2]
    assert collect_received_seqs(feed, replace(EARLIEST_RECEIVER, group="other")) == [
        1,
        3,
    ]


@pytest.mark.parametrize("from_max", [False, True])
def test_changing_group_topics_does_not_skip_or_duplicate_messages(feed, from_max):
    def consume(*topics):
        return collect_received_seqs(
            feed, AttributeReceiver("g", topics, from_max=from_max)
        )

    messages = {"topic": "a"}, {"topic": "b"}
    feed.add(*messages)
    assert consume("a") == ([] if from_max else [1])
    feed.add(*messages)
    assert consume("a", "b") == ([3] if from_max else [2, 3, 4])
    feed.add(*messages)
    assert (consume("a"), consume("b", "a")) == ([5], [6])


def test_subscription_can_widen_to_all_topics_but_not_narrow_again(feed):
    feed.add({"topic": "a/b"}, {"topic": "u"})
    assert collect_received_seqs(feed, replace(EARLIEST_RECEIVER, topic="a/b")) == [1]
    feed.add({"topic": "a/b"})
    assert collect_received_seqs(
        feed, replace(EARLIEST_RECEIVER, topic=Topics.ALL)
    ) == [2, 3]
    with pytest.raises(InvalidConfiguration):
        feed.groups.byte_stream(replace(EARLIEST_RECEIVER, topic="u"))


def test_backdated_file_is_delivered_exactly_once(feed):
    feed.add({}, day=60)
    assert collect_received_seqs(feed, EARLIEST_RECEIVER) == [1]
    feed.add({}, day=30)
    feed.add({}, day=60)
    assert (
        collect_received_seqs(feed, EARLIEST_RECEIVER),
        collect_received_seqs(feed, EARLIEST_RECEIVER),
    ) == ([2, 3], [])


def test_batched_text_applies_each_batch_count(spark, feed, tmp_path):
    for _ in range(10):
        feed.add({"topic": "notice"})
    (tmp_path / "batch_messages.parquet").symlink_to(feed.groups.log.path)
    folders = {
        path.rpartition("/")[0]
        for path in batched_text(spark, str(tmp_path)).inputFiles()
    }
    assert to_multiset(folder.split("/")[-2] for folder in folders) == {
        "to-5": 2,
        "to-2": 5,
    }


def test_latest_offset_is_pinned_on_first_subscription(feed):
    latest_receiver = AttributeReceiver("latecomer", Topics.ALL)
    feed.add({"seq": 100}, {"topic": "u", "seq": 5})
    feed.groups.byte_stream(latest_receiver)
    feed.add({"seq": 101}, {"topic": "u", "seq": 6}, {"topic": "new", "seq": 1})
    assert collect_received_seqs(feed, latest_receiver) == [1, 6, 101]


def test_group_subscribed_to_empty_topic_receives_all_messages(feed):
    latest_receiver = AttributeReceiver("latecomer", "t")
    assert collect_received_seqs(feed, latest_receiver) == []
    feed.add({}, {})
    assert collect_received_seqs(feed, latest_receiver) == [1, 2]


def test_joined_at_resolves_to_starting_offset(feed):
    feed.add(*({"ts": datetime(2025, 3, day)} for day in (1, 9, 4, 5)))
    assert collect_received_seqs(
        feed, AttributeReceiver("g", "t", joined_at=datetime(2025, 3, 5))
    ) == [4]


def test_batch_count_limits_micro_batch_size(feed):
    for _ in range(5):
        feed.add({})
    bytes_per_file = feed.groups.log.stored_bytes() // 5 + 1
    receiver = BatchedReceiver(
        "g", "t", from_max=False, fetch_bytes=bytes_per_file, batch_count=2
    )
    batches = collect_micro_batches(feed.groups.byte_stream(receiver), "seq")
    assert batches == [to_multiset([1, 2]), to_multiset([3, 4]), to_multiset([5])]


def test_run_one_batch_processes_at_most_one_micro_batch(feed):
    def consume_next_batch():
        return collect_micro_batches(
            feed.groups.byte_stream(SINGLE_FILE_RECEIVER),
            "seq",
            run=StreamJob.run_one_batch,
        )

    assert consume_next_batch() == []
    feed.add({})
    feed.add({})
    assert [consume_next_batch(), consume_next_batch(), consume_next_batch()] == [
        [to_multiset([1])],
        [to_multiset([2])],
        [],
    ]


@pytest.mark.parametrize(("files", "receivers"), [(1, 4), (4, 1)])
def test_receiver_count_sets_minimum_parallelism(spark, feed, files, receivers):
    for _ in range(files):
        feed.add(*[{}] * 8)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stream = feed.groups.byte_stream(EARLIEST_RECEIVER, receivers)
        (batch,) = collect_micro_batches(stream, "seq", F.spark_partition_id())
    assert sorted(seq for seq, _ in batch) == list(range(1, 8 * files + 1))
    assert len({partition_id for _, partition_id in batch}) == 4


@pytest.mark.parametrize("at_source", [False, True])
def test_filter_at_source_controls_predicate_pushdown(feed, at_source):
    feed.add({"tid": "a"}, {"tid": "A"}, {"tid": None}, {"tid": "b"})
    receiver = replace(EARLIEST_RECEIVER, filter_at_source=at_source).with_tids(
        ["a", "b", "a", None]
    )
    batches = []
    stream = feed.groups.byte_stream(receiver).select("seq")
    running_job = StreamJob(
        stream, lambda batch_df, _: batches.append(to_multiset(batch_df))
    ).start()
    try:
        running_job.catch_up()
        with redirect_stdout(io.StringIO()) as plan:
            running_job.queries[0].explain()
    finally:
        running_job.stop()
    assert batches == [to_multiset([1, 4])]
    assert ("In(tid, [a,b])" in plan.getvalue()) == at_source
    assert "ReadSchema: struct<seq:bigint,topic:string,tid:string>" in plan.getvalue()
