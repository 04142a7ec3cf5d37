from __future__ import annotations

from functools import partial
from unittest import mock

import pytest

from quayside import (
    AttributeReceiver,
    ConsumerGroups,
    FolderDelivery,
    MessageLog,
    Publisher,
    Sender,
    Topic,
    errors,
    files,
    reject_table,
)
from quayside.parallel import run_concurrently
from tests.feeds import SINGLE_FILE_RECEIVER, EARLIEST_RECEIVER
from tests.helpers import to_multiset, crashing_at, make_df, read_stored_rows

STRICT = Sender("b", "t")
LENIENT = Sender("b", "t", exit_on_exception=False)


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, f"{tmp_path}/bus", "out", max_body_bytes=5)


@pytest.fixture
def dead_letters(warehouse):
    return warehouse.create_table(reject_table("dead_letters"))


def read_message_bodies(topic):
    return to_multiset(topic.read().select("body"))


def test_send_text_converts_values_to_strings(spark, topic):
    Publisher(topic, STRICT).send_text(make_df(spark, "flag boolean", [True, None]))
    sent_df = topic.read().select("topic", "bid", "tid", "body")
    assert to_multiset(sent_df) == to_multiset(
        [("out", "b", "t", b"True"), ("out", "b", "t", b"None")]
    )


def test_rejects_invalid_configuration_and_schema(spark, topic):
    for sender in (EARLIEST_RECEIVER, LENIENT):
        with pytest.raises(errors.InvalidConfiguration):
            Publisher(topic, sender)
    with pytest.raises(errors.SchemaMismatch):
        Publisher(topic, STRICT).send_bytes(make_df(spark, "body string", ["a"]))
    with pytest.raises(errors.SchemaMismatch):
        Publisher(topic, STRICT).send_text(make_df(spark, "a int, b int", [(1, 2)]))


def test_offsets_are_unique_and_increase_across_sends(spark, topic):
    for batch_index in range(3):
        Publisher(topic, STRICT).send_text(
            make_df(spark, "number int", [batch_index] * 20)
        )
    messages = sorted(to_multiset(topic.read().select("seq", "body")))
    assert [body for _, body in messages] == [b"0"] * 20 + [b"1"] * 20 + [b"2"] * 20
    assert [seq for seq, _ in messages] == list(range(60))


def test_concurrent_producers_get_unique_offsets_without_listing_files(
    spark, tmp_path, topic
):
    def send():
        Publisher(Topic(spark, f"{tmp_path}/bus", "out"), STRICT).send_text(
            spark.range(100)
        )

    with mock.patch.object(files, "matching", side_effect=AssertionError):
        run_concurrently(spark, [send] * 8)
    assert to_multiset(topic.read().select("seq")) == to_multiset(range(800))


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    claims = [
        partial(files.claim, spark, f"{tmp_path}/name", str(index))
        for index in range(16)
    ]
    (winner,) = (
        index
        for index, acquired in enumerate(run_concurrently(spark, claims))
        if acquired
    )
    assert files.read_claim(spark, f"{tmp_path}/name") == str(winner)


def test_duplicate_send_id_leaves_files_unchanged(spark, topic):
    Publisher(topic, STRICT).send_text(spark.range(3), "report 1/2")
    files_before = set(topic.read().inputFiles())
    Publisher(topic, STRICT).send_text(spark.range(3), "report 1/2")
    assert set(topic.read().inputFiles()) == files_before


def test_sent_messages_can_be_consumed_from_latest_offset(spark, tmp_path, topic):
    groups = ConsumerGroups(MessageLog(spark, f"{tmp_path}/bus"), f"{tmp_path}/groups")
    Publisher(topic, STRICT).send_text(make_df(spark, "body string", ["old"] * 20))
    stream = groups.text_stream(AttributeReceiver("g", "out")).select("body")
    Publisher(topic, STRICT).send_text(make_df(spark, "body string", ["new"]))
    delivery = FolderDelivery(stream, f"{tmp_path}/delivered")
    delivery.run_available()
    assert to_multiset(delivery.delivered()) == to_multiset(["new"])


def test_text_stream_passes_through_undecodable_bodies(feed, topic):
    feed.add(b"a", b"\xff")
    Publisher(topic, STRICT).text_job(
        feed.groups.text_stream(EARLIEST_RECEIVER)
    ).run_available()
    assert read_message_bodies(topic) == to_multiset([b"a", b"\xff"])


def test_rejected_message_fails_entire_batch_and_stops_stream(feed, topic):
    for batch in ([b"1"], [b"2", b"too long"], [b"3"]):
        feed.add(*batch)
    job = Publisher(topic, STRICT).bytes_job(
        feed.groups.byte_stream(SINGLE_FILE_RECEIVER)
    )
    with pytest.raises(errors.SendRefused, match="body_too_long"):
        job.run_available()
    assert read_message_bodies(topic) == to_multiset([b"1"])

    topic.max_body_bytes = None
    job.run_available()
    assert read_message_bodies(topic) == to_multiset([b"1", b"2", b"too long", b"3"])


def test_rejected_rows_are_written_to_dead_letter_table(spark, topic, dead_letters):
    messages_df = make_df(spark, "body binary", [b"12345", b"123456", None])
    Publisher(topic, LENIENT, dead_letters).send_bytes(messages_df)
    assert read_message_bodies(topic) == to_multiset([b"12345"])
    assert read_stored_rows(dead_letters, "reason", "body") == to_multiset(
        [("body_too_long", b"123456"), ("no_body", None)]
    )


def test_unavailable_topic_fails_only_strict_sender(feed, topic, dead_letters):
    feed.add(b"a")
    topic.path += "-unreachable"
    stream = feed.groups.byte_stream(EARLIEST_RECEIVER)
    with pytest.raises(errors.TopicUnavailable):
        Publisher(topic, STRICT).bytes_job(stream).run_available()
    Publisher(topic, LENIENT, dead_letters).bytes_job(stream).run_available()
    assert read_stored_rows(dead_letters) == to_multiset(
        [("t", 1, "topic_unavailable", b"a")]
    )


class TestReplayDuringAnOutage:
    @pytest.fixture(autouse=True)
    def publisher(self, spark, topic, dead_letters):
        publisher = Publisher(topic, LENIENT, dead_letters)
        messages_df = make_df(spark, "body binary", [b"1", b"2", b"123456"])
        publisher.send_bytes(messages_df, "batch 1/2")
        with mock.patch.object(topic, "path", f"{topic.path}-unreachable"):
            publisher.send_bytes(messages_df, "batch 1/2")
            publisher.send_bytes(make_df(spark, "body binary", [b"3"]), "batch 2/2")
        return publisher

    def test_next_send_removes_already_published_dead_letters(
        self, spark, publisher, dead_letters
    ):
        publisher.send_bytes(make_df(spark, "body binary", [b"4"]))
        assert read_stored_rows(dead_letters, "body") == to_multiset([b"123456", b"3"])

    def test_resend_delivers_each_message_exactly_once(self, topic, dead_letters):
        topic.max_body_bytes = None
        Publisher(topic, STRICT).resend(dead_letters)
        assert read_message_bodies(topic) == to_multiset([b"1", b"2", b"123456", b"3"])
        assert not read_stored_rows(dead_letters)


class TestResending:
    @pytest.fixture(autouse=True)
    def two_dead_letters(self, spark, topic, dead_letters):
        messages_df = make_df(spark, "body binary", [b"1", b"123456", b"1234567"])
        Publisher(topic, LENIENT, dead_letters).send_bytes(messages_df)
        topic.max_body_bytes = 6

    def test_retains_dead_letters_that_fail_again(self, topic, dead_letters):
        Publisher(topic, LENIENT, dead_letters).resend(dead_letters)
        assert read_message_bodies(topic) == to_multiset([b"1", b"123456"])
        assert read_stored_rows(dead_letters, "body") == to_multiset([b"1234567"])

    def test_strict_resend_is_all_or_nothing(self, topic, dead_letters):
        with pytest.raises(errors.SendRefused):
            Publisher(topic, STRICT).resend(dead_letters)
        assert (
            read_message_bodies(topic).total(),
            read_stored_rows(dead_letters).total(),
        ) == (1, 2)

    def test_retry_after_post_send_crash_creates_no_duplicates(
        self, topic, dead_letters
    ):
        topic.max_body_bytes = None
        with crashing_at(dead_letters, "drop_folders"):
            Publisher(topic, STRICT).resend(dead_letters)
        Publisher(topic, STRICT).resend(dead_letters)
        assert read_message_bodies(topic) == to_multiset([b"1", b"123456", b"1234567"])
        assert not read_stored_rows(dead_letters)
