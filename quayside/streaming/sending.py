"""Publish DataFrames and streams to a topic as text or bytes.

The payload is the ``body`` column or, if there is none, the DataFrame's only column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quayside import files
from quayside.catalog.table import Table
from quayside.errors import InvalidConfiguration, TopicUnavailable
from quayside.functions.text import encode_utf8
from quayside.sources.columns import find_content_column
from quayside.sources.folders import (
    collect_folders,
    generate_load_id,
    scan,
    scan_folders,
    write_folders,
)
from quayside.sources.frames import require_load_tracking
from quayside.streaming.config import Sender, require_sender
from quayside.streaming.jobs import StreamJob
from quayside.streaming.logs import Topic
from quayside.streaming.receiving import Subscription
from quayside.streaming.rejects import origin_columns, set_aside

_RESEND_NOTE = "resend"
_UNAVAILABLE_REASON = "topic_unavailable"


class Publisher:
    """Publishes messages to one topic using one sender's address.

    A sender with ``exit_on_exception`` disabled requires a dead-letter table; see
    :func:`~quayside.streaming.rejects.reject_table`.
    """

    def __init__(self, topic: Topic, sender: Sender, dead_letters: Table | None = None):
        require_sender(sender)
        if not sender.exit_on_exception:
            if dead_letters is None:
                raise InvalidConfiguration(
                    "failed messages need a dead-letter table to go to"
                )
            require_load_tracking(dead_letters)
        self.topic = topic
        self.sender = sender
        self.dead_letters = dead_letters
        self._is_settled = False

    def send_text(self, frame: DataFrame, send_id: str | None = None) -> None:
        """Publish values of any type as UTF-8 text. Idempotent for a given ``send_id``."""
        self.send_bytes(_select_text_bodies(frame), send_id)

    def send_bytes(self, frame: DataFrame, send_id: str | None = None) -> None:
        """Publish binary values unchanged. Idempotent for a given ``send_id``."""
        messages_df = _select_byte_bodies(frame)
        if self.sender.exit_on_exception:
            self._append(messages_df, send_id)
            return
        send_id = generate_load_id() if send_id is None else send_id
        body = F.col("body")
        reason = self.topic.refusal(body)
        try:
            if not self._is_settled:
                self.settle(self.dead_letters)
                self._is_settled = True
            # Write dead letters first, so a send committed to the topic is known to be complete.
            if not self.topic.has_send(send_id):
                set_aside(
                    messages_df, self.dead_letters, send_id, reason=reason, body=body
                )
                self._append(messages_df.filter(reason.isNull()), send_id)
        except TopicUnavailable:
            self._is_settled = False
            reason = F.coalesce(reason, F.lit(_UNAVAILABLE_REASON))
            set_aside(messages_df, self.dead_letters, send_id, reason=reason, body=body)

    def settle(self, dead_letters: Table) -> None:
        """Reconcile the dead-letter table with the topic, removing already delivered messages.

        During an outage a replayed batch can't check whether it was already published, so it is
        dead-lettered under its send ID. This runs automatically when the topic recovers and before
        a resend. Call it before compacting the table, because compaction discards the send IDs.
        """
        if files.any_data_file(dead_letters.spark, dead_letters.location) is None:
            return
        is_unconfirmed = F.col("reason") == _UNAVAILABLE_REASON
        unconfirmed_folders = collect_folders(
            scan(dead_letters).filter(is_unconfirmed), dead_letters
        )
        if sent_folders := [
            folder
            for folder in unconfirmed_folders
            if self.topic.has_send_folder(folder[-1])
        ]:
            rejected_df = scan_folders(dead_letters, sent_folders).filter(
                ~is_unconfirmed
            )
            write_folders(rejected_df, dead_letters, replacing=sent_folders)

    def resend(self, dead_letters: Table) -> None:
        """Republish dead letters once the failure is resolved, and remove them from their table.

        Messages that fail again are handled as in any other send. The pending resend is first
        recorded in the table properties, so calling again after a crash resumes it without
        duplicates. The job that wrote the dead letters must have stopped cleanly, or it would
        replay its last batch.
        """
        require_load_tracking(dead_letters)
        pending = dead_letters.properties.starting_with(_RESEND_NOTE)
        if not pending:
            self.settle(dead_letters)
        send_id, folders = (
            pending[0] if pending else (generate_load_id(), dead_letters.folders())
        )
        if not folders:
            return
        dead_letters.properties.put({_RESEND_NOTE: (send_id, folders)})
        # A missing folder means that an earlier attempt already completed the send.
        if set(map(tuple, folders)) <= set(dead_letters.folders()):
            self.send_bytes(scan_folders(dead_letters, folders), send_id)
        dead_letters.drop_folders(folders)
        dead_letters.properties.discard([_RESEND_NOTE])

    def text_job(self, subscription: Subscription) -> StreamJob:
        """Build a job that publishes every row of a stream as text."""
        return StreamJob(subscription.transform(_select_text_bodies), self.send_bytes)

    def bytes_job(self, subscription: Subscription) -> StreamJob:
        """Build a job that publishes every row of a stream as bytes."""
        return StreamJob(subscription.transform(_select_byte_bodies), self.send_bytes)

    def _append(self, messages_df: DataFrame, send_id: str | None) -> None:
        bid = F.lit(self.sender.bid).alias("bid")
        tid = F.lit(self.sender.tid).alias("tid")
        self.topic.append(messages_df.select(bid, tid, "body"), send_id)


def _with_origin(frame: DataFrame, body: Column) -> DataFrame:
    return frame.select(*origin_columns(frame), body.alias("body"))


def _select_byte_bodies(frame: DataFrame) -> DataFrame:
    return _with_origin(
        frame, frame[find_content_column(frame, "body", BinaryType).name]
    )


def _select_text_bodies(frame: DataFrame) -> DataFrame:
    content_field = find_content_column(frame, "body")
    body = encode_utf8(frame[content_field.name], content_field.dataType)
    if "undecoded" in frame.columns:
        body = F.coalesce("undecoded", body)
    return _with_origin(frame, body)
