"""Text and byte streams that resume from their consumer group's checkpoints."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import files
from quayside.errors import InvalidConfiguration
from quayside.functions.attributes import attribute
from quayside.functions.literals import string_array_literal
from quayside.functions.text import decode_utf8
from quayside.functions.times import timestamp_ntz_literal
from quayside.naming import folder_name, folder_name_expr
from quayside.plans.bounded import collect_metadata
from quayside.streaming.config import (
    AttributeReceiver,
    BatchedReceiver,
    Receiver,
    require_receiver,
)
from quayside.streaming.logs import MessageLog

FETCH_BYTES_PER_CORE = 256 * 1024 * 1024

_START_POSITION_FILE = "start.json"
_DEFAULT_SCOPE = "all"


class CheckpointedStream(NamedTuple):
    """A streaming DataFrame and its checkpoint location."""

    messages: DataFrame
    checkpoint: str


@dataclass(frozen=True)
class Subscription:
    """A consumer group's streams, sharing one schema. Each named topic has its own checkpoint."""

    readings: tuple[CheckpointedStream, ...]
    receivers: int = 1

    @property
    def spark(self) -> SparkSession:
        return self.readings[0].messages.sparkSession

    @property
    def schema(self) -> StructType:
        return self.readings[0].messages.schema

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Subscription:
        """Apply the same transformation to every stream."""
        streams = (
            CheckpointedStream(func(messages), checkpoint)
            for messages, checkpoint in self.readings
        )
        return replace(self, readings=tuple(streams))

    def select(self, *columns: Column | str) -> Subscription:
        """Select columns from each stream. Selecting before the sink enables column pruning."""
        return self.transform(lambda messages: messages.select(*columns))


class ConsumerGroups:
    """A bus's consumer groups, checkpointed per topic and group under ``progress_path``.

    This lets a group add and remove topics without skipping or reprocessing messages. A group
    subscribed to all topics has an additional checkpoint for the topics it never named, and can't
    subscribe to those by name later.
    """

    def __init__(self, log: MessageLog, progress_path: str):
        self.log = log
        self._progress_path = progress_path

    def byte_stream(self, config: Receiver, receivers: int = 1) -> Subscription:
        """Subscribe to messages with ``body`` as raw bytes and any included attribute in ``attr``.

        The group's messages are distributed across its receivers. ``receivers`` is the minimum
        number of tasks per micro-batch; large batches get one task per file split.
        """
        require_receiver(config)
        if receivers < 1:
            raise InvalidConfiguration("a group needs at least one receiver")
        subscription = Subscription(tuple(self._readings(config)), receivers)
        if not isinstance(config, AttributeReceiver):
            return subscription
        filtered = subscription.transform(
            lambda messages: _filter_messages(messages, config)
        )
        return filtered.select("*", attribute(config.include_key).alias("attr"))

    def text_stream(
        self, config: Receiver, receivers: int = 1, *, decode: bool = True
    ) -> Subscription:
        """Like :meth:`byte_stream`, but decode ``body`` to a string unless ``decode=False``.

        Invalid UTF-8 doesn't fail the stream: ``body`` is null and ``undecoded`` holds the bytes.
        """
        subscription = self.byte_stream(config, receivers)
        return subscription.transform(_decode_messages) if decode else subscription

    def _readings(self, config: Receiver) -> Iterator[CheckpointedStream]:
        group_dir = f"group-{folder_name(config.group)}"
        start_files = files.matching(
            self.log.spark, self._progress_path, f"*/{group_dir}/{_START_POSITION_FILE}"
        )
        for scope, predicate in _get_checkpoint_scopes(
            config, {path.split("/")[-3] for path in start_files}
        ).items():
            progress_dir = f"{self._progress_path}/{scope}/{group_dir}"
            messages = self.log.stream(self._bytes_per_batch(config)).filter(predicate)
            for topic, last_skipped in self._start_position(
                config, predicate, progress_dir
            ).items():
                messages = messages.filter(
                    (F.col("topic") != topic) | (F.col("seq") > last_skipped)
                )
            yield CheckpointedStream(messages, f"{progress_dir}/checkpoint")

    def _bytes_per_batch(self, config: Receiver) -> int:
        cores = self.log.spark.sparkContext.defaultParallelism
        fetches = config.batch_count if isinstance(config, BatchedReceiver) else 1
        return fetches * (config.fetch_bytes or FETCH_BYTES_PER_CORE * cores)

    def _start_position(
        self, config: Receiver, predicate: Column, progress_dir: str
    ) -> dict[str, int]:
        """Return the exclusive starting offset per topic, persisted on the group's first run."""
        spark = self.log.spark
        path = f"{progress_dir}/{_START_POSITION_FILE}"
        if files.exists(spark, path):
            return json.loads(files.read_text(spark, path))
        offsets = self._newest_offsets(config, predicate) if config.from_max else {}
        files.create_text_atomically(spark, path, json.dumps(offsets))
        return offsets

    def _newest_offsets(self, config: Receiver, predicate: Column) -> dict[str, int]:
        messages = self.log.read().filter(predicate)
        if config.joined_at is not None:
            messages = messages.filter(
                F.col("ts") < timestamp_ntz_literal(config.joined_at)
            )
        return dict(collect_metadata(messages.groupBy("topic").max("seq"), "topics"))


def _get_checkpoint_scopes(
    config: Receiver, existing_scopes: set[str]
) -> dict[str, Column]:
    """Map each of a group's checkpoint scopes to the predicate that selects its messages."""
    topic = F.col("topic")
    if config.topics is None:
        topic_scopes = sorted(existing_scopes - {_DEFAULT_SCOPE})
        scope = F.concat(F.lit("topic-"), folder_name_expr(topic))
        in_default_scope = ~scope.isin(topic_scopes) if topic_scopes else F.lit(True)
        return {name: scope == name for name in topic_scopes} | {
            _DEFAULT_SCOPE: in_default_scope
        }
    scopes = {f"topic-{folder_name(name)}": topic == name for name in config.topics}
    if _DEFAULT_SCOPE in existing_scopes and not scopes.keys() <= existing_scopes:
        raise InvalidConfiguration(
            f"group {config.group} reads all topics, not single ones"
        )
    return scopes


def _filter_messages(messages: DataFrame, config: AttributeReceiver) -> DataFrame:
    if config.filter_key is None or config.filter_values is None:
        return messages
    allowed_values = sorted(
        {value for value in config.filter_values if value is not None}
    )
    if config.filter_at_source:
        # isin is pushed down to the Parquet reader, which skips non-matching row groups and pages.
        return messages.filter(attribute(config.filter_key).isin(allowed_values))
    # array_contains is evaluated after the scan. This avoids the cost of checking dictionaries
    # and page indexes when nearly every page has a match.
    return messages.filter(
        F.array_contains(
            string_array_literal(allowed_values), attribute(config.filter_key)
        )
    )


def _decode_messages(messages: DataFrame) -> DataFrame:
    text = decode_utf8(F.col("body"))
    return messages.withColumns(
        {"body": text, "undecoded": F.when(text.isNull(), F.col("body"))}
    )
