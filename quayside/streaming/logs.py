"""Message logs stored as Parquet on shared storage and streamed with Spark's file source."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import files
from quayside.errors import (
    SendRefused,
    TopicUnavailable,
    raising_refusals,
    raise_row_error,
)
from quayside.functions.literals import is_one_of
from quayside.naming import folder_name
from quayside.scratch import cached

ATTRIBUTE_MESSAGE_SCHEMA = (
    "seq bigint, topic string, msg_id bigint, bid string, tid string, iname string, "
    "attrs string, body binary, sent_at timestamp_ntz, ts timestamp_ntz"
)
BATCHED_MESSAGE_SCHEMA = (
    "seq bigint, topic string, msg_id bigint, body binary, ts timestamp_ntz"
)

# Spark ignores files this much older than the newest file. The default is only one week.
_MAX_FILE_AGE = "3650000d"
_ROWS_PER_TASK = 1 << 33
# Matches file system errors during job setup or commit, and write failures inside a task.
_STORAGE_FAILURE_PATTERN = re.compile(
    r"\A(java\.(io|net|nio)|org\.apache\.hadoop)\.|\[TASK_WRITE_FAILED\]"
)


class MessageLog:
    """A bus's message log, backed by a single Parquet file or a directory tree of them.

    ``seq`` is the message offset, which increases within a topic and may have gaps. ``ts`` is the
    log append time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = ATTRIBUTE_MESSAGE_SCHEMA
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the messages currently in the log, optionally filtered by topic."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        messages = reader.parquet(self.path)
        return (
            messages if topics is None else messages.filter(is_one_of("topic", topics))
        )

    def stream(self, bytes_per_batch: int) -> DataFrame:
        """Stream all existing and new messages. Each micro-batch reads at least one whole file."""
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=bytes_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        return reader.parquet(self.path)

    def stored_bytes(self) -> int:
        """Return the log's size on disk in bytes, the same measure used for receiver fetches."""
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return files_df.agg(F.sum("length")).first()[0] or 0


class Topic(MessageLog):
    """A writable topic, stored in its own subdirectory of the bus path.

    Each send is staged and renamed into place as one subdirectory, so it is atomic for consumers.
    Concurrent producers are supported: each first reserves one offset per message by creating the
    next sequentially numbered marker file. Sending never requires listing previous sends.
    """

    def __init__(
        self,
        spark: SparkSession,
        bus_path: str,
        name: str,
        max_body_bytes: int | None = None,
    ):
        super().__init__(spark, f"{bus_path}/topic-{folder_name(name)}")
        self.name = name
        self.max_body_bytes = max_body_bytes
        self._known_claims = 0
        files.make_folder(spark, self.path)

    def refusal(self, body: Column) -> Column:
        """Return the rejection reason for a message body, or null if it is valid."""
        reason = F.when(body.isNull(), "no_body")
        if self.max_body_bytes is None:
            return reason
        return reason.when(F.octet_length(body) > self.max_body_bytes, "body_too_long")

    def append(self, messages: DataFrame, send_id: str | None = None) -> None:
        """Append messages atomically, without a shuffle. Reusing a ``send_id`` is a no-op.

        The ``bid``, ``tid`` and ``body`` columns are required; other log columns are optional.
        """
        send_dir = folder_name(uuid.uuid4().hex if send_id is None else send_id)
        if self.has_send_folder(send_dir):
            return
        with self._reaching_storage(), raising_refusals(), cached(messages):
            self._store(messages, send_dir)

    def has_send(self, send_id: str) -> bool:
        """Return whether messages were written with this send ID."""
        return self.has_send_folder(folder_name(send_id))

    def has_send_folder(self, send_dir: str) -> bool:
        """Like :meth:`has_send`, for an ID already encoded as a directory or load name."""
        with self._reaching_storage():
            if files.exists(self.spark, f"{self.path}/send={send_dir}"):
                return True
            if not files.exists(self.spark, self.path):
                raise TopicUnavailable(f"can't reach {self.path}")
            return False

    def _store(self, messages: DataFrame, send_dir: str) -> None:
        body = F.col("body")
        reason = self.refusal(F.col("body"))
        output_df = messages.withColumns(
            {
                "seq": self._offsets_for(messages),
                "topic": F.lit(self.name),
                "body": F.when(reason.isNull(), body).otherwise(
                    raise_row_error(SendRefused, reason)
                ),
                "ts": F.localtimestamp(),
                "send": F.lit(send_dir),
            }
        )
        writer = output_df.write.partitionBy("send").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    def _offsets_for(self, messages: DataFrame) -> Column:
        """Assign consecutive new offsets to a cached DataFrame using per-partition row counts."""
        partition_id = F.spark_partition_id()
        counts_by_id = dict(messages.groupBy(partition_id).count().collect())
        counts = [
            counts_by_id.get(i, 0) for i in range(max(counts_by_id, default=-1) + 1)
        ]
        base_offsets = accumulate(
            counts, initial=self._claim_offsets(sum(counts)) if counts else 0
        )
        offset_lookup = F.expr(
            f"array({', '.join(f'{offset}L' for offset in base_offsets)})"
        )
        return (
            offset_lookup[partition_id]
            + F.monotonically_increasing_id() % _ROWS_PER_TASK
        )

    def _claim_offsets(self, n_messages: int) -> int:
        """Reserve a unique offset range and return its start. A marker file records its end."""
        while True:
            index = self._count_claims()
            start = (
                int(files.read_claim(self.spark, self._marker(index - 1)))
                if index
                else 0
            )
            if files.claim(self.spark, self._marker(index), str(start + n_messages)):
                return start

    def _count_claims(self) -> int:
        """Count marker files by exponential search, which relies on their gapless numbering."""
        count, step = self._known_claims, 1
        while step:
            if files.exists(self.spark, self._marker(count + step - 1)):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._known_claims = count
        return count

    def _marker(self, index: int) -> str:
        return f"{self.path}/_offsets/{index}"

    @contextmanager
    def _reaching_storage(self) -> Iterator[None]:
        try:
            yield
        except Py4JJavaError as exc:
            if _STORAGE_FAILURE_PATTERN.search(exc.java_exception.toString()):
                raise TopicUnavailable(f"can't reach {self.path}") from exc
            raise
