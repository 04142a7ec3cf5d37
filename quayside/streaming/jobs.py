"""Stream a subscription to a sink with exactly-once semantics across restarts.

Spark replays the last micro-batch if it stopped before committing it. Each batch therefore has
an ID that is stable across replays, which every sink in this library uses to make its writes
idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import files
from quayside.streaming.receiving import CheckpointedStream, Subscription

BatchHandler = Callable[[DataFrame, str], None]

_MAX_TRIGGER_INTERVAL = "36500 days"
_POLL_SECONDS = 0.02


class RunningJob:
    """A handle to a started job's streaming queries, one per stream."""

    def __init__(self):
        self.queries: list[StreamingQuery] = []

    def catch_up(self) -> None:
        """Block until all available messages have been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(
        self, is_done: Callable[[StreamingQuery], bool] = lambda query: False
    ) -> None:
        """Block until each query terminates or satisfies ``is_done``. Raise if any query fails."""
        pending = self.queries
        while pending:
            pending = [
                q
                for q in pending
                if not (q.awaitTermination(_POLL_SECONDS) or is_done(q))
            ]

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()


class StreamJob:
    """Runs a handler on a subscription's micro-batches, one batch at a time."""

    def __init__(self, subscription: Subscription, handler: BatchHandler):
        self.subscription = subscription
        self.handle = handler
        self._turn = threading.Lock()
        self._failure: Exception | None = None

    def start(self, every: str = "0 seconds") -> RunningJob:
        """Start with the given trigger interval and run until the returned job is stopped."""
        return self._start(processingTime=every)

    def run_available(self) -> None:
        """Process all available messages, then stop."""
        with self._running(availableNow=True) as job:
            job.wait()

    def run_one_batch(self) -> None:
        """Process at most one micro-batch per stream, then stop."""
        with self._running(processingTime=_MAX_TRIGGER_INTERVAL) as job:
            job.wait(_is_idle)

    @contextmanager
    def _running(self, **trigger) -> Iterator[RunningJob]:
        """Start the job and stop it on exit. Handler exceptions are re-raised unwrapped."""
        job = self._start(**trigger)
        try:
            yield job
        except StreamingQueryException:
            if self._failure is not None:
                raise self._failure
            raise
        finally:
            job.stop()

    def _start(self, **trigger) -> RunningJob:
        self._failure, job = None, RunningJob()
        try:
            for stream in self.subscription.readings:
                job.queries.append(self._start_query(stream, trigger))
        except Exception:
            job.stop()
            raise
        return job

    def _start_query(self, stream: CheckpointedStream, trigger: dict) -> StreamingQuery:
        # The query ID is persisted in the checkpoint but is only available after the query starts.
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with self._turn:
                if self._failure is not None:
                    raise self._failure
                try:
                    self.handle(
                        self._spread(batch_df),
                        f"{query_id.result()}.{batch_number:010d}",
                    )
                except Exception as exc:
                    self._failure = exc
                    raise

        writer = stream.messages.writeStream.foreachBatch(process_batch).trigger(
            **trigger
        )
        query = writer.option("checkpointLocation", stream.checkpoint).start()
        query_id.set_result(query.id)
        return query

    def _spread(self, batch_df: DataFrame) -> DataFrame:
        min_partitions = self.subscription.receivers
        if min_partitions > 1 and batch_df.rdd.getNumPartitions() < min_partitions:
            return batch_df.repartition(min_partitions)
        return batch_df


def parse_batch_number(batch_id: str) -> int:
    """Return the zero-based number of a micro-batch within its stream."""
    return int(batch_id.rpartition(".")[2])


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return not status["isTriggerActive"] and status["message"].startswith("Waiting")


class FolderDelivery(StreamJob):
    """Writes a subscription to a Parquet directory used exclusively by this consumer group."""

    def __init__(self, subscription: Subscription, path: str):
        super().__init__(subscription, self._write)
        self._spark = subscription.spark
        self._path = path
        files.make_folder(self._spark, path)

    def _write(self, batch_df: DataFrame, batch_id: str) -> None:
        writer = batch_df.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(
            "batch_id"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )

    def delivered(self) -> DataFrame:
        """Read all rows currently in the output directory."""
        reader = self._spark.read.schema(self.subscription.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._path)
