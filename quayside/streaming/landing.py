"""Jobs that ingest streams into warehouse tables. The tables must have load tracking enabled.

Each micro-batch is written as a separate load, without querying the catalog for other loads. Every
``compact_every`` batches, finalized loads are compacted so directories don't accumulate over time.
Only batches that require parsing are cached; for the rest, re-reading is cheaper than caching.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.catalog.partitions import SUB
from quayside.catalog.table import Table
from quayside.functions.line_format import GOOD, STATUS_COLUMN, LineFormat
from quayside.functions.times import day_name_of
from quayside.operators.compaction import compact
from quayside.parallel import run_concurrently
from quayside.scratch import cached
from quayside.session import MAX_OPEN_FILES_PER_TASK
from quayside.sources.frames import append_once, require_load_tracking
from quayside.sources.records import PAYLOAD
from quayside.sources.rows import LINE
from quayside.streaming.jobs import BatchHandler, StreamJob, parse_batch_number
from quayside.streaming.receiving import Subscription
from quayside.streaming.rejects import with_decode_quarantine, set_aside

COMPACTION_INTERVAL_BATCHES = 60


def _with_periodic_compaction(
    handler: BatchHandler, interval: int | None, *tables: Table
) -> BatchHandler:
    def handle_and_compact(batch_df: DataFrame, batch_id: str) -> None:
        handler(batch_df, batch_id)
        if interval and (parse_batch_number(batch_id) + 1) % interval == 0:
            for table in tables:
                compact(table)

    return handle_and_compact


def _arrival_partition_columns() -> list[Column]:
    return [
        day_name_of(F.col("ts")).alias("pri_part"),
        F.col("topic").alias("sub_part"),
    ]


def _land_batch(batch_df: DataFrame, table: Table, batch_id: str) -> None:
    """Append a batch, shuffling by partition only if the table has many topics.

    A log split spans only a day or two, so the topic count drives how many files a task opens.
    """
    has_many_topics = len(table.partitions(SUB)) > MAX_OPEN_FILES_PER_TASK
    append_once(batch_df, table, batch_id, any_name=True, gather=has_many_topics)


def land_records(
    byte_stream: Subscription,
    table: Table,
    *,
    compact_every: int | None = COMPACTION_INTERVAL_BATCHES,
) -> StreamJob:
    """Archive a byte stream in a record table, partitioned by arrival date and topic."""
    require_load_tracking(table)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        _land_batch(batch_df, table, batch_id)

    records = byte_stream.select(
        F.col("body").alias(PAYLOAD), *_arrival_partition_columns()
    )
    return StreamJob(
        records, _with_periodic_compaction(write_batch, compact_every, table)
    )


def land_lines(
    text_stream: Subscription,
    table: Table,
    quarantine: Table,
    *,
    compact_every: int | None = COMPACTION_INTERVAL_BATCHES,
) -> StreamJob:
    """Write each text message as a line in a row table, partitioned by arrival date and topic."""
    require_load_tracking(table, quarantine)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        lines_df = batch_df.select(
            F.col("body").alias(LINE), *_arrival_partition_columns()
        )
        _land_batch(lines_df, table, batch_id)

    projected = text_stream.select("topic", "seq", "ts", "body", "undecoded")
    handler = with_decode_quarantine(write_batch, quarantine)
    return StreamJob(
        projected, _with_periodic_compaction(handler, compact_every, table, quarantine)
    )


def land_typed_rows(
    text_stream: Subscription,
    line_format: LineFormat,
    table: Table,
    quarantine: Table,
    *,
    compact_every: int | None = COMPACTION_INTERVAL_BATCHES,
    **partition_exprs: Column,
) -> StreamJob:
    """Parse a text stream into a typed table, quarantining invalid messages with a reason.

    The table may use any columns from the line format or the stream. For a partition level with
    no field, pass ``pri_part`` or ``sub_part`` as an expression over those columns. No watermark
    is applied, so late-arriving messages are always written to the correct partition.
    """
    require_load_tracking(table, quarantine)
    is_valid = F.col(STATUS_COLUMN) == GOOD
    bad_body = F.when(~is_valid, F.coalesce("undecoded", F.col("body").cast("binary")))
    output_cols = [*table.schema.names, *partition_exprs]

    def parse(df: DataFrame) -> DataFrame:
        parsed_df = line_format.parse(df, "body").withColumns(
            {**partition_exprs, "bad": bad_body}
        )
        return parsed_df.select(
            *dict.fromkeys([*output_cols, "topic", "seq", STATUS_COLUMN, "bad"])
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        reason = F.when(~is_valid, F.col(STATUS_COLUMN))
        body = F.col("bad")
        with cached(batch_df):
            valid_df = batch_df.filter(is_valid).select(*output_cols)
            writes = [
                partial(append_once, valid_df, table, batch_id, any_name=True),
                partial(
                    set_aside, batch_df, quarantine, batch_id, reason=reason, body=body
                ),
            ]
            run_concurrently(table.spark, writes)

    return StreamJob(
        text_stream.transform(parse),
        _with_periodic_compaction(write_batch, compact_every, table, quarantine),
    )
