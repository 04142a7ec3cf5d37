"""Quarantine and dead-letter tables for messages that couldn't be processed or sent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.catalog.description import TableDescription, columns_of
from quayside.catalog.table import Table
from quayside.functions.line_format import BAD_UTF8
from quayside.parallel import run_concurrently
from quayside.sources.frames import append_once
from quayside.streaming.jobs import BatchHandler

_ORIGIN_COLUMNS = ("topic", "seq")


def reject_table(name: str) -> TableDescription:
    columns = columns_of("topic string, seq bigint, reason string, body binary")
    return TableDescription(name, columns, compressed=True, tracks_loads=True)


def origin_columns(messages: DataFrame) -> list[Column]:
    """Return the source topic and offset columns, or nulls for rows that didn't come from a bus."""
    columns = messages.columns
    return [
        F.col(name) if name in columns else F.lit(None).alias(name)
        for name in _ORIGIN_COLUMNS
    ]


def set_aside(
    messages: DataFrame, table: Table, batch_id: str, *, reason: Column, body: Column
) -> None:
    """Append messages with a non-null rejection reason, including their raw body and origin."""
    rejects_df = messages.select(
        *origin_columns(messages), reason.alias("reason"), body.alias("body")
    )
    append_once(rejects_df.filter(F.isnotnull("reason")), table, batch_id)


def with_decode_quarantine(handler: BatchHandler, quarantine: Table) -> BatchHandler:
    """Wrap a text batch handler to quarantine invalid UTF-8 and process the remaining messages."""
    undecoded = F.col("undecoded")
    reason = F.when(undecoded.isNotNull(), BAD_UTF8)

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        valid_df = batch_df.filter(undecoded.isNull()).drop("undecoded")
        write_rejects = partial(
            set_aside, batch_df, quarantine, batch_id, reason=reason, body=undecoded
        )
        run_concurrently(
            quarantine.spark, [partial(handler, valid_df, batch_id), write_rejects]
        )

    return route_batch
