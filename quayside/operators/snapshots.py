"""Detect changes between two full snapshots stored as primary partitions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.catalog.table import Table
from quayside.functions.delimited import DEFAULT_DELIMITER
from quayside.sources.frames import read_frame
from quayside.streaming.sending import Publisher


def diff_snapshots(
    table: Table, old: str, new: str, key: str, state_columns: Sequence[str]
) -> DataFrame:
    """Return the keys that differ, with ``change`` set to ``added``, ``removed`` or ``changed``.

    A key's state is its set of distinct ``state_columns`` values, so duplicate rows are ignored
    and the comparison is null-safe. Sets are compared with two partial aggregations, which avoids
    shuffling all of a key's rows to a single task.
    """
    snapshot = F.col(table.description.name_columns[0])
    states_df = (
        read_frame(table, [old, new], with_names=True)
        .groupBy(key, *state_columns)
        .agg(
            F.bool_or(snapshot == old).alias("in_old"),
            F.bool_or(snapshot == new).alias("in_new"),
        )
    )
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_old") != F.col("in_new")), "changed")
    )
    return (
        states_df.groupBy(key)
        .agg(change_type.alias("change"))
        .filter(F.isnotnull("change"))
    )


def publish_snapshot_changes(
    table: Table,
    old: str,
    new: str,
    key: str,
    state_columns: Sequence[str],
    publisher: Publisher,
) -> None:
    """Publish each changed key and its change type as a message. Idempotent per snapshot pair."""
    changes_df = diff_snapshots(table, old, new, key, state_columns)
    body = F.concat_ws(DEFAULT_DELIMITER, F.col(key).cast("string"), "change")
    publisher.send_text(
        changes_df.select(body.alias("body")), send_id=f"{table} {old} {new}"
    )
