"""Tests for partition archiving, data erasure and SCD Type 2 history."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside import BY_NAME, TableDescription, columns_of, errors, table_size
from quayside.operators.archiving import archive_partitions
from quayside.operators.erasure import Erasure
from quayside.operators.history import merge_snapshot, describe_history_table
from quayside.operators.loading import load_table
from tests.helpers import (
    to_multiset,
    crashing_at,
    list_table_data_files,
    make_df,
    read_stored_rows,
)

PARTITION_DATES = {f"p_2025030{day}": date(2025, 3, day) for day in (1, 2, 3)}
FIRST, SECOND, THIRD = PARTITION_DATES


def make_daily_table_description(name, **options):
    return TableDescription(
        name, columns_of("id int, tier string"), primary=BY_NAME, **options
    )


def create_populated_table(warehouse, rows):
    input_df = make_df(warehouse.spark, "id int, tier string, pri_part string", rows)
    return load_table(input_df, warehouse, make_daily_table_description("live"))


def test_archiving_recovers_from_crash_and_appends_late_arriving_rows(warehouse):
    rows = [(1, "a", FIRST), (2, "a", THIRD), (3, "a", "p_1")]
    live = create_populated_table(warehouse, rows)
    archive = warehouse.create_table(
        make_daily_table_description("archive", tracks_loads=True)
    )
    expected_bytes = table_size(live, [FIRST])
    files_before = list_table_data_files(live)
    with crashing_at(live, "drop_partitions"):
        archive_partitions(live, archive, PARTITION_DATES[THIRD])
    assert archive_partitions(live, archive, PARTITION_DATES[THIRD]) == expected_bytes
    assert (
        read_stored_rows(live) == to_multiset(rows[1:])
        and list_table_data_files(live) < files_before
    )
    archive_partitions(
        create_populated_table(warehouse, [(4, "late", FIRST)]),
        archive,
        PARTITION_DATES[THIRD],
    )
    assert read_stored_rows(archive) == to_multiset([rows[0], (4, "late", FIRST)])


def test_erasure_rewrites_only_folders_with_matching_keys(spark, events):
    erasure = Erasure(make_df(spark, "kind string", ["z", "z", None]))
    files_before = list_table_data_files(events)
    partitions_before = events.partitions()
    assert [erasure.apply(events, F.col("kind")) for _ in range(2)] == [1, 0]
    assert read_stored_rows(events, "id") == to_multiset([1, 3, 4, 5, 6])
    assert (
        list_table_data_files(events) < files_before
        and events.partitions() == partitions_before
    )


def test_history_tracks_updates_deletes_and_reinserts_in_date_order(warehouse):
    rows = [(1, None, partition) for partition in PARTITION_DATES] + [
        (2, "a", FIRST),
        (2, "b", FIRST),
        (2, "b", THIRD),
    ]
    snapshots = create_populated_table(warehouse, [*rows, (9, "x", "p_20250230")])
    history = warehouse.create_table(
        describe_history_table("history", snapshots, "id", ["tier"])
    )
    for partition in PARTITION_DATES:
        merge_snapshot(history, snapshots, partition)
    for partition in (SECOND, "p_20250230"):
        with pytest.raises(errors.InvalidPartition):
            merge_snapshot(history, snapshots, partition)
    assert read_stored_rows(
        history, "id", "tier", "valid_from", "valid_to"
    ) == to_multiset(
        [
            (1, None, PARTITION_DATES[FIRST], None),
            (2, "b", PARTITION_DATES[FIRST], PARTITION_DATES[SECOND]),
            (2, "b", PARTITION_DATES[THIRD], None),
        ]
    )
