from __future__ import annotations

import random
import re
from dataclasses import replace
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quayside import (
    BY_NAME,
    SUB,
    TableDescription,
    by_list,
    by_range,
    columns_of,
    default_partition,
    errors,
    list_partition,
    range_partition,
    read_frame,
    read_range,
    row_count,
    save_frame,
    table_size,
)
from quayside.catalog import properties
from quayside.operators import backfill, migration
from quayside.operators.compaction import compact
from quayside.operators.loading import load_table
from quayside.operators.replication import compare_tables, sync_replica
from quayside.operators.rerouting import reroute, split_default_partitions
from quayside.operators.retention import roll_over
from quayside.operators.table_audits import count_misplaced_rows
from quayside.operators.upsert import upsert
from tests.events import (
    EVENT_PARTITIONS,
    EVENTS,
    EVENTS_WITH_PARTITIONS,
    make_events_df,
    make_event_description,
)
from tests.helpers import (
    to_multiset,
    crashing_at,
    list_table_data_files,
    make_df,
    get_query_plan,
    read_stored_rows,
)


def get_partition_pairs(files):
    """Return the (primary, sub) partition names parsed from the data file paths."""
    return {
        tuple(segment.split("=")[1] for segment in file.parts if "_part=" in segment)
        for file in files
    }


class TestUpsert:
    @pytest.mark.parametrize(
        ("tracks_loads", "keep"), [(False, "greatest"), (True, "least")]
    )
    def test_incremental_upserts_match_deduplicated_full_load(
        self, spark, warehouse, tracks_loads, keep
    ):
        table = warehouse.create_table(
            make_event_description(tracks_loads=tracks_loads)
        )
        table.declare(*EVENT_PARTITIONS)
        rng = random.Random(3)
        ids = [*range(30), *[0] * 15]
        days = [None, *range(25)]
        rows = [
            (rng.choice(ids), rng.choice(days), rng.choice("abz")) for _ in range(90)
        ]
        for batch in (rows[:30], rows[20:60], [], rows[60:]):
            upsert(
                make_events_df(spark, batch), table, ["id"], ["day", "kind"], keep=keep
            )

        def get_sort_key(row):
            return -1 if row[1] is None else row[1], row[2]

        expected_by_id = {
            row[0]: row
            for row in sorted(rows, key=get_sort_key, reverse=keep == "least")
        }
        assert to_multiset(read_frame(table)) == to_multiset(expected_by_id.values())

    def test_rewrites_only_affected_partitions(self, spark, events):
        files_before = list_table_data_files(events)
        updates_df = make_events_df(spark, [(1, 15, "a"), (4, 0, "a"), EVENTS[4]])
        upsert(updates_df, events, ["id"], ["day"])
        files_after = list_table_data_files(events)
        assert get_partition_pairs(files_before ^ files_after) == {
            ("early", "ab"),
            ("late", "ab"),
        }
        assert read_stored_rows(events) == to_multiset(
            [(1, 15, "a", "late", "ab"), *EVENTS_WITH_PARTITIONS[1:]]
        )

        upsert(updates_df, events, ["id"], ["day"])
        assert list_table_data_files(events) == files_after

    def test_retry_completes_interrupted_upsert(self, spark, events):
        updates_df = make_events_df(spark, [(1, 15, "a")])
        save_frame(updates_df, events, overwrite=False)
        upsert(updates_df, events, ["id"], ["day"])
        assert to_multiset(read_frame(events)) == to_multiset(
            [(1, 15, "a"), *EVENTS[1:]]
        )

    def test_rejects_null_merge_key(self, spark, events):
        with pytest.raises(errors.MissingKey, match="id is null"):
            upsert(
                make_events_df(spark, [(1, 15, "a"), (None, 1, "a")]),
                events,
                ["id"],
                ["day"],
            )
        assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS)

    def test_partially_deduplicates_skewed_key_before_shuffle(self, spark, events):
        events.truncate()
        skewed_df = spark.range(900).selectExpr(
            "least(id, 7) AS id", "int(id) AS day", "'a' AS kind"
        )
        with mock.patch(f"{upsert.__module__}.write_folders") as mock_write:
            upsert(skewed_df, events, ["id"], ["day"])
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit",
            get_query_plan(mock_write.call_args.args[0]),
        )


class TestRerouting:
    def test_counts_misplaced_rows_per_partition_level(self, spark, events):
        save_frame(
            make_events_df(spark, [(7, 1, "a"), (8, 15, "a")]), events, "late", "ab"
        )
        expected_counts = [("early", 2, 0), ("late", 3, 1), ("default", 2, 0)]
        assert to_multiset(count_misplaced_rows(events)) == to_multiset(expected_counts)
        assert to_multiset(count_misplaced_rows(events, SUB)) == to_multiset(
            [("ab", 4, 0), ("default", 3, 0)]
        )

    def test_split_moves_only_rows_matching_new_partitions(self, events):
        files_before = list_table_data_files(events)
        split_default_partitions(
            events, range_partition("next", 30), list_partition("z", "z", SUB)
        )
        moved_by_id = {2: (2, 9, "z", "early", "z"), 5: (5, 20, "a", "next", "ab")}
        assert read_stored_rows(events) == to_multiset(
            moved_by_id.get(event[0], event) for event in EVENTS_WITH_PARTITIONS
        )
        assert get_partition_pairs(files_before - list_table_data_files(events)) == {
            ("early", "default"),
            ("default", "ab"),
        }
        assert not any(partition.may_hold_strays for partition in events.partitions())

    def test_reroute_preserves_existing_rows_in_target_partition(self, spark, events):
        save_frame(
            make_events_df(spark, [(7, 1, "a")]),
            events,
            "late",
            "default",
            overwrite=False,
        )
        reroute(events)
        assert read_stored_rows(events) == to_multiset(
            [*EVENTS_WITH_PARTITIONS, (7, 1, "a", "early", "ab")]
        )

    def test_unroutable_row_is_not_moved_and_partition_stays_flagged(
        self, spark, events
    ):
        events.drop_partition("default")
        save_frame(make_events_df(spark, [(7, 99, "a")]), events, "early")
        reroute(events)
        assert read_stored_rows(events, "id", "pri_part") == to_multiset(
            [(7, "early"), (3, "late"), (4, "late")]
        )
        assert events.partition("early").may_hold_strays


class TestCompaction:
    def test_rewrites_only_fragmented_partitions(self, spark, events):
        save_frame(make_events_df(spark, EVENTS[:2]), events, overwrite=False)
        files_before = list_table_data_files(events)
        assert compact(events) == 2
        assert read_stored_rows(events) == to_multiset(
            [*EVENTS_WITH_PARTITIONS, *EVENTS_WITH_PARTITIONS[:2]]
        )
        assert (
            len(list_table_data_files(events)),
            len(files_before & list_table_data_files(events)),
        ) == (6, 4)
        assert compact(events) == 0

    @pytest.mark.parametrize("file_format", ["parquet", "orc"])
    def test_splits_large_partition_by_target_file_size(
        self, spark, warehouse, file_format
    ):
        table = warehouse.create_table(make_event_description(file_format=file_format))
        table.declare(*EVENT_PARTITIONS)
        df = spark.range(0, 40_000, 1, 40).withColumns(
            {"day": F.lit(1), "kind": F.lit("a")}
        )
        save_frame(df, table, "early", "ab")
        compact(table, target_file_bytes=table_size(table) // 3 + 1)
        assert len(list_table_data_files(table)) == 3
        assert read_stored_rows(table, "id") == to_multiset(range(40_000))

    def test_recovers_from_crash_before_dropping_compacted_loads(
        self, spark, warehouse
    ):
        table = warehouse.create_table(make_event_description(tracks_loads=True))
        table.declare(*EVENT_PARTITIONS)
        for _ in range(2):
            save_frame(make_events_df(spark, EVENTS), table, overwrite=False)
        with crashing_at(table, "drop_folders"):
            compact(table)
        save_frame(make_events_df(spark, EVENTS), table, overwrite=False)
        compact(table)
        assert read_stored_rows(table) == to_multiset(EVENTS_WITH_PARTITIONS * 3)
        assert len(list_table_data_files(table)) == 6

    def test_unpartitioned_table_requires_load_tracking(self, spark, warehouse):
        description = make_event_description(primary=None, sub=None)
        with pytest.raises(errors.InvalidConfiguration):
            compact(warehouse.create_table(description))
        table = warehouse.create_table(
            replace(description, name="loads", tracks_loads=True)
        )
        assert compact(table) == 0
        save_frame(make_events_df(spark, EVENTS).repartition(3), table, overwrite=False)
        assert (compact(table), len(list_table_data_files(table))) == (1, 1)
        assert read_stored_rows(table) == to_multiset(EVENTS)


@pytest.fixture
def target(warehouse, events):
    return warehouse.create_table(replace(events.description, name="copy"))


class TestReplication:
    def test_rewrites_only_out_of_sync_partitions(self, spark, events, target):
        sync_replica(events, target)
        files_before = list_table_data_files(target)
        save_frame(make_events_df(spark, [(1, 8, "a")]), events, "early", "ab")
        events.truncate_partition("late", "ab")
        target.truncate_partition("default", "ab")

        diffs = to_multiset(sync_replica(events, target).filter("state <> 'same'"))
        assert diffs == to_multiset(
            [
                ("early", "ab", "differs"),
                ("late", "ab", "surplus"),
                ("default", "ab", "missing"),
            ]
        )
        assert get_partition_pairs(files_before ^ list_table_data_files(target)) == {
            diff[:2] for diff in diffs
        }
        assert read_stored_rows(target) == read_stored_rows(events)
        assert target.partition("early").may_hold_strays
        assert to_multiset(
            compare_tables(events, target).select("state")
        ) == to_multiset(["same"] * 5)

    def test_compare_tables_detects_subtle_differences(self, spark, warehouse):
        noon = datetime(2025, 3, 1, 12)
        cases = {
            "null moved": ([("a", None, [])], [(None, "a", [])]),
            "null in list": ([("a", "b", [noon, None])], [("a", "b", [noon])]),
            "microsecond": (
                [("a", "b", [noon])],
                [("a", "b", [noon.replace(microsecond=1)])],
            ),
            "repeats": ([("a", "b", [])] * 2, [("c", "d", [])] * 2),
        }
        schema = "one string, other string, times array<timestamp_ntz>"
        tables = []
        for table_index, name in enumerate(("original", "copy")):
            rows = [
                (*row, case)
                for case, rows_by_table in cases.items()
                for row in rows_by_table[table_index]
            ]
            description = TableDescription(name, columns_of(schema), primary=BY_NAME)
            df = make_df(spark, f"{schema}, pri_part string", rows)
            tables.append(load_table(df, warehouse, description))
        assert to_multiset(compare_tables(*tables)) == to_multiset(
            (case, "differs") for case in cases
        )


class TestBackfill:
    def test_resume_skips_completed_and_rewrites_partial_partitions(
        self, events, target
    ):
        backfill.Backfill(events, target).run(stop_after=1)
        completed_files = list_table_data_files(target)
        save_frame(read_frame(events, ["early"], ["ab"]), target, overwrite=False)

        resumed = backfill.Backfill(events, target)
        assert resumed.pending() == ["early", "late"]
        resumed.run()
        assert resumed.finished() == {"default": 1, "early": 2, "late": 2}
        assert completed_files < list_table_data_files(target)
        assert read_stored_rows(target) == to_multiset(EVENTS_WITH_PARTITIONS)

    def test_preserves_source_partition_of_misplaced_rows(self, spark, events, target):
        save_frame(
            make_events_df(spark, [(7, 1, "z")]), events, "late", "ab", overwrite=False
        )
        backfill.Backfill(events, target).run()
        assert read_stored_rows(target) == read_stored_rows(events)
        flagged_partitions = [
            partition.name
            for partition in target.partitions()
            if partition.may_hold_strays
        ]
        assert flagged_partitions == ["late", "ab"]

    def test_row_count_mismatch_does_not_mark_partition_complete(
        self, events, target, monkeypatch
    ):
        monkeypatch.setattr(backfill, "row_count", lambda table, names: 1)
        with pytest.raises(errors.CopyMismatch):
            backfill.Backfill(events, target).run()
        assert backfill.Backfill(events, target).finished() == {}


class TestMigration:
    CHANGES = {"file_format": "orc", "primary": by_list("kind"), "sub": None}
    PARTITIONS = (list_partition("a", "a"), default_partition())

    def test_migrates_rows_to_new_layout(self, warehouse, events):
        new_table = migration.migrate_table(
            warehouse, "events", "new", self.PARTITIONS, **self.CHANGES
        )
        assert to_multiset(read_frame(new_table)) == to_multiset(EVENTS)
        assert row_count(new_table, ["a"]) == 2
        assert not warehouse.table_exists("events")

    def test_preserves_source_table_on_row_count_mismatch(
        self, warehouse, events, monkeypatch
    ):
        monkeypatch.setattr(migration, "row_count", lambda table: len(table.name))
        with pytest.raises(errors.CopyMismatch):
            migration.migrate_table(
                warehouse, "events", "new", self.PARTITIONS, **self.CHANGES
            )
        assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS)


def test_roll_over_drops_all_expired_partitions_after_missed_runs(spark, warehouse):
    description = TableDescription(
        "days", columns_of("day date"), primary=by_range("day")
    )
    table = warehouse.create_table(description)
    source_df = make_df(spark, "day date", [date(2025, 3, day) for day in range(1, 10)])
    dropped = [
        roll_over(table, source_df, date(2025, 3, day), 3) for day in (1, 2, 3, 3, 5)
    ]
    assert dropped == [[], [], [], [], ["p_20250301", "p_20250302"]]
    retained_rows = [(date(2025, 3, 3), "p_20250303"), (date(2025, 3, 5), "p_20250305")]
    assert read_stored_rows(table) == to_multiset(retained_rows)


def test_read_range_on_synced_replica_matches_source(spark, warehouse, events):
    replica = warehouse.create_table(make_event_description("replica"))
    sync_replica(events, replica)
    events.drop_partitions(["early", "late"])
    events.declare(range_partition("early", 5))
    save_frame(
        make_events_df(spark, [(7, 7, "a"), (8, 15, "a")]), events, overwrite=False
    )
    sync_replica(events, replica)
    assert replica.partitions() == events.partitions()
    for day, expected_row in ((7, (7, 7, "a")), (15, (8, 15, "a"))):
        assert to_multiset(read_range(replica, day, day)) == to_multiset([expected_row])


def test_save_fetches_partition_definitions_once(spark, events):
    with mock.patch.object(
        properties, "catalog_entry", wraps=properties.catalog_entry
    ) as mock_catalog_entry:
        save_frame(make_events_df(spark, EVENTS), events)
    assert mock_catalog_entry.call_count == 1
