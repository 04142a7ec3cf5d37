from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quayside import (
    BY_NAME,
    SUB,
    append_once,
    default_partition,
    errors,
    named_partition,
    range_partition,
    read_frame,
    read_range,
    row_count,
    row_table,
    save_frame,
    table_size,
)
from quayside.operators.loading import load_table
from quayside.sources.frames import find_unroutable_rows
from tests.events import (
    EVENT_PARTITIONS,
    EVENTS,
    EVENTS_WITH_PARTITIONS,
    make_events_df,
    make_event_description,
)
from tests.helpers import (
    to_multiset,
    list_table_data_files,
    make_df,
    get_query_plan,
    settings,
    read_stored_rows,
)


def get_scanned_primary_partitions(df):
    return {re.search("pri_part=([^/]+)", path)[1] for path in df.inputFiles()}


class TestReading:
    def test_filters_by_partition_name_at_each_level(self, events):
        for pri_parts, sub_parts, expected_ids in [
            (None, None, [1, 2, 3, 4, 5, 6]),
            (["early", "early", "earl", "ab"], None, [1, 2]),
            (None, ["default"], [2, 4, 6]),
            (["late", "default"], ["ab"], [3, 5]),
            ("late", None, [3, 4]),
            ([], None, []),
        ]:
            assert to_multiset(
                read_frame(events, pri_parts, sub_parts).select("id")
            ) == to_multiset(expected_ids)

    def test_partition_pruning_predicate_pushdown_and_column_pruning(self, events):
        df = read_frame(events, ["late"]).filter("id > 3").select("id")
        assert get_scanned_primary_partitions(df) == {"late"}
        assert "GreaterThan(id,3)" in get_query_plan(df)
        assert "ReadSchema: struct<id:bigint>" in get_query_plan(df)

    def test_rejects_filter_on_missing_partition_level(self, warehouse):
        with pytest.raises(errors.InvalidPartition):
            read_frame(
                warehouse.create_table(make_event_description(sub=None)),
                sub_parts=["ab"],
            )

    def test_read_range_prunes_partitions(self, events):
        for low, high, expected_ids, expected_partitions in [
            (None, 9, [1, 2], {"early"}),
            (9, 10, [1, 2, 3], {"early", "late"}),
            (10, 19, [3, 4], {"late"}),
            (20, None, [5], {"default"}),
            (None, None, [1, 2, 3, 4, 5], {"early", "late", "default"}),
            (19, 9, [], set()),
        ]:
            df = read_range(events, low, high)
            assert (
                to_multiset(df.select("id")),
                get_scanned_primary_partitions(df),
            ) == (to_multiset(expected_ids), expected_partitions)

    def test_read_range_on_list_partitions(self, events):
        assert to_multiset(
            read_range(events, "b", "z", level=SUB).select("id")
        ) == to_multiset([2, 3])
        assert all(
            "=ab/" not in path
            for path in read_range(events, "c", level=SUB).inputFiles()
        )

    def test_read_range_includes_misplaced_rows(self, spark, events):
        save_frame(
            make_events_df(spark, [(7, 1, "a")]), events, "late", overwrite=False
        )
        assert to_multiset(read_range(events, 0, 5).select("id")) == to_multiset([7])

    def test_read_range_includes_rows_written_before_partition_was_declared(
        self, events
    ):
        events.declare(range_partition("middle", 15), range_partition("next", 30))
        assert to_multiset(read_range(events, 10, 12).select("id")) == to_multiset([3])
        assert to_multiset(read_range(events, 20, 25).select("id")) == to_multiset([5])

    def test_row_count_and_table_size(self, events):
        file_sizes = {
            file: file.stat().st_size for file in list_table_data_files(events)
        }
        early_ab_sizes = [
            size
            for file, size in file_sizes.items()
            if "=early/sub_part=ab/" in str(file)
        ]
        assert (row_count(events), table_size(events)) == (6, sum(file_sizes.values()))
        assert (row_count(events, [], ["ab"]), row_count(events, ["early"] * 2)) == (
            3,
            2,
        )
        assert [table_size(events, ["early"], ["ab"])] == early_ab_sizes
        assert (row_count(events, ["missing"]), table_size(events, ["missing"])) == (
            0,
            0,
        )


class TestSaving:
    @pytest.mark.parametrize(
        ("names", "placed", "kept_ids"),
        [
            ((None, None), ("early", "ab"), []),
            (("late", None), ("late", "ab"), [1, 2, 5, 6]),
            (("late", "default"), ("late", "default"), [1, 2, 3, 5, 6]),
            ((None, "default"), ("early", "default"), [1, 3, 5]),
        ],
    )
    def test_overwrite_replaces_only_target_partitions(
        self, spark, events, names, placed, kept_ids
    ):
        files_before = list_table_data_files(events)
        save_frame(make_events_df(spark, [(7, 1, "a")]), events, *names)
        retained_rows = [
            event for event in EVENTS_WITH_PARTITIONS if event[0] in kept_ids
        ]
        assert read_stored_rows(events) == to_multiset(
            [*retained_rows, (7, 1, "a", *placed)]
        )
        assert len(files_before & list_table_data_files(events)) == len(retained_rows)
        assert events.partitions() == list(EVENT_PARTITIONS)

    def test_append_preserves_duplicates(self, spark, events):
        save_frame(make_events_df(spark, EVENTS), events, overwrite=False)
        assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS * 2)

    @pytest.mark.parametrize(
        "options",
        [
            {},
            {"tracks_loads": True},
            {"file_format": "orc"},
            {"primary": None, "sub": None},
        ],
        ids=["partitioned", "tracks_loads", "orc", "unpartitioned"],
    )
    def test_overwrite_is_safe_in_every_layout(self, spark, warehouse, options):
        description = make_event_description(**options)
        partitions = EVENT_PARTITIONS if description.levels else ()
        table = load_table(
            make_events_df(spark, EVENTS), warehouse, description, partitions
        )

        failing_expr = F.when(F.col("id") < 6, F.col("kind")).otherwise(
            F.raise_error("made-up crash")
        )
        with pytest.raises(Exception, match="made-up crash"):
            save_frame(read_frame(table).withColumn("kind", failing_expr), table)
        assert read_stored_rows(table, "id", "day", "kind") == to_multiset(EVENTS)

        save_frame(read_frame(table), table, overwrite=False)
        save_frame(read_frame(table).filter("id < 3"), table)
        assert read_stored_rows(table, "id") == to_multiset([1, 1, 2, 2])
        assert table_size(table) == sum(
            file.stat().st_size for file in list_table_data_files(table)
        )

        save_frame(make_events_df(spark, []), table)
        assert not read_stored_rows(table)

    def test_rejects_unroutable_rows(self, spark, events):
        events.drop_partition("default", SUB)
        df = make_events_df(spark, EVENTS)
        for overwrite in (True, False):
            with pytest.raises(errors.UnroutableRows, match="level 1"):
                save_frame(df.repartition(3), events, overwrite=overwrite)
        assert read_stored_rows(events, "id") == to_multiset([1, 3, 5])
        assert to_multiset(
            find_unroutable_rows(df, events).select("id")
        ) == to_multiset([2, 4, 6])

    def test_verify_rejects_rows_outside_target_partition(self, spark, events):
        with pytest.raises(errors.UnroutableRows, match='"day":10'):
            save_frame(make_events_df(spark, EVENTS[:3]), events, "early", verify=True)

    def test_rejects_undeclared_target_partition(self, spark, events):
        with pytest.raises(errors.PartitionNotFound):
            save_frame(make_events_df(spark, EVENTS), events, "missing")

    def test_routes_rows_by_partition_name_column(self, spark, warehouse):
        table = warehouse.create_table(row_table("lines", primary=BY_NAME))
        table.declare(named_partition("known"), default_partition())
        schema = "line string, pri_part string"
        save_frame(make_df(spark, schema, [("a", "known"), ("b", None)]), table)
        save_frame(make_df(spark, "line string", ["c"]), table, overwrite=False)
        with pytest.raises(errors.UnroutableRows):
            save_frame(make_df(spark, schema, [("d", "unknown")]), table)
        assert read_stored_rows(table) == to_multiset(
            [("a", "known"), ("b", "default"), ("c", "default")]
        )

    def test_resolves_columns_by_name(self, spark, events):
        save_frame(
            make_df(spark, "kind string, day smallint, id int", [("a", 9, 1)]), events
        )
        assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS[:1])
        df = make_events_df(spark, EVENTS)
        for mismatched_df in (df.drop("id"), df.withColumn("extra", F.lit(1))):
            with pytest.raises(errors.SchemaMismatch):
                save_frame(mismatched_df, events)

    def test_append_once_replaces_rows_with_same_load_id(self, spark, warehouse):
        table = warehouse.create_table(make_event_description(tracks_loads=True))
        table.declare(*EVENT_PARTITIONS)
        for load_id, rows in [
            ("first", EVENTS[:3]),
            ("second", EVENTS[:1]),
            ("first", EVENTS[:2]),
        ]:
            append_once(make_events_df(spark, rows), table, load_id)
        assert read_stored_rows(table, "id") == to_multiset([1, 1, 2])

    def test_append_once_requires_load_tracking(self, spark, events):
        with pytest.raises(errors.InvalidConfiguration):
            append_once(make_events_df(spark, EVENTS), events, "first")

    def test_splits_skewed_partition_and_writes_small_partition_as_one_file(
        self, spark, events
    ):
        day = F.when(F.col("id") % 1000 == 0, 15).otherwise(5).alias("day")
        skewed_df = spark.range(0, 200_000, 1, 8).select(
            "id", day, F.lit("a").alias("kind")
        )
        with settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
        ):
            save_frame(skewed_df, events)
        assert len(read_frame(events, ["early"]).inputFiles()) > 3
        assert len(read_frame(events, ["late"]).inputFiles()) == 1
        assert row_count(events) == 200_000
