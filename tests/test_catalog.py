from __future__ import annotations

from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest

from quayside import (
    BY_NAME,
    SUB,
    ColumnDescription,
    Partition,
    TableDescription,
    Warehouse,
    by_list,
    columns_of,
    default_partition,
    errors,
    list_partition,
    named_partition,
    range_partition,
    read_frame,
    row_table,
)
from quayside.catalog.description import PartitionLevel
from quayside.catalog.requests import merge_duplicate_partitions
from quayside.operators.loading import load_table
from quayside.parallel import run_concurrently
from tests.events import (
    EVENT_PARTITIONS,
    EVENTS,
    EVENTS_WITH_PARTITIONS,
    make_events_df,
    make_event_description,
)
from tests.helpers import to_multiset, list_table_data_files, make_df, read_stored_rows
from tests.odd_tables import EDGE_CASE_NAMES


class TestTables:
    @pytest.mark.parametrize("database", [None, "", "Upper", "a.b"])
    def test_rejects_invalid_database_name(self, spark, database):
        with pytest.raises(errors.InvalidDescription):
            Warehouse(spark, database)

    def test_description_round_trips_through_catalog(self, warehouse):
        columns = (
            ColumnDescription("day", "int", "it's ${env:HOME} \\"),
            ColumnDescription("kind", "string", ""),
            ColumnDescription("select", "map<string,array<struct<a:decimal(12,2)>>>"),
        )
        options = {"file_format": "orc", "compressed": True, "tracks_loads": True}
        description = make_event_description(
            comment="\n'", field_delimiter="\t", **options
        )
        description = replace(description, columns=columns)
        warehouse.create_table(description)
        assert warehouse.table("events").description == description

    @pytest.mark.parametrize(
        ("change", "reason"),
        [
            ({"name": "two words"}, "bad_name"),
            ({"columns": []}, "bad_columns"),
            ({"columns": [ColumnDescription("day", "int")] * 2}, "bad_columns"),
            ({"columns": [ColumnDescription("day", "bignum")]}, "bad_columns"),
            ({"columns": [ColumnDescription("day", "int, extra int")]}, "bad_columns"),
            ({"file_format": "tape"}, "bad_format"),
            ({"primary": None}, "bad_partitioning"),
            ({"primary": PartitionLevel("hash", "day")}, "bad_partitioning"),
            ({"sub": by_list("missing")}, "bad_partitioning"),
        ],
    )
    def test_rejects_invalid_description_without_side_effects(
        self, spark, warehouse, change, reason
    ):
        with pytest.raises(errors.InvalidDescription) as exc_info:
            warehouse.create_table(replace(make_event_description(), **change))
        assert exc_info.value.reason == reason
        assert not spark.catalog.databaseExists(warehouse.database)

    def test_create_and_ensure_preserve_existing_table(self, warehouse, events):
        with pytest.raises(errors.TableExists):
            warehouse.create_table(make_event_description())
        with pytest.raises(errors.SchemaMismatch):
            warehouse.ensure_table(make_event_description(sub=None))
        assert read_stored_rows(
            warehouse.ensure_table(make_event_description())
        ) == to_multiset(EVENTS_WITH_PARTITIONS)

    def test_load_table_is_idempotent(self, spark, warehouse, events):
        load_table(
            make_events_df(spark, EVENTS),
            warehouse,
            make_event_description(),
            EVENT_PARTITIONS,
        )
        assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS)

    @pytest.mark.parametrize(
        ("compressed", "codec"), [(False, "UNCOMPRESSED"), (True, "SNAPPY")]
    )
    def test_data_files_use_configured_compression(
        self, spark, warehouse, compressed, codec
    ):
        description = make_event_description(compressed=compressed)
        table = load_table(
            make_events_df(spark, EVENTS[:1]), warehouse, description, EVENT_PARTITIONS
        )
        (file,) = list_table_data_files(table)
        assert pq.read_metadata(file).row_group(0).column(0).compression == codec

    def test_data_column_can_share_partition_column_name(self, spark, warehouse):
        description = TableDescription(
            "t", columns_of("pri_part int"), primary=by_list("pri_part")
        )
        partitions = [list_partition("one", [1]), default_partition()]
        table = load_table(
            make_df(spark, "pri_part int", [1, 2]), warehouse, description, partitions
        )
        assert to_multiset(read_frame(table, ["one"])) == to_multiset([1])

    @pytest.mark.parametrize(
        "command", ["table", "table_info", "drop_table", "truncate_table"]
    )
    def test_missing_table_raises_not_found(self, warehouse, command):
        with pytest.raises(errors.TableNotFound):
            getattr(warehouse, command)("missing")

    def test_drop_removes_data_and_partition_definitions(self, warehouse, events):
        warehouse.drop_table("events")
        assert not warehouse.table_exists("events")
        assert not list_table_data_files(events)
        assert warehouse.create_table(make_event_description()).partitions() == []

    def test_truncate_preserves_partition_definitions(self, warehouse, events):
        warehouse.truncate_table("events")
        assert not read_stored_rows(events)
        assert not list_table_data_files(events)
        assert events.partitions() == list(EVENT_PARTITIONS)

    def test_truncate_unpartitioned_table(self, spark, warehouse):
        description = make_event_description(primary=None, sub=None)
        table = load_table(make_events_df(spark, EVENTS), warehouse, description)
        table.truncate()
        assert not read_stored_rows(table)


class TestPartitions:
    def test_string_representation(self):
        assert [*map(str, EVENT_PARTITIONS[1:4])] == [
            "0:late:20",
            "0:default:",
            "1:ab:a,b",
        ]

    def test_edge_case_names_support_write_read_and_drop(self, spark, warehouse):
        df = make_df(
            spark, "line string, pri_part string", zip(EDGE_CASE_NAMES, EDGE_CASE_NAMES)
        )
        table = load_table(df, warehouse, row_table("odd", primary=BY_NAME))
        assert read_stored_rows(table) == to_multiset(df)
        for name in EDGE_CASE_NAMES:
            assert to_multiset(read_frame(table, [name])) == to_multiset([name])
            table.drop_partition(name)
        assert not list_table_data_files(table)
        assert not table.partitions()

    def test_list_values_round_trip_through_catalog(self, warehouse):
        table = warehouse.create_table(make_event_description())
        table.declare(list_partition("odd", EDGE_CASE_NAMES, SUB))
        assert warehouse.table_info("events").partitions == [
            list_partition("odd", EDGE_CASE_NAMES, SUB)
        ]

    @pytest.mark.parametrize(
        ("partition", "error"),
        [
            (range_partition("fine", 40), errors.PartitionExists),
            (range_partition("new", "soon"), errors.InvalidPartition),
            (list_partition("new", [1]), errors.InvalidPartition),
            (named_partition("new", 2), errors.InvalidPartition),
        ],
    )
    def test_declare_rejects_all_partitions_if_any_is_invalid(
        self, warehouse, partition, error
    ):
        table = warehouse.create_table(make_event_description())
        with pytest.raises(error):
            table.declare(range_partition("fine", 30), partition)
        assert table.partitions() == []

    def test_range_partition_requires_bound(self):
        with pytest.raises(errors.InvalidPartition):
            range_partition("open", None)

    def test_declare_is_thread_safe(self, spark, warehouse):
        table = warehouse.create_table(row_table("shared", primary=BY_NAME))
        partitions = [named_partition(f"p{i}") for i in range(16)]
        run_concurrently(
            spark, (partial(table.declare, partition) for partition in partitions)
        )
        assert set(table.partitions()) == set(partitions)

    def test_has_partition_matches_exact_name_at_any_level(self, events):
        assert [*filter(events.has_partition, ["early", "ab", "Early", "a"])] == [
            "early",
            "ab",
        ]

    def test_drop_subpartition_preserves_primary_with_same_name(self, events):
        expected_files = {
            file
            for file in list_table_data_files(events)
            if "sub_part=ab" in file.parts
        }
        events.drop_partition("default", SUB)
        assert read_stored_rows(events, "id") == to_multiset([1, 3, 5])
        assert list_table_data_files(events) == expected_files
        assert events.partitions() == list(EVENT_PARTITIONS[:4])

    def test_drop_partitions_is_all_or_nothing(self, events):
        with pytest.raises(errors.PartitionNotFound):
            events.drop_partitions(["default", "missing"])
        events.drop_partitions(["early", "late", "early"])
        assert read_stored_rows(events, "id") == to_multiset([5, 6])
        assert [partition.name for partition in events.partitions()] == [
            "default",
            "ab",
            "default",
        ]

    def test_truncate_primary_partition_and_subpartition(self, events):
        events.truncate_partition("early")
        events.truncate_partition("late", "ab")
        assert read_stored_rows(events, "id") == to_multiset([4, 5, 6])
        assert events.partitions() == list(EVENT_PARTITIONS)

    def test_drop_and_truncate_reject_undeclared_partitions(self, events):
        for command in (
            partial(events.drop_partition, "ab"),
            partial(events.truncate_partition, "missing"),
            partial(events.truncate_partition, "early", "late"),
        ):
            with pytest.raises(errors.PartitionNotFound):
                command()
        assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS)

    def test_merging_duplicate_partitions_adds_only_unassigned_values(self):
        requests = [("x", "a"), ("y", "ab"), ("x", "bc")]
        merged = merge_duplicate_partitions(
            Partition(0, name, "list", (*values,)) for name, values in requests
        )
        assert [*map(str, merged)] == ["0:x:a,c", "0:y:a,b"]
