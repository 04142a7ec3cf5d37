"""Tests for partitioned tables created directly with Spark."""

from __future__ import annotations

import pytest

from quayside import (
    PRIMARY,
    errors,
    load_frame,
    read_frame,
    row_count,
    save_frame,
    table_size,
)
from quayside.catalog.foreign import NULL_PARTITION_NAME
from quayside.operators.compaction import compact
from tests.helpers import (
    to_multiset,
    list_table_data_files,
    make_df,
    settings,
    read_stored_rows,
)

SPECIAL_CHARS_VALUE = "a:b/c='d' %41\\"
SCHEMA = "id int, day int, kind string"
ROWS = [(1, 9, "a"), (2, 9, SPECIAL_CHARS_VALUE), (3, 10, "a"), (4, 10, None)]
OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


@pytest.fixture
def table(spark, warehouse):
    warehouse.create_database()
    df = make_df(spark, SCHEMA, ROWS)
    df.write.partitionBy("day", "kind").saveAsTable(f"{warehouse.database}.plain")
    return warehouse.table("plain")


def test_partition_listing_and_pruning(spark, table):
    assert {partition.name for partition in table.partitions()} == {
        "9",
        "10",
        "a",
        SPECIAL_CHARS_VALUE,
        NULL_PARTITION_NAME,
    }
    assert table.has_partition(SPECIAL_CHARS_VALUE) and not table.has_partition("09")
    assert to_multiset(read_frame(table, None, [NULL_PARTITION_NAME])) == to_multiset(
        ROWS[3:]
    )
    selected_files = {
        file for file in list_table_data_files(table) if "day=9" in file.parts
    }
    for file in list_table_data_files(table) - selected_files:
        # Corrupt the other partitions' files so that reads fail unless they are pruned.
        file.write_bytes(b"damaged")
    assert to_multiset(
        read_frame(table, ["9", "no number"], [SPECIAL_CHARS_VALUE])
    ) == to_multiset([ROWS[1]])
    assert to_multiset(load_frame(spark, f"{table}/9")) == to_multiset(ROWS[:2])
    assert row_count(table, ["9"]) == 2
    assert table_size(table, ["9"]) == sum(
        file.stat().st_size for file in selected_files
    )


@pytest.mark.parametrize("mode", ["STATIC", "DYNAMIC"])
def test_save_replaces_target_regardless_of_session_overwrite_mode(spark, table, mode):
    with settings(spark, {OVERWRITE_MODE_KEY: mode}):
        save_frame(make_df(spark, "id int", [5]), table, "9", "a")
        assert read_stored_rows(table) == to_multiset([(5, 9, "a"), *ROWS[1:]])
        save_frame(read_frame(table, ["10"], ["a"]), table, "9")
        assert read_stored_rows(table) == to_multiset([(3, 9, "a"), *ROWS[2:]])
        save_frame(make_df(spark, SCHEMA, [(6, 11, "b")]), table)
        assert spark.conf.get(OVERWRITE_MODE_KEY) == mode
    assert to_multiset(spark.table(table.sql_name)) == to_multiset([(6, 11, "b")])


def test_truncate_preserves_partition_and_drop_removes_it(table):
    table.truncate_partition("10")
    table.drop_partition("9")
    assert [partition.name for partition in table.partitions(PRIMARY)] == [
        "10"
    ] and not read_stored_rows(table)
    with pytest.raises(errors.InvalidConfiguration):
        compact(table)
