from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside import (
    BY_NAME,
    TableDescription,
    columns_of,
    errors,
    named_partition,
    read_records,
    read_rows,
    record_table,
    row_table,
    save_records,
    save_rows,
)
from tests.events import EVENTS_WITH_PARTITIONS
from tests.helpers import to_multiset, make_df, read_stored_rows
from tests.odd_tables import INVALID_UTF8


def field_rows(spark, rows):
    return make_df(spark, "field_values array<string>", rows)


@given(
    rows=st.lists(
        st.lists(st.text().filter(lambda field: "\x01" not in field), min_size=1)
    )
)
def test_rows_round_trip(spark, warehouse, rows):
    table = warehouse.ensure_table(row_table("rows", tracks_loads=True))
    save_rows(field_rows(spark, rows), table)
    assert to_multiset(read_rows(table)) == to_multiset(rows)
    assert to_multiset(read_rows(table, decode=False)) == to_multiset(
        [*map(str.encode, row)] for row in rows
    )


def test_undecoded_fields_allow_invalid_utf8(spark, warehouse):
    table = warehouse.create_table(row_table("rows"))
    save_rows(make_df(spark, "raw array<binary>", [INVALID_UTF8]), table)
    assert to_multiset(read_rows(table, decode=False)) == to_multiset([INVALID_UTF8])


def test_save_and_read_use_table_delimiter(spark, warehouse):
    warehouse.create_table(row_table("rows", field_delimiter="."))
    save_rows(field_rows(spark, [["a\x01", "b.c"], []]), warehouse.table("rows"))
    assert read_stored_rows(warehouse.table("rows")) == to_multiset(["a\x01.b.c", ""])
    assert to_multiset(read_rows(warehouse.table("rows"))) == to_multiset(
        [["a\x01", "b", "c"], [""]]
    )


@pytest.mark.parametrize(
    ("row", "lossless"),
    [(None, False), (["a", None], False), (["a\x01"], True), ([], True)],
)
def test_invalid_row_fails_save_and_leaves_table_unchanged(
    spark, warehouse, row, lossless
):
    table = warehouse.create_table(row_table("rows", primary=BY_NAME))
    table.declare(named_partition("p"))
    save_rows(field_rows(spark, [["old"]]), table, "p")
    with pytest.raises(errors.UnsavableFields):
        save_rows(
            field_rows(spark, [["new"], row]).repartition(2),
            table,
            "p",
            lossless=lossless,
        )
    assert read_stored_rows(table, "line") == to_multiset(["old"])


def test_typed_table_round_trips_as_rows(events):
    assert to_multiset(read_rows(events, ["late"])) == to_multiset(
        [["3", "10", "b"], ["4", "19", ""]]
    )
    save_rows(read_rows(events), events, overwrite=False)
    assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS * 2)


def test_typed_table_rejects_rows_not_matching_schema(spark, events):
    for row in (["1", "2"], ["1", "two", "a"], ["1", None, "a"]):
        with pytest.raises(errors.UnsavableFields):
            save_rows(field_rows(spark, [row]), events)
    assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS)


def test_lossy_cast_fails_save_and_leaves_table_unchanged(spark, warehouse):
    columns = columns_of("amount decimal(5,2), day date, time timestamp_ntz")
    table = warehouse.create_table(TableDescription("typed", columns))
    save_rows(
        field_rows(spark, [["1.2", "2025-03-01", "2025-03-01 10:00:00.25"]]), table
    )
    for row in (
        ["1.239", "", ""],
        ["", "2025", ""],
        ["", "", "2025-03-01 10:00:00.1234567"],
    ):
        with pytest.raises(errors.UnsavableFields):
            save_rows(field_rows(spark, [row]), table)
    assert to_multiset(read_rows(table)) == to_multiset(
        [["1.20", "2025-03-01", "2025-03-01 10:00:00.25"]]
    )


def test_saving_multiple_fields_requires_delimiter(spark, warehouse):
    table = warehouse.create_table(row_table("rows", field_delimiter=""))
    with pytest.raises(errors.InvalidConfiguration):
        save_rows(field_rows(spark, [["a", "b"]]), table)


def test_records_round_trip_byte_for_byte(spark, warehouse):
    table = warehouse.create_table(record_table("records", primary=BY_NAME))
    table.declare(named_partition("p"), named_partition("q"))
    payloads = [b"", b"", b"\n\x01\x00", *INVALID_UTF8]
    for partition_name in "pqp":
        save_records(make_df(spark, "data binary", payloads), table, partition_name)
    assert to_multiset(read_records(table, ["p"])) == to_multiset(payloads)


def test_save_records_and_save_rows_reject_string_column(spark, warehouse):
    text_df = make_df(spark, "text string", ["a"])
    with pytest.raises(errors.SchemaMismatch):
        save_records(text_df, warehouse.create_table(record_table("records")))
    with pytest.raises(errors.SchemaMismatch):
        save_rows(text_df, warehouse.create_table(row_table("rows")))
