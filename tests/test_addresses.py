from __future__ import annotations

import pytest

from quayside import (
    errors,
    load_frame,
    load_lines,
    load_records,
    load_rows,
    store_frame,
    store_records,
    store_rows,
)
from tests.events import EVENTS, EVENTS_WITH_PARTITIONS, make_events_df
from tests.helpers import to_multiset, make_df, settings, read_stored_rows
from tests.odd_tables import INVALID_UTF8


@pytest.fixture(params=["folder", "table"])
def address(request, warehouse, tmp_path):
    warehouse.create_database()
    return (
        f"{tmp_path}/saved"
        if request.param == "folder"
        else f"{warehouse.database}.saved"
    )


def field_rows(spark, rows):
    return make_df(spark, "fields array<string>", rows)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_self_overwrite_then_append(spark, address, file_format):
    store_frame(make_events_df(spark, EVENTS), address, file_format=file_format)
    store_frame(load_frame(spark, address).filter("id = 1"), address)
    store_frame(make_events_df(spark, EVENTS), address, overwrite=False)
    loaded_df = load_frame(spark, address)
    assert to_multiset(loaded_df) == to_multiset([EVENTS[0], *EVENTS])
    assert all(path.endswith(file_format) for path in loaded_df.inputFiles())


def test_empty_dataframe_preserves_schema(spark, address):
    store_frame(make_events_df(spark, []), address)
    assert load_frame(spark, address).dtypes == make_events_df(spark, []).dtypes


def test_append_rejects_schema_mismatch(spark, address):
    store_frame(make_events_df(spark, EVENTS), address)
    with pytest.raises(errors.SchemaMismatch):
        store_frame(make_events_df(spark, EVENTS).drop("day"), address, overwrite=False)


def test_failed_overwrite_preserves_existing_rows(spark, address):
    store_rows(field_rows(spark, [["a\nb", ""]]), address)
    with pytest.raises(errors.UnsavableFields):
        store_rows(field_rows(spark, [["c"], [None]]).repartition(2), address)
    assert to_multiset(load_rows(spark, address)) == to_multiset([["a\nb", ""]])
    assert to_multiset(load_rows(spark, address, decode=False)) == to_multiset(
        [[b"a\nb", b""]]
    )


def test_binary_records_round_trip(spark, address):
    store_records(make_df(spark, "data binary", INVALID_UTF8), address)
    assert to_multiset(load_records(spark, address)) == to_multiset(INVALID_UTF8)


def test_write_to_table_address_routes_rows_to_partitions(spark, events):
    store_frame(make_events_df(spark, EVENTS[:2]), str(events))
    assert read_stored_rows(events) == to_multiset(EVENTS_WITH_PARTITIONS[:2])
    assert to_multiset(load_frame(spark, str(events))) == to_multiset(EVENTS[:2])


def test_address_selects_partitions(spark, events):
    for suffix, ids in [
        ("/", [1, 2, 3, 4, 5, 6]),
        ("/early,late", [1, 2, 3, 4]),
        ("/*/ab", [1, 3, 5]),
        ("/%65arly/default", [2]),
        ("/%2A", []),
    ]:
        assert to_multiset(
            load_frame(spark, f"{events}{suffix}").select("id")
        ) == to_multiset(ids)


def test_write_to_partition_address(spark, events):
    store_frame(make_events_df(spark, [(7, 1, "a")]), f"{events}/late")
    store_rows(
        field_rows(spark, [["8", "", "z"]]), f"{events}/late/ab", overwrite=False
    )
    assert to_multiset(load_frame(spark, f"{events}/late/ab")) == to_multiset(
        [(7, 1, "a"), (8, None, "z")]
    )
    assert read_stored_rows(events, "id") == to_multiset([1, 2, 5, 6, 7, 8])
    with pytest.raises(errors.InvalidConfiguration):
        store_frame(make_events_df(spark, EVENTS), f"{events}/early,late")
    with pytest.raises(errors.TableNotFound):
        store_frame(make_events_df(spark, EVENTS), f"{events.database}.missing/early")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_detects_format_of_extensionless_files_from_magic_bytes(
    spark, tmp_path, file_format
):
    store_frame(make_events_df(spark, EVENTS), str(tmp_path), file_format=file_format)
    for index, file in enumerate(sorted(tmp_path.glob("part-*"))):
        file.rename(tmp_path / f"00000{index}_0")
    assert to_multiset(load_frame(spark, str(tmp_path))) == to_multiset(EVENTS)


def test_write_to_directory_preserves_partition_layout(spark, tmp_path):
    output_dir = f"{tmp_path}/env=test"
    make_events_df(spark, EVENTS).write.partitionBy("day").parquet(output_dir)
    store_frame(make_events_df(spark, EVENTS), output_dir, overwrite=False)
    assert to_multiset(
        load_frame(spark, output_dir).select("id", "day", "kind")
    ) == to_multiset(EVENTS * 2)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        store_frame(make_events_df(spark, EVENTS[:1]), output_dir)
    (file,) = load_frame(spark, output_dir).inputFiles()
    assert "/env=test/day=9/part-" in file


def test_text_starting_with_columnar_magic_bytes_is_read_as_text(spark, tmp_path):
    store_rows(field_rows(spark, [["PAR1", "ORC"]]), str(tmp_path), file_format="text")
    assert to_multiset(load_lines(spark, str(tmp_path))) == to_multiset(["PAR1\x01ORC"])


def test_load_lines_rejects_typed_table(spark, events):
    with pytest.raises(errors.SchemaMismatch):
        load_lines(spark, str(events))


def test_reads_and_writes_plain_text_files_as_rows(spark, tmp_path):
    (tmp_path / "000000_0").write_text("a\x01b\n\x01\n")
    store_rows(field_rows(spark, [["c"]]), str(tmp_path), overwrite=False)
    with pytest.raises(errors.UnsavableFields, match="line break"):
        store_rows(field_rows(spark, [["d\ne"]]), str(tmp_path))
    assert to_multiset(load_rows(spark, str(tmp_path))) == to_multiset(
        [["a", "b"], ["", ""], ["c"]]
    )


def test_rejects_invalid_addresses(spark):
    with pytest.raises(errors.InvalidConfiguration):
        load_frame(spark, "")
    with pytest.raises(errors.TableNotFound):
        load_frame(spark, "no_such.table")
