from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pytest

from quayside import (
    BY_NAME,
    TableDescription,
    by_range,
    cli,
    columns_of,
    load_frame,
    record_table,
    store_frame,
    table_size,
)
from quayside.queries import audits
from tests.events import EVENTS_WITH_PARTITIONS, make_events_df
from tests.helpers import assert_equals_sql, to_multiset, make_df, read_stored_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert cli.main([*map(str, args)], spark) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def delivery(spark, tmp_path):
    store_frame(make_events_df(spark, [(1, 15, "a")]), f"{tmp_path}/delivery")
    return f"{tmp_path}/delivery"


def test_describe_and_measure(run, events):
    table_info = json.loads(run("describe", events))
    assert (table_info["pri_part_field"], table_info["partitions"][0]) == (
        "day",
        "0:early:10",
    )
    expected = {"n_rows": 3, "n_bytes": table_size(events, [], ["ab"])}
    assert json.loads(run("measure", f"{events}/*/ab")) == expected


def test_copy_compact_and_reroute(run, events, delivery):
    run("copy", delivery, f"{events}/early/ab", "--append")
    assert run("compact", events) == "rewrote 1 partitions\n"
    run("reroute", events)
    assert read_stored_rows(events) == to_multiset(
        [*EVENTS_WITH_PARTITIONS, (1, 15, "a", "late", "ab")]
    )


def test_backfill_merge_and_sync(run, warehouse, events, delivery):
    replica = warehouse.create_table(replace(events.description, name="copy"))
    run("backfill", events, replica)
    run("merge", delivery, events, "--key", "id", "--rank", "day")
    assert json.loads(run("sync", events, replica)) == {
        "differs": 1,
        "same": 4,
        "surplus": 1,
    }
    assert read_stored_rows(replica) == to_multiset(
        [(1, 15, "a", "late", "ab"), *EVENTS_WITH_PARTITIONS[1:]]
    )


def test_roll_over(run, spark, warehouse, tmp_path):
    description = TableDescription(
        "days", columns_of("day date"), primary=by_range("day")
    )
    table = warehouse.create_table(description)
    source_path = f"{tmp_path}/source"
    store_frame(
        make_df(spark, "day date", [date(2025, 3, 1), date(2025, 3, 2)]), source_path
    )
    run("roll-over", source_path, table, "--day", "2025-03-01")
    stdout = run(
        "roll-over", source_path, table, "--day", "2025-03-02", "--keep-days", 1
    )
    assert (stdout, read_stored_rows(table, "pri_part")) == (
        "dropped p_20250301\n",
        to_multiset(["p_20250302"]),
    )


def test_archive_resumes_from_checkpoint(run, warehouse, feed, tmp_path):
    description = record_table(
        "archive", primary=BY_NAME, sub=BY_NAME, tracks_loads=True
    )
    table = warehouse.create_table(description)
    for payload in (b"first", b"second"):
        feed.add(payload, {"topic": "other"})
        run(
            "archive",
            feed.groups.log.path,
            table,
            "--progress",
            tmp_path / "p",
            "--topics",
            "t",
        )
    assert read_stored_rows(table, "payload") == to_multiset([b"first", b"second"])


def test_query_writes_result_to_output_path(run, spark, sample_dir, tmp_path):
    run("query", "unread_messages", sample_dir, "--output", tmp_path)
    assert_equals_sql(
        load_frame(spark, str(tmp_path)), sample_dir, audits.UNREAD_MESSAGES_SQL
    )


@pytest.mark.parametrize("table", ["no_such.table", "/a/path", "db.table/partition"])
def test_invalid_table_exits_nonzero_with_single_line_error(spark, capsys, table):
    assert cli.main(["compact", table], spark) == 1
    assert len(capsys.readouterr().err.splitlines()) == 1


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "How far each consumer group is behind" in capsys.readouterr().out
