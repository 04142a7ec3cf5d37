"""Compare each query with its reference SQL, or a brute-force version if SQL can't express it."""

from __future__ import annotations

import inspect
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from quayside.errors import InvalidDescription
from quayside.queries import (
    get_all_queries,
    frame_reads,
    maintenance,
    partition_commands,
    publishing,
    record_tables,
    routing,
    stewardship,
    table_commands,
)
from quayside.queries.layouts import PLACED_ACTIVITY_SQL
from tests import plain_wire_format
from tests.helpers import assert_equals_sql, to_multiset, to_duckdb_source, run_sql


def _sql_of(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def test_every_query_has_reference_sql_or_dedicated_test():
    required_tests = {
        f"test_{name}"
        for name, query in get_all_queries().items()
        if not _sql_of(query)
    }
    assert required_tests <= globals().keys()


@pytest.mark.parametrize("query", list(filter(_sql_of, get_all_queries().values())))
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_equals_sql(query(spark, data_dir), data_dir, _sql_of(query))


def test_load_rejects_missing_database_name(spark, sample_dir):
    with pytest.raises(InvalidDescription, match="can't name a database"):
        frame_reads.load_by_requested_partitions(spark, sample_dir, database=None)


def test_decoded_readings(spark, data_dir):
    expected = []
    for payload, *partition_names in to_multiset(
        run_sql(data_dir, "FROM binary_records")
    ).elements():
        if values := plain_wire_format.decode(
            payload, record_tables.DEVICE_READING_FIELDS
        ):
            *scalars, blob = values
            expected.append(
                (
                    *partition_names,
                    True,
                    *scalars,
                    None if blob is None else len(blob),
                    None,
                )
            )
        else:
            expected.append(
                (*partition_names, False, *[None] * 5, payload.hex().upper())
            )
    assert to_multiset(record_tables.decoded_readings(spark, data_dir)) == to_multiset(
        expected
    )


def test_serialized_activity(spark, data_dir):
    sql = """
        SELECT strftime(loaded_at, 'p_%Y%m%d'), record_id, account_id, channel,
               (amount * 100)::BIGINT, tags
        FROM activity_log
    """
    expected = [
        (
            day,
            plain_wire_format.encode(values, record_tables.ACTIVITY_RECORD_FIELDS)
            .hex()
            .upper(),
        )
        for day, *values in to_multiset(run_sql(data_dir, sql)).elements()
    ]
    assert to_multiset(
        record_tables.serialized_activity(spark, data_dir)
    ) == to_multiset(expected)


def test_balanced_time_ranges(spark, data_dir):
    all_times = list(
        to_multiset(run_sql(data_dir, "SELECT event_time FROM activity_log")).elements()
    )
    times = sorted(time for time in all_times if time is not None)
    range_numbers, bounds, counts = zip(
        *sorted(to_multiset(routing.balanced_time_ranges(spark, data_dir)))
    )

    assert range_numbers == (1, 2, 3, 4, 5, 6, 7, 8)
    non_null_bounds = [bound for bound in bounds if bound is not None]
    assert non_null_bounds == (sorted(bounds[:7]) if times else [])
    for range_number, bound in enumerate(non_null_bounds, start=1):
        assert bound in times
        assert bisect_left(times, bound) <= (range_number / 8 + 0.01) * len(times)
        assert bisect_right(times, bound) >= (range_number / 8 - 0.01) * len(times)
    expected_counts = Counter(
        7 if time is None else bisect_right(non_null_bounds, time) for time in all_times
    )
    assert list(counts) == [expected_counts[i] for i in range(8)]


def test_compacted_partitions(spark, data_dir):
    result_df = maintenance.compacted_partitions(spark, data_dir)
    # Each append writes one file to a partition per source file with rows for that partition.
    sql = f"""
        WITH activity_log AS (
            SELECT *, filename FROM {to_duckdb_source(Path(data_dir, "activity_log.parquet"))}
        )
        SELECT pri_part, sub_part, count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount,
               count(DISTINCT (weekday(loaded_at), filename)) AS files_before,
               1::BIGINT AS files_after
        FROM ({PLACED_ACTIVITY_SQL}) GROUP BY pri_part, sub_part
    """
    assert_equals_sql(result_df, data_dir, sql)


def test_stored_sizes(spark, data_dir):
    result_df = partition_commands.stored_sizes(spark, data_dir)
    sql = """
        SELECT ['pair', 'primary', 'sub', 'table'][grouping(p, s) + 1] AS scope,
               coalesce(p, '') AS pri_part, coalesce(s, '') AS sub_part, count(*) AS n_rows
        FROM (SELECT pri_part AS p, sub_part AS s FROM row_lines) GROUP BY CUBE (p, s)
    """
    assert_equals_sql(result_df.drop("n_bytes"), data_dir, sql)

    sizes = {
        (scope, pri, sub): n_bytes
        for scope, pri, sub, _, n_bytes in to_multiset(result_df)
    }
    expected_sizes = Counter()
    for (scope, pri, sub), n_bytes in sizes.items():
        if scope == "pair":
            assert n_bytes > 0
            parent_keys = [("primary", pri, ""), ("sub", "", sub), ("table", "", "")]
            expected_sizes.update(
                dict.fromkeys([(scope, pri, sub), *parent_keys], n_bytes)
            )
    assert Counter(sizes) == expected_sizes


def test_described_tables(spark, data_dir):
    result_df = table_commands.described_tables(spark, data_dir)
    columns = (
        ["account_id", "tier", "balance"],
        ["bigint", "string", "decimal(12,2)"],
        ["owner", None, "closing balance"],
    )
    partition_specs = ["0:default:", "0:paid:plus,gold", "1:default:", "1:low:100"]
    assert to_multiset(
        result_df.drop("db_name", "input_format", "output_format")
    ) == to_multiset(
        [
            ("plain", *columns, False, None, None, None, None, [], "\x01"),
            (
                "banded",
                *columns,
                True,
                "tier",
                "list",
                "balance",
                "range",
                partition_specs,
                "|",
            ),
        ]
    )
    assert (
        result_df.dropna(subset=["db_name", "input_format", "output_format"]).count()
        == 2
    )


def test_mended_text(spark, data_dir):
    bodies = to_multiset(
        run_sql(data_dir, "SELECT body FROM bus_messages WHERE topic = 'app_log'")
    )
    texts = (body.decode(errors="replace") for body in bodies.elements())
    expected = [("b_relay", "app_mended", text, len(text.encode())) for text in texts]
    assert to_multiset(publishing.mended_text(spark, data_dir)) == to_multiset(expected)


def test_received_from_shared_topic(spark, data_dir):
    result_df = publishing.received_from_shared_topic(spark, data_dir)
    sql = """
        SELECT 'b_shared' AS bid, 'log_line' AS tid, hex(encode(line)) AS body_hex FROM row_lines
        UNION ALL SELECT 'b_shared', 'reading', hex(payload) FROM binary_records
        UNION ALL SELECT 'b_shared', 'ops_copy', hex(body)
                  FROM bus_messages WHERE topic = 'ops_text'
    """
    assert_equals_sql(result_df.drop("seq"), data_dir, sql)
    offsets = to_multiset(result_df.select("seq"))
    assert offsets == to_multiset(range(offsets.total()))


def test_foreign_table_stages(spark, data_dir):
    result_df = stewardship.foreign_table_stages(spark, data_dir)
    sql = """
        WITH found AS (
            SELECT coalesce(nullif(pri_part, ''), 'default') AS p,
                   coalesce(nullif(sub_part, ''), 'default') AS s, balance
            FROM account_snapshots
        ),
        newest AS (SELECT s, balance FROM found WHERE p = 'p_20250314'),
        pair AS (
            FROM found WHERE (p, s) <> ('p_20250308', 'business')
            UNION ALL SELECT 'p_20250308', * FROM newest WHERE s = 'business'
        ),
        stages AS (
            SELECT 'found' AS stage, * FROM found
            UNION ALL SELECT 'pair', * FROM pair
            UNION ALL SELECT 'primary', * FROM pair WHERE p <> 'p_20250301'
            UNION ALL SELECT 'primary', 'p_20250301', * FROM newest WHERE s IN ('personal', 'trial')
            UNION ALL SELECT 'table', * FROM found WHERE p = 'p_20250308'
        )
        SELECT stage, p AS pri_part, s AS sub_part, count(*) AS n_rows,
               sum(balance)::DECIMAL(22, 2) AS total_balance
        FROM stages GROUP BY ALL
    """
    assert_equals_sql(result_df.filter("n_bytes > 0").drop("n_bytes"), data_dir, sql)


def test_archived_partitions(spark, data_dir):
    result_df = stewardship.archived_partitions(spark, data_dir)
    sql = r"""
        SELECT pri_part, sub_part,
               if(pri_part SIMILAR TO 'p_\d{8}' AND pri_part < 'p_20250308', 'archive', 'live')
                   AS stored_in,
               count(*) AS n_rows, sum(strlen(line))::BIGINT AS line_bytes
        FROM row_lines GROUP BY ALL
    """
    assert_equals_sql(result_df.select(result_df.columns[:5]), data_dir, sql)
    rows = result_df.collect()
    freed_bytes = sum(row.size_before for row in rows if row.stored_in == "archive")
    assert all(row.freed_bytes == freed_bytes and row.size_after > 0 for row in rows)
    assert all(
        row.size_before == row.size_after for row in rows if row.stored_in == "live"
    )


def test_column_statistics(spark, data_dir):
    result_df = stewardship.column_statistics(spark, data_dir)
    columns_by_type = {
        ("number", "DOUBLE"): ["record_id", "account_id", "amount", "duration_s"],
        ("time", "TIMESTAMP"): ["event_time", "loaded_at"],
        ("text", "VARCHAR"): ["channel", "area", "note"],
    }

    def build_stats_sql(column):
        min_max_exprs = ", ".join(
            f"{agg}({column if column in columns else 'NULL'})::{sql_type} AS {agg}_{kind}"
            for (kind, sql_type), columns in columns_by_type.items()
            for agg in ("min", "max")
        )
        distinct_expr = (
            "NULL" if column in ("tags", "device") else f"count(DISTINCT {column})"
        )
        return f"""
            SELECT strftime(loaded_at, 'p_%Y%m%d') AS pri_part, '{column}' AS col_name,
                   count(*) AS n_rows, count(*) - count({column}) AS n_null,
                   {distinct_expr} AS n_distinct, {min_max_exprs}
            FROM activity_log GROUP BY pri_part
        """

    sql = " UNION ALL ".join(
        map(build_stats_sql, run_sql(data_dir, "FROM activity_log").column_names)
    )
    exact_stats_sql = f"SELECT * EXCLUDE n_distinct FROM ({sql})"
    assert_equals_sql(result_df.drop("n_distinct"), data_dir, exact_stats_sql)
    approx_distinct, exact_distinct = (
        {row[:2]: row[4] for row in to_multiset(rows) if row[4] is not None}
        for rows in (result_df, run_sql(data_dir, sql))
    )
    assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)
