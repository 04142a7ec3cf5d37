"""Small tables that match the sample tables' schemas and contain edge-case values that often break jobs.

All data is synthetic, including the corrupted bytes and the names that resemble
secrets or variable references.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(12, 2)
TEXTS = pa.list_(TEXT)
BYTES = pa.binary()
FLAG = pa.bool_()

EDGE_CASE_NAMES = [
    "",
    " padded ",
    "007",
    "7",
    "__HIVE_DEFAULT_PARTITION__",
    "P_20250303",
    "redo:07,08/v=2",
    "access_token_url",
    "it's ${env:HOME} \\ `%41`",
    "远山\n\x00",
    "long" * 100,
    "..",
]
TIMES = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 5, 6, 7),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
    datetime(2025, 3, 4, 23, 59, 59, 999999),
    datetime(2025, 3, 5),
    datetime(2025, 3, 7, 12),
    datetime(2025, 3, 8, 7, 0, 0, 120000),
    datetime(2025, 3, 9),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 11),
    datetime(2025, 3, 13),
    datetime(2025, 3, 14, 23, 59, 59),
    datetime(2025, 3, 15),
    datetime(9999, 12, 31, 23, 59, 59, 999999),
]
AMOUNTS = [
    *map(Decimal, "-9999999999.99 -49.50 -0.50 0.00 5.00 20.00 9999999999.99".split()),
    None,
]
IDS = [-(2**63), -1, 0, 1, 2, 3, 127, 128, 2**63 - 1]
CHANNELS = [
    "android",
    "ios",
    "web",
    "h5",
    "tv",
    "TV",
    " ios",
    "",
    "a\x01b",
    "None",
    None,
]
NOTES = ["", "plain", "two\nlines\r", 'q"uo\\te|', "﻿é́🌱", "a\x01b", "\\N", None]
TIDS = [
    "app_open",
    "app_view",
    "app_search",
    "pay_refund",
    "default",
    "App_open",
    "",
    "x:y",
    None,
]

_GOOD_FIELDS = ["1", "2025-03-09 02:30:00", "2", "ios", "-0.50", "note\n"]
_FIELD_VARIANTS = [
    ["", "0", "-1", " 1", "1\n", "9" * 18, "9" * 19, "１", "\\N"],
    [
        "",
        "2025-02-30 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 23:59:60",
        "2025-03-01",
    ]
    + [
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2025-03-14 23:59:59",
        "2025-03-15 00:00:00",
    ]
    + ["2025-03-01T00:00:00", "2025-03-01 00:00:00.5", "2024-02-29 00:00:00"],
    ["", "003", "+3", "3.0"],
    ["", " ", "\\N"],
    ["", "1", "1.5", "1.500", "-0.00", "9999999999.99", "10000000000.00", ".50", "1e2"],
    ["", "x" * 5000],
]
LINES = [
    *(
        "\x01".join([*_GOOD_FIELDS[:position], variant, *_GOOD_FIELDS[position + 1 :]])
        for position, variants in enumerate(_FIELD_VARIANTS)
        for variant in variants
    ),
    *("", "\x01" * 5, "\x01" * 6, "1\x012", "﻿" + "\x01".join(_GOOD_FIELDS), "�\x00"),
]
INVALID_UTF8 = [
    b"\xff",
    b"\xc0\x80",
    b"\xed\xa0\x80",
    b"a\xe2\x82",
    b"\xf4\x90\x80\x80",
]
BODIES = [*(line.encode() for line in LINES), *INVALID_UTF8, b"x" * 4096, b"x" * 4097]
PAYLOADS = [
    bytes.fromhex(payload)
    for payload in (
        *(
            "",
            "0801",
            "08011002 1a0161 2003 2a020001",
            "0801 0802",
            "08",
            "0880",
            "0001",
            "0b",
        ),
        *(
            "08 ffffffffffffffffff7f",
            "08 ffffffffffffffffffff01",
            "20 ffffffffffffffffff01",
        ),
        *("1a01ff", "1a01ff 1a0161", "1a0561", "1a00 2a00", "1801 0a0161"),
        "2a ffffffffffffffffff01",
        *(
            "31 0102030405060708 0805",
            "31 01020304",
            "35 01020304",
            "0e00",
            "88808080 10 07",
        ),
    )
]

_COLUMN_STRUCT = pa.struct(
    [("col_name", TEXT), ("col_type", TEXT), ("col_comment", TEXT)]
)
_DEVICE_STRUCT = pa.struct([("model", TEXT), ("os_version", pa.int32())])


def _make_random_table(
    n_rows: int, **columns: tuple[pa.DataType, list | range]
) -> pa.Table:
    """Build a table by randomly sampling each column's choices; a range is used sequentially instead."""
    rng = random.Random(",".join(columns))
    return pa.table(
        {
            name: pa.array(
                (
                    choices[:n_rows]
                    if isinstance(choices, range)
                    else rng.choices(choices, k=n_rows)
                ),
                data_type,
            )
            for name, (data_type, choices) in columns.items()
        }
    )


def _make_warehouse_tables() -> dict[str, pa.Table]:
    daily_partitions = [f"p_202503{day:02d}" for day in (3, 4, 5, 6, 8)]
    snapshot_partitions = ["p_20250301", "p_20250308", "p_20250314"]
    field_lists = [None, [], [""], ["", ""], [None], ["a", None], NOTES[:-1], ["a"]]
    return {
        "row_lines": _make_random_table(
            300,
            line=(TEXT, LINES),
            pri_part=(TEXT, [*daily_partitions, "default", *EDGE_CASE_NAMES]),
            sub_part=(TEXT, ["mobile", "mobile", "browser", "tv", "default", ""]),
        ),
        "field_rows": _make_random_table(
            60,
            row_id=(LONG, range(60)),
            field_values=(TEXTS, field_lists),
        ),
        "binary_records": _make_random_table(
            150,
            payload=(BYTES, PAYLOADS),
            pri_part=(TEXT, ["p_20250308", "plant", ""]),
            sub_part=(TEXT, ["plant", "home", "default", "Plant"]),
        ),
        "activity_log": _make_random_table(
            300,
            record_id=(LONG, [*IDS, *range(10, 60), *[7] * 30]),
            account_id=(LONG, [*IDS, None]),
            event_time=(TIME, [*TIMES, *TIMES[-1:] * 4, None]),
            loaded_at=(TIME, TIMES),
            channel=(TEXT, CHANNELS),
            area=(TEXT, ["north", "south", "east", "west", "North", "", None]),
            amount=(MONEY, AMOUNTS),
            duration_s=(pa.float64(), [0.0, 0.1, 1 / 3, 1234567.0, -2.5, None]),
            is_test=(FLAG, [True, False, None]),
            tags=(TEXTS, [None, [], [None], ["", "b", None, "b"], ["x" * 200, "远"]]),
            device=(_DEVICE_STRUCT, [None, (None, None), ("m", 1)]),
            note=(TEXT, NOTES),
        ),
        "account_snapshots": _make_random_table(
            200,
            account_id=(LONG, [*IDS, *range(10, 50)]),
            nickname=(TEXT, NOTES),
            tier=(TEXT, ["gold", "gold", "gold", "", "￿", "🌱", None]),
            balance=(MONEY, [Decimal(100), Decimal(100), None]),
            opened_on=(
                pa.date32(),
                [date(1, 1, 1), date(1582, 10, 10), date(2025, 3, 1), None],
            ),
            pri_part=(TEXT, [*snapshot_partitions * 3, "p_2025", ""]),
            sub_part=(TEXT, ["personal", "business", "default", "p_20250301"]),
        ),
        "lineitem": _make_random_table(
            80,
            l_orderkey=(LONG, IDS),
            l_quantity=(pa.float64(), [1.0, 2.5, None]),
            l_returnflag=(TEXT, ["A", "R", "N", "a", "A ", "", None]),
            l_linestatus=(TEXT, ["F", "F", "O", "f", None]),
        ),
    }


def _make_bus_tables() -> dict[str, pa.Table]:
    topics = ["app_log", "pay_log", "ops_text", "sensor_raw"]
    edge_case_topics = ["", "a/b,c", "App_log"]
    attrs = [
        *(
            "area=north",
            "ver=3.10&area=远山",
            "area=south&area=north",
            "subarea=north&ver=",
        ),
        *(
            "area&ver=a=b&area=isles",
            "AREA=north",
            "area=North",
            "&&=x&a.b=1&tid=t",
            "",
            None,
        ),
    ]
    keys = ["tid", "iname", "area", "ver", "", "a.b", "area=south&area", "ver=a", None]
    batch_messages = _make_random_table(
        120,
        seq=(LONG, range(-60, 300, 3)),
        topic=(TEXT, ["pay_log", "pay_log", "notice", "blob_feed"]),
        msg_id=(LONG, [*IDS, *range(30, 90), *[None] * 9]),
        body=(BYTES, [*BODIES[:1] * 200, *BODIES]),
        ts=(TIME, TIMES),
    )
    return {
        "bus_messages": _make_random_table(
            700,
            seq=(LONG, range(-60, 9000, 3)),
            topic=(TEXT, [*topics * 4, *edge_case_topics]),
            msg_id=(LONG, [*IDS, *range(10, 70), *[None] * 9]),
            bid=(TEXT, ["b", None]),
            tid=(TEXT, TIDS),
            iname=(TEXT, ["gate_login", "gate_cart", "gate_cart ", "", None]),
            attrs=(TEXT, attrs),
            body=(BYTES, [*BODIES[:1] * 20, *BODIES]),
            sent_at=(TIME, [*TIMES, None]),
            ts=(TIME, [*TIMES[-5:] * 30, *TIMES]),
        ),
        "batch_messages": pa.concat_tables(
            [batch_messages, batch_messages.slice(0, 40)]
        ),
        "receiver_configs": _make_random_table(
            len(EDGE_CASE_NAMES),
            topic=(TEXT, [*topics, *edge_case_topics, "silent"]),
            filter_key=(TEXT, keys),
            filter_values=(TEXTS, [None, [], [None], [*TIDS, "north", "x", "1", "b"]]),
            include_key=(TEXT, keys),
            filter_on_remote=(FLAG, [True, False, None]),
            from_max=(FLAG, [True, False, False, None]),
            joined_at=(TIME, TIMES),
            read_until=(TIME, [*TIMES, *[None] * 17]),
        ).add_column(0, "group_name", pa.array(EDGE_CASE_NAMES)),
        "sender_configs": _make_random_table(
            len(EDGE_CASE_NAMES),
            source_topic=(TEXT, [*topics, *edge_case_topics, "silent"]),
            source_tids=(TEXTS, [None, [], [None], ["", "app_open", "app_open", None]]),
            bid=(TEXT, ["b", "b", "", None]),
            tid=(TEXT, ["t", "t", "", None]),
        ).add_column(0, "sender_name", pa.array(EDGE_CASE_NAMES)),
    }


def _make_catalog_tables() -> dict[str, pa.Table]:
    part_texts = [
        *(
            "0:a:2025-02-01",
            "0:a:2025-03-01",
            "0:b:2025-02-02",
            "0:c:2025-03-02",
            "0:d:2025-02-30",
        ),
        *(
            "0::2025-01-01",
            " 0 :e:2025-01-01",
            "+1:f:",
            "-01:g:,a,",
            "0:h:2025-01-01\n",
            "1\n:i:",
        ),
        *(
            "1234567890:j:",
            "x:k:",
            ":l:",
            "0:m",
            "0:n:a:b",
            "",
            "\t0:o:",
            "0:p\nq:0001-01-01",
        ),
    ]
    valid_columns = [
        ("pri_part", "string", EDGE_CASE_NAMES[8]),
        ("select", "date", ""),
        ("a", "int", None),
    ]
    table_names = [
        "activity_log",
        "activity_by_amount",
        "bus_archive",
        "row_lines",
        "T t",
    ]
    invalid_column_lists = [
        None,
        [],
        [None],
        [("A", "int", None)],
        [("a", "INT", None)],
        valid_columns * 2,
    ]
    bounds = [
        "2025-03-05",
        "2025-03-09",
        "2025-03-13",
        "2025-3-9",
        "2025-02-30",
        "2025-03-09 ",
    ]
    return {
        "partition_texts": _make_random_table(
            60, tbl_name=(TEXT, ["t", "T", "", "u"]), part_text=(TEXT, part_texts)
        ),
        "table_descs": _make_random_table(
            400,
            desc_id=(LONG, range(400, 0, -1)),
            db_name=(TEXT, ["default", "d" * 64, "db", "db", "db", "db\n", None]),
            tbl_name=(TEXT, ["table", "t" * 64, "a", "b", "c", "t" * 65, "T", None]),
            cols=(
                pa.list_(_COLUMN_STRUCT),
                [*[valid_columns] * 20, *invalid_column_lists],
            ),
            tbl_comment=(TEXT, [*EDGE_CASE_NAMES, None]),
            file_format=(TEXT, ["parquet", "orc", None, None, "ORC", ""]),
            compressed=(FLAG, [True, False, None]),
            part_type=(TEXT, ["range", "list", "list", "named", None]),
            part_field=(TEXT, ["pri_part", "select", "select", "missing", None]),
            sub_part_type=(TEXT, ["list", None, None]),
            sub_part_field=(TEXT, ["a", None, None]),
            field_delimiter=(TEXT, ["", "\t", "\\", "'", None]),
        ),
        "partition_specs": _make_random_table(
            300,
            spec_id=(LONG, range(300, 0, -1)),
            tbl_name=(TEXT, table_names),
            part_level=(pa.int32(), [0, 0, 0, 1, 1, 2, -1]),
            part_name=(TEXT, ["default", "mobile", "p_20250303", *EDGE_CASE_NAMES]),
            kind=(TEXT, ["range", "range", "list", "list", "default", "RANGE"]),
            upper_bound=(
                TEXT,
                [*bounds, "20", "20.0", "-49.5", "5.001", "1e1", "a:b,c", None],
            ),
            list_values=(
                TEXTS,
                [None, [], [None, ""], ["ios", "tv"], ["tv", "x:y"], ["h5", "h5"]],
            ),
        ),
    }


def write(output_dir: Path, *, empty: bool) -> None:
    """Write each table as Parquet: a directory of two files if loaded incrementally, otherwise a single file."""
    for name, table in (
        _make_warehouse_tables() | _make_bus_tables() | _make_catalog_tables()
    ).items():
        table = table.slice(0, 0) if empty else table
        path = output_dir / f"{name}.parquet"
        if name in ("bus_messages", "batch_messages", "activity_log"):
            path.mkdir()
            pq.write_table(table.slice(0, 70), path / "first.parquet")
            pq.write_table(table.slice(70), path / "second.parquet")
        else:
            pq.write_table(table, path)
