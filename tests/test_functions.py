"""Test column expressions against Python's built-in string and number handling."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DateType, DoubleType, IntegerType

from quayside.errors import InvalidConfiguration
from quayside.functions import delimited, text, times
from quayside.functions.attributes import attribute
from quayside.functions.line_format import LineField, LineFormat
from quayside.functions.parsing import parse_strictly
from quayside.functions.partition_text import parse_partition_text
from tests.helpers import to_multiset, make_df, get_query_plan
from tests.odd_tables import INVALID_UTF8

VALUE_COLUMN = "value"


def evaluate(spark, value_type, values, expr_fn):
    """Evaluate a column expression for each value and return the results in input order."""
    df = make_df(spark, f"{VALUE_COLUMN} {value_type}", values)
    return df.select(expr_fn(F.col(VALUE_COLUMN))).toArrow().column(0).to_pylist()


def assert_maps(spark, value_type, expr_fn, expected):
    assert (
        dict(zip(expected, evaluate(spark, value_type, expected, expr_fn))) == expected
    )


@given(
    lines=st.lists(st.text("ab.|\\E\x01\n é🌱"), min_size=20),
    delimiter=st.sampled_from(
        ["\x01", "|", ".", "\\", "\\E", " ", "\n", "é", "🌱", "||"]
    ),
)
def test_split_fields_matches_python_for_any_delimiter(spark, lines, delimiter):
    actual = evaluate(
        spark, "string", lines, lambda line: delimited.split_fields(line, delimiter)
    )
    assert actual == [line.split(delimiter) for line in lines]


@pytest.mark.parametrize("delimiter", ["|", "é", "||"])
def test_field_at_and_count_fields_match_python_split(spark, delimiter):
    lines = [
        "",
        *(delimiter.join(fields) for fields in (["a", "b"], ["a|", "", "c", ""])),
    ]

    def get_third_field_and_count(line):
        return F.struct(
            delimited.field_at(line, 2, delimiter),
            delimited.count_fields(line, delimiter),
        )

    split_lines = [line.split(delimiter) for line in lines]
    expected = [([*fields, "", ""][2], len(fields)) for fields in split_lines]
    assert to_multiset(
        evaluate(spark, "string", lines, get_third_field_and_count)
    ) == to_multiset(expected)


@pytest.mark.parametrize("delimiter", ["\x01", "é"])
def test_split_raw_fields_preserves_invalid_utf8(spark, delimiter):
    delimiter_bytes = delimiter.encode()
    lines = [
        b"",
        delimiter_bytes,
        delimiter_bytes.join(INVALID_UTF8),
        bytes(range(256)),
    ]
    actual = evaluate(
        spark, "binary", lines, lambda raw: delimited.split_raw_fields(raw, delimiter)
    )
    assert actual == [line.split(delimiter_bytes) for line in lines]


def test_split_fields_rejects_empty_delimiter(spark):
    with pytest.raises(InvalidConfiguration):
        delimited.split_fields("line", "")


def test_join_fields_propagates_nulls(spark):
    rows = [["a", "", "b"], [""], [], ["a\x01b"], ["a", None, "b"], None]
    lines = evaluate(spark, "array<string>", rows, delimited.join_fields)
    statuses = evaluate(spark, "array<string>", rows, delimited.join_status)
    assert lines == ["a\x01\x01b", "", "", "a\x01b", None, None]
    assert statuses == ["ok", "ok", "lossy", "lossy", "refused", "refused"]


def test_join_status_is_lossy_when_field_suffix_overlaps_delimiter(spark):
    rows = [["a|", "b"], ["a", "|b"]]
    actual = evaluate(
        spark, "array<string>", rows, lambda row: delimited.join_status(row, "||")
    )
    assert actual == ["lossy", "ok"]


@pytest.mark.parametrize(
    ("value_type", "values"),
    [
        ("bigint", [0, -(2**63)]),
        ("boolean", [True, False]),
        ("decimal(12,2)", [Decimal("-0.50"), Decimal("0.00")]),
        ("date", [date(1, 2, 3)]),
        (
            "timestamp_ntz",
            [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 0, 120000)],
        ),
        ("string", ["", "é🌱\n"]),
        ("double", [0.1, -2.0]),
    ],
)
def test_encode_utf8_matches_python_str(spark, value_type, values):
    data_type = DataType.fromDDL(value_type)
    expected = {value: str(value).encode() for value in [*values, None]}
    assert_maps(
        spark, value_type, lambda value: text.encode_utf8(value, data_type), expected
    )


def test_extreme_doubles_round_trip(spark):
    values = [1e300, 5e-324, float("-inf")]
    encoded = evaluate(
        spark, "double", values, lambda value: text.encode_utf8(value, DoubleType())
    )
    assert list(map(float, encoded)) == values


def test_encode_utf8_leaves_binary_unchanged(spark):
    expected = {data: data for data in [b"", *INVALID_UTF8]}
    assert_maps(
        spark, "binary", lambda data: text.encode_utf8(data, BinaryType()), expected
    )


def test_decode_utf8_returns_null_for_invalid_input(spark):
    expected = {value.encode(): value for value in ("", "﻿a", "�")} | dict.fromkeys(
        INVALID_UTF8
    )
    assert_maps(spark, "binary", text.decode_utf8, expected)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.seconds_text, "2025-03-09 02:30:00"),
        (times.hour_start, datetime(2025, 3, 9, 2)),
        (times.day_name_of, "p_20250309"),
    ],
)
def test_preserves_timestamp_in_session_timezone_dst_gap(spark, function, expected):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 999999)
    assert_maps(
        spark, "timestamp_ntz", function, {dst_gap_timestamp: expected, None: None}
    )


@pytest.mark.parametrize(
    ("value_type", "good", "bad"),
    [
        ("int", {"-7": -7, "007": 7}, [" 7", "7\n", "7.0", "2147483648", "７"]),
        ("decimal(4,2)", {"-0.50": Decimal("-0.5")}, ["1", "1.5", "1.505", "100.00"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-1", "2025", "0000-01-01"],
        ),
        ("boolean", {"True": True, "false": False}, ["yes", "1"]),
        ("double", {"1.5E3": 1500.0}, ["1.5d", " 1"]),
    ],
)
def test_strict_parsing_returns_null_instead_of_coercing(spark, value_type, good, bad):
    data_type = DataType.fromDDL(value_type)
    expected = good | dict.fromkeys(bad)
    assert_maps(
        spark, "string", lambda value: parse_strictly(value, data_type), expected
    )


@pytest.mark.parametrize("key", ["ver", "a.b", "", "ver=a", "x&ver", "远"])
def test_attribute_returns_first_value_for_key(spark, key):
    samples = [
        "ver=1&ver=2",
        "server=1&ver=",
        "ver&ver=a=b",
        "VER=1",
        "axb=1&a.b=2",
        "x&ver=1&=3",
    ]
    samples += ["🌱=1&远=山", ""]

    def get_first_value(attrs):
        values = [
            pair[len(key) + 1 :]
            for pair in attrs.split("&")
            if pair.startswith(f"{key}=")
        ]
        return values[0] if values else None

    actual_df = make_df(spark, "attrs string", [*samples, None]).select(
        "attrs", attribute(key)
    )
    assert to_multiset(actual_df) == to_multiset(
        [*zip(samples, map(get_first_value, samples)), (None, None)]
    )


def test_parse_partition_text(spark):
    partition_specs = ["0:p:", " +1 ::a,,", "0:p:a:b", "0:p", "x:p:"]
    parsed = evaluate(spark, "string", partition_specs, parse_partition_text)
    assert to_multiset(parsed) == to_multiset(
        [(0, "p", []), (1, "", ["a", "", ""]), None, None, None]
    )


class TestLineFormat:
    FORMAT = LineFormat(
        [LineField("id", IntegerType(), required=True), LineField("day", DateType())],
        "|",
    )

    def test_status_reports_first_parse_error(self, spark):
        lines_df = make_df(
            spark, "line string", ["1|2025-03-01", "1|", "|", "1|x", "x", None]
        )
        assert to_multiset(self.FORMAT.parse(lines_df, "line")) == to_multiset(
            [
                ("1|2025-03-01", "good", 1, date(2025, 3, 1)),
                ("1|", "good", 1, None),
                ("|", "bad_value", None, None),
                ("1|x", "bad_value", None, None),
                ("x", "field_count", None, None),
                (None, "bad_utf8", None, None),
            ]
        )

    def test_serialization_round_trips(self, spark):
        df = make_df(spark, "id int, day date", [(-1, None), (2, date(1, 1, 1))])
        lines_df = df.select(self.FORMAT.line().alias("line"))
        assert to_multiset(
            self.FORMAT.parse(lines_df, "line").select("id", "day")
        ) == to_multiset(df)

    @pytest.mark.parametrize(("delimiter", "damaged"), [("|", []), ("-", [-1, 2])])
    def test_detects_delimiter_in_numbers_and_dates(self, spark, delimiter, damaged):
        df = make_df(
            spark, "id int, day date", [(-1, None), (2, date(2025, 3, 1)), (3, None)]
        )
        line_format = LineFormat(self.FORMAT.fields, delimiter)
        assert to_multiset(
            df.filter(line_format.holds_delimiter()).select("id")
        ) == to_multiset(damaged)

    def test_status_filter_does_not_duplicate_split_in_plan(self, spark):
        lines_df = spark.range(3).select(F.col("id").cast("string").alias("line"))
        valid_df = self.FORMAT.parse(lines_df, "line").filter("status = 'good'")
        assert get_query_plan(valid_df).count("split(") == 1


def test_invalid_utf8_replacement_matches_python(spark):
    # Generate synthetic byte sequences around the boundaries of well-formed UTF-8.
    boundary_bytes = bytes.fromhex("41 80 8F 90 9F A0 BF C0 C2 E0 E4 ED F0 F4 FF")
    payloads = [bytes(sequence) for sequence in product(boundary_bytes, repeat=4)]
    actual = evaluate(spark, "binary", payloads, text.mend_utf8)
    assert actual == [payload.decode(errors="replace") for payload in payloads]
