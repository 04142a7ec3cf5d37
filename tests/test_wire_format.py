from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.wire_format import WireField, decode_records, encode_record
from tests import plain_wire_format
from tests.helpers import to_multiset, make_df
from tests.odd_tables import PAYLOADS

FIELDS = (
    WireField(1, "plain", "int64"),
    WireField(2, "numbers", "sint64", repeated=True),
    WireField(3, "text", "string"),
    WireField(4, "zigzag", "sint64"),
    WireField(5, "data", "bytes"),
    WireField(2000, "texts", "string", repeated=True),
)
SCHEMA = (
    "plain bigint, numbers array<bigint>, text string, zigzag bigint, data binary, "
    "texts array<string>"
)

LONGS = st.integers(-(2**63), 2**63 - 1)
ROWS = st.tuples(
    st.none() | LONGS,
    st.lists(LONGS, max_size=3),
    st.none() | st.text(),
    st.none() | LONGS,
    st.none() | st.binary(),
    st.lists(st.text(), max_size=3),
)


def assert_matches_reference_decoder(spark, payloads):
    records_df = make_df(spark, "payload binary", payloads).withColumn(
        "original", F.col("payload")
    )
    expected = []
    for payload in payloads:
        if payload is not None and (
            values := plain_wire_format.decode(payload, FIELDS)
        ):
            expected.append((None, payload, True, *values))
        else:
            expected.append((payload, payload, False, *[None] * len(FIELDS)))
    assert to_multiset(
        decode_records(records_df.coalesce(2), "payload", FIELDS)
    ) == to_multiset(expected)


def test_encoding_matches_published_protobuf_examples(spark):
    fields = [WireField(1, "a", "int64"), WireField(2, "b", "string")]
    input_df = make_df(
        spark, "a bigint, b string", [(150, None), (None, "testing"), (-2, "")]
    )
    assert to_multiset(input_df.select(F.hex(encode_record(fields)))) == to_multiset(
        ["089601", "120774657374696E67", "08FEFFFFFFFFFFFFFFFF011200"]
    )


def test_encodes_every_varint_length(spark):
    boundaries = [
        sign * 2**bits + offset
        for bits in range(63)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    rows = [
        (value, [], None, value, None, [])
        for value in [*boundaries, -(2**63), 2**63 - 1]
    ]
    rows += [
        (None, [], "é" * size, None, b"x" * size, [])
        for size in (127, 128, 16384, 2**21)
    ]
    encoded_df = make_df(spark, SCHEMA, rows).select(encode_record(FIELDS))
    assert to_multiset(encoded_df) == to_multiset(
        plain_wire_format.encode(row, FIELDS) for row in rows
    )


@given(rows=st.lists(ROWS, min_size=20))
def test_encode_decode_round_trip(spark, rows):
    encoded_df = make_df(spark, SCHEMA, rows).select(
        encode_record(FIELDS).alias("payload")
    )
    decoded_df = decode_records(encoded_df.coalesce(1), "payload", FIELDS)
    assert to_multiset(
        decoded_df.filter("is_good").drop("payload", "is_good")
    ) == to_multiset(rows)


def test_edge_case_records_match_reference_decoder(spark):
    assert_matches_reference_decoder(spark, [*PAYLOADS, b"\x08\x01" * 500, None])


def test_batch_of_only_empty_records(spark):
    assert_matches_reference_decoder(spark, [b"", b""])


def test_truncated_and_corrupted_records_match_reference_decoder(spark):
    # The truncations and single-byte corruptions are synthetic.
    payload = plain_wire_format.encode(
        (-5, [1, -300], "é🌱", 7, b"\x00\xff", ["a", ""]), FIELDS
    )
    truncated_payloads = [payload[:size] for size in range(len(payload))]
    corrupted_payloads = [
        payload[:offset] + bytes([byte]) + payload[offset + 1 :]
        for offset in range(len(payload))
        for byte in range(256)
    ]
    assert_matches_reference_decoder(spark, truncated_payloads + corrupted_payloads)
