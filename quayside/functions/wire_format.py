"""Encode and decode flat Protocol Buffers records without generated code or a connector.

Encoding is a column expression. Decoding requires scanning each record field by field, which no
built-in function supports, so it runs on Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions import wire_reader
from quayside.naming import quote_identifier

# Pickle the reader by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(wire_reader)

_SPARK_TYPES = {
    "int64": LongType(),
    "sint64": LongType(),
    "string": StringType(),
    "bytes": BinaryType(),
}
_ALL_BYTES = f"X'{bytes(range(256)).hex()}'"


class WireField(NamedTuple):
    """A protobuf field of type int64, sint64, string or bytes. Repeated fields aren't packed."""

    number: int
    name: str
    type: str
    repeated: bool = False


def record_schema(fields: Sequence[WireField]) -> StructType:
    schema = StructType()
    for field in fields:
        scalar_type = _SPARK_TYPES[field.type]
        schema.add(
            field.name, ArrayType(scalar_type) if field.repeated else scalar_type
        )
    return schema


def decode_records(
    df: DataFrame, payload_column: str, fields: Sequence[WireField]
) -> DataFrame:
    """Add ``is_good`` and one decoded column per field. Only malformed records keep their payload.

    Missing fields are null, non-repeated fields take their last value, and fields with an unknown
    number or mismatched wire type are skipped. A record is malformed if it is null, is truncated
    mid-field, or has a varint over ten bytes, field number 0, a group, or an invalid UTF-8 string.
    """
    added_fields = [StructField("is_good", BooleanType()), *record_schema(fields)]
    schema = StructType([*df.schema.toNullable(), *added_fields])
    field_tuples = [tuple(field) for field in fields]
    return df.mapInArrow(
        partial(wire_reader.decode_batches, payload_column, field_tuples), schema
    )


def encode_record(fields: Sequence[WireField]) -> Column:
    """Encode the columns matching the field names as one record, ordered by field number.

    Nulls are omitted, including within repeated fields; zeros and empty strings are written.
    """
    return F.concat(*(F.expr(_field_sql(field)) for field in sorted(fields)))


def _field_sql(field: WireField) -> str:
    column = quote_identifier(field.name)
    if field.repeated:
        # concat_ws only joins strings; casting to string and back preserves the bytes.
        entries = (
            f"transform({column}, member -> string({_entry_sql(field, 'member')}))"
        )
        return f"binary(concat_ws('', {entries}))"
    return f"coalesce({_entry_sql(field, column)}, X'')"


def _entry_sql(field: WireField, value: str) -> str:
    """Return SQL that encodes a tag-value pair, evaluating to null if the value is null."""
    tag = _varint_sql(
        str(field.number << 3 | wire_reader.WIRE_TYPES[field.type]), bits=32
    )
    number = f"bigint({value})"
    data = f"binary({value})"
    if field.type == "int64":
        return f"concat({tag}, {_varint_sql(number, bits=64)})"
    if field.type == "sint64":
        zigzag = f"(shiftleft({number}, 1) ^ shiftright({number}, 63))"
        return f"concat({tag}, {_varint_sql(zigzag, bits=64)})"
    return f"concat({tag}, {_varint_sql(f'octet_length({value})', bits=31)}, {data})"


def _varint_sql(number: str, bits: int, shift: int = 0) -> str:
    """Return SQL that encodes a number as a minimal-length varint.

    Each byte holds seven bits, least significant group first, plus a high continuation bit.
    """
    remaining = f"shiftrightunsigned({number}, {shift})"
    final_byte = f"substring({_ALL_BYTES}, int({remaining} & 127) + 1, 1)"
    if shift + 7 >= bits:
        return final_byte
    continuation_byte = f"substring({_ALL_BYTES}, int({remaining} & 127) + 129, 1)"
    multi_byte = f"concat({continuation_byte}, {_varint_sql(number, bits, shift + 7)})"
    return f"if(shiftrightunsigned({remaining}, 7) != 0, {multi_byte}, {final_byte})"
