"""Byte-by-byte reference implementation of the wire format, for testing the vectorized reader and the writer."""

from __future__ import annotations

import io
from collections.abc import Sequence

from quayside.functions.wire_format import WireField

_UINT64_MODULUS = 2**64


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    data = stream.read(min(size, 2**31))
    if len(data) < size:
        raise ValueError("the record ends inside a field")
    return data


def _read_varint(stream: io.BytesIO) -> int:
    value = 0
    for index in range(10):
        continuation_bit, low_bits = divmod(_read_exact(stream, 1)[0], 128)
        value += low_bits * 128**index
        if not continuation_bit:
            return value % _UINT64_MODULUS
    raise ValueError("a varint is too long")


def _read_entries(payload: bytes) -> list[tuple[int, int | bytes]]:
    stream, entries = io.BytesIO(payload), []
    while stream.tell() < len(payload):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if field_number == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("a tag is not allowed")
        if wire_type == 0:
            entries.append((field_number, _read_varint(stream)))
        elif wire_type == 2:
            entries.append((field_number, _read_exact(stream, _read_varint(stream))))
        else:
            _read_exact(stream, 8 if wire_type == 1 else 4)
    return entries


_FIELD_DECODERS = {
    "int64": (
        int,
        lambda raw: raw - _UINT64_MODULUS if raw >= _UINT64_MODULUS // 2 else raw,
    ),
    "sint64": (int, lambda raw: -(raw + 1) // 2 if raw % 2 else raw // 2),
    "string": (bytes, bytes.decode),
    "bytes": (bytes, bytes),
}


def decode(payload: bytes, fields: Sequence[WireField]) -> list | None:
    """Return the decoded value of each field, or None if the record is malformed."""
    values = []
    try:
        entries = _read_entries(payload)
        for field in fields:
            raw_type, decoder = _FIELD_DECODERS[field.type]
            decoded = [
                decoder(raw)
                for number, raw in entries
                if number == field.number and type(raw) is raw_type
            ]
            values.append(decoded if field.repeated else next(reversed(decoded), None))
    except ValueError:
        return None
    return values


def encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value % _UINT64_MODULUS, 128)
    return (
        bytes([low_bits + 128]) + encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def encode(values: Sequence, fields: Sequence[WireField]) -> bytes:
    record = b""
    for field, field_value in zip(fields, values, strict=True):
        for value in (field_value or []) if field.repeated else [field_value]:
            if isinstance(value, int):
                zigzag = 2 * value if value >= 0 else -2 * value - 1
                record += encode_varint(field.number * 8)
                record += encode_varint(zigzag if field.type == "sint64" else value)
            elif value is not None:
                data = value.encode() if isinstance(value, str) else value
                record += (
                    encode_varint(field.number * 8 + 2)
                    + encode_varint(len(data))
                    + data
                )
    return record
