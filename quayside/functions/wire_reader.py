"""Vectorized protobuf decoding that runs on executors, one Arrow batch at a time.

Each iteration reads one field from every record in the batch, so Python overhead scales with the
number of fields in the longest record rather than the number of records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Protocol Buffers wire types, and the mapping from field type to wire type.
VARINT = 0
FIXED_64 = 1
LENGTH_PREFIXED = 2
FIXED_32 = 5
WIRE_TYPES = {
    "int64": VARINT,
    "sint64": VARINT,
    "string": LENGTH_PREFIXED,
    "bytes": LENGTH_PREFIXED,
}
MAX_VARINT_BYTES = 10


def decode_batches(
    payload: str, fields: Sequence[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _decode_batch(payload, fields, batch)


def _decode_batch(
    payload: str, fields: Sequence[tuple], batch: pa.RecordBatch
) -> pa.RecordBatch:
    payloads = batch[payload].cast(pa.large_binary())
    _, offset_buffer, data = payloads.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
    )
    is_valid, (record_ids, tags, varints, starts) = _scan_records(
        np.frombuffer(data, np.uint8), offsets
    )
    is_valid &= payloads.is_valid().to_numpy(zero_copy_only=False)

    decoded_fields = []
    for field_number, name, type_name, repeated in fields:
        indices = np.flatnonzero(tags == (field_number << 3 | WIRE_TYPES[type_name]))
        indices = indices[np.argsort(record_ids[indices], kind="stable")]
        values = _values(type_name, varints[indices], starts[indices], data)
        if type_name == "string":
            is_valid[record_ids[indices][~_is_utf8(values)]] = False
        decoded_fields.append((name, repeated, record_ids[indices], values))

    columns = {name: batch[name] for name in batch.schema.names}
    columns[payload] = batch[payload].take(
        pa.array(np.arange(len(is_valid)), mask=is_valid)
    )
    columns["is_good"] = pa.array(is_valid)
    for name, repeated, field_record_ids, values in decoded_fields:
        columns[name] = _group_by_record(field_record_ids, values, is_valid, repeated)
    return pa.RecordBatch.from_pydict(columns)


def _scan_records(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a record validity mask and each field's record index, tag, varint and data offset."""
    is_valid = np.ones(len(offsets) - 1, bool)
    record_ids = np.flatnonzero(offsets[:-1] < offsets[1:])
    position, scanned_fields = offsets[record_ids], []
    while True:
        end = offsets[record_ids + 1]
        tag, position, field_valid = _read_varints(data, position, end)
        wire_type = tag & 7
        expects_varint = (wire_type == VARINT) | (wire_type == LENGTH_PREFIXED)
        varint, position, has_varint = _read_varints(
            data, position, np.where(expects_varint, end, 0)
        )
        size = np.where(wire_type == LENGTH_PREFIXED, varint, np.uint64(0))
        size[wire_type == FIXED_64] = 8
        size[wire_type == FIXED_32] = 4

        field_valid &= (tag >> 3 != 0) & np.where(expects_varint, has_varint, size > 0)
        field_valid &= size <= (end - position).astype(np.uint64)
        is_valid[record_ids[~field_valid]] = False
        scanned_fields.append(
            (
                record_ids[field_valid],
                tag[field_valid],
                varint[field_valid],
                position[field_valid],
            )
        )

        position = position + np.where(field_valid, size, np.uint64(0)).astype(np.int64)
        has_more_fields = field_valid & (position < end)
        record_ids = record_ids[has_more_fields]
        position = position[has_more_fields]
        if not len(record_ids):
            return is_valid, [np.concatenate(chunks) for chunks in zip(*scanned_fields)]


def _read_varints(
    data: np.ndarray, position: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Read a varint at each position; return its low 64 bits, end offset and completeness flag."""
    value = np.zeros(len(position), np.uint64)
    position = position.copy()
    is_complete = np.zeros(len(position), bool)
    active = np.flatnonzero(position < end)
    for index in range(MAX_VARINT_BYTES):
        if not len(active):
            break
        byte = data[position[active]]
        value[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
        position[active] += 1
        is_complete[active] = byte < 0x80
        active = active[(byte >= 0x80) & (position[active] < end[active])]
    return value, position, is_complete


def _values(
    type_name: str, varints: np.ndarray, starts: np.ndarray, data: pa.Buffer
) -> pa.Array:
    if type_name == "int64":
        return pa.array(varints.view(np.int64))
    if type_name == "sint64":
        return pa.array((varints >> 1).view(np.int64) ^ -(varints & 1).view(np.int64))
    # Slice the buffer at each value's start and end, then take every other slice to skip the gaps.
    offsets = np.append(0, np.column_stack([starts, starts + varints.view(np.int64)]))
    buffers = [None, pa.py_buffer(offsets), data]
    slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    values = slices.take(np.arange(1, len(slices), 2)).cast(pa.binary())
    return values.view(pa.string()) if type_name == "string" else values


def _is_utf8(strings: pa.Array) -> np.ndarray:
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        encoded = strings.view(pa.binary()).dictionary_encode()
        is_valid = [
            value.decode(errors="ignore").encode() == value
            for value in encoded.dictionary.tolist()
        ]
        return np.array(is_valid)[encoded.indices.to_numpy()]
    return np.ones(len(strings), bool)


def _group_by_record(
    record_ids: np.ndarray, values: pa.Array, is_valid: np.ndarray, repeated: bool
) -> pa.Array:
    """Return one entry per record: a list of values if ``repeated``, otherwise the last value.

    ``values`` must already be sorted by record.
    """
    values = values.filter(is_valid[record_ids])
    counts = np.bincount(record_ids[is_valid[record_ids]], minlength=len(is_valid))
    end_offsets = np.cumsum(counts)
    if repeated:
        offsets = pa.array(np.append(0, end_offsets), pa.int32())
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))
    return values.take(pa.array(end_offsets - 1, mask=counts == 0))
