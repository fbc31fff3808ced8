"""Vectorised feature decoding for batches of serialised Examples.

Writers normally use one standard layout: a sequence of entries, each with a name and one packed list
of numbers. The fast path uses this to locate the first entry of every record in a batch at once, then
the second, and so on. Only records with a different layout fall back to field-by-field parsing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourcast.sources import record_codec as codec

_FEATURE_SCHEMA = pa.schema(
    {
        "record": pa.int64(),
        "name": pa.large_binary(),
        "kind": pa.int64(),
        "length": pa.int64(),
        "packed": pa.large_binary(),
    }
)
_KIND_NOT_SET = 0
_MAX_FAST_PATH_ENTRIES = 64
_MAX_VARINT_BYTES = 10


def decode_features(payloads: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
    """Decode payloads into one row per feature, plus a mask of the payloads that decoded successfully.

    Each row holds the ``record`` index, the feature ``name``, the ``kind`` and ``length`` of its list,
    and its ``packed`` values. Duplicate names within a record keep the last occurrence, and a feature
    without a list has kind 0. A null payload is treated as an empty Example.
    """
    payloads = payloads.cast(pa.large_binary()).fill_null(b"")
    fast_path_features, is_fast_path = _decode_features_fast_path(payloads)
    is_valid = np.ones(len(payloads), dtype=bool)
    fallback_rows = []
    for record in np.flatnonzero(~is_fast_path).tolist():
        try:
            entries = list(
                map(codec.decode_entry, codec.feature_entries(payloads[record].as_py()))
            )
        except codec.MalformedMessage:
            is_valid[record] = False
        else:
            fallback_rows += [
                (record, name.encode(), kind or _KIND_NOT_SET, *values)
                for name, kind, *values in entries
            ]
    fallback_features = pa.RecordBatch.from_struct_array(
        pa.array(fallback_rows, pa.struct(_FEATURE_SCHEMA))
    )
    features = pa.concat_batches([fast_path_features, fallback_features])

    names = pc.dictionary_encode(features["name"])
    dedup_keys = (
        features["record"].to_numpy() * len(names.dictionary) + names.indices.to_numpy()
    )
    _, reversed_indices = np.unique(dedup_keys[::-1], return_index=True)
    return features.take(len(features) - 1 - reversed_indices), is_valid


def unpack_numbers(packed: pa.Array, kind: int) -> np.ndarray:
    """Decode packed lists of the same kind into one flat array."""
    data = concat_binary_values(packed)
    return (
        np.frombuffer(data, "<f4")
        if kind == codec.FLOAT_LIST
        else codec.unpack_varints(data)
    )


def _decode_features_fast_path(payloads: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the features of standard-layout records in input order, plus a mask of those records."""
    data = np.frombuffer(concat_binary_values(payloads) + bytes(4), np.uint8)
    sizes = pc.binary_length(payloads).to_numpy()
    ends = np.cumsum(sizes)
    outer_field, cursors, end = _parse_delimited_fields(data, ends - sizes, ends)
    is_fast_path = (outer_field == 1) & (end == ends)
    entry_batches = [np.empty((0, 6), np.int64)]
    while len(entry_batches) <= _MAX_FAST_PATH_ENTRIES and len(
        records := np.flatnonzero(is_fast_path & (cursors < ends))
    ):
        entry_field, start, end = _parse_delimited_fields(
            data, cursors[records], ends[records]
        )
        key_field, name_start, name_end = _parse_delimited_fields(data, start, end)
        feature_field, start, feature_end = _parse_delimited_fields(data, name_end, end)
        kind, start, list_end = _parse_delimited_fields(data, start, feature_end)
        values_field, start, values_end = _parse_delimited_fields(data, start, list_end)
        is_numeric = (kind == codec.INT64_LIST) | (kind == codec.FLOAT_LIST) & (
            (end - start) % 4 == 0
        )
        has_standard_layout = (
            (entry_field == 1)
            & (key_field == 1)
            & (feature_field == 2)
            & (values_field == 1)
            & (values_end == end)
        )
        is_fast_path[records] = has_standard_layout & is_numeric
        cursors[records] = end
        entry_batches.append(
            np.column_stack([records, kind, name_start, name_end, start, end])[
                is_fast_path[records]
            ]
        )
    is_fast_path &= cursors == ends

    entries = np.concatenate(entry_batches)
    entries = entries[np.argsort(entries[:, 0], kind="stable")]
    records = entries[:, 0]
    kinds = entries[:, 1]
    offsets = np.append(entries[:, 2:], len(data))
    slices = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    names, packed = (
        slices.take(np.arange(first_index, len(slices), 4)) for first_index in (0, 2)
    )

    lengths = (entries[:, 5] - entries[:, 4]) // 4
    int_indices = np.flatnonzero(kinds == codec.INT64_LIST)
    lengths[int_indices] = _count_varints(packed.take(int_indices))
    is_ascii = pc.string_is_ascii(names.view(pa.large_string())).to_numpy(
        zero_copy_only=False
    )
    is_fast_path[records[(lengths < 0) | ~is_ascii]] = False
    return (
        pa.record_batch(
            [records, names, kinds, lengths, packed], schema=_FEATURE_SCHEMA
        ).filter(is_fast_path[records]),
        is_fast_path,
    )


def _parse_delimited_fields(
    data: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the protobuf field number and the value's start and end offsets for the field at each of ``starts``.

    The field number is 0 unless the field is length-delimited, under 2 MiB, and ends within its limit.
    """
    tag, byte1, byte2, byte3 = (
        data.take(starts + offset).astype(np.int64) for offset in range(4)
    )
    has_byte2 = byte1 >> 7
    has_byte3 = has_byte2 & byte2 >> 7
    value_starts = starts + 2 + has_byte2 + has_byte3
    value_ends = (
        value_starts
        + (byte1 & 0x7F)
        + has_byte2 * ((byte2 & 0x7F) << 7)
        + has_byte3 * (byte3 << 14)
    )
    is_valid = (
        (tag & 0x87 == 2) & (has_byte3 & byte3 >> 7 == 0) & (value_ends <= limits)
    )
    return (
        is_valid * (tag >> 3),
        np.minimum(value_starts, limits),
        np.minimum(value_ends, limits),
    )


def _count_varints(packed: pa.Array) -> np.ndarray:
    """Count the varints in each packed value, returning -1 where one may be truncated or too long."""
    data = np.frombuffer(concat_binary_values(packed), np.uint8)
    sizes = pc.binary_length(packed).to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    varint_ends = np.append(0, np.flatnonzero(data < 0x80) + 1)
    cumulative_counts = np.searchsorted(varint_ends, offsets, side="right") - 1
    counts = np.where(
        varint_ends[cumulative_counts[1:]] == offsets[1:],
        np.diff(cumulative_counts),
        -1,
    )
    counts[
        np.searchsorted(
            offsets, varint_ends[1:][np.diff(varint_ends) > _MAX_VARINT_BYTES]
        )
        - 1
    ] = -1
    return counts


def concat_binary_values(values: pa.Array) -> bytes:
    """Concatenate the values of a binary array, which must not contain nulls."""
    list_array = pa.LargeListArray.from_arrays([0, len(values)], values)
    return pc.binary_join(list_array, pa.scalar(b"", values.type))[0].as_py()
