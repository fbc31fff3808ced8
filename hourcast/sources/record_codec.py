"""Executor-side encoding and decoding of TFRecord files and their Example messages.

A record consists of the payload length, a checksum of the length, the payload and its checksum.
Checksum computation and numeric encoding are vectorized across records.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Reflected CRC-32C polynomial, and the constant that TFRecord uses to mask checksums.
_CRC32C_POLYNOMIAL = 0x82F63B78
_CRC_MASK_DELTA = 0xA282EAD8
_CRC_BLOCK_BYTES = 64
_CACHED_BLOCKS = 4096

HEADER_BYTES = 12
CHECKSUM_BYTES = 4
FRAMING_BYTES = HEADER_BYTES + CHECKSUM_BYTES

# Field numbers of the three feature kinds, and protobuf wire types.
BYTES_LIST, FLOAT_LIST, INT64_LIST = 1, 2, 3
_VARINT, _FIXED_64, _DELIMITED, _GROUP_START, _GROUP_END, _FIXED_32 = range(6)
_FIXED_SIZES = {_FIXED_64: 8, _GROUP_START: 0, _GROUP_END: 0, _FIXED_32: 4}
_UNPACKED_WIRE_TYPES = {FLOAT_LIST: _FIXED_32, INT64_LIST: _VARINT}

_CONTINUATION_BYTES = bytes(range(0x80, 0x100))
_MALFORMED_VARINT_PATTERN = re.compile(rb"[\x80-\xff](?:[\x80-\xff]{9}|\Z)")


class MalformedMessage(ValueError):
    """Raised when the bytes are not a valid protobuf message of the expected type."""


@cache
def _build_crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build a CRC lookup table per byte position in a block, and the initial register after 0, 1, ... zero bytes."""
    byte_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte_table = (byte_table >> 1) ^ (
            (byte_table & 1) * np.uint32(_CRC32C_POLYNOMIAL)
        )
    rows = [np.append(byte_table, np.uint32(0xFFFFFFFF))]
    while len(rows) < _CRC_BLOCK_BYTES:
        rows.append(byte_table[rows[-1] & 0xFF] ^ (rows[-1] >> 8))
    table = np.stack(rows)
    return table[::-1, :256].copy(), table[:, 256].copy()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message. CRC is linear, so blocks are processed independently and then combined."""
    position_tables, initial_registers = _build_crc_tables()

    def compute_block_crcs(blocks: np.ndarray) -> np.ndarray:
        return reduce(np.bitwise_xor, map(np.take, position_tables, blocks.T))

    lengths = np.array([len(message) for message in messages], dtype=np.int64)
    block_counts = lengths // _CRC_BLOCK_BYTES + 1
    padded = b"".join(
        m.rjust(size, b"\0")
        for m, size in zip(messages, (block_counts * _CRC_BLOCK_BYTES).tolist())
    )
    blocks = np.frombuffer(padded, np.uint8).reshape(-1, _CRC_BLOCK_BYTES)
    # The blocks are scanned once per byte position, so process them in chunks that fit in the CPU cache.
    block_crcs = np.concatenate(
        [
            compute_block_crcs(chunk)
            for chunk in np.array_split(blocks, max(len(blocks) // _CACHED_BLOCKS, 1))
        ]
    )

    block_offsets = np.cumsum(block_counts) - block_counts
    register = (
        initial_registers[lengths % _CRC_BLOCK_BYTES] ^ block_crcs[block_offsets]
    ).astype("<u4")
    active = np.arange(len(messages))
    for block_index in range(1, block_counts.max(initial=0)):
        active = active[block_counts[active] > block_index]
        carry = compute_block_crcs(register[active].view(np.uint8).reshape(-1, 4))
        register[active] = carry ^ block_crcs[block_offsets[active] + block_index]
    return ~register


def compute_masked_crcs(messages: Sequence[bytes]) -> list[bytes]:
    """Return the masked CRC-32C of each message, as stored in a record."""
    crc = crc32c(messages)
    masked = (
        (((crc >> 15) | (crc << 17)) + np.uint32(_CRC_MASK_DELTA))
        .astype("<u4")
        .tobytes()
    )
    return [
        masked[start : start + CHECKSUM_BYTES]
        for start in range(0, len(masked), CHECKSUM_BYTES)
    ]


@lru_cache(maxsize=4096)
def record_header(length: int) -> bytes:
    """Return the header for a payload of ``length`` bytes: the encoded length and its checksum."""
    encoded = length.to_bytes(8, "little")
    return encoded + compute_masked_crcs([encoded])[0]


def frame_records(payloads: Sequence[bytes]) -> bytes:
    """Serialize the payloads as consecutive TFRecord records."""
    return b"".join(
        record_header(len(p)) + p + crc
        for p, crc in zip(payloads, compute_masked_crcs(payloads))
    )


def unframe_records(
    buffers: Sequence[bytes],
) -> Iterator[tuple[list[bytes], str | None]]:
    """For each buffer, yield the valid payloads before the first error, and that error or None."""
    frames = list(map(_split_records, buffers))
    computed_crcs = iter(
        compute_masked_crcs(
            [payload for payloads, _, _ in frames for payload in payloads]
        )
    )
    for payloads, stored_crcs, error in frames:
        crc_matches = [
            stored == computed for stored, computed in zip(stored_crcs, computed_crcs)
        ]
        yield (
            (payloads, error)
            if all(crc_matches)
            else (payloads[: crc_matches.index(False)], "corrupt")
        )


def _split_records(content: bytes) -> tuple[list[bytes], list[bytes], str | None]:
    """Return the payloads and stored checksums before the first framing error, and that error or None."""
    payloads = []
    stored_crcs = []
    start = 0
    error = None
    while start < len(content) and error is None:
        header = content[start : start + HEADER_BYTES]
        length = int.from_bytes(header[:8], "little")
        end = start + HEADER_BYTES + length
        if len(header) == HEADER_BYTES and header != record_header(length):
            error = "corrupt"
        elif end + CHECKSUM_BYTES > len(content):
            error = "truncated"
        else:
            payloads.append(content[end - length : end])
            start = end + CHECKSUM_BYTES
            stored_crcs.append(content[end:start])
    return payloads, stored_crcs, error


def pack_varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode 64-bit integers as consecutive varints, and return the bytes and the size of each varint."""
    unsigned = values.astype(np.int64).view(np.uint64)
    shifts = np.arange(
        0, max(int(unsigned.max(initial=0)).bit_length(), 1), 7, dtype=np.uint64
    )
    shifted = unsigned[:, None] >> shifts
    used_mask = (shifted > 0) | (shifts == 0)
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).view(np.uint8) << 7
    )
    return varint_bytes[used_mask].tobytes(), used_mask.sum(axis=1)


def unpack_varints(packed: bytes) -> np.ndarray:
    """Decode consecutive varints into 64-bit integers. Every varint must be complete."""
    varint_bytes = np.frombuffer(packed, np.uint8)
    if packed.isascii():
        return varint_bytes.astype(np.int64)
    sizes = np.diff(np.flatnonzero(varint_bytes < 0x80), prepend=-1)
    starts = np.cumsum(sizes) - sizes
    shifts = 7 * (np.arange(len(varint_bytes)) - np.repeat(starts, sizes))
    return np.bitwise_or.reduceat(
        (varint_bytes & 0x7F).astype(np.int64) << shifts, starts
    )


@lru_cache(maxsize=4096)
def _encode_field_prefix(number: int, size: int) -> bytes:
    """Encode the tag and length of a length-delimited field of ``size`` bytes."""
    return pack_varints(np.array([number << 3 | _DELIMITED, size]))[0]


@lru_cache(maxsize=4096)
def _encode_entry_prefix(name: str, kind: int, size: int) -> bytes:
    """Encode the part of a feature map entry that precedes its ``size`` bytes of packed values."""
    prefix = b""
    for number in (1, kind, 2):
        prefix = _encode_field_prefix(number, len(prefix) + size) + prefix
    prefix = _encode_field_prefix(1, len(name.encode())) + name.encode() + prefix
    return _encode_field_prefix(1, len(prefix) + size) + prefix


def encode_feature(name: str, values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode one feature for a batch of examples, given its flattened values and per-example lengths."""
    value_offsets = np.append(0, np.cumsum(lengths))
    if values.dtype.kind == "f":
        kind = FLOAT_LIST
        packed = values.astype("<f4", copy=False).tobytes()
        byte_offsets = 4 * value_offsets
    else:
        kind, (packed, sizes) = INT64_LIST, pack_varints(values)
        byte_offsets = np.append(0, np.cumsum(sizes))[value_offsets]
    packed_lists = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed)],
    )
    return _prepend_prefixes(packed_lists, partial(_encode_entry_prefix, name, kind))


def encode_examples(features: Sequence[pa.Array]) -> list[bytes]:
    """Build serialized Example payloads from the results of ``encode_feature``."""
    return _prepend_prefixes(
        _concat_binary_columns(*features), partial(_encode_field_prefix, 1)
    ).to_pylist()


def _prepend_prefixes(values: pa.Array, prefix_fn: Callable[[int], bytes]) -> pa.Array:
    """Prepend ``prefix_fn(size)`` to each value, computing the prefix once per distinct size."""
    sizes = pc.dictionary_encode(pc.binary_length(values))
    prefixes = pa.array(
        [prefix_fn(size) for size in sizes.dictionary.to_pylist()], pa.large_binary()
    )
    return _concat_binary_columns(prefixes.take(sizes.indices), values)


def _concat_binary_columns(*columns: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*columns, pa.scalar(b"", pa.large_binary()))


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    if start < len(message) and message[start] < 0x80:
        return message[start], start + 1
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise MalformedMessage("unfinished varint")


def _iter_fields(message: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield each field's number, wire type and raw value. Groups, which an Example never uses, are skipped."""
    end, open_groups = 0, []
    while end < len(message):
        tag, start = _read_varint(message, end)
        number, wire_type = divmod(tag, 8)
        if wire_type == _DELIMITED:
            size, start = _read_varint(message, start)
        elif wire_type == _VARINT:
            size = _read_varint(message, start)[1] - start
        else:
            size = _FIXED_SIZES.get(wire_type)
        if not number or size is None or start + size > len(message):
            raise MalformedMessage("invalid or unfinished field")
        end = start + size
        if wire_type == _GROUP_START:
            open_groups.append(number)
        elif wire_type == _GROUP_END:
            if not open_groups or open_groups.pop() != number:
                raise MalformedMessage("unopened group")
        elif not open_groups:
            yield number, wire_type, message[start:end]
    if open_groups:
        raise MalformedMessage("unfinished group")


def _get_delimited_values(message: bytes, field_number: int) -> list[bytes]:
    return [
        value
        for number, wire_type, value in _iter_fields(message)
        if number == field_number and wire_type == _DELIMITED
    ]


def feature_entries(payload: bytes) -> list[bytes]:
    """Return the serialized feature map entries of an Example."""
    return [
        entry
        for features in _get_delimited_values(payload, 1)
        for entry in _get_delimited_values(features, 1)
    ]


def decode_entry(entry: bytes) -> tuple[str, int | None, int, bytes]:
    """Decode a feature map entry into its name, kind, value count and packed numeric values."""
    kind, chunks = None, []
    for feature in _get_delimited_values(entry, 2):
        for number, wire_type, values in _iter_fields(feature):
            if wire_type == _DELIMITED and number in (
                BYTES_LIST,
                FLOAT_LIST,
                INT64_LIST,
            ):
                allowed_types = (_DELIMITED, _UNPACKED_WIRE_TYPES.get(number))
                new_chunks = [
                    chunk
                    for field, chunk_type, chunk in _iter_fields(values)
                    if field == 1 and chunk_type in allowed_types
                ]
                kind, chunks = number, (chunks if number == kind else []) + new_chunks

    try:
        name = [b"", *_get_delimited_values(entry, 1)][-1].decode()
    except UnicodeDecodeError as error:
        raise MalformedMessage("invalid feature name") from error
    packed = b"".join(chunks)
    if kind == FLOAT_LIST and not any(len(chunk) % 4 for chunk in chunks):
        return name, kind, len(packed) // 4, packed
    if kind == INT64_LIST and not any(map(_MALFORMED_VARINT_PATTERN.search, chunks)):
        return name, kind, len(packed.translate(None, _CONTINUATION_BYTES)), packed
    if kind in _UNPACKED_WIRE_TYPES:
        raise MalformedMessage("unfinished number")
    return name, kind, len(chunks), b""
