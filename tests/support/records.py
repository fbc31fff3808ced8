"""Slow, protobuf-based reference TFRecord writer and reader used to verify the codec."""

import struct
from functools import cache

import pytest

INT_LIST_FEATURES = (
    "hour",
    "day_of_week",
    "day_of_month",
    "week_number",
    "month",
    "community_area",
)

_EXAMPLE_PROTO_DESCRIPTOR = """
name: "example.proto" syntax: "proto3"
message_type { name: "BytesList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes_list" number: 1 type: TYPE_MESSAGE type_name: ".BytesList" oneof_index: 0 }
  field { name: "float_list" number: 2 type: TYPE_MESSAGE type_name: ".FloatList" oneof_index: 0 }
  field { name: "int64_list" number: 3 type: TYPE_MESSAGE type_name: ".Int64List" oneof_index: 0 }
}
message_type {
  name: "Features"
  field { name: "feature" number: 1 label: LABEL_REPEATED type: TYPE_MESSAGE type_name: ".Features.FeatureEntry" }
  nested_type {
    name: "FeatureEntry" options { map_entry: true }
    field { name: "key" number: 1 type: TYPE_STRING }
    field { name: "value" number: 2 type: TYPE_MESSAGE type_name: ".Feature" }
  }
}
message_type { name: "Example" field { name: "features" number: 1 type: TYPE_MESSAGE type_name: ".Features" } }
"""


@cache
def example_class():
    pytest.importorskip("google.protobuf")
    from google.protobuf import (
        descriptor_pb2,
        descriptor_pool,
        message_factory,
        text_format,
    )

    pool = descriptor_pool.DescriptorPool()
    pool.Add(
        text_format.Parse(
            _EXAMPLE_PROTO_DESCRIPTOR, descriptor_pb2.FileDescriptorProto()
        )
    )
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Example"))


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def checksum(data):
    crc = bitwise_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def record(payload):
    length = struct.pack("<Q", len(payload))
    return length + checksum(length) + payload + checksum(payload)


def varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + varint(value // 128)
    )


def encode_delimited_field(field_number, body):
    return varint(field_number * 8 + 2) + varint(len(body)) + body


def make_example(features, packed=True):
    """Serialise a dict of lists as a ``tf.train.Example``, inferring each feature's type from its first value."""

    def encode_feature(values):
        if isinstance(values[0], bytes):
            return encode_delimited_field(
                1, b"".join(encode_delimited_field(1, value) for value in values)
            )
        if isinstance(values[0], float):
            field_number, tag, encoded = (
                2,
                b"\x0d",
                [struct.pack("<f", value) for value in values],
            )
        else:
            field_number, tag, encoded = 3, b"\x08", [varint(value) for value in values]
        return encode_delimited_field(
            field_number,
            (
                encode_delimited_field(1, b"".join(encoded))
                if packed
                else b"".join(tag + item for item in encoded)
            ),
        )

    entries = (
        encode_delimited_field(1, name.encode())
        + encode_delimited_field(2, encode_feature(values))
        for name, values in features.items()
    )
    return encode_delimited_field(
        1, b"".join(encode_delimited_field(1, entry) for entry in entries)
    )


def parse_tfrecord_file(content):
    """Return the payloads up to the first truncated or corrupt record, and the file status."""
    payloads, remaining = [], content
    while remaining:
        if len(remaining) < 12:
            return payloads, "truncated"
        if checksum(remaining[:8]) != remaining[8:12]:
            return payloads, "corrupt"
        end = 12 + struct.unpack("<Q", remaining[:8])[0]
        if len(remaining) < end + 4:
            return payloads, "truncated"
        if checksum(remaining[12:end]) != remaining[end : end + 4]:
            return payloads, "corrupt"
        payloads.append(remaining[12:end])
        remaining = remaining[end + 4 :]
    return payloads, "ok" if content else "empty"


def raw_window(payload):
    """Parse the nine features of a payload, or return ``None`` if it is malformed or does not match the schema."""
    message = example_class()()
    try:
        message.ParseFromString(payload)
    except pytest.importorskip("google.protobuf.message").DecodeError:
        return None
    feature_spec = {
        "community_area_code": ("int64_list", 1),
        **{name: ("int64_list", 24) for name in INT_LIST_FEATURES},
        "n_trips": ("float_list", 24),
        "target": ("float_list", 1),
    }
    window = {}
    for name, (kind, length) in feature_spec.items():
        values = list(getattr(message.features.feature[name], kind).value)
        if len(values) != length:
            return None
        window[name] = values if length > 1 else values[0]
    return window
