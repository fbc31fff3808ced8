from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.sources import record_codec as codec
from hourcast.sources.example_batches import decode_features
from tests.support import records

int64s = st.integers(-(2**63), 2**63 - 1)
hypothesis_settings = settings(deadline=None, database=None)


@pytest.mark.parametrize(
    ("message", "crc"),
    # The standard CRC-32C check value, followed by the RFC 3720 test vectors.
    [
        (b"123456789", 0xE3069283),
        (bytes(32), 0x8A9136AA),
        (b"\xff" * 32, 0x62A8AB43),
        (bytes(range(32)), 0x46DD794E),
    ],
)
def test_crc32c_matches_published_test_vectors(message, crc):
    assert codec.crc32c([message]).tolist() == [crc]


def test_crc32c_matches_reference_across_block_boundaries():
    messages = [np.random.default_rng(size).bytes(size) for size in (*range(200), 5000)]
    assert codec.crc32c(messages).tolist() == [
        records.bitwise_crc32c(message) for message in messages
    ]


@hypothesis_settings
@given(st.lists(int64s))
def test_varint_roundtrip(values):
    packed, sizes = codec.pack_varints(np.array(values, np.int64))
    assert packed == b"".join(map(records.varint, values)) and sizes.sum() == len(
        packed
    )
    assert codec.unpack_varints(packed).tolist() == values


@hypothesis_settings
@given(
    st.lists(int64s, max_size=40),
    st.lists(st.floats(width=32, allow_nan=False), max_size=40),
)
def test_example_codec_matches_protobuf(ints, floats):
    features = [
        codec.encode_feature("ints", np.array(ints, np.int64), np.array([len(ints)])),
        codec.encode_feature(
            "floats", np.array(floats, np.float32), np.array([len(floats)])
        ),
    ]
    message = records.example_class().FromString(codec.encode_examples(features)[0])
    assert list(message.features.feature["ints"].int64_list.value) == ints
    assert list(message.features.feature["floats"].float_list.value) == floats

    entries = map(
        codec.decode_entry, codec.feature_entries(message.SerializeToString())
    )
    decoded = {name: (count, packed) for name, _, count, packed in entries}
    assert decoded["ints"] == (len(ints), b"".join(map(records.varint, ints)))
    assert decoded["floats"] == (len(floats), np.array(floats, "<f4").tobytes())


@hypothesis_settings
@given(st.binary(max_size=30))
def test_arbitrary_bytes_decode_or_raise_malformed_message(payload):
    for decode in (codec.feature_entries, codec.decode_entry):
        try:
            decode(payload)
        except codec.MalformedMessage:
            continue


def test_detects_truncation_and_bit_flips_at_every_offset():
    payloads = [b"first", b"", b"third record"]
    content = codec.frame_records(payloads)
    assert content == b"".join(map(records.record, payloads))
    for offset in range(1, len(content)):
        flipped = (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        for corrupted in (content[:offset], flipped):
            (recovered, error), intact_result = codec.unframe_records(
                [corrupted, content]
            )
            assert intact_result == (payloads, None)
            assert (recovered, error or "ok") == records.parse_tfrecord_file(corrupted)


def test_regular_records_decode_without_per_entry_fallback():
    payloads = [
        records.make_example({"b": [1.5] * 5000, "a": [-1, 300, 0]}),
        None,
        records.make_example({"a": [7]}),
    ]
    with mock.patch.object(codec, "decode_entry", side_effect=AssertionError):
        features, is_decodable = decode_features(pa.array(payloads))
    actual = sorted(
        zip(*(features[name].to_pylist() for name in ("record", "name", "length")))
    )
    assert (
        actual == [(0, b"a", 3), (0, b"b", 5000), (2, b"a", 1)] and is_decodable.all()
    )


def test_batch_decoding_matches_single_record_decoding():
    # Corrupt each byte of a synthetic record in several ways.
    original = records.make_example({"ab": [1, -2, 200], "ac": [0.5], "d": [2**62, 3]})
    payloads = [
        original[:offset] + bytes([byte]) + original[offset + 1 :]
        for offset in range(len(original))
        for byte in (
            0,
            0x0A,
            0x12,
            0x1A,
            0xFF,
            original[offset] ^ 1,
            original[offset] ^ 0x80,
        )
    ]
    features, is_decodable = decode_features(pa.array(payloads))
    rows = list(zip(*features.to_pydict().values()))
    for index, payload in enumerate(payloads):
        try:
            entries = map(codec.decode_entry, codec.feature_entries(payload))
            expected = {
                name.encode(): [kind or 0, *rest] for name, kind, *rest in entries
            }
        except codec.MalformedMessage:
            expected = None
        assert is_decodable[index] == (expected is not None)
        assert {name: rest for record, name, *rest in rows if record == index} == (
            expected or {}
        )
