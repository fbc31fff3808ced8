"""Byte-pair encoding and decoding (Sennrich et al., 2016) with a vocabulary in the ``tokenizers`` JSON format.

Merges are applied from a priority queue over a doubly linked list of symbols, so a word of n symbols
takes O(n log n) time. Each batch encodes only its distinct words, and workers cache them across batches.
The vocabulary file is broadcast, so no shuffle is needed.

The ``tokenizers`` library is used only to normalise and split words, since results must match its Unicode tables.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm.batches import (
    WorkerCache,
    flatten_bytes,
    iter_chunks,
    value_lengths,
    lengths_to_offsets,
)
from hourcast.llm.columns import or_empty
from hourcast.llm.pre_tokens import pre_tokenize
from hourcast.runtime import ship_package

WORD_CACHE_SIZE = 1 << 19
ID_BYTES = 4

_PIECE_SIZE = 2 << 20
_REMOVED_SYMBOL = -1
# Split off trailing punctuation to avoid a separate cache entry for each word and punctuation pair.
_SENTENCE_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = "Then, 12 words...  won't:\n\n stay é. whole!?\n"


class BpeTokenizer:
    """Column functions that encode and decode with the vocabulary file at ``path``.

    Rows are processed independently and without truncation. Only the input column is read.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        definition = Path(path).read_bytes()
        validate_tokenizer_definition(json.loads(definition))
        ship_package(spark)
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as an array of token ids. Null or empty text gives an empty array.

        Special tokens in the text are mapped to their ids, but none are added. Invalid UTF-8 bytes
        are replaced with U+FFFD.
        """
        definition = self._definition

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                load_codec(definition.value).encode, iter_chunks(batches, _PIECE_SIZE)
            )

        # Mark as nondeterministic so the optimiser does not re-evaluate the UDF in every expression that uses it.
        return bpe_encode.asNondeterministic()(or_empty(text).cast("binary"))

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to text, skipping null and unknown ids. Return ``""`` if there are no ids.

        A byte-level decoder restores the text. Without a decoder, the raw vocabulary tokens are
        joined with spaces.
        """
        definition = self._definition

        @F.arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                load_codec(definition.value).decode,
                iter_chunks(batches, _PIECE_SIZE // ID_BYTES),
            )

        return F.make_valid_utf8(bpe_decode(ids).cast("string"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``ids``, ``decoded`` and ``checksum``.

        ``checksum`` is the SHA-256 of the ids as little-endian 32-bit integers. This matches the layout
        of a training token file, so it can be used to verify one.
        """
        definition = self._definition

        @F.arrow_udf("ids array<int>, decoded string, checksum string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = load_codec(definition.value)
            for ids in map(codec.encode, iter_chunks(batches, _PIECE_SIZE)):
                packed = np.split(
                    ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
                )
                columns = (
                    ids,
                    codec.decode(ids).view(pa.string()),
                    [hashlib.sha256(row).hexdigest() for row in packed],
                )
                yield pa.StructArray.from_arrays(
                    columns, ["ids", "decoded", "checksum"]
                )

        return bpe_round_trip(or_empty(text).cast("binary"))


def merge_symbols(
    symbols: Sequence[int],
    ranks: Sequence[Mapping[int, int]],
    rules: Sequence[tuple[int, int, int]],
) -> list[int]:
    """Merge adjacent symbols until no rule applies, lowest rank first and leftmost first on ties.

    ``rules[rank]`` is a ``(left, right, merged)`` tuple, and ``ranks`` comes from ``index_merge_rules``.
    The heap uses lazy deletion: stale entries are skipped when popped.
    """
    # The sentinel serves as both the predecessor of the first symbol (index -1) and the successor of the last.
    nodes = [*symbols, _REMOVED_SYMBOL]
    size = len(symbols)
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 2))
    # Entries are packed as rank * size + position, which sorts like the tuple but compares faster.
    heap = [
        rank * size + i
        for i in range(size - 1)
        if (rank := ranks[nodes[i]].get(nodes[i + 1])) is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left_symbol, right_symbol, merged = rules[entry // size]
        left = entry % size
        if (
            nodes[left] != left_symbol
            or nodes[right := next_index[left]] != right_symbol
        ):
            continue
        nodes[left], nodes[right] = merged, _REMOVED_SYMBOL
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := ranks[nodes[predecessor]].get(merged)) is not None:
            heappush(heap, rank * size + predecessor)
        if (rank := ranks[merged].get(nodes[successor])) is not None:
            heappush(heap, rank * size + left)
    return [symbol for symbol in nodes if symbol != _REMOVED_SYMBOL]


def index_merge_rules(
    rules: Sequence[tuple[int, int, int]], n_symbols: int
) -> list[Mapping[int, int]]:
    """Build a ``ranks[left][right]`` lookup of merge ranks, with an empty last entry for the sentinel."""
    by_left: dict[int, dict[int, int]] = {}
    for rank, (left, right, _) in enumerate(rules):
        by_left.setdefault(left, {})[right] = rank
    no_rules: dict[int, int] = {}
    return [by_left.get(symbol, no_rules) for symbol in range(n_symbols + 1)]


class BpeCodec:
    """Worker-side encoder and decoder for one vocabulary. Each word's ids are cached as packed 32-bit integers."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = [
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in merges
        ]
        self._ranks = index_merge_rules(self._rules, max(self._ids.values()) + 1)

        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalize, self._split = _load_normalizer_and_splitter(definition)
        self._words = WorkerCache(self.encode_word, WORD_CACHE_SIZE)

        byte_level = definition["decoder"] is not None
        id_to_bytes = {
            index: _token_to_bytes(token) if byte_level else token.encode()
            for token, index in self._ids.items()
        }
        id_to_bytes |= {index: token.encode() for token, index in self._special.items()}
        self._strings = pa.array(
            [id_to_bytes.get(index) for index in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._separator = b"" if byte_level else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = pre_tokenize(texts, _SENTENCE_PUNCTUATION)
        dict_encoded = pc.dictionary_encode(words)
        distinct_word_ids = pa.array(
            list(map(self._words.__getitem__, dict_encoded.dictionary.to_pandas())),
            pa.large_binary(),
        )
        packed = distinct_word_ids.take(dict_encoded.indices)
        offsets = lengths_to_offsets(value_lengths(packed))[word_offsets] // ID_BYTES
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), flatten_bytes(packed).view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        strings = self._strings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(value_lengths(id_lists))
        if strings.null_count:
            offsets = lengths_to_offsets(
                strings.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            strings = strings.drop_null()
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), strings),
            self._separator,
        )

    def encode_word(self, word: bytes) -> bytes:
        ids = array("i")
        for segment in self._special_pattern.split(word.decode("utf-8", "replace")):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            for pre_token, _ in self._split(self._normalize(segment)):
                symbols = [
                    *map(self._ids.get, pre_token[:-1]),
                    self._ids.get(pre_token[-1] + self._word_end),
                ]
                if None in symbols:
                    symbols = [symbol for symbol in symbols if symbol is not None]
                ids.fromlist(merge_symbols(symbols, self._ranks, self._rules))
        return ids.tobytes()


@lru_cache(maxsize=1)
def load_codec(definition: bytes) -> BpeCodec:
    """Build the codec for a vocabulary file once per worker, so its word cache is reused across tasks."""
    return BpeCodec(json.loads(definition))


def validate_tokenizer_definition(definition: dict) -> None:
    """Raise ``ValueError`` unless the tokenizer uses plain BPE merges and can encode each word independently."""

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return [] if component is None else component.get(steps_key, [component])

    model = definition["model"]
    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    unsupported_model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if definition["normalizer"] else []),
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token.get(option)
            for token in definition["added_tokens"]
            for option in unsupported_token_options
        )
        and all(
            len(_split_words(token["content"])) == 1
            for token in definition["added_tokens"]
        )
        and {
            step["type"] for step in get_steps(definition["normalizer"], "normalizers")
        }
        <= {"NFC", "Replace", "Lowercase"}
        and {step["type"] for step in pre_tokenizers}
        in ({"ByteLevel"}, {"Split", "ByteLevel"})
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and {step["type"] for step in get_steps(definition["decoder"], "decoders")}
        <= {"ByteLevel"}
        and _splits_between_words(definition)
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE vocabularies that split texts into words are supported"
        )


def _load_normalizer_and_splitter(
    definition: dict,
) -> tuple[Callable[[str], str], Callable[[str], list]]:
    """Load the normaliser and pre-tokenizer from a tokenizer definition, skipping its vocabulary and merges."""
    tokenizer = Tokenizer.from_str(
        json.dumps(
            definition | {"model": definition["model"] | {"vocab": {}, "merges": []}}
        )
    )
    return (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    ), tokenizer.pre_tokenizer.pre_tokenize_str


def _splits_between_words(definition: dict) -> bool:
    normalize, split = _load_normalizer_and_splitter(definition)
    per_word_tokens = [
        pre_token
        for word in _split_words(_PROBE_TEXT)
        for pre_token, _ in split(normalize(word))
    ]
    return per_word_tokens == [
        pre_token for pre_token, _ in split(normalize(_PROBE_TEXT))
    ]


def _split_words(text: str) -> list[str]:
    return [
        word.decode()
        for word in pre_tokenize(pa.array([text]), _SENTENCE_PUNCTUATION)[0].to_pylist()
    ]


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 onwards to the space and non-printable bytes they encode in byte-level BPE."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


_BYTE_DECODER = _build_byte_decoder()


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_DECODER).encode("latin-1")
