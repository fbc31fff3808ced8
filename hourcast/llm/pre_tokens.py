"""Split texts into pre-tokens that can be encoded independently, and locate tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from hourcast.llm.batches import flatten_bytes, value_lengths, lengths_to_offsets

_SPACE = ord(" ")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(
    texts: pa.Array, punctuation: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as a flat array, and each text's start offset in that array.

    A pre-token is a word with its leading spaces. Whitespace runs are never split, because some
    vocabularies have tokens for them. Texts are also split before any ASCII character in ``punctuation``
    that follows an ASCII letter.
    """
    data = flatten_bytes(texts)
    text_offsets = lengths_to_offsets(value_lengths(texts))
    # In UTF-8, non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    is_boundary = np.append(data == _SPACE, True)
    is_boundary[1:] &= data > _SPACE
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    for byte in punctuation:
        prev_indices = np.flatnonzero(data[1:] == byte)
        is_boundary[prev_indices[_IS_LETTER[data[prev_indices]]] + 1] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pre_tokens, np.searchsorted(boundaries, text_offsets)
