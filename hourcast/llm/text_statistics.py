"""Surface-level text statistics for any language with whitespace-delimited words."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.vectors import to_list_array
from hourcast.llm.batches import iter_chunks
from hourcast.llm.columns import or_empty

_PROSE_PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "white_space": string.whitespace,
    "line_breaks": "\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    *BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "most_repeated_word",
    "repeated_word_triples",
    "repeated_lines",
)

_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES.values()],
    dtype=float,
)
_SHORT_WORD_BYTES = 3
_PIECE_SIZE = 4 << 20


def text_statistics(text: Column | str) -> Column:
    """Return an array column with the ``STATISTICS`` of the full text. All values are 0 for null or empty text."""

    @F.arrow_udf("array<float>")
    def describe_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, _PIECE_SIZE):
            stats = np.array(
                [describe(text) for text in texts.to_pylist()], dtype=np.float32
            )
            yield to_list_array(stats, [len(STATISTICS)] * len(texts))

    return describe_texts(or_empty(text).cast("binary"))


def describe(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` of one text.

    The first two are log-scaled. The rest are square roots of ratios, which gives small ratios more weight.
    """
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    n_words = max(1, len(words))
    n_trigrams = max(0, len(words) - 2)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    ratios = [
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(1, len(text)),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(1, len(text)),
    ]
    return [
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / n_words),
        *map(math.sqrt, ratios),
    ]
