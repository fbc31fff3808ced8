"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Similar words usually decode to the same codeword. Words on the boundary of a Hamming sphere may not, so
each word is also indexed under the codewords of its one-bit neighbours (at most six distinct codewords).
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_CHECK_BITS = WORD_BITS - INDEX_BITS


def decode(words: np.ndarray) -> np.ndarray:
    """Return the nearest codeword for each word."""
    return words ^ _build_syndrome_table()[_syndromes(words)]


def nearby_codeword_indices(words: np.ndarray, bits: int = WORD_BITS) -> np.ndarray:
    """Return one row per ``bits``-bit word with the codeword indices of the word and its one-bit neighbours.

    Two words that differ in at most one bit always share an index. Rows contain duplicate indices.
    """
    flip_masks = np.array([0, *(1 << bit for bit in range(bits))])
    error_patterns = _build_syndrome_table()[
        _syndromes(words)[:, None] ^ _syndromes(flip_masks)
    ]
    return (words[:, None] ^ flip_masks ^ error_patterns) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial. This map is linear over GF(2)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(4)
            for bits in combinations(range(WORD_BITS), weight)
        ]
    )
    return error_patterns[np.argsort(_syndromes(error_patterns))]
