"""Vectorized context mixing (Mahoney, "Adaptive weighing of context models", 2005).

An *event* is a byte and its context packed into one integer, with the byte in the lowest 8 bits and the
preceding bytes above it. A *stretch* is the logit of a bit's probability. Bit arrays have shape (events, 8).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from hourcast.llm.batches import lengths_to_offsets, find_run_starts

ORDERS = (1, 2, 3, 4, 6)
NUM_INPUTS = len(ORDERS) + 1

_MAX_ORDER = max(ORDERS)
_GATING_ORDERS = ORDERS[-2:]
_LOW_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(8)])
_SHIFTS = np.arange(8, 0, -1)
# Per-byte lookup tables: its bits (MSB first), and the prefix before each bit with a leading sentinel 1.
_BITS = (np.arange(256)[:, None] >> _SHIFTS - 1 & 1).astype(np.uint16)
_PREFIXES = np.arange(256, 512)[:, None] >> _SHIFTS
_SIGNS = 2 * _BITS.astype(np.float32) - 1
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])
# Row n marks the bit positions covered by a common prefix of n bits (0 to 8) between two bytes.
_PREFIX_MATCH_MASKS = np.tri(9, 8, -1)
_CONTEXT_SENTINEL = np.iinfo(np.int64).max
_SMOOTHING = 0.4
_CONFIDENCE_THRESHOLDS = (1, 4, 32)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = (_MAX_ORDER + 1) * _NUM_CONFIDENCE_LEVELS**2
_MAX_STRETCH = 12
_NUM_KNOTS = 4 * _MAX_STRETCH + 1
_PRIOR_STRENGTH = 8.0


def squash(stretches: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-stretches))


def fibonacci_hash(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash non-negative integers to ``num_bits`` bits using Fibonacci hashing."""
    hashed = (values ^ values >> 29).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashed >> (64 - num_bits)).view(np.int64)


def encode_events(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Encode each byte of the concatenated texts as an event. Contexts cross word boundaries but not text boundaries."""
    events = (
        np.ndarray(len(data), ">i8", np.pad(data, (7, 0)), strides=(1,))
        & _LOW_BYTE_MASKS[_MAX_ORDER + 1]
    )
    for offset in range(_MAX_ORDER):
        positions = text_starts + offset
        events[positions[positions < len(data)]] &= _LOW_BYTE_MASKS[offset + 1]
    return events


def extract_ngrams(events: np.ndarray, order: int) -> np.ndarray:
    """Truncate each event to ``order`` context bytes and tag it with the order. ``ngram >> 8`` is its context key."""
    return events & _LOW_BYTE_MASKS[order + 1] | order << 56


def unique_events_by_suffix(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique events and inverse indices, sorted so events sharing an n-gram of any order are adjacent."""
    unique_swapped, inverse = np.unique(events.byteswap(), return_inverse=True)
    return unique_swapped.byteswap(), inverse


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices, collapsing runs of equal values before sorting."""
    run_starts = find_run_starts(values)
    unique_values, inverse = np.unique(values.take(run_starts), return_inverse=True)
    return unique_values, np.repeat(inverse, np.diff(run_starts, append=len(values)))


@dataclass(frozen=True)
class ContextCounts:
    """Next-byte counts for sorted ``contexts`` in CSR layout. ``offsets`` indexes ``followers``, packed as ``count << 8 | byte``."""

    contexts: np.ndarray
    offsets: np.ndarray
    followers: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> ContextCounts:
        """Build from a table of ``context`` and ``followers`` columns, which may be unsorted and contain duplicates."""
        contexts, first_indices = np.unique(
            table["context"].to_numpy(), return_index=True
        )
        follower_lists = table["followers"].combine_chunks().take(first_indices)
        return cls(
            np.append(contexts, _CONTEXT_SENTINEL),
            follower_lists.offsets.to_numpy(),
            follower_lists.values.to_numpy(),
        )

    def holds(self, contexts: np.ndarray) -> np.ndarray:
        return self.contexts.take(np.searchsorted(self.contexts, contexts)) == contexts

    def by_shared_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Count the bytes seen after each n-gram's context, by common prefix length (0 to 8 bits) with its last byte."""
        contexts = ngrams >> 8
        context_indices = np.searchsorted(self.contexts, contexts)
        starts = self.offsets.take(context_indices)
        sizes = (
            self.offsets.take(
                context_indices + (self.contexts.take(context_indices) == contexts)
            )
            - starts
        )
        ngram_indices = np.repeat(np.arange(len(ngrams)), sizes)
        followers = self.followers.take(
            np.arange(len(ngram_indices))
            + (starts - lengths_to_offsets(sizes)[:-1]).take(ngram_indices)
        )
        prefix_lengths = _LEADING_ZEROS.take(
            (followers ^ ngrams.take(ngram_indices)) & 255
        )
        return np.bincount(
            9 * ngram_indices + prefix_lengths, followers >> 8, 9 * len(ngrams)
        ).reshape(-1, 9)


@dataclass(frozen=True)
class BitPredictions:
    """Per-bit mixer inputs: the actual bit, its prefix, each predictor's stretch and the gate that selects the weight set."""

    bits: np.ndarray
    prefixes: np.ndarray
    stretches: np.ndarray
    gates: np.ndarray

    @classmethod
    def look_up(
        cls, events: np.ndarray, *count_tables: ContextCounts, leave_out: bool = False
    ) -> BitPredictions:
        """Predict each bit from ``count_tables``. A context may be in one table; unseen contexts get a zero stretch.

        With ``leave_out``, one occurrence of each counted event is excluded from its own prediction (leave-one-out).
        """
        bits = _BITS.take(events & 255, axis=0)
        prefixes = _PREFIXES.take(events & 255, axis=0)
        in_word = np.ones(len(events), dtype=bool)
        gates = np.zeros((len(events), 1), np.uint8)
        for lag in range(1, _MAX_ORDER + 1):
            in_word &= (events >> 8 * lag & 255) > ord(" ")
            gates += in_word[:, None]
        stretches = np.ones((NUM_INPUTS, len(events), 8), np.float32)
        for index, order in enumerate(ORDERS):
            ngrams, inverse = _unique_with_inverse(extract_ngrams(events, order))
            counts = reduce(
                np.add, (table.by_shared_bits(ngrams) for table in count_tables)
            )
            matches = (counts @ _PREFIX_MATCH_MASKS).astype(np.float32)
            mismatches = counts[:, :8].astype(np.float32)
            if leave_out:
                matches = np.maximum(matches - 1, 0)
            log_odds = np.log((matches + _SMOOTHING) / (mismatches + _SMOOTHING)).clip(
                -_MAX_STRETCH, _MAX_STRETCH
            )
            (log_odds * _SIGNS.take(ngrams & 255, axis=0)).take(
                inverse, axis=0, out=stretches[index], mode="clip"
            )
            if order in _GATING_ORDERS:
                max_counts = np.maximum(matches, mismatches)
                confidence = sum(
                    (max_counts >= threshold).view(np.uint8)
                    for threshold in _CONFIDENCE_THRESHOLDS
                )
                gates = gates * _NUM_CONFIDENCE_LEVELS + confidence.take(
                    inverse, axis=0
                )
        return cls(bits, prefixes, stretches, gates.astype(np.int64))

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        terms = (
            input_weights.take(self.gates) * stretch
            for input_weights, stretch in zip(weights.T, self.stretches)
        )
        return np.clip(sum(terms), -_MAX_STRETCH, _MAX_STRETCH)

    def knots(self, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each mixed stretch's lower knot index in the probability map and the upper knot's interpolation weight."""
        position = (mixed + _MAX_STRETCH) * ((_NUM_KNOTS - 1) / (2 * _MAX_STRETCH))
        lower_knot = np.minimum(np.floor(position), _NUM_KNOTS - 2)
        return (
            self.prefixes * _NUM_KNOTS + lower_knot.astype(np.int64),
            position - lower_knot,
        )


@dataclass(frozen=True)
class Mixer:
    """A weight set for each gate, and an adaptive probability map that refines the mixed prediction."""

    weights: np.ndarray
    refinements: np.ndarray

    def agreements(self, predictions: BitPredictions) -> np.ndarray:
        """Return the mixed, refined and lowest-order stretch of each bit, signed so correct predictions are positive."""
        mixed = predictions.mixed(self.weights)
        knots, upper_weight = predictions.knots(mixed)
        refined = (1 - upper_weight) * self.refinements.take(
            knots
        ) + upper_weight * self.refinements.take(knots + 1)
        signs = 2 * predictions.bits.astype(np.float32) - 1
        return (
            np.stack([mixed, refined, predictions.stretches[0]], axis=1)
            * signs[:, None]
        )


class MixerTrainer:
    """Trains a ``Mixer`` online: each batch is predicted first, then used to update the weights and probability map.

    Updates are scaled by the accumulated curvature (Hazan et al., 2007), so an event that represents
    millions of occurrences cannot overshoot. Summaries from multiple trainers can be summed to merge them.
    """

    SUMMARY_SHAPE = (
        _NUM_GATES + 2 * 256,
        max(_NUM_KNOTS, NUM_INPUTS * (NUM_INPUTS + 1)),
    )

    def __init__(self) -> None:
        self._weights = np.tile(
            [*[1 / len(ORDERS)] * len(ORDERS), 0.0], (_NUM_GATES, 1)
        )
        self._curvature = np.tile(
            _PRIOR_STRENGTH * np.eye(NUM_INPUTS), (_NUM_GATES, 1, 1)
        )
        self._outcomes = np.zeros((2, 256 * _NUM_KNOTS))

    def learn(self, predictions: BitPredictions, occurrences: np.ndarray) -> None:
        mixed = predictions.mixed(self._weights)
        probs = squash(mixed)
        error = predictions.bits - probs
        weighted_error = (occurrences[:, None] * error).ravel()
        weighted_curvature = (
            occurrences[:, None] * np.maximum(probs * (1 - probs), error**2)
        ).ravel()

        sort_indices = np.argsort(
            predictions.gates.ravel().astype(np.uint8), kind="stable"
        )
        gates, starts = np.unique(
            predictions.gates.ravel()[sort_indices], return_index=True
        )
        inputs = predictions.stretches.reshape(NUM_INPUTS, -1)
        for gate, bit_indices in zip(gates, np.split(sort_indices, starts[1:])):
            gate_inputs = inputs.take(bit_indices, axis=1).astype(np.float64)
            self._curvature[gate] += (
                gate_inputs * weighted_curvature[bit_indices]
            ) @ gate_inputs.T
            self._weights[gate] += np.linalg.solve(
                self._curvature[gate], gate_inputs @ weighted_error[bit_indices]
            )

        knots, upper_weight = predictions.knots(mixed)
        flat_indices = (
            predictions.bits.astype(np.int64) * self._outcomes.shape[1] + knots
        ).ravel()
        for offset, knot_weight in enumerate((1 - upper_weight, upper_weight)):
            np.add.at(
                self._outcomes.ravel(),
                flat_indices + offset,
                (occurrences[:, None] * knot_weight).ravel(),
            )

    def summary(self) -> np.ndarray:
        normal_equations = np.concatenate(
            [self._curvature, self._curvature @ self._weights[:, :, None]], axis=2
        )
        summary = np.zeros(self.SUMMARY_SHAPE)
        summary[:_NUM_GATES, : NUM_INPUTS * (NUM_INPUTS + 1)] = (
            normal_equations.reshape(_NUM_GATES, -1)
        )
        summary[_NUM_GATES:, :_NUM_KNOTS] = self._outcomes.reshape(-1, _NUM_KNOTS)
        return summary

    @classmethod
    def combine(cls, summaries: np.ndarray) -> Mixer:
        """Build a ``Mixer`` by curvature-weighted averaging. The map shrinks toward the identity where data is sparse."""
        total = summaries + cls().summary()
        normal_equations = total[:_NUM_GATES, : NUM_INPUTS * (NUM_INPUTS + 1)].reshape(
            _NUM_GATES, NUM_INPUTS, NUM_INPUTS + 1
        )
        weights = np.linalg.solve(
            normal_equations[:, :, :-1], normal_equations[:, :, -1:]
        )[:, :, 0]
        zero_counts, one_counts = total[_NUM_GATES:, :_NUM_KNOTS].reshape(
            2, 256, _NUM_KNOTS
        )
        prior_probs = squash(np.linspace(-_MAX_STRETCH, _MAX_STRETCH, _NUM_KNOTS))
        pseudocounts = _PRIOR_STRENGTH / np.minimum(prior_probs, 1 - prior_probs)
        refinements = np.log(
            (one_counts + pseudocounts * prior_probs)
            / (zero_counts + pseudocounts * (1 - prior_probs))
        )
        return Mixer(weights.astype(np.float32), refinements.astype(np.float32).ravel())
