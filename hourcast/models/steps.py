"""Build network inputs from an Arrow batch of encoded series or windows.

Series are transferred to Python with one value per hour. Their overlapping windows are only
materialised inside the task, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hourcast.functions.vectors import to_list_array, flatten_values, list_lengths
from hourcast.models import network
from hourcast.schema import (
    AREA_STEPS_COL,
    CALENDAR_CHANNELS,
    CHANNELS,
    COUNTS_COL,
    CALENDAR_CHANNELS_COL,
)

# Columns holding the embeddings that a row needs: the area IDs and their concatenated vectors.
EMBEDDED_AREAS_COL = "embedded_areas"
EMBEDDED_VECTORS_COL = "embedded_vectors"

_COUNT_CHANNEL = CHANNELS.index(COUNTS_COL)
_STEPS_PER_CHUNK = 12_000


def get_embedding_width(weights: np.ndarray) -> int:
    """Return the number of network inputs used by the area embedding."""
    return len(network.unpack_weights(weights)["gru_kernel"]) - len(CHANNELS)


def require_complete_calendars(batch: pa.RecordBatch) -> pa.ListArray:
    """Return the batch's concatenated calendar channels, raising ``ValueError`` unless they cover every time step."""
    calendars = batch[CALENDAR_CHANNELS_COL]
    if not np.array_equal(
        list_lengths(calendars),
        len(CALENDAR_CHANNELS) * list_lengths(batch[COUNTS_COL]),
    ):
        raise ValueError("the lists of a window differ in length")
    return calendars


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks whose network inputs fit in the CPU cache."""
    for batch in batches:
        n_steps = max(int(list_lengths(batch[COUNTS_COL]).sum()), 1)
        rows_per_chunk = max(len(batch) * _STEPS_PER_CHUNK // n_steps, 1)
        for offset in range(0, len(batch), rows_per_chunk):
            yield batch.slice(offset, rows_per_chunk)


@dataclass(frozen=True)
class Embeddings:
    """Area embedding vectors, sorted by area for lookup."""

    areas: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, areas: np.ndarray, values: np.ndarray, width: int) -> Embeddings:
        order = np.argsort(areas)
        return cls(areas[order], values.reshape(len(areas), width)[order])

    def look_up(self, areas: np.ndarray) -> np.ndarray:
        """Return one vector per element of ``areas``, using zeros for unknown areas."""
        if not len(self.areas):
            return np.zeros((len(areas), self.vectors.shape[1]))
        indices = np.minimum(np.searchsorted(self.areas, areas), len(self.areas) - 1)
        return self.vectors[indices] * (self.areas[indices] == areas)[:, None]


class StepInputs:
    """The time steps of all rows in a batch, concatenated into an input matrix for one set of network weights."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        weights: np.ndarray,
        window: int,
        block_size: int,
        embeddings: Embeddings | None = None,
    ) -> None:
        if embeddings is None:
            embedding_columns = (
                flatten_values(batch[name])
                for name in (EMBEDDED_AREAS_COL, EMBEDDED_VECTORS_COL)
            )
            embeddings = Embeddings.of(*embedding_columns, get_embedding_width(weights))
        self._weights = weights
        self._window = window
        self._block_size = block_size
        self._lengths = list_lengths(batch[COUNTS_COL])
        self._firsts = np.cumsum(self._lengths) - self._lengths
        self._inputs = np.vstack(
            [
                *self._calendar_channels(batch),
                flatten_values(batch[COUNTS_COL]),
                embeddings.look_up(flatten_values(batch[AREA_STEPS_COL])).T,
            ],
            dtype=np.float64,
        )

    def score(self) -> pa.ListArray:
        """Return each row's predictions, one per sliding window of ``window`` steps."""
        window_counts = np.maximum(self._lengths - self._window + 1, 0)
        return to_list_array(self._predict(self._starts(window_counts)), window_counts)

    def roll_forward(self) -> pa.ListArray:
        """Forecast the steps after each row's first window autoregressively, feeding each prediction back as input."""
        horizons = np.maximum(self._lengths - self._window, 0)
        for step in range(horizons.max(initial=0)):
            starts = self._firsts[horizons > step] + step
            self._inputs[_COUNT_CHANNEL, starts + self._window] = self._predict(starts)
        return to_list_array(self._targets(self._starts(horizons)), horizons)

    def squared_error(self, drop_last: bool, with_gradient: bool) -> np.ndarray:
        """Return the labelled window count, summed squared error and gradient (zeros unless ``with_gradient``)."""
        starts = self._starts(np.maximum(self._lengths - self._window - drop_last, 0))
        error = 0.0
        gradient = np.zeros_like(self._weights)
        if with_gradient:
            for block_starts, block in self._blocks(starts):
                result = network.squared_error_gradient(
                    self._weights, block, self._targets(block_starts)
                )
                error += result[0]
                gradient += result[1]
        else:
            error = np.square(self._predict(starts) - self._targets(starts)).sum()
        return np.concatenate([[len(starts), error], gradient])

    def _calendar_channels(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return one flat array per calendar channel, read from separate columns or from the concatenated column."""
        if CALENDAR_CHANNELS_COL not in batch.schema.names:
            return [flatten_values(batch[name]) for name in CALENDAR_CHANNELS]
        values = flatten_values(require_complete_calendars(batch))
        n_channels = len(CALENDAR_CHANNELS)
        strides = np.repeat(self._lengths, self._lengths)
        base_indices = np.arange(len(strides)) + np.repeat(
            (n_channels - 1) * self._firsts, self._lengths
        )
        return [
            values[base_indices + channel * strides] for channel in range(n_channels)
        ]

    def _starts(self, window_counts: np.ndarray) -> np.ndarray:
        """Return the start offsets of the first ``window_counts`` windows of each row."""
        return np.arange(window_counts.sum()) + np.repeat(
            self._firsts - (np.cumsum(window_counts) - window_counts), window_counts
        )

    def _targets(self, starts: np.ndarray) -> np.ndarray:
        return self._inputs[_COUNT_CHANNEL, starts + self._window]

    def _blocks(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step_offsets = np.arange(self._window)[:, None]
        for offset in range(0, len(starts), self._block_size):
            block_starts = starts[offset : offset + self._block_size]
            yield block_starts, np.take(
                self._inputs, step_offsets + block_starts, axis=1
            ).transpose(1, 0, 2)

    def _predict(self, starts: np.ndarray) -> np.ndarray:
        predictions = [
            network.predict(self._weights, block) for _, block in self._blocks(starts)
        ]
        return np.concatenate([np.empty(0), *predictions])
