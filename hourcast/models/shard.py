"""Task-side training logic: pack each shard once, then run minibatch updates on it in every training round."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourcast.functions.vectors import to_list_array, to_matrix, flatten_values
from hourcast.models.network import (
    DROPOUT_RATE,
    GRU_UNITS,
    Adam,
    GradientWorkspace,
    predict,
)
from hourcast.models.steps import (
    Embeddings,
    get_embedding_width,
    require_complete_calendars,
)
from hourcast.schema import (
    AREA_COL,
    CALENDAR_CHANNELS,
    CHANNELS,
    COUNTS_COL,
    CALENDAR_CHANNELS_COL,
    TARGET_COL,
)

# Each row holds either windows of one area, concatenated in `records`, or the channels of one `calendar`.
PARTS_SCHEMA = f"""
    {AREA_COL} bigint, windows bigint, window bigint, digest bigint, calendar_ids array<bigint>, records binary,
    calendar_id bigint, calendar binary"""
PACKED_SCHEMA = "shard int, windows bigint, packed binary"

# Each shard emits one row per area with its embedding, plus one row with a null area that holds the
# shared weights and the shard's mean loss. `state` concatenates the values and both Adam moments.
ROUND_OUTPUT_SCHEMA = (
    f"shard int, {AREA_COL} bigint, state array<float>, windows bigint, loss double"
)

_INITIAL_EMBEDDING_RANGE = 0.05
_EMBEDDINGS, _ORDER, _DROPOUT = range(3)
_SCORING_BLOCK_SIZE = 256

# Minibatches from several shards are stacked up to this many windows in total, so that they fit in the CPU cache.
_MAX_STACKED_WINDOWS = 640


def _record_dtype(window: int) -> np.dtype:
    key_fields = [(name, "<i8") for name in (AREA_COL, "place", "calendar_id")]
    return np.dtype([*key_fields, (TARGET_COL, "<f4"), (COUNTS_COL, "<f4", (window,))])


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise the rows between each pair of consecutive ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values[:1].nbytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_into_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each batch of windows to ``PARTS_SCHEMA`` rows: one per area and one per distinct calendar."""
    for batch in filter(len, batches):
        counts = to_matrix(batch[COUNTS_COL])
        order = np.argsort(batch[AREA_COL].to_numpy(), kind="stable")
        records = np.empty(len(batch), _record_dtype(counts.shape[1]))
        for name in records.dtype.names:
            records[name] = (counts if name == COUNTS_COL else batch[name].to_numpy())[
                order
            ]
        areas, starts = np.unique(records[AREA_COL], return_index=True)
        offsets = np.append(starts, len(records))
        window_columns = {
            AREA_COL: areas,
            "windows": np.diff(offsets),
            "window": np.full(len(areas), counts.shape[1]),
            "digest": np.bitwise_xor.reduceat(
                batch["digest"].to_numpy()[order], starts
            ),
            "calendar_ids": to_list_array(records["calendar_id"], np.diff(offsets)),
            "records": _to_binary_array(records, offsets),
        }
        calendar_ids, first_indices = np.unique(
            batch["calendar_id"].to_numpy(), return_index=True
        )
        channels = to_matrix(
            require_complete_calendars(batch).take(first_indices)
        ).astype("<f4")
        calendar_columns = {
            "calendar_id": calendar_ids,
            "calendar": _to_binary_array(channels, np.arange(len(calendar_ids) + 1)),
        }
        yield from pa.concat_tables(
            [pa.table(window_columns), pa.table(calendar_columns)],
            promote_options="default",
        ).to_batches()


@dataclass(frozen=True, eq=False)
class Shard:
    """A shard's windows, sorted by area and hour regardless of input order.

    Ten of the eleven channels encode the calendar and are identical across areas for a given hour.
    Deduplicating calendars shrinks a shard to about a tenth of its size in the shuffle, in the cache
    and in the transfer to Python on every round.

    Attributes:
        area_of, calendar_of: each window's index into ``areas`` and ``calendars``.
        places: the sort key of the windows within an area.
    """

    areas: np.ndarray
    area_of: np.ndarray
    calendars: np.ndarray
    calendar_of: np.ndarray
    counts: np.ndarray
    targets: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Shard:
        """Build a shard from rows that hold either window ``records`` or a ``calendar`` those records reference."""
        calendars = rows.filter(rows["calendar"].is_valid()).sort_by("calendar_id")
        channels = np.frombuffer(b"".join(calendars["calendar"].to_pylist()), "<f4")
        channels = channels.reshape(len(calendars), len(CALENDAR_CHANNELS), -1)
        windows = np.frombuffer(
            b"".join(rows["records"].drop_null().to_pylist()),
            _record_dtype(channels.shape[2]),
        )
        windows = windows[np.lexsort([windows["place"], windows[AREA_COL]])]
        areas, area_indices = np.unique(windows[AREA_COL], return_inverse=True)
        calendar_indices = np.searchsorted(
            calendars["calendar_id"].to_numpy(), windows["calendar_id"]
        )
        area_indices = area_indices.astype(np.int32)
        calendar_indices = calendar_indices.astype(np.int32)
        return cls(
            areas,
            area_indices,
            channels,
            calendar_indices,
            windows[COUNTS_COL],
            windows[TARGET_COL],
            windows["place"],
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> Shard:
        return cls(**np.load(io.BytesIO(packed)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def block_shape(
        self, batch_size: int, embeddings: np.ndarray
    ) -> tuple[int, int, int]:
        return self.counts.shape[1], len(CHANNELS) + embeddings.shape[1], batch_size

    def block(
        self, rows: np.ndarray, embeddings: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the network inputs for the windows at indices ``rows``, given one embedding per entry of ``areas``."""
        block = (
            np.empty(self.block_shape(len(rows), embeddings), np.float32)
            if out is None
            else out
        )
        block[:, : len(CALENDAR_CHANNELS)] = self.calendars[self.calendar_of[rows]].T
        block[:, CHANNELS.index(COUNTS_COL)] = self.counts[rows].T
        block[:, len(CHANNELS) :] = embeddings[self.area_of[rows]].T.copy()
        return block


def pack_shard(rows: pa.Table) -> pa.Table:
    """Serialise the windows and calendars of one ``shard`` into a single ``PACKED_SCHEMA`` row."""
    shard = Shard.of(rows)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "windows": [len(shard.targets)],
            "packed": [shard.to_bytes()],
        }
    )


def score_shards(
    weights: np.ndarray, packed: pa.Table, embedding_table: pa.Table
) -> pa.Table:
    """Score every window of the ``packed`` shards, if any. Areas missing from ``embedding_table`` use a zero vector."""
    column_names = [AREA_COL, "slot", "target_norm", "prediction_norm"]
    embeddings = Embeddings.of(
        embedding_table[AREA_COL].to_numpy(),
        flatten_values(embedding_table["embedding"]),
        get_embedding_width(weights),
    )
    results = [[np.empty(0, np.int64)] * 2 + [np.empty(0)] * 2]
    for shard in map(Shard.from_bytes, packed["packed"].to_pylist()):
        vectors, rows = embeddings.look_up(shard.areas), np.arange(len(shard.targets))
        blocks = (
            shard.block(rows[start : start + _SCORING_BLOCK_SIZE], vectors)
            for start in rows[::_SCORING_BLOCK_SIZE]
        )
        predictions = np.concatenate([predict(weights, block) for block in blocks])
        results.append(
            [
                shard.areas[shard.area_of],
                shard.places,
                shard.targets.astype(float),
                predictions,
            ]
        )
    return pa.table([np.concatenate(column) for column in zip(*results)], column_names)


@dataclass(eq=False)
class _ShardTrainer:
    """Per-shard state for one round: windows, shuffled ``order``, a local copy of the weights and accumulated error."""

    shard: int
    windows: Shard
    order: np.ndarray
    shared: Adam
    embeddings: Adam
    error: float = 0.0
    seen: int = 0

    def by_embedding(self, rows: np.ndarray, input_grad: np.ndarray) -> np.ndarray:
        """Sum the per-window embedding gradients by area."""
        n_areas, width = self.embeddings.values.shape
        sums = np.zeros(n_areas * width, np.float32)
        flat_indices = self.windows.area_of[rows] * width + np.c_[:width]
        np.add.at(sums, flat_indices.ravel(), input_grad[len(CHANNELS) :].ravel())
        return sums.reshape(n_areas, width)

    def report(self) -> pa.Table:
        """Return the shard's state and loss as ``ROUND_OUTPUT_SCHEMA`` rows."""
        areas = self.windows.areas
        shared_state = self.shared.state
        area_states = self.embeddings.state.transpose(1, 0, 2).reshape(len(areas), -1)
        nulls = [None] * len(areas)
        return pa.table(
            {
                "shard": np.full(len(areas) + 1, self.shard, np.int32),
                AREA_COL: pa.array([None, *areas], pa.int64()),
                "state": to_list_array(
                    np.append(shared_state, area_states),
                    [shared_state.size] + [area_states.shape[1]] * len(areas),
                ),
                "windows": pa.array([self.seen, *nulls], pa.int64()),
                "loss": pa.array(
                    [self.error / max(self.seen, 1), *nulls], pa.float64()
                ),
            }
        )


def _group_by_batch_size(
    trainers: list[_ShardTrainer], batch_slice: slice
) -> Iterator[tuple[int, list[_ShardTrainer]]]:
    """Group consecutive trainers by their minibatch size for ``batch_slice``, yielding ``(size, trainers)``."""
    for size, group in groupby(
        trainers, lambda trainer: len(trainer.order[batch_slice])
    ):
        if size > 1:
            yield size, list(group)
        elif size:
            # Rounding in single-column matrix products depends on memory layout, so stacking would change the results.
            yield from ((size, [trainer]) for trainer in group)


@dataclass(frozen=True, eq=False)
class Leg:
    """One local SGD round: the ``batches`` of an ``epoch`` that every shard trains on before weights are averaged."""

    shared: np.ndarray
    steps_done: int
    epoch: int
    batches: range
    batch_size: int
    learning_rate: float
    seed: int

    def run(self, packed: pa.Table, embedding_states: pa.Table) -> pa.Table:
        """Train on each of the ``packed`` shards, resuming from the previous round's ``embedding_states``, if any."""
        trainers = [
            self._learner(
                row["shard"], Shard.from_bytes(row["packed"]), embedding_states
            )
            for row in packed.to_pylist()
        ]
        trainers.sort(key=lambda trainer: len(trainer.order), reverse=True)
        group_size = max(_MAX_STACKED_WINDOWS // self.batch_size, 1)
        for start in range(0, len(trainers), group_size):
            self._train(trainers[start : start + group_size])
        return pa.concat_tables(
            trainer.report()
            for trainer in sorted(trainers, key=lambda trainer: trainer.shard)
        )

    def _learner(
        self, shard_id: int, windows: Shard, embedding_states: pa.Table
    ) -> _ShardTrainer:
        order = self._random(_ORDER, shard_id, self.epoch).permutation(
            len(windows.targets)
        )
        embeddings = self._embeddings(
            shard_id,
            len(windows.areas),
            embedding_states.filter(pc.equal(embedding_states["shard"], shard_id)),
        )
        return _ShardTrainer(
            shard_id, windows, order, Adam(self.shared.copy()), embeddings
        )

    def _train(self, trainers: list[_ShardTrainer]) -> None:
        """Run the round's updates, stacking minibatches of equal size. ``trainers`` must be sorted by shard size."""
        workspace = None
        for step, batch_index in enumerate(self.batches, self.steps_done + 1):
            batch_slice = slice(
                batch_index * self.batch_size, (batch_index + 1) * self.batch_size
            )
            for size, group in _group_by_batch_size(trainers, batch_slice):
                shape = (
                    len(group),
                    *group[0].windows.block_shape(size, group[0].embeddings.values),
                )
                if workspace is None or workspace.blocks.shape != shape:
                    workspace = GradientWorkspace(shape, self.shared.dtype)
                self._update(group, batch_slice, step, workspace)

    def _update(
        self,
        trainers: list[_ShardTrainer],
        batch_slice: slice,
        step: int,
        workspace: GradientWorkspace,
    ) -> None:
        size = workspace.blocks.shape[-1]
        for trainer, block in zip(trainers, workspace.blocks):
            trainer.windows.block(
                trainer.order[batch_slice], trainer.embeddings.values, out=block
            )
        dropout_samples = np.array(
            [
                self._random(_DROPOUT, trainer.shard, step).random((GRU_UNITS, size))
                for trainer in trainers
            ]
        )
        results = workspace.gradients(
            np.array([trainer.shared.values for trainer in trainers]),
            np.array(
                [
                    trainer.windows.targets[trainer.order[batch_slice]]
                    for trainer in trainers
                ]
            ),
            (dropout_samples >= DROPOUT_RATE) * np.float32(1 / (1 - DROPOUT_RATE)),
        )
        for trainer, error, weight_grad, input_grad in zip(trainers, *results):
            embedding_grad = trainer.by_embedding(
                trainer.order[batch_slice], input_grad
            )
            trainer.shared.update(weight_grad / size, step, self.learning_rate)
            trainer.embeddings.update(embedding_grad / size, step, self.learning_rate)
            trainer.error, trainer.seen = (
                trainer.error + float(error),
                trainer.seen + size,
            )

    def _random(
        self, stream_id: int, shard_id: int, counter: int = 0
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed, stream_id, shard_id, counter])

    def _embeddings(
        self, shard_id: int, n_areas: int, embedding_states: pa.Table
    ) -> Adam:
        """Return the shard's embeddings in area order, restored from the previous round or randomly initialised."""
        if len(embedding_states):
            states = to_matrix(embedding_states.sort_by(AREA_COL)["state"]).reshape(
                n_areas, 3, -1
            )
            return Adam(states.transpose(1, 0, 2).copy())
        shape = (n_areas, get_embedding_width(self.shared[0]))
        initial_values = (
            self._random(_EMBEDDINGS, shard_id).uniform(-1, 1, shape)
            * _INITIAL_EMBEDDING_RANGE
        )
        return Adam.starting_at(initial_values.astype(np.float32))
