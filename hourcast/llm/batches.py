"""Working through Arrow batches inside a task, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hourcast.runtime import ship_package, hash_repartition

_MAX_CACHED_KEY_LENGTH = 64


def value_lengths(values: pa.Array) -> np.ndarray:
    """The bytes of each string or the elements of each list; 0 for a null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two offsets."""
    return np.diff(lengths_to_offsets(values.astype(np.int64))[offsets])


def slices_by_size(values: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows with about ``size`` bytes or elements together. No row is cut."""
    starts = find_run_starts(
        lengths_to_offsets(value_lengths(values))[:-1] // size
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_chunks(batches: Iterable[pa.Array], size: int) -> Iterator[pa.Array]:
    """``slices_by_size`` of each batch. After a batch, Arrow hands back the memory that it would hoard."""
    for batch in batches:
        yield from (batch[rows] for rows in slices_by_size(batch, size))
        pa.default_memory_pool().release_unused()


def flatten_bytes(strings: pa.Array) -> np.ndarray:
    """The bytes of strings without nulls, end to end and without a copy."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[[wide.offset, wide.offset + len(wide)]]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[1]]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of ``keys`` takes a new value."""
    changes = np.ones(len(keys[0]), dtype=bool)
    changes[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changes)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` so that no group is divided. Groups must be small."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last = find_run_starts(*(pending[key].to_numpy() for key in keys))[-1]
        if last:
            yield pending[:last]
            pending = pending[last:]
    if pending is not None:
        yield pending


def tally(pieces: Iterable[pa.Array], limit: int) -> Iterator[pa.Table]:
    """The distinct ``values`` of the pieces with their ``counts``, in tables as ``add_up`` gives them."""
    return aggregate_counts(
        (pa.Table.from_struct_array(pc.value_counts(piece)) for piece in pieces), limit
    )


def add_counts(tables: Sequence[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return totals.rename_columns({"counts_sum": "counts"})


def aggregate_counts(
    tallies: Iterable[pa.Table],
    limit: int,
    add: Callable[[Sequence[pa.Table]], pa.Table] = add_counts,
) -> Iterator[pa.Table]:
    """Sum the ``counts`` of equal ``values``. A table is given out, and a new one begun, beyond ``limit`` values."""
    held: list[pa.Table] = []
    for counted in tallies:
        held.append(counted)
        if sum(map(len, held)) > 2 * limit:
            held = [add(held)]
            if len(held[0]) > limit:
                yield held.pop()
    if held:
        yield add(held)


def sum_matrices(
    rows: DataFrame,
    terms: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Add up the matrices that ``terms`` makes of each task's batches, and fetch only the sum.

    The tasks' sums are exchanged by matrix row, so no single task has to add all of them.
    """

    def as_batch(lines: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if lines:
            yield pa.record_batch(
                {
                    "line": list(lines),
                    "values": [line.tobytes() for line in lines.values()],
                }
            )

    def sum_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(batches), np.zeros(shape))
        return as_batch({index: line for index, line in enumerate(total) if line.any()})

    def sum_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for index, values in zip(*batch.to_pydict().values()):
                lines[index] = lines.get(index, 0) + np.frombuffer(values)
        return as_batch(lines)

    ship_package(rows.sparkSession)
    schema = "line long, values binary"
    total = np.zeros(shape)
    by_line = hash_repartition(rows.mapInArrow(sum_of_task, schema), "line")
    for index, values in by_line.mapInArrow(sum_of_lines, schema).collect():
        total[index] = np.frombuffer(values)
    return total


class WorkerCache(dict):
    """Remembers ``compute(key)`` for short keys. When it is full, entries unused since it last was are dropped."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        super().__init__()
        self._compute = compute
        self._generation_size = max(1, capacity // 2)
        self._older = {}

    def __missing__(self, key: Hashable):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(key) <= _MAX_CACHED_KEY_LENGTH:
            if len(self) >= self._generation_size:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value
