"""Find the members of colliding hash buckets, optimised for data where most buckets are singletons.

The high bits of a bucket ID identify a slice with a bounded number of members. Each task packs its
members into rows ("parcels") holding only the low bits and the delta-encoded node IDs, so the shuffle
costs a few bytes per member. Each slice then keeps the members whose bucket occurs more than once.

If a bucket already has several members within one batch, only one sentinel entry goes to its slice and
the members are shuffled under a separate key. A slice therefore receives one entry per bucket and
batch, however skewed the bucket is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.functions.vectors import to_list_array, flatten_values
from hourcast.llm.batches import (
    value_lengths,
    lengths_to_offsets,
    find_run_starts,
    rebatch_by_group,
)
from hourcast.runtime import ship_package, hash_repartition

PACKED_MEMBERS_SCHEMA = (
    "slice long, origin long, labels array<int>, first_node long, steps array<short>"
)

_LABEL_BITS = 32
_MEMBERS_PER_SLICE = 1 << 20
_MIN_SLICES = 32
_MEMBERS_PER_PACKED_ROW = 128
_NO_NODE = -1


def choose_num_buckets(n_members: int) -> int:
    """Return a bucket count for ``n_members`` such that slices fit in a task and are evenly distributed."""
    return max(_MIN_SLICES, math.ceil(n_members / _MEMBERS_PER_SLICE)) << _LABEL_BITS


def as_parcels(nodes: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack one batch of members for ``find_colliding_members``. Node and bucket IDs must be non-negative."""
    is_duplicate = _duplicate_mask(buckets)
    sentinel_buckets = np.unique(buckets[is_duplicate])
    sentinel_ids = np.full(len(sentinel_buckets), _NO_NODE)
    entries = np.hstack(
        [
            [sentinel_buckets, sentinel_ids, sentinel_ids],
            [buckets, np.where(is_duplicate, nodes[0], _NO_NODE), nodes],
        ]
    )
    buckets, origins, nodes = entries[
        :, np.lexsort((entries[1], entries[0] >> _LABEL_BITS))
    ]

    deltas = np.diff(nodes, prepend=0)
    overflow_counts = np.cumsum(deltas != deltas.astype(np.int16))
    starts = find_run_starts(
        buckets >> _LABEL_BITS,
        origins,
        overflow_counts,
        np.arange(len(nodes)) // _MEMBERS_PER_PACKED_ROW,
    )
    lengths, deltas[starts] = np.diff(starts, append=len(nodes)), 0
    return pa.record_batch(
        {
            "slice": buckets[starts] >> _LABEL_BITS,
            "origin": origins[starts],
            "labels": to_list_array(buckets.astype(np.int32), lengths),
            "first_node": nodes[starts],
            "steps": to_list_array(deltas.astype(np.int16), lengths),
        }
    )


def find_colliding_members(parcels: DataFrame) -> DataFrame:
    """Return the ``node`` and ``bucket`` of exactly those members that share their bucket with another."""

    def filter_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, buckets in map(
            _unpack_members, rebatch_by_group(batches, "slice", "origin")
        ):
            yield pa.record_batch({"node": nodes, "bucket": buckets}).filter(
                _duplicate_mask(buckets) & (nodes != _NO_NODE)
            )

    ship_package(parcels.sparkSession)
    partitioned = hash_repartition(parcels, "slice", "origin").sortWithinPartitions(
        "slice", "origin"
    )
    return partitioned.mapInArrow(filter_collisions, "node long, bucket long")


def _unpack_members(parcels: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lengths = value_lengths(parcels["steps"])
    prefix_sums = lengths_to_offsets(flatten_values(parcels["steps"]))
    nodes = prefix_sums[1:] + np.repeat(
        parcels["first_node"].to_numpy()
        - prefix_sums[lengths_to_offsets(lengths)[:-1]],
        lengths,
    )
    slices = np.repeat(parcels["slice"].to_numpy(), lengths)
    return nodes, slices << _LABEL_BITS | flatten_values(parcels["labels"]).view(
        np.uint32
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
