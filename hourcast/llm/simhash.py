"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to generate candidates.

Each fingerprint is split into three segments, ordered cyclically. If two fingerprints differ in two
bits, some segment matches exactly and the next differs in at most one bit. Each segment is therefore
concatenated with the fuzzy keys of the next. This gives at most 18 keys of over 32 bits each, and
fingerprints within Hamming distance 2 always share one. Distance 3 needs up to 60 keys. Candidate pairs
that share a key are verified by Hamming distance, so there are no false negatives or false positives.

Fingerprints are deduplicated first, and texts are never shuffled to compute the groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.vectors import to_list_array, flatten_values
from hourcast.llm import golay
from hourcast.llm.batches import value_lengths, lengths_to_offsets, slices_by_size
from hourcast.llm.columns import shingle_hashes, temp_column_names
from hourcast.llm.components import find_local_roots, with_component_ids
from hourcast.llm.tiles import BLOCK_ROWS, assign_tiles, map_tiles, find_verified_pairs
from hourcast.runtime import materialize, ship_package, hash_repartition

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BROADCAST_ROWS = 1 << 19

_HASHES_PER_CHUNK = 1 << 16


class _BitRange(NamedTuple):
    """A contiguous range of bits in a fingerprint."""

    lowest: int
    width: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> self.lowest & (1 << self.width) - 1

    def halves(self) -> tuple[_BitRange, _BitRange]:
        half = self.width // 2
        return _BitRange(self.lowest, half), _BitRange(
            self.lowest + half, self.width - half
        )


_SEGMENTS = (_BitRange(0, 22), _BitRange(22, 21), _BitRange(43, 21))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (the smallest key in its group).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance`` (0 to 3).
    Null, empty and blank texts have fingerprint 0, which is matched like any other. A bit set by exactly
    half of the shingles is 0. Duplicate rows are preserved. A row with a null key is still grouped by its
    text, and its ``component_id`` is null only if every key in the group is null. Other columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, key, text)
    return grouped.select(
        F.col("id").alias(key), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row from each group of ``near_duplicate_groups``: one with the smallest key.

    Rows with the same key and text are deduplicated within each task before the shuffle, so there can be
    any number of them. Their hashes are broadcast if there are at most ``broadcast_rows``.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, key, text)
    *join_keys, rank_col = temp_column_names(docs, "key", "content", "copy")
    min_key_rows = grouped.filter(F.col("id").eqNullSafe(F.col("component_id")))
    representatives = min_key_rows.groupBy("root", "id").agg(
        F.min("content").alias("content"), F.count("*").alias("rivals")
    )
    retained_keys = materialize(
        representatives.select(F.xxhash64("id"), "content", "rivals").toDF(
            *join_keys, "rivals"
        )
    )
    unique_keys, duplicate_keys = (
        retained_keys.filter(condition).drop("rivals")
        for condition in ("rivals = 1", "rivals > 1")
    )

    hashed_docs = docs.withColumns(
        dict(zip(join_keys, (F.xxhash64(key), F.xxhash64(text))))
    )
    deduplicated = hashed_docs.join(unique_keys, join_keys, "left_semi")
    if n_duplicate_keys := duplicate_keys.count():
        duplicates = hashed_docs.join(
            (
                F.broadcast(duplicate_keys)
                if n_duplicate_keys <= broadcast_rows
                else duplicate_keys
            ),
            join_keys,
            "left_semi",
        )
        # Partition by a struct so the window key differs from the join key, which lets Spark split a skewed join.
        dedup_window = Window.partitionBy(F.struct(*join_keys)).orderBy(
            F.xxhash64(F.struct(docs["*"]).cast("string"))
        )
        first_rows = duplicates.withColumn(
            rank_col, F.row_number().over(dedup_window)
        ).filter(F.col(rank_col) == 1)
        deduplicated = deduplicated.union(first_rows.drop(rank_col))
    return deduplicated.drop(*join_keys)


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (``node``, ``root``) edges between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= len(_SEGMENTS):
        raise ValueError(f"the keys cover distances from 0 to {len(_SEGMENTS)} bits")

    @F.arrow_udf("array<long>")
    def fuzzy_keys(fingerprints: pa.Array) -> pa.Array:
        return _fuzzy_keys(fingerprints.to_numpy(), max_distance)

    def verify_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fingerprints = tiles["node"].to_numpy()
        bits = fingerprints.view(np.uint64)

        def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                np.bitwise_count(bits[left][:, :, None] ^ bits[right][:, None, :])
                <= max_distance
            )

        left_rows, right_rows = find_verified_pairs(tiles, is_within_distance)
        distinct, inverse = np.unique(fingerprints, return_inverse=True)
        roots = distinct[
            find_local_roots(len(distinct), inverse[left_rows], inverse[right_rows])
        ]
        yield pa.record_batch({"node": distinct, "root": roots}).filter(
            distinct != roots
        )

    members = hash_repartition(nodes.select("node"), "node").withColumn(
        "bucket", F.explode(fuzzy_keys("node"))
    )
    return map_tiles(
        assign_tiles(members, block_rows), verify_candidates, "node long, root long"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    """Return each row's ``id``, ``content`` hash, fingerprint (as ``node``) and connected component."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch["hashes"], _HASHES_PER_CHUNK):
                yield batch[rows].drop_columns("hashes").append_column(
                    "node", _majority_bits(batch["hashes"][rows])
                )

    ship_package(docs.sparkSession)
    shingled = docs.select(
        key, F.xxhash64(text), shingle_hashes(text, shingle_words)
    ).toDF("id", "content", "hashes")
    fingerprinted = materialize(
        shingled.mapInArrow(
            compute_fingerprints, shingled.drop("hashes").schema.add("node", "long")
        )
    )
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    return fingerprinted.join(
        with_component_ids(nodes, link_similar_fingerprints(nodes, max_distance)),
        "node",
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return the bits set in more than half of each list's hashes. Bits ``i`` and ``i + 32`` are counted in one integer."""
    hashes = flatten_values(hash_lists).view(np.uint64)
    lengths = value_lengths(hash_lists)
    non_empty = lengths > 0
    starts = lengths_to_offsets(lengths)[:-1][non_empty]
    thresholds = (lengths[non_empty] // 2).astype(np.uint64)
    majorities = np.zeros(len(starts), np.uint64)
    for bit in range(32):
        votes = np.add.reduceat(hashes >> bit & 0x1_0000_0001, starts)
        majorities |= ((votes & 0xFFFF_FFFF) > thresholds).astype(np.uint64) << bit
        majorities |= ((votes >> 32) > thresholds).astype(np.uint64) << (bit + 32)
    fingerprints = np.zeros(len(hash_lists), np.int64)
    fingerprints[non_empty] = majorities.view(np.int64)
    return pa.array(fingerprints)


def _key_layouts(max_distance: int) -> list[tuple[Sequence[_BitRange], _BitRange]]:
    """Return, for each key layout, the bit ranges that must match exactly and the segment that may differ by one bit.

    The three cyclic layouts miss two cases at distance 3. One is covered by the same layouts in reverse order.
    In the other, each segment has exactly one differing bit, so one of its halves matches exactly.
    """
    first, second, third = _SEGMENTS
    layouts = [([first], second), ([second], third), ([third], first)]
    if max_distance == len(_SEGMENTS):
        layouts += [([second], first), ([third], second), ([first], third)]
        layouts += [
            (halves, first) for halves in product(second.halves(), third.halves())
        ]
    return layouts


def _fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int = MAX_DISTANCE
) -> pa.ListArray:
    """Build bucket keys from each layout's exact-match bits, a codeword index near its fuzzy segment, and the layout index."""
    codeword_indices = {
        segment: golay.nearby_codeword_indices(segment.of(fingerprints), segment.width)
        for segment in _SEGMENTS
    }
    layouts, keys = _key_layouts(max_distance), []
    for layout_index, (exact_ranges, fuzzy_segment) in enumerate(layouts):
        exact_bits = reduce(
            lambda acc, bit_range: acc << bit_range.width | bit_range.of(fingerprints),
            exact_ranges,
            0,
        )
        keys.append(
            (exact_bits[:, None] << golay.INDEX_BITS | codeword_indices[fuzzy_segment])
            * len(layouts)
            + layout_index
        )
    sorted_keys = np.sort(np.hstack(keys), axis=1)
    is_distinct = np.diff(sorted_keys, axis=1, prepend=-1) != 0
    return to_list_array(sorted_keys[is_distinct], is_distinct.sum(axis=1))
