"""Self-join the members of each hash bucket in tiles of bounded size.

A large bucket is split into blocks, and each pair of blocks forms a tile that can run in any task, so
buckets are never truncated and do not have to fit in a single task. Candidate pairs are only
materialised inside a task, which verifies them and emits at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import find_run_starts, rebatch_by_group
from hourcast.runtime import prepare_for_skew_join, ship_package, hash_repartition

BLOCK_ROWS = 256


def assign_tiles(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replicate each ``node`` of a non-singleton ``bucket`` to every ``tile`` that contains its block.

    ``side`` is -1 or 1 for the two blocks of a tile, and 0 if a block is compared with itself.
    """
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    block_counts = bucket_sizes.select(
        "bucket", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    block = F.pmod(F.xxhash64("node", "bucket"), "blocks")
    other_block = F.col("other")
    n_blocks = F.col("blocks")
    return (
        members.join(prepare_for_skew_join(block_counts), "bucket")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            *members.columns,
            (
                F.least(block, other_block) * n_blocks + F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("byte").alias("side"),
        )
    )


def map_tiles(
    tiled: DataFrame,
    verify: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``verify`` to batches of complete tiles."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "bucket", "tile"):
            yield from verify(tiles)

    ship_package(tiled.sparkSession)
    return (
        hash_repartition(tiled, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
        .mapInArrow(verify_partition, schema)
    )


def find_verified_pairs(
    tiles: pa.RecordBatch, is_match: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the matching pairs in a batch of complete tiles, listing each pair once.

    Tiles with the same shape are verified together: ``is_match`` receives the row indices of both sides,
    with shapes (tiles, a) and (tiles, b), and returns a boolean mask of shape (tiles, a, b).
    """
    starts = find_run_starts(tiles["bucket"].to_numpy(), tiles["tile"].to_numpy())
    sides = tiles["side"].to_numpy()
    shapes = np.column_stack(
        [np.add.reduceat(sides == side, starts) for side in (-1, 0, 1)]
    )
    pairs = []
    for shape in np.unique(shapes, axis=0):
        n_left, n_diagonal, n_right = shape
        offsets = starts[(shapes == shape).all(axis=1), None]
        left = offsets + np.arange(n_left + n_diagonal)
        right = offsets + n_left + np.arange(n_diagonal + n_right)
        tile, row, column = np.nonzero(
            is_match(left, right) & (left[:1, :, None] < right[:1, None, :])
        )
        pairs.append([left[tile, row], right[tile, column]])
    left_rows, right_rows = np.concatenate(pairs, axis=1)
    return left_rows, right_rows
