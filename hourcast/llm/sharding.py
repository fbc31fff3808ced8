"""A uniform shuffle into shards of exact sizes (Gustedt, "Efficient sampling of random permutations", 2008).

1. Rows are hash-partitioned, and only the partition sizes are collected to the driver.
2. A communication matrix specifies how many rows each partition sends to each shard. It is sampled from
   the hypergeometric distribution that a uniform permutation of all rows would produce.
3. Each partition permutes its rows and splits them according to its row of the matrix.
4. The rows are exchanged, and each shard permutes the rows it received.

Partitions and permutations are derived from seeded hashes of a key, so the result is deterministic
across task retries and clusters. Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.columns import count_at_most, array_literal, temp_column_names
from hourcast.runtime import materialize

NUM_PARTITIONS = 4096
MAX_MATRIX_CELLS = 1 << 22

_NUMPY_POPULATION_LIMIT = 10**9
# With distinct keys, a partition never exceeds twice the mean partition size by this many rows.
_LARGE_DUPLICATE_GROUP_ROWS = 1000


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it, both zero-based. Shard sizes differ by at most one.

    Each task sorts about ``1 / partitions`` of the rows at a time, never a whole shard. The communication
    matrix is broadcast, so ``partitions * num_shards`` must not exceed ``MAX_MATRIX_CELLS``.

    Every row gets its own slot, including duplicates. A null ``key`` is treated as a regular value. Rows
    with the same key start in the same partition and are ordered by their other columns. If they would
    skew that partition, the input is materialized and row IDs are used as the key; the order then also
    depends on the input partitioning. With fewer rows than shards, the last shards are empty. Existing
    columns with the output names are overwritten.
    """
    if num_shards < 1 or partitions < 1 or num_shards * partitions > MAX_MATRIX_CELLS:
        raise ValueError(
            f"shards and partitions must be positive, with a product of at most {MAX_MATRIX_CELLS}"
        )
    (
        hash_col,
        partition_col,
        rank_col,
        bounds_col,
        shard_col,
        rehash_col,
        bucket_col,
        offset_col,
    ) = temp_cols = temp_column_names(
        df, "draw", "partition", "rank", "ends", "shard", "redraw", "stretch", "offset"
    )
    salt = F.lit(seed).cast("long")
    hashed_df = df.withColumn(hash_col, F.xxhash64(salt, *key)).withColumn(
        partition_col, F.pmod(hash_col, F.lit(partitions))
    )

    partition_sizes = np.zeros(partitions, dtype=np.int64)
    for index, size in hashed_df.groupBy(partition_col).count().collect():
        partition_sizes[index] = size
    if partition_sizes.max() > 2 * partition_sizes.mean() + _LARGE_DUPLICATE_GROUP_ROWS:
        indexed_df = materialize(
            df.withColumn(rank_col, F.monotonically_increasing_id())
        )
        return assign_shards(indexed_df, num_shards, [rank_col], seed, partitions).drop(
            rank_col
        )

    matrix = communication_matrix(
        partition_sizes, num_shards, np.random.default_rng(seed)
    )
    bounds_df = F.broadcast(
        _build_shard_boundaries(df.sparkSession, matrix).toDF(partition_col, bounds_col)
    )

    def route_to_shards(input_df: DataFrame, *tiebreakers: Column) -> DataFrame:
        partition_window = Window.partitionBy(partition_col).orderBy(
            hash_col, *tiebreakers
        )
        return (
            input_df.withColumn(rank_col, F.row_number().over(partition_window) - 1)
            .join(bounds_df, partition_col)
            .withColumn(shard_col, count_at_most(F.col(bounds_col), F.col(rank_col)))
            .withColumn(rehash_col, F.xxhash64(salt, partition_col, rank_col))
            .withColumn(
                bucket_col, F.pmod(rehash_col, F.lit(max(1, partitions // num_shards)))
            )
        )

    # Each shard is permuted in random buckets, whose sizes can be computed from the key columns alone.
    shard_window = Window.partitionBy(shard_col).orderBy(bucket_col)
    bucket_sizes_df = (
        route_to_shards(hashed_df.select(hash_col, partition_col))
        .groupBy(shard_col, bucket_col)
        .count()
    )
    offsets_df = bucket_sizes_df.select(
        shard_col,
        bucket_col,
        (F.sum("count").over(shard_window) - F.col("count")).alias(offset_col),
    )

    row_hash = F.xxhash64(F.struct(df["*"]).cast("string"))
    bucket_window = Window.partitionBy(shard_col, bucket_col).orderBy(
        rehash_col, partition_col, rank_col
    )
    return (
        route_to_shards(hashed_df, row_hash)
        .join(F.broadcast(offsets_df), [shard_col, bucket_col])
        .withColumns(
            {
                "shard": F.col(shard_col),
                "slot": F.col(offset_col) + F.row_number().over(bucket_window) - 1,
            }
        )
        .drop(*temp_cols)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def communication_matrix(
    sizes: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard. Row sums are ``sizes``; column sums are balanced."""
    base_size, num_larger_shards = divmod(int(sizes.sum()), num_shards)
    matrix = np.zeros((len(sizes), num_shards), dtype=np.int64)
    remaining = sizes.copy()
    for shard in range(num_shards):
        matrix[:, shard] = _draw_without_replacement(
            remaining, base_size + (shard < num_larger_shards), rng
        )
        remaining -= matrix[:, shard]
    return matrix


def _draw_without_replacement(
    sizes: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a multivariate hypergeometric distribution recursively: across adjacent pairs, then within each pair."""
    if len(sizes) == 1:
        return np.array([num_draws])
    pairs = np.pad(sizes, (0, len(sizes) % 2)).reshape(-1, 2)
    pair_draws = _draw_without_replacement(pairs.sum(axis=1), num_draws, rng)
    left_draws = _hypergeometric(pairs[:, 0], pairs[:, 1], pair_draws, rng)
    return np.column_stack([left_draws, pair_draws - left_draws]).ravel()[: len(sizes)]


def _hypergeometric(
    num_good: np.ndarray,
    num_bad: np.ndarray,
    num_draws: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a hypergeometric distribution exactly, even for populations above NumPy's size limit.

    Each item is assigned to the front or back of a random ordering with probability 0.5. The sample
    either includes the entire front and continues into the back, or falls entirely within the front.
    """
    good_drawn = np.zeros_like(num_draws)
    while (num_good + num_bad).max() >= _NUMPY_POPULATION_LIMIT:
        front_good = rng.binomial(num_good, 0.5)
        front_bad = rng.binomial(num_bad, 0.5)
        covers_front = front_good + front_bad <= num_draws
        good_drawn = good_drawn + covers_front * front_good
        num_draws = num_draws - covers_front * (front_good + front_bad)
        num_good = np.where(covers_front, num_good - front_good, front_good)
        num_bad = np.where(covers_front, num_bad - front_bad, front_bad)
    return good_drawn + rng.hypergeometric(num_good, num_bad, num_draws)


def _build_shard_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return each partition's ID and, for every shard, the exclusive upper bound on the local ranks sent to it."""
    num_partitions, num_shards = matrix.shape
    bounds = array_literal(matrix.cumsum(axis=1).ravel(), "long")
    slice_start = (F.col("id") * num_shards + 1).cast("int")
    return spark.range(num_partitions, numPartitions=1).select(
        "id", F.slice(bounds, slice_start, num_shards)
    )
