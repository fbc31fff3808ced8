"""Near-duplicate embedding detection using p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table
quantises several random Gaussian projections into intervals, and vectors that match in all of them
share a bucket. The number of tables is chosen to reach the target recall for pairs exactly at the
threshold; closer pairs have higher recall. Every candidate pair is verified in double precision.

Identical vectors are deduplicated first. A prefilter finds bucket collisions using a few bytes per
vector and table, so full vectors are shuffled only to buckets with collisions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.vectors import to_matrix
from hourcast.llm import sieve
from hourcast.llm.batches import value_lengths
from hourcast.llm.columns import temp_column_names
from hourcast.llm.components import find_local_roots, with_component_ids
from hourcast.llm.tiles import BLOCK_ROWS, assign_tiles, map_tiles, find_verified_pairs
from hourcast.runtime import materialize, ship_package, repartition_small_scan

MIN_COSINE = 0.95
RECALL = 0.99

_EXTRA_PROJECTIONS = 4
_WIDTH_PER_DISTANCE = 6.5
_QUANTIZATION_SCALE = 2.0**18


@dataclass(frozen=True)
class PStableLSH:
    """An LSH family of ``tables`` hash tables, each with ``projections`` projections quantised by ``width``.

    Each table has a disjoint range of ``span`` bucket ids, with the first range starting at 0.
    """

    tables: int
    projections: int
    width: float
    span: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, min_cosine: float, n_vectors: int, recall: float = RECALL, seed: int = 0
    ) -> PStableLSH:
        """Choose parameters that keep ``recall`` and the false positives per bucket constant as ``n_vectors`` grows.

        Each extra projection halves the collision probability of unrelated vectors and needs a seventh more tables.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("cosine and recall must lie between 0 and 1")
        ratio = _WIDTH_PER_DISTANCE
        projections = n_vectors.bit_length() + _EXTRA_PROJECTIONS
        collision_prob = (
            math.erf(ratio / math.sqrt(2))
            + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
        )
        tables = math.ceil(
            math.log1p(-recall) / math.log1p(-(collision_prob**projections))
        )
        return cls(
            tables,
            projections,
            ratio * math.sqrt(2 - 2 * min_cosine),
            sieve.choose_num_buckets(n_vectors),
            seed,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table.

        Vectors and projection directions are quantised to integers so their dot products are exact.
        Bucket ids are therefore the same in any batch and on any machine.
        """
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        quantized = np.rint(
            _QUANTIZATION_SCALE
            * vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        buckets = np.empty((len(vectors), self.tables), np.int64)
        for table in range(self.tables):
            directions = np.rint(
                _QUANTIZATION_SCALE
                * rng.standard_normal((vectors.shape[1], self.projections))
            )
            intervals = np.floor(
                quantized @ directions / (self.width * _QUANTIZATION_SCALE**2)
                + rng.random(self.projections)
            )
            salt, *multipliers = rng.integers(-(2**63), 2**63, self.projections + 1)
            buckets[:, table] = (
                table * self.span
                + (intervals.astype(np.int64) @ multipliers + salt) % self.span
            )
        return buckets


def group_similar_vectors(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = RECALL,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Adds ``n_links`` (the number of other rows found with similarity of at least ``min_cosine``),
    ``component_id`` (the minimum key in the component) and ``kept`` (whether the row has that key).
    Existing columns with these names are overwritten.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, never match, and
    neither do vectors of different dimensions. Identical valid vectors always match, including those
    of duplicate rows, which all get the same result. A row with a null key can match but is never kept.
    """
    ship_package(df.sparkSession)
    vector_col = F.col(vector)
    is_valid = F.forall(vector_col, lambda value: F.abs(value) < math.inf) & F.exists(
        vector_col, lambda value: value != 0
    )
    by_vector = df.filter(is_valid).groupBy(vector_col.alias("vector"))
    nodes = materialize(
        by_vector.agg(
            F.count("*").alias("copies"), F.min(key).alias("first_id")
        ).withColumn("node", F.monotonically_increasing_id())
    )
    lsh = PStableLSH.for_recall(min_cosine, nodes.count(), recall, seed)
    edges = materialize(_find_neighbours(nodes, min_cosine, lsh, block_rows))

    digest_col, group_col = temp_column_names(df, "digest", "group")
    hashed_nodes = nodes.withColumn("digest", _digest(F.col("vector"))).drop("vector")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    groups = (
        with_component_ids(hashed_nodes, edges)
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            F.col("digest").alias(digest_col),
            F.struct(n_links.alias("n_links"), "component_id").alias(group_col),
        )
    )
    component_id = F.coalesce(F.col(group_col).component_id, F.col(key))
    output_columns = {
        "n_links": F.coalesce(F.col(group_col).n_links, F.lit(0)),
        "component_id": component_id,
        "kept": F.coalesce(component_id == F.col(key), F.lit(False)),
    }
    joined = df.withColumn(digest_col, _digest(vector_col)).join(
        groups, digest_col, "left"
    )
    return joined.withColumns(output_columns).drop(digest_col, group_col)


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of a vector for use as a join key."""
    return F.struct(
        F.xxhash64(vector).alias("values"),
        F.xxhash64(F.size(vector), vector).alias("sized"),
    )


def _find_neighbours(
    nodes: DataFrame, min_cosine: float, lsh: PStableLSH, block_rows: int
) -> DataFrame:
    """Return edges from ``node`` to ``root``. Summing ``links`` per node gives its number of near-duplicate rows."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch, vectors in _group_by_dimension(batch):
                for buckets in lsh.buckets(vectors).T:
                    yield sieve.as_parcels(sub_batch["node"].to_numpy(), buckets)

    def verify_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            _verify_candidates(sub_batch, vectors, min_cosine, lsh)
            for sub_batch, vectors in _group_by_dimension(tiles)
        )

    packed_members = repartition_small_scan(
        nodes.select("node", "vector"), "node"
    ).mapInArrow(assign_buckets, sieve.PACKED_MEMBERS_SCHEMA)
    candidates = assign_tiles(
        sieve.find_colliding_members(packed_members), block_rows
    ).join(nodes.select("node", "vector", "copies"), "node")
    return map_tiles(candidates, verify_tiles, "node long, root long, links long")


def _verify_candidates(
    tiles: pa.RecordBatch, vectors: np.ndarray, min_cosine: float, lsh: PStableLSH
) -> pa.RecordBatch:
    norms = np.linalg.norm(vectors, axis=1)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            vectors[left]
            @ vectors[right].mT
            / (norms[left][:, :, None] * norms[right][:, None, :])
            >= min_cosine
        )

    src, dst = find_verified_pairs(tiles, are_similar)
    members = tiles["node"].to_numpy()
    matched_rows = np.flatnonzero(np.bincount(np.append(src, dst)))
    nodes, first_indices = np.unique(members[matched_rows], return_index=True)
    node_rows = matched_rows[first_indices]
    node_index = np.searchsorted(nodes, members)
    pair_tables = tiles["bucket"].to_numpy()[src] // lsh.span
    src = node_index[src]
    dst = node_index[dst]
    roots = nodes[find_local_roots(len(nodes), src, dst)]

    # Count each pair only in the first table where it collides, which deduplicates pairs without a shuffle.
    for table, buckets in enumerate(
        lsh.buckets(vectors[node_rows]).T.copy() if len(src) else ()
    ):
        is_first_collision = (pair_tables <= table) | (buckets[src] != buckets[dst])
        pair_tables = pair_tables[is_first_collision]
        src = src[is_first_collision]
        dst = dst[is_first_collision]
    link_counts = np.zeros(len(nodes), np.int64)
    copies = tiles["copies"].to_numpy()[node_rows]
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        (link_counts > 0) | (nodes != roots)
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and vectors of each dimension, scaling vectors by powers of two so squaring cannot overflow."""
    dimensions = value_lengths(batch["vector"])
    for dimension in np.unique(dimensions):
        sub_batch = batch.filter(dimensions == dimension)
        vectors = to_matrix(sub_batch["vector"]).astype(np.float64)
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        yield sub_batch, np.ldexp(vectors, -exponents)
