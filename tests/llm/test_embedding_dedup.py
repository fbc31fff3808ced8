import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm.embedding_dedup import PStableLSH, group_similar_vectors
from tests.llm.corpus import assert_input_rows_preserved, reference_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (cosines * unit_vectors.T + np.sqrt(1 - cosines**2) * orthogonal.T).T


@pytest.mark.parametrize("n_vectors", [4000, 10**9])
def test_lsh_meets_target_recall_with_few_false_positives(n_vectors):
    rng = np.random.default_rng(0)
    lsh = PStableLSH.for_recall(0.95, n_vectors)
    vectors = rng.normal(size=(4000, 64))
    buckets = lsh.buckets(vectors)
    neighbor_buckets = lsh.buckets(rotate_vectors(vectors, 0.95, rng))
    assert (buckets == neighbor_buckets).any(axis=1).mean() >= 0.98
    assert (buckets[1:] == buckets[:-1]).any(axis=1).mean() < 0.002
    np.testing.assert_array_equal(lsh.buckets(4 * vectors[:3]), buckets[:3])


def test_links_match_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(200, 32))
    hot_cluster = rotate_vectors(
        np.tile(base_vectors[:1], (200, 1)), rng.uniform(0.96, 1, 200), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            3 * rotate_vectors(base_vectors, rng.uniform(0.93, 0.98, 200), rng),
            hot_cluster,
            hot_cluster[:20],
            hot_cluster[:5],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)

    high_recall_df = group_similar_vectors(df, recall=1 - 1e-7, block_rows=64)
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(unit_vectors))
    ]
    assert sorted(high_recall_df.drop("embedding").collect()) == expected

    link_counts = group_similar_vectors(df).orderBy("vec_id").toPandas().n_links
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.98 * adjacency.sum()


def test_handles_edge_case_vectors(spark):
    cases = [
        (0, None, 0, 0),
        (1, [], 0, 1),
        *((n, [0.0, -0.0], 0, n) for n in (2, 3)),
        *((n, [1.0, None], 0, n) for n in (4, 5)),
        *((n, [1.0, math.nan], 0, n) for n in (6, 7)),
        *((n, [math.inf, 1.0], 0, n) for n in (8, 9)),
        *[(10, [1.0, 0.0], 5, 10)] * 2,
        (11, [1.0, -0.0], 5, 10),
        (12, [1e300, 1e298], 5, 10),
        (13, [1e-300, 0.0], 5, 10),
        (None, [2.0, 0.0], 5, 10),
        (14, [1.0, 0.0, 0.0], 0, 14),
        (15, [-1.0, 0.0], 0, 15),
        (None, None, 0, None),
    ]
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("kept", "node", "vector", "copies", "_digest", "a.b")
    }
    df = spark.createDataFrame([case[:2] for case in cases], SCHEMA).withColumns(
        conflicting_columns
    )
    rows = group_similar_vectors(df).collect()
    assert_input_rows_preserved(rows, df, "n_links", "component_id", "kept")
    expected = Counter(
        (vec_id, n_links, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, _, n_links, component_id in cases
    )
    assert (
        Counter((row.vec_id, row.n_links, row.component_id, row.kept) for row in rows)
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        group_similar_vectors(spark.createDataFrame([], SCHEMA))
        .select("n_links", "kept")
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        PStableLSH.for_recall(1.5, 10)
