from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourcast.llm import sieve

MEMBERS, BATCH = 30_000, 1000
HOT_BUCKET = 2**33 - 1


@pytest.fixture(scope="module")
def members():
    """Return skewed (nodes, buckets) arrays.

    A third of the nodes are in one hot bucket, some collide with a distant node, and the rest are in singleton buckets.
    """
    rng = np.random.default_rng(0)
    buckets = rng.integers(0, sieve.choose_num_buckets(50_000_000), MEMBERS)
    buckets[rng.choice(MEMBERS, 2000)] = buckets[rng.choice(MEMBERS, 2000)]
    buckets[BATCH::3] = buckets[0] = HOT_BUCKET
    return 2 * rng.permutation(MEMBERS) + (np.arange(MEMBERS) // 700 << 57), buckets


@pytest.fixture(scope="module")
def parcels(members):
    return pa.Table.from_batches(
        map(sieve.as_parcels, *(column.reshape(-1, BATCH) for column in members))
    )


def test_filters_out_only_singleton_buckets(spark, members, parcels):
    nodes, buckets = (column.tolist() for column in members)
    bucket_sizes = Counter(buckets)
    actual = sieve.find_colliding_members(spark.createDataFrame(parcels)).collect()
    assert sorted(actual) == sorted(
        (node, bucket)
        for node, bucket in zip(nodes, buckets)
        if bucket_sizes[bucket] > 1
    )


def test_hot_bucket_does_not_skew_shuffle_keys(parcels):
    counts_by_key = Counter()
    for row in parcels.to_pylist():
        counts_by_key[row["slice"], row["origin"]] += len(row["labels"])
    assert max(counts_by_key.values()) < BATCH
