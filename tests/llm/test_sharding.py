import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from hourcast.llm.sharding import assign_shards, communication_matrix, write_shards
from tests.llm.corpus import assert_input_rows_preserved, has_python_operator
from tests.support.stopping import fail_first_task_attempt


def expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


@pytest.mark.parametrize("shards", [4, 40])
def test_assigns_unique_position_to_each_edge_case_row(odd_docs, shards):
    assigned_df = assign_shards(odd_docs, shards, partitions=5)
    rows = assigned_df.collect()
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(rows), shards
    )
    assert_input_rows_preserved(rows, odd_docs, "shard", "slot")
    assert not has_python_operator(assigned_df)


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    ids_df = spark.range(20_003).toDF("doc_id")

    def get_positions(df, seed):
        return (
            assign_shards(df, 8, seed=seed)
            .orderBy("doc_id")
            .toPandas()[["shard", "slot"]]
            .to_numpy()
        )

    baseline = get_positions(ids_df, 1)
    assert sorted(map(tuple, baseline)) == expected_shard_positions(20_003, 8)
    np.testing.assert_array_equal(
        get_positions(fail_first_task_attempt(ids_df.repartition(3)), 1), baseline
    )
    assert (get_positions(ids_df, 2)[:, 0] == baseline[:, 0]).mean() == pytest.approx(
        1 / 8, abs=0.01
    )
    assert (
        np.abs(np.corrcoef([np.arange(len(baseline)), *baseline.T]) - np.eye(3)).max()
        < 0.03
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_duplicates_are_spread_evenly_across_shards(spark, hot_key):
    df = spark.range(12_000).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id + 8) AS doc_id", "id % 3 = 0 AS is_copy"
    )
    assigned_pdf = assign_shards(fail_first_task_attempt(df), 8).toPandas()
    assert list(assigned_pdf.columns) == ["doc_id", "is_copy", "shard", "slot"]
    assert sorted(
        zip(assigned_pdf.shard, assigned_pdf.slot)
    ) == expected_shard_positions(12_000, 8)
    assert assigned_pdf.groupby("shard").is_copy.mean().tolist() == pytest.approx(
        [1 / 3] * 8, abs=0.05
    )


def test_hot_key_does_not_skew_partitions(spark, monkeypatch):
    max_partition_sizes = []

    def communication_matrix_spy(sizes, *args):
        max_partition_sizes.append(sizes.max())
        return communication_matrix(sizes, *args)

    monkeypatch.setattr(
        "hourcast.llm.sharding.communication_matrix", communication_matrix_spy
    )
    assign_shards(
        spark.range(12_000).selectExpr("IF(id % 3 = 0, 0, id) AS doc_id"),
        8,
        partitions=100,
    )
    assert max_partition_sizes == [pytest.approx(150, abs=30)]


def test_communication_matrix_follows_hypergeometric_distribution():
    sizes = np.array([3, 0, 2, 1])
    rng = np.random.default_rng(0)
    observed_counts = Counter(
        tuple(communication_matrix(sizes, 2, rng)[:, 1]) for _ in range(3000)
    )
    for column, count in observed_counts.items():
        expected = math.prod(map(math.comb, sizes, column)) / math.comb(6, 3)
        assert count / 3000 == pytest.approx(expected, abs=0.025)


def test_communication_matrix_is_exact_for_tens_of_billions_of_rows():
    sizes = np.array([10**10, 2 * 10**10, 3])
    rng = np.random.default_rng(0)
    matrices = np.array([communication_matrix(sizes, 2, rng) for _ in range(400)])
    assert (matrices.sum(axis=2) == sizes).all()
    assert (matrices.sum(axis=1) == [15 * 10**9 + 2, 15 * 10**9 + 1]).all()
    expected_std = math.sqrt(1.5e10 * (1 / 3) * (2 / 3) / 2)
    assert matrices[:, 0, 0].mean() == pytest.approx(5e9, abs=expected_std / 5)
    assert matrices[:, 0, 0].std() == pytest.approx(expected_std, rel=0.15)


def test_written_shards_are_sorted_by_slot(spark, folder):
    write_shards(assign_shards(spark.range(100).toDF("doc_id"), 3), folder)
    for shard, size in enumerate([34, 33, 33]):
        paths = sorted(Path(folder, f"shard={shard}").glob("part-*"))
        assert [
            slot
            for path in paths
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ] == list(range(size))


def test_handles_empty_input_and_rejects_oversized_matrix(no_docs):
    assert assign_shards(no_docs, 8).select("shard", "slot").collect() == []
    with pytest.raises(ValueError, match="at most"):
        assign_shards(no_docs, 10**6)
