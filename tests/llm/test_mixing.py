import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from hourcast.llm.mixing import mix_sources, explode_copies
from hourcast.operators.ordering import seeded_hash
from tests.llm.corpus import (
    assert_input_rows_preserved,
    has_python_operator,
    tokenize_words,
)

SOURCES = ["hot"] * 6 + ["Z", "a", "a0", "é", "\uffff", "😀", "", None]


def reference_capped_targets(sizes, weights, budget, max_passes):
    """Allocate the budget by weight, repeatedly capping sources at ``max_passes`` and redistributing the excess."""
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        total_weight = sum(weights.get(source, 0) for source in pending_sources) or 1
        shares = {
            source: remaining_budget * weights.get(source, 0) / total_weight
            for source in pending_sources
        }
        capped = {
            source: max_passes * sizes[source]
            for source in shares
            if shares[source] > max_passes * sizes[source]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def sum_by_source(rows, value_fn):
    totals = defaultdict(int)
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


@pytest.fixture(scope="module")
def sized(spark, stored):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(SOURCES), rng.randint(0, 99)) for doc_id in range(30_000)
    ]
    return stored(
        spark.createDataFrame(
            rows + [(-1, "blank", 0)], "doc_id long, source string, n long"
        )
    )


@pytest.fixture(scope="module")
def mixed(sized):
    return mix_sources(sized, [5, 2, 1], 0.95, 2, size=F.col("n"))


def test_threshold_sampling_matches_sorting_by_hash(mixed):
    rows = mixed.orderBy(F.shiftrightunsigned(seeded_hash(0, "doc_id"), 1)).collect()
    sizes = sum_by_source(rows, lambda row: row.n)
    targets = reference_capped_targets(sizes, [5, 2, 1], 0.95, 2)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] > 0 for source in sizes)
        < len(sizes) - 2
    )

    running_totals = Counter()
    for row in filter(lambda row: row.n, rows):
        passes, remainder = divmod(round(targets[row.source]), sizes[row.source])
        assert row.copies == passes + (
            remainder > 0 and running_totals[row.source] + row.n / 2 <= remainder
        )
        running_totals[row.source] += row.n
    assert sum_by_source(rows, lambda row: row.copies * row.n) == pytest.approx(
        targets, abs=50
    )
    assert not has_python_operator(mixed)


def test_smaller_budget_yields_subset_regardless_of_partitioning_or_join_strategy(
    sized, mixed
):
    small_mix_df = mix_sources(
        sized.repartition(5), [5, 2, 1], 0.4, 2, size=F.col("n"), broadcast_bytes=0
    )
    small_copies, large_copies = (
        dict(df.select("doc_id", "copies").collect()) for df in (small_mix_df, mixed)
    )
    assert all(small_copies[doc_id] <= large_copies[doc_id] for doc_id in large_copies)
    assert sum(small_copies.values()) / sum(large_copies.values()) == pytest.approx(
        0.4 / 0.95, rel=0.03
    )
    assert Counter(row.doc_id for row in explode_copies(mixed).collect()) == +Counter(
        large_copies
    )


def test_handles_edge_case_rows_with_named_weights(odd_docs):
    weights = {"web": 1, None: 3}
    rows = mix_sources(odd_docs, weights, 1.2, 1.5).collect()
    assert_input_rows_preserved(
        rows, odd_docs, "size", "source_size", "target", "copies"
    )
    sizes = sum_by_source(rows, lambda row: len(tokenize_words(row.text)))
    targets = reference_capped_targets(sizes, weights, 1.2, 1.5)
    for row in rows:
        assert (row.size, row.source_size) == (
            len(tokenize_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in ((0,) if row.source == "books" else (1, 2))
    assert len({row.copies for row in rows if row.doc_id == 100}) == 1


def test_hot_key_is_partially_sampled_to_meet_target(sized, stored):
    hot_key_df = sized.filter("doc_id % 2 = 0").selectExpr(
        "7L AS doc_id", "'hot' AS source", "90 + doc_id % 3 AS n"
    )
    docs_df = stored(sized.union(hot_key_df))

    def collect_sample(df, budget):
        mixed_df = mix_sources(df, {"hot": 1}, budget, size=F.col("n"))
        assert not has_python_operator(mixed_df)
        return Counter(mixed_df.filter("copies > 0").select(*docs_df.columns).collect())

    small_sample = collect_sample(docs_df.repartition(5), 0.3)
    large_sample = collect_sample(docs_df, 0.4)
    total_size = docs_df.agg(F.sum("n")).first()[0]
    for budget, sample in ((0.3, small_sample), (0.4, large_sample)):
        assert sum(row.n for row in sample.elements()) == pytest.approx(
            budget * total_size, abs=50
        )
        assert 1000 < sum(row.doc_id == 7 for row in sample.elements()) < 14_000
    assert small_sample < large_sample


def test_handles_edge_case_rows_with_identical_keys(odd_docs):
    rows = mix_sources(odd_docs, [1], 0.5, size=F.lit(1), key=["name"]).collect()
    assert_input_rows_preserved(
        rows, odd_docs, "size", "source_size", "target", "copies"
    )
    targets = {row.source: row.target for row in rows}
    assert sum_by_source(rows, lambda row: row.copies) == pytest.approx(
        targets, abs=0.5
    )


def test_handles_empty_input_and_rejects_invalid_weights(no_docs):
    assert mix_sources(no_docs, [1]).select("target", "copies").collect() == []
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            mix_sources(no_docs, weights)
