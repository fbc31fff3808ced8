import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hourcast.llm import golay, simhash
from hourcast.llm.components import connected_components, find_local_roots
from tests.llm.corpus import (
    documents,
    prose,
    compute_shingle_hashes,
    reference_connected_components,
)
from tests.support.plans import get_query_plan


def reference_simhash(text):
    hashes = np.array(compute_shingle_hashes(text, 3), dtype=np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_duplicate_groups(fingerprints, distance=2):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return reference_connected_components(fingerprints, edges)


def test_golay_code_is_perfect():
    words = np.random.default_rng(0).integers(0, 2**23, 100_000)
    codewords = golay.decode(words)
    assert np.bitwise_count(words ^ codewords).max() == 3
    weights = Counter(np.bitwise_count(np.unique(codewords)).tolist())
    assert weights == {
        0: 1,
        7: 253,
        8: 506,
        11: 1288,
        12: 1288,
        15: 506,
        16: 253,
        23: 1,
    }
    assert {
        len(set(row)) for row in golay.nearby_codeword_indices(words[:2000]).tolist()
    } == {1, 6}


def test_fingerprints_within_two_bits_always_share_a_key():
    masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], dtype=np.uint64
    ).view(np.int64)
    for fingerprint in np.random.default_rng(0).integers(-(2**63), 2**63, 20):
        base_keys, *neighbour_keys = simhash._fuzzy_keys(
            fingerprint ^ np.append(0, masks)
        ).to_pylist()
        assert len(base_keys) <= 18 and all(
            set(base_keys).intersection(keys) for keys in neighbour_keys
        )


def test_fingerprints_within_three_bits_always_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    masks = np.array(patterns, dtype=np.uint64).view(np.int64)
    for fingerprint in np.random.default_rng(0).integers(-(2**63), 2**63, 3):
        keys = simhash._fuzzy_keys(fingerprint ^ masks, 3)
        base_keys = keys[0].as_py()
        shared_counts = np.add.reduceat(
            np.isin(keys.values, base_keys), keys.offsets[:-1]
        )
        assert (
            len(base_keys) <= 60
            and len(shared_counts) == len(masks)
            and shared_counts.all()
        )


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(2, 256), (2, 7), (1, 7), (3, 64)]
)
def test_linked_components_match_all_pairs_reference(spark, distance, block_rows):
    rng, fingerprints = random.Random(0), set()
    for size, bits in [(400, 20), *[(6, 63)] * 100]:
        value = rng.randrange(-(2**63), 2**63)
        for _ in range(size):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 3)))
            )
    nodes_df = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = simhash.link_similar_fingerprints(nodes_df, distance, block_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups(fingerprints, distance)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 600)),
        (700, 700),
        (100, 999),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    roots = find_local_roots(1000, *np.array(edges).T)
    assert {node: roots[node] for node in expected} == expected


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark, stored, odd_docs):
    words = prose("original", 1500).split()
    variants = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 1500, 50)
    ]
    extra_df = documents(spark, [*variants, *map(prose, range(10, 30))]).selectExpr(
        "doc_id + 1000 AS doc_id", "text"
    )
    docs_df = stored(odd_docs.unionByName(extra_df, allowMissingColumns=True))
    hashed_rows = [(row, reference_simhash(row.text)) for row in docs_df.collect()]
    roots = reference_duplicate_groups([value for _, value in hashed_rows])
    min_doc_ids = {
        root: min(
            (
                row.doc_id
                for row, value in hashed_rows
                if roots[value] == root and row.doc_id is not None
            ),
            default=None,
        )
        for root in roots.values()
    }
    assert len(min_doc_ids) < len(roots) - 5

    actual = simhash.near_duplicate_groups(docs_df).collect()
    expected = Counter(
        (row.doc_id, value, min_doc_ids[roots[value]]) for row, value in hashed_rows
    )
    assert (
        Counter(
            (doc_id, value % 2**64, component) for doc_id, value, component in actual
        )
        == expected
    )

    deduped = simhash.drop_near_duplicates(docs_df).collect()
    assert Counter(
        (roots[reference_simhash(row.text)], row.doc_id) for row in deduped
    ) == Counter(min_doc_ids.items())
    assert all(row in [original for original, _ in hashed_rows] for row in deduped)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_repeated_rows_are_partially_deduplicated_before_shuffle(
    spark, stored, broadcast_rows
):
    distinct_df = documents(spark, [prose(seed) for seed in range(40)])
    skewed_df = distinct_df.selectExpr(
        "*", "explode(sequence(1, IF(doc_id = 7, 500, 1))) AS repeat"
    ).drop("repeat")
    deduped_df = simhash.drop_near_duplicates(
        stored(skewed_df), broadcast_rows=broadcast_rows
    )
    assert re.search(
        r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", get_query_plan(deduped_df)
    )
    assert sorted(deduped_df.collect()) == sorted(distinct_df.collect())


def test_handles_empty_input_and_rejects_unsupported_distance(no_docs):
    assert (
        simhash.near_duplicate_groups(no_docs).collect()
        == simhash.drop_near_duplicates(no_docs).collect()
        == []
    )
    with pytest.raises(ValueError, match="distances"):
        simhash.near_duplicate_groups(no_docs, max_distance=4)
