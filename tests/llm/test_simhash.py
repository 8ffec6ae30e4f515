"""Test SimHash fingerprints, the covering code and near-duplicate groups against brute-force comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tallyloom.llm import anchors, queries, simhash
from tallyloom.llm.components import connected_components, compute_spanning_edges
from tallyloom.sources.literals import create_literal_df
from tests.llm import plain
from tests.llm.samples import CLASHING_NAMES
from tests.support import STRESS_SETTINGS, assert_rows, sum_plan_metric, rows, settings


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << int(bit) for bit in bits)


def assert_groups_match_brute_force(
    spark, fingerprints: list[int], distance: int
) -> None:
    group_ids = plain.find_connected_components(dict(enumerate(fingerprints)), distance)
    fingerprints_df = create_literal_df(
        spark, enumerate(map(signed, fingerprints)), "key bigint, fingerprint bigint"
    )
    assert_rows(
        simhash.group_fingerprints(fingerprints_df, distance),
        {(signed(v), group_ids[key]) for key, v in enumerate(fingerprints)},
    )


def test_covering_code_is_perfect_and_flip_masks_reach_every_anchor_in_range():
    assert [
        len(masks) for masks in anchors.flip_masks_by_syndrome(anchors.COVERING_RADIUS)
    ] == [1] * 32
    distinct_masks = {
        mask for masks in anchors.flip_masks_by_syndrome(3) for mask in masks
    }
    assert len(distinct_masks) == sum(math.comb(31, weight) for weight in range(4))


def test_query_matches_brute_force_comparison(spark, data_dir, documents):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in documents.text.items()
    }
    group_ids = plain.find_connected_components(fingerprints, 4)
    assert (
        len(set(group_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    assert_rows(
        queries.simhash_groups(spark, data_dir),
        [(key, f"{fingerprints[key]:016x}", group_ids[key]) for key in fingerprints],
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_groups_pairs_within_hamming_distance_regardless_of_bit_positions(
    spark, distance
):
    rng = np.random.default_rng(distance)
    fingerprints = []
    bit_regions = [range(64), range(32), range(32, 64), [0, 1, 30, 31, 32, 33, 62, 63]]
    for index, base in enumerate(rng.integers(0, 2**64, 800, np.uint64).tolist()):
        fingerprints += [
            base,
            flip_bits(
                base,
                rng.choice(
                    bit_regions[index % 4], distance + index // 4 % 2, replace=False
                ),
            ),
        ]
    assert_groups_match_brute_force(spark, fingerprints, distance)


@pytest.mark.parametrize("distance", range(1, anchors.MAX_DISTANCE + 1))
def test_finds_edges_for_any_distribution_of_bit_flips_across_blocks(spark, distance):
    rng = np.random.default_rng(distance)
    n_blocks = distance + 1
    pairs = set()
    block_bits = [
        range(block * 64 // n_blocks, (block + 1) * 64 // n_blocks)
        for block in range(n_blocks)
    ]
    for flipped_blocks in combinations_with_replacement(block_bits, distance):
        base = int(rng.integers(0, 2**64, dtype=np.uint64))
        bits = [
            bit
            for block, count in Counter(flipped_blocks).items()
            for bit in rng.choice(block, count, replace=False)
        ]
        pairs.add(
            tuple(sorted([signed(base), signed(flip_bits(base, bits))], reverse=True))
        )
    df = create_literal_df(
        spark, [(value,) for pair in pairs for value in pair], "fingerprint bigint"
    )
    assert set(rows(anchors.build_fingerprint_edges(df, distance))) == pairs


@pytest.mark.parametrize(
    ("distance", "lane_size"), [(4, anchors.SALT_BUCKET_SIZE), (7, 2)]
)
def test_unrelated_fingerprints_are_shuffled_once_per_block_even_above_salt_bucket_size(
    spark, distance, lane_size
):
    n_rows = 20_000
    df = spark.range(n_rows).select(xxhash64("id").alias("fingerprint"))
    edges = anchors.build_fingerprint_edges(df, distance, lane_size)
    assert sum_plan_metric(edges, "shuffleRecordsWritten") == (distance + 1) * n_rows


def test_null_fingerprints_and_null_or_duplicate_keys_do_not_merge_groups(spark):
    schema = "key bigint, fingerprint bigint"
    fingerprints_df = create_literal_df(
        spark,
        [(1, None), (None, 0), (7, 3), (7, 3), (7, -1), (5, -2), (None, 0xFFFF)],
        schema,
    )
    assert_rows(
        simhash.group_fingerprints(fingerprints_df),
        [(None, None), (0, 7), (3, 7), (-1, 5), (-2, 5), (0xFFFF, None)],
    )
    assert (
        rows(
            anchors.build_fingerprint_edges(
                create_literal_df(spark, [(1, None)], schema), 4
            )
        )
        == []
    )


def test_long_chain_forms_single_group(spark):
    rng = np.random.default_rng(0)
    fingerprints = [2**63 + 5]
    while len(fingerprints) < 150:
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice(64, 4, replace=False))
        )
    assert_groups_match_brute_force(spark, fingerprints, 4)


def test_skewed_anchors_are_split_without_losing_connectivity_or_emitting_all_pairs(
    spark,
):
    rng = np.random.default_rng(0)
    fingerprints = sorted(
        {
            flip_bits(2**62 + 77, rng.choice(range(22, 42), 7, replace=False))
            for _ in range(1200)
        }
    )
    with settings(spark, STRESS_SETTINGS):
        df = create_literal_df(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        )
        edges = np.array(rows(anchors.build_fingerprint_edges(df, 2, lane_size=2))).T
    roots = plain.find_connected_components({value: value for value in fingerprints}, 2)
    assert dict(compute_spanning_edges(edges).T.tolist()) == {
        node: root for node, root in roots.items() if node != root
    }

    clique = [flip_bits(0, {a, b}) for a in range(40) for b in range(a + 1)]
    edges = anchors.build_fingerprint_edges(
        create_literal_df(spark, [(value,) for value in clique], "fingerprint bigint"),
        4,
    )
    assert len(clique) - 1 <= edges.count() < math.comb(len(clique), 2) / 20


def test_connected_components_of_random_graph_with_hub(spark):
    edges = np.random.default_rng(0).integers(-400, 400, (2, 450))
    edges[0, :150] = 399
    edges = np.sort(edges[:, edges[0] != edges[1]], axis=0)[::-1]
    roots = {node: node for node in edges.ravel().tolist()}
    for _ in roots:
        for a, b in edges.T.tolist():
            roots[a] = roots[b] = min(roots[a], roots[b])
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert list(map(tuple, compute_spanning_edges(edges).T.tolist())) == expected
    with settings(spark, STRESS_SETTINGS):
        assert_rows(
            connected_components(
                create_literal_df(spark, edges.T.tolist(), "node bigint, root bigint")
            ),
            expected,
        )


def test_edge_case_rows_are_all_grouped_and_deduplicated_to_one_per_group(
    odd_docs, odd_rows
):
    fingerprints = {row_no: plain.simhash(text) for row_no, _, text in odd_rows}
    # IDs in odd_rows are non-decreasing within each group, so a group's first row has its minimum ID.
    first_rows = plain.find_connected_components(fingerprints, 4)
    expected = [
        (key, signed(fingerprints[row_no]), odd_rows[first_rows[row_no]][1])
        for row_no, key, _ in odd_rows
    ]
    assert_rows(simhash.near_duplicate_groups(odd_docs), expected)
    deduplicated_df = simhash.drop_near_duplicates(odd_docs.drop("row_no"))
    assert_rows(
        deduplicated_df,
        [
            (*odd_rows[row_no][1:], *CLASHING_NAMES)
            for row_no in set(first_rows.values())
        ],
    )


def test_empty_input_has_no_groups(odd_docs):
    assert rows(simhash.near_duplicate_groups(odd_docs.limit(0))) == []
