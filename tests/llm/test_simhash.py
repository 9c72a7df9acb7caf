import random

import numpy as np
import pytest
import xxhash

from quayline.llm.components import connected_components
from quayline.llm.gray_index import FANOUT, build_levels, gray_rank, link_within_cells
from quayline.llm.queries import near_copies
from quayline.llm.simhash import (
    drop_near_duplicates,
    group_near_copies,
    build_hamming_edges,
)
from tests.llm.support import documents, edge_case_rows, random_text, read_rows
from tests.support import assert_same_rows, make_df, values


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_groups(fingerprints, max_distance=4):
    distinct = set(fingerprints)
    edges = [
        (a, b)
        for a in distinct
        for b in distinct
        if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]
    return reference_connected_components(distinct, edges)


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = brute_force_groups(fingerprints)
    min_doc_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[fingerprint]] = min(
                doc_id, min_doc_ids.get(roots[fingerprint], doc_id)
            )
    return [
        (doc_id, simhash, min_doc_ids.get(roots[simhash]))
        for (doc_id, _), simhash in zip(rows, fingerprints)
    ]


def clustered_fingerprints(seed, count):
    """Generate signed fingerprints by random walks, with steps above and below the Hamming distance threshold."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(1).integers(0, 1 << 64, 100, np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


def test_root_to_leaf_path_covers_each_bit_once():
    fingerprints = clustered_fingerprints(1, 100).view(np.uint64)
    levels = build_levels(fingerprints)
    for leaf, fingerprint in enumerate(fingerprints):
        nodes = [leaf // FANOUT**height for height in range(len(levels))]
        path = [
            (level.masks[node], level.patterns[node])
            for level, node in zip(levels, nodes)
        ]
        assert sum(int(mask) for mask, _ in path) == (1 << 64) - 1
        assert sum(int(mask & pattern) for mask, pattern in path) == fingerprint


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
def test_index_groups_match_brute_force(distance):
    fingerprints = clustered_fingerprints(distance, 500)
    cells = fingerprints % 3
    roots = dict(
        zip(
            *(
                endpoints.tolist()
                for endpoints in link_within_cells(cells, fingerprints, distance)
            )
        )
    )
    for cell in range(3):
        members = fingerprints[cells == cell].tolist()
        assert {
            member: roots.get(member, member) for member in members
        } == brute_force_groups(members, distance)


def test_dense_cluster_yields_one_edge_per_non_root_member():
    fingerprints = np.arange(1 << 16)
    high, low = link_within_cells(np.zeros_like(fingerprints), fingerprints, 4)
    assert len(high) == len(fingerprints) - 1 and not low.any()


def test_splitting_oversized_cells_preserves_components(spark):
    fingerprints = clustered_fingerprints(9, 600).tolist()
    nodes_df = make_df(spark, "node long", [(node,) for node in fingerprints])
    roots = dict(
        connected_components(
            build_hamming_edges(nodes_df, 4, max_cell_size=12)
        ).collect()
    )
    assert {node: roots.get(node, node) for node in fingerprints} == brute_force_groups(
        fingerprints
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(200, 400)
    ]
    roots = dict(
        connected_components(make_df(spark, "high long, low long", edges)).collect()
    )
    assert roots == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (41, random_text(1, 900)),
        (40, f"{random_text(1, 900).upper()} more"),
        (None, random_text(1, 900)),
    ]
    docs_df = documents(spark, rows)
    expected = expected_groups(rows)
    groups = group_near_copies(docs_df).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in groups],
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        -5,
        0,
        *range(3, 11),
        20,
        21,
        22,
        22,
        40,
    ]
    assert group_near_copies(docs_df.limit(0)).count() == 0


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    expected = expected_groups(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        near_copies(spark, sample_dir).collect(),
        [
            (doc_id, f"{simhash:016x}", group_id)
            for doc_id, simhash, group_id in expected
        ],
    )
