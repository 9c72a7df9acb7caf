"""A hierarchical index for Hamming search over fingerprints in Gray code order (based on Tang et al., 2015).

Adjacent fingerprints in Gray order share many bits. Each node covers a contiguous range and stores only the bits that
are constant in that range but not in its parent's. A search accumulates Hamming distance from the root down and prunes
a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FANOUT = 4
_MAX_FRONTIER = 1 << 16
_MIXED_GROUP = -1


class IndexLevel(NamedTuple):
    """One tree level, storing the mask and values of the bits that first become constant at each node."""

    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code sequence."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


def build_levels(fingerprints: np.ndarray) -> list[IndexLevel]:
    """Build the index levels from the leaves to the root, keeping the fingerprints in input order."""
    levels = []
    and_bits = fingerprints
    or_bits = fingerprints
    while len(and_bits) > 1:
        common_mask = ~(and_bits ^ or_bits)
        patterns = and_bits
        starts = np.arange(0, len(and_bits), FANOUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
        levels.append(
            IndexLevel(
                common_mask & np.repeat(and_bits ^ or_bits, FANOUT)[: len(common_mask)],
                patterns,
            )
        )
    return [*levels, IndexLevel(~(and_bits ^ or_bits), and_bits)]


def link_within_cells(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each signed fingerprint to the smallest one reachable in its cell by hops of at most ``max_distance`` bits.

    This yields fewer edges than fingerprints, regardless of how many pairs are within the threshold.
    """
    order = np.lexsort((gray_rank(fingerprints.view(np.uint64)), cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    groups = _find_components(
        fingerprints.view(np.uint64),
        np.searchsorted(cells, cells, side="right"),
        max_distance,
    )
    group_min = fingerprints.copy()
    np.minimum.at(group_min, groups, fingerprints)
    has_edge = group_min[groups] != fingerprints
    return fingerprints[has_edge], group_min[groups][has_edge]


def _find_components(
    fingerprints: np.ndarray, cell_ends: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each fingerprint's connected component ID by searching the later fingerprints in its cell.

    Adjacent fingerprints within ``max_distance`` are merged first. Subtrees entirely within the query's own component
    are pruned, which avoids pairwise comparisons in dense clusters.
    """
    levels = build_levels(fingerprints)
    indices = np.arange(len(fingerprints))
    is_close = (
        np.bitwise_count(fingerprints[:-1] ^ fingerprints[1:]) <= max_distance
    ) & (indices[1:] < cell_ends[:-1])
    groups = _union_groups(
        indices.copy(), indices[:-1][is_close], indices[1:][is_close]
    )
    node_groups = _get_node_groups(groups)
    stack = [
        (
            len(levels) - 1,
            indices,
            np.zeros_like(indices),
            np.zeros(len(indices), np.uint8),
        )
    ]
    while stack:
        level, queries, nodes, distances = stack.pop()
        if len(queries) > _MAX_FRONTIER:
            halves = (np.array_split(array, 2) for array in (queries, nodes, distances))
            stack += [(level, *half) for half in zip(*halves)]
            continue
        width, (masks, patterns) = FANOUT**level, levels[level]
        in_range = (nodes * width < cell_ends[queries]) & (
            (nodes + 1) * width > queries + 1
        )
        queries, nodes = queries[in_range], nodes[in_range]
        distances = distances[in_range] + np.bitwise_count(
            (fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
        )
        is_candidate = (distances <= max_distance) & (
            node_groups[level][nodes] != groups[queries]
        )
        queries, nodes, distances = (
            queries[is_candidate],
            nodes[is_candidate],
            distances[is_candidate],
        )
        if level:
            children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            stack.append(
                (level - 1, queries.repeat(FANOUT), children, distances.repeat(FANOUT))
            )
        elif len(nodes):
            groups = _union_groups(groups, queries, nodes)
            node_groups = _get_node_groups(groups)
    return groups


def _get_node_groups(groups: np.ndarray) -> list[np.ndarray]:
    """Return, per level, the group ID shared by all of each node's members, or ``_MIXED_GROUP`` if they differ."""
    levels = [groups]
    while len(groups) > 1:
        starts = np.arange(0, len(groups), FANOUT)
        min_groups = np.minimum.reduceat(groups, starts)
        groups = np.where(
            min_groups == np.maximum.reduceat(groups, starts), min_groups, _MIXED_GROUP
        )
        levels.append(groups)
    return levels


def _union_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of each pair using union-find. A group's ID is the index of its first member."""
    while (is_disjoint := groups[left] != groups[right]).any():
        left = groups[left[is_disjoint]]
        right = groups[right[is_disjoint]]
        np.minimum.at(groups, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := groups[groups], groups):
            groups = grandparents
    return groups
