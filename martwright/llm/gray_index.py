"""A hierarchical Hamming distance index over fingerprints in Gray code order (Tang et al., 2015).

Adjacent fingerprints in Gray code order share most of their leading bits. The tree is built bottom-up from groups of
consecutive fingerprints, and each bit is stored in the highest node whose fingerprints all agree on it. A search
accumulates the Hamming distance as it descends and prunes a subtree as soon as the distance exceeds the limit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martwright.llm.tasks import sizes_to_offsets, expand_ranges

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 16


class Level(NamedTuple):
    """One tree level: the bits each node fixes beyond its ancestors, their values, its first leaf and child offsets."""

    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray
    child_edges: np.ndarray | None


def build_levels(fingerprints: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """Build one tree per segment of ``sizes[n]`` consecutive fingerprints and return the levels, leaves first."""
    levels = []
    and_bits, or_bits = fingerprints, fingerprints
    first_leaf = np.arange(len(fingerprints))
    child_offsets = None
    while sizes.max() > 1:
        is_first_child = expand_ranges(np.zeros_like(sizes), sizes) % _FAN_OUT == 0
        starts = np.flatnonzero(is_first_child)
        parent_and = np.bitwise_and.reduceat(and_bits, starts)
        parent_or = np.bitwise_or.reduceat(or_bits, starts)
        parent_varying_bits = (parent_and ^ parent_or)[is_first_child.cumsum() - 1]
        levels.append(
            Level(
                ~(and_bits ^ or_bits) & parent_varying_bits,
                and_bits,
                first_leaf,
                child_offsets,
            )
        )
        first_leaf = first_leaf[starts]
        child_offsets = np.append(starts, len(and_bits))
        and_bits = parent_and
        or_bits = parent_or
        sizes = -(-sizes // _FAN_OUT)
    return [*levels, Level(~(and_bits ^ or_bits), and_bits, first_leaf, child_offsets)]


def _merge_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of the given leaf pairs using union-find. A group's id is its lowest leaf index."""
    while (needs_merge := groups[left] != groups[right]).any():
        left = groups[left[needs_merge]]
        right = groups[right[needs_merge]]
        np.minimum.at(groups, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := groups[groups]) != groups).any():
            groups = grandparents
    return groups


def _uniform_group_ids(levels: list[Level], groups: np.ndarray) -> list[np.ndarray]:
    """Return, for each node of each level, the group id shared by all its leaves, or -1 if they differ."""
    node_groups = [groups]
    for level in levels[1:]:
        min_ids, max_ids = (
            op.reduceat(node_groups[-1], level.child_edges[:-1])
            for op in (np.minimum, np.maximum)
        )
        node_groups.append(np.where(min_ids == max_ids, min_ids, -1))
    return node_groups


def group_neighbours(
    fingerprints: np.ndarray, sizes: np.ndarray, targets: np.ndarray, radius: int
) -> np.ndarray:
    """Link fingerprints within Hamming distance ``radius`` and label each by its connected component's lowest index.

    ``fingerprints`` holds segments of ``sizes[n]`` uint64 values. Each value in segment n is compared with the earlier
    values in segment ``targets[n]``; a target of -1 skips the search. Adjacent near-duplicates are linked first, and
    a node is pruned if all its leaves are already in the query's group. Large clusters of near-duplicates are
    therefore linked without enumerating every pair.
    """
    levels = build_levels(fingerprints, sizes)
    adjacent_matches = np.flatnonzero(
        np.bitwise_count(fingerprints[:-1] ^ fingerprints[1:]) <= radius
    )
    groups = _merge_groups(
        np.arange(len(fingerprints)), adjacent_matches, adjacent_matches + 1
    )
    node_groups = _uniform_group_ids(levels, groups)
    has_target = targets >= 0
    queries = expand_ranges(sizes_to_offsets(sizes)[:-1][has_target], sizes[has_target])
    roots = np.repeat(targets[has_target], sizes[has_target])
    stack = [(len(levels) - 1, queries, roots, np.zeros(len(queries), np.uint8))]
    while stack:
        height, *visits = stack.pop()
        if len(visits[0]) > _VISIT_BATCH_SIZE:
            stack.append((height, *(column[_VISIT_BATCH_SIZE:] for column in visits)))
        queries, nodes, distances = (column[:_VISIT_BATCH_SIZE] for column in visits)
        level = levels[height]
        distances = distances + np.bitwise_count(
            (fingerprints[queries] ^ level.pattern[nodes]) & level.mask[nodes]
        )
        is_candidate = (distances <= radius) & (level.first_leaf[nodes] < queries)
        is_candidate &= node_groups[height][nodes] != groups[queries]
        queries = queries[is_candidate]
        nodes = nodes[is_candidate]
        distances = distances[is_candidate]
        if len(queries) and height:
            starts = level.child_edges[nodes]
            counts = level.child_edges[nodes + 1] - starts
            stack.append(
                (
                    height - 1,
                    queries.repeat(counts),
                    expand_ranges(starts, counts),
                    distances.repeat(counts),
                )
            )
        elif len(queries):
            groups = _merge_groups(groups, queries, nodes)
            node_groups = _uniform_group_ids(levels, groups)
    return groups
