"""Jaccard similarity join over one bounded tile of sorted sets, using a single trie traversal for all probes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from holdfast.llm.batches import offsets_to_parent_indices


@dataclass(frozen=True)
class Node:
    """A path-compressed trie node with pruning bounds for all sets in its subtree."""

    edge: np.ndarray
    members: list[int]
    longest_rest: int
    smallest_size: int
    children: list["Node"]


def find_similar_sets(
    values: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set IDs with the higher probe IDs whose Jaccard similarity is at least ``threshold_percent``.

    Sets are passed as concatenated sorted lists. Elements unique to one set may be omitted but still count in ``sizes``.
    Overlap with a node's path is computed once for its whole subtree. A probe is pruned once the shorter of its own
    suffix and the subtree's longest suffix cannot supply the overlap required by the subtree's smallest set.
    """
    elements, offsets = _reindex_shared_elements(values, offsets)
    bits = build_bit_matrix(offsets_to_parent_indices(offsets), elements, len(sizes))
    prefix_counts = np.bitwise_count(bits).cumsum(axis=1, dtype=np.int32)
    paths = [elements[start:stop] for start, stop in pairwise(offsets)]

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= threshold_percent * (size_sum - overlap)

    stack = [
        (
            build_trie(paths, sizes, indexed_ids),
            probe_ids,
            np.zeros(len(probe_ids), np.int64),
        )
    ]
    while stack:
        node, active_ids, overlap = stack.pop()
        if len(node.edge):
            first_word, (last_word, last_bit) = int(node.edge[0]) // 64, divmod(
                int(node.edge[-1]), 64
            )
            edge_bits = build_bit_matrix(0, node.edge - 64 * first_word, 1)
            probe_bits = bits[active_ids, first_word : last_word + 1]
            overlap = overlap + np.bitwise_count(probe_bits & edge_bits).sum(
                axis=1, dtype=np.int64
            )
            suffix_lengths = (
                prefix_counts[active_ids, -1]
                - prefix_counts[active_ids, last_word]
                + np.bitwise_count(probe_bits[:, -1] >> last_bit >> 1)
            )
            is_candidate = meets_threshold(
                overlap + np.minimum(suffix_lengths, node.longest_rest),
                sizes[active_ids] + node.smallest_size,
            )
            active_ids, overlap = active_ids[is_candidate], overlap[is_candidate]
        if len(active_ids):
            for set_id in node.members:
                matched_ids = active_ids[
                    (active_ids > set_id)
                    & meets_threshold(overlap, sizes[active_ids] + sizes[set_id])
                ]
                if len(matched_ids):
                    yield set_id, matched_ids
            stack += [(child, active_ids, overlap) for child in node.children]


def build_trie(
    paths: Sequence[np.ndarray], sizes: np.ndarray, indexed_ids: np.ndarray
) -> Node:
    """Build a trie from the paths at ``indexed_ids``. Lexicographic sorting makes each subtree's paths contiguous."""
    order = sorted(
        indexed_ids.tolist(), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )
    lengths = [len(paths[set_id]) for set_id in order]
    sizes = sizes[order].tolist()
    lcp_lengths = [
        _common_prefix_length(paths[left], paths[right])
        for left, right in pairwise(order)
    ]

    roots: list[Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        depth = min(lcp_lengths[low : high - 1], default=lengths[low])
        members_end = low + lengths[low:high].count(depth)
        edge = paths[order[low]][parent_depth:depth]
        node = Node(
            edge,
            order[low:members_end],
            max(lengths[low:high]) - depth,
            min(sizes[low:high]),
            [],
        )
        siblings.append(node)
        child_starts = [
            i
            for i in range(members_end, high)
            if i == low or lcp_lengths[i - 1] == depth
        ]
        stack += [
            (node.children, start, stop, depth)
            for start, stop in pairwise([*child_starts, high])
        ]
    return roots[0]


def build_bit_matrix(
    rows: np.ndarray | int, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return a bit matrix packed into 64-bit words, with the given row and column positions set."""
    bits = np.zeros((num_rows, columns.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return bits


def _reindex_shared_elements(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep elements that appear in at least two sets and reindex them from 0, preserving order."""
    _, inverse, frequencies = np.unique(values, return_inverse=True, return_counts=True)
    shared_indices = np.flatnonzero(frequencies[inverse] > 1)
    return (np.cumsum(frequencies > 1) - 1)[inverse[shared_indices]], np.searchsorted(
        shared_indices, offsets
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
