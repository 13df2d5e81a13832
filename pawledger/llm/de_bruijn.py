"""Node-centric representation of the de Bruijn graph of a corpus.

Each k-gram of words is an edge from the node of its first k - 1 words to the node of its last k - 1. A text's
traversal of a node is packed into one integer: 32 bits of the node's fingerprint, then 16-bit labels for the
previous and next words. The shard is derived from additional fingerprint bits.

Words whose labels collide are treated as equal. This can produce false repeats but never misses a real one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pawledger.llm.batches import (
    expand_runs,
    offsets_from_counts,
    run_lengths,
    run_starts,
    mix64,
    hash_windows,
    hash_words,
)

MAX_LABELS = 0xFFFF
NO_WORD_LABEL = 0

NODE_MASK = 0xFFFFFFFF_0000_0000
PREV_LABEL_MASK = 0xFFFF_0000
NEXT_LABEL_MASK = 0xFFFF


class NodeTraversals(NamedTuple):
    """Parallel arrays with the packed code, shard hash, text index and word position of each node traversal."""

    codes: np.ndarray
    shard_hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray


def extract_traversals(texts: pa.Array, k: int, num_labels: int) -> NodeTraversals:
    """Return the node traversals of all texts with at least one edge, i.e. at least ``k`` words."""
    word_hashes, word_counts = hash_words(texts)
    word_labels = np.append(word_hashes % num_labels + 1, np.uint64(NO_WORD_LABEL))
    node_counts = np.where(word_counts >= k, word_counts - k + 2, 0)
    text_idx, positions = expand_runs(node_counts)
    starts = offsets_from_counts(word_counts)[text_idx] + positions

    fingerprints = hash_windows(mix64(word_labels), starts, k - 1)
    prev_labels = word_labels[starts - 1]
    next_labels = word_labels[starts + k - 1]
    first_nodes = np.flatnonzero(positions == 0)
    prev_labels[first_nodes] = next_labels[first_nodes - 1] = NO_WORD_LABEL
    return NodeTraversals(
        fingerprints & NODE_MASK | prev_labels << 16 | next_labels,
        fingerprints.astype(np.uint32),
        text_idx,
        positions,
    )


def select_first_two_occurrences(traversals: NodeTraversals) -> np.ndarray:
    """Return traversal indices, omitting third and later duplicates, which add no information about the graph."""
    order = np.argsort(traversals.codes)
    codes = traversals.codes[order]
    hashes = traversals.shard_hashes[order]
    is_duplicate = (codes[1:] == codes[:-1]) & (hashes[1:] == hashes[:-1])
    return np.delete(order, np.flatnonzero(is_duplicate[1:] & is_duplicate[:-1]) + 2)


def find_junction_traversals(
    codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct traversals that start or end a repeated path, with a boolean mask for each case.

    A repeated path continues through a node only if all traversals of that node are identical. Any other node is a
    junction, where a traversal ends a path if its incoming edge is repeated and starts one if its outgoing edge is.
    """
    codes, counts = np.unique(codes, return_counts=True)
    on_shared_node = _sum_by_group(codes & NODE_MASK, counts) > 1
    codes = codes[on_shared_node]
    counts = counts[on_shared_node]

    starts_path = (codes & NEXT_LABEL_MASK != NO_WORD_LABEL) & (
        _sum_by_group(codes & (NODE_MASK | NEXT_LABEL_MASK), counts) > 1
    )
    ends_path = (codes & PREV_LABEL_MASK != NO_WORD_LABEL) & (
        _sum_by_group(codes & (NODE_MASK | PREV_LABEL_MASK), counts) > 1
    )
    is_interior = (
        starts_path & ends_path & (_sum_by_group(codes & NODE_MASK, counts) == counts)
    )
    is_endpoint = (starts_path | ends_path) & ~is_interior
    return codes[is_endpoint], starts_path[is_endpoint], ends_path[is_endpoint]


def get_outgoing_edge_ids(codes: np.ndarray, shard: int) -> np.ndarray:
    """Return the ID of each traversal's outgoing edge."""
    return (mix64(codes & (NODE_MASK | NEXT_LABEL_MASK)) + shard).view(np.int64)


def _sum_by_group(group_keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = np.argsort(group_keys, kind="stable")
    starts = run_starts(group_keys[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts), run_lengths(starts, len(order))
    )
    return totals
