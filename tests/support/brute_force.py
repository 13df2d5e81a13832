"""Brute-force, single-machine graph algorithms used as references for the distributed implementations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def build_adjacency(edges: Iterable[tuple]) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def nearest(
    sources: Iterable, adjacency: dict[object, set]
) -> dict[object, tuple[int, object]]:
    """Map each reachable node to ``(distance, nearest source)`` using BFS, breaking ties by smallest source."""
    visited = {source: (0, source) for source in sources}
    frontier = dict(visited)
    while frontier:
        candidates = [
            (neighbor, (distance + 1, source))
            for node, (distance, source) in frontier.items()
            for neighbor in adjacency[node]
        ]
        frontier = dict(
            sorted(
                (candidate for candidate in candidates if candidate[0] not in visited),
                reverse=True,
            )
        )
        visited |= frontier
    return visited


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = build_adjacency(edges)
    component_ids = {}
    for node in sorted(nodes):
        if node not in component_ids:
            component_ids |= dict.fromkeys(nearest([node], adjacency), node)
    return component_ids
