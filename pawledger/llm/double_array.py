"""A double-array trie over byte strings (Aoe, 1989), with search vectorized across start positions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NULL_INDEX = -1
ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node s transitions on byte b to ``t = base[s] + b`` if ``check[t] == s``. ``value`` is set at terminal nodes."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, assigning each node the first base at which all its child slots are free."""
        base, check, value = {}, {}, {}
        occupied = bytearray(2 * ALPHABET_SIZE)
        first_free = ALPHABET_SIZE
        stack = [(ROOT, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            first_free = occupied.index(0, first_free)
            base[node] = _find_free_base(occupied, first_free, list(children))
            for byte, child_keys in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, child_keys))
            occupied.extend(
                bytes(max(0, base[node] + 3 * ALPHABET_SIZE - len(occupied)))
            )
        return cls(
            _to_dense_array(base, len(occupied), 0),
            _to_dense_array(check, len(occupied), NULL_INDEX),
            _to_dense_array(value, len(occupied), NULL_INDEX),
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key in ``data``. A match starting at i must end by ``limits[i]``."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), ROOT, np.int32)
        matches = [(starts[:0],) * 3]
        depth = 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            has_transition = self.check[children] == nodes
            starts = starts[has_transition]
            nodes = children[has_transition]
            depth = depth + 1
            terminal_idx = np.flatnonzero(self.value[nodes] != NULL_INDEX)
            matches.append(
                (
                    starts[terminal_idx],
                    starts[terminal_idx] + depth,
                    self.value[nodes[terminal_idx]],
                )
            )
            in_bounds = starts + depth < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*matches)))


def _find_free_base(occupied: bytearray, slot: int, sorted_bytes: list[int]) -> int:
    while any(occupied[slot + byte - sorted_bytes[0]] for byte in sorted_bytes):
        slot = occupied.index(0, slot + 1)
    return slot - sorted_bytes[0]


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
