"""Word shingling, b-bit MinHash signatures (Li and König, 2010), and multi-index hashing of those signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pawledger.llm.batches import (
    expand_runs,
    offsets_from_counts,
    run_starts,
    mix64,
    hash_windows,
    hash_words,
)

SYMBOL_BITS = 8


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash index parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles, lowercased as ASCII, have a
    Jaccard similarity of at least ``min_percent`` percent. A signature consists of ``symbols`` 8-bit MinHash values.
    A pair exactly at the threshold exceeds ``max_distance`` with probability at most ``miss_probability``; more
    similar pairs are missed far less often.

    The signature is split into enough chunks that, by the pigeonhole principle, two signatures within that distance
    differ in at most ``chunk_errors`` symbols of some chunk (Norouzi, Punjani and Fleet, 2012). Each probe is a chunk
    with ``chunk_errors`` symbols omitted. All such combinations are used, so the two match on at least one probe.
    """

    shingle_words: int = 5
    min_percent: int = 80
    symbols: int = 128
    chunk_errors: int = 1
    miss_probability: float = 1e-6

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, between the signatures of a candidate pair."""
        n = self.symbols
        p_mismatch = 1 - self.min_percent / 100
        cdf = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        )
        return next(
            (
                distance
                for distance, p_within in enumerate(cdf)
                if 1 - p_within <= self.miss_probability
            ),
            n,
        )

    def probes(self) -> list[tuple[int, ...]]:
        """Return the symbol indices of each probe."""
        chunks = np.array_split(
            np.arange(self.symbols), self.max_distance // (self.chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= self.chunk_errors:
            raise ValueError(
                "The threshold is too low for signatures this short: every pair would be a candidate."
            )
        return [
            probe
            for chunk in chunks
            for probe in combinations(chunk.tolist(), len(chunk) - self.chunk_errors)
        ]

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted, collision-free ids, comparable only within one call."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        word_counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        counts, starts, widths = self._windows(word_counts)
        word_ids = encoded.indices.to_numpy() + 1
        base = len(encoded.dictionary) + 1
        shingles = np.zeros_like(starts)
        for offset in range(self.shingle_words):
            if int(shingles.max(initial=0) + 1) * base >= 2**63:
                shingles = np.unique(shingles, return_inverse=True)[1]
            shingles = shingles * base + np.where(
                offset < widths, word_ids.take(starts + offset, mode="clip"), 0
            )
        return _to_shingle_sets(shingles, counts)

    def hashed_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and its exact distinct shingle count.

        Only texts with a repeated hash, which may be a collision, are recounted by comparing their words.
        """
        hashes, word_counts = hash_words(pc.ascii_lower(texts))
        counts, starts, widths = self._windows(word_counts)
        shingle_sets = _to_shingle_sets(hash_windows(hashes, starts, widths), counts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        needs_recount = sizes < counts
        sizes[needs_recount] = [
            len(shingles) for shingles in self.exact_sets(texts.filter(needs_recount))
        ]
        return shingle_sets, sizes

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set. The signature of an empty set is not meaningful."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = offsets_from_counts(sizes)[sizes > 0]
        minima = np.zeros((self.symbols, len(shingle_sets)), np.uint32)
        permuted = np.empty_like(shingles)
        for symbol, multiplier in enumerate(self._multipliers().astype(np.uint32)):
            minima[symbol, sizes > 0] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), offsets
            )
        return (mix64(minima.T) >> 64 - SYMBOL_BITS).astype(np.uint8, order="C")

    def probe_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with one row per probe and one column per signature."""
        terms = signatures.T * self._multipliers()[:, None]
        return mix64(
            np.stack(
                [
                    terms[list(probe)].sum(0) + index
                    for index, probe in enumerate(self.probes())
                ]
            )
        )

    def are_similar(
        self, shingles: np.ndarray, other_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return whether each of ``other_sets`` meets the Jaccard threshold with ``shingles``. No set may be empty."""
        sizes = np.array([len(other) for other in other_sets])
        other_shingles = np.concatenate(other_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
            == other_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, offsets_from_counts(sizes), dtype=np.int64
        )
        return 100 * intersection_sizes >= self.min_percent * (
            len(shingles) + sizes - intersection_sizes
        )

    def _windows(
        self, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingle count per text, and the start offset and width of each shingle.

        A non-empty text with fewer than ``shingle_words`` words yields a single shingle.
        """
        widths = np.minimum(word_counts, self.shingle_words)
        counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        text_index, position = expand_runs(counts)
        return (
            counts,
            offsets_from_counts(word_counts)[text_index] + position,
            widths[text_index],
        )

    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.symbols + 1)) | 1


def _to_shingle_sets(shingles: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    sorted_groups = map(np.sort, np.split(shingles, np.cumsum(counts))[:-1])
    return [group[run_starts(group)] for group in sorted_groups]
