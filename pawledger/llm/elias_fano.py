"""Elias-Fano encoding of non-decreasing integers, queried in place from an array of 64-bit words (see Vigna, 2013).

Each of n values below u takes about 2 + log2(u / n) bits: its low bits are stored verbatim, its high bits in unary.
"""

from __future__ import annotations

import numpy as np

from pawledger.llm.batches import CHUNK_ROWS, apply_in_chunks

MISSING = -1

# For each byte, the positions of its set bits, lowest first.
_SET_BIT_POSITIONS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    kind="stable",
)


def encode_elias_fano(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing values as a header (count, low-bit width), then the low and high parts."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    low = np.zeros(_count_low_words(count, low_bits), np.uint64)
    high = np.zeros(((max_value >> low_bits) + count + 2) // 64 * 64 + 64, bool)
    for start in range(0, count, CHUNK_ROWS):
        chunk = values[start : start + CHUNK_ROWS]
        index = np.arange(start, start + len(chunk))
        # Values with the same high bits form a bucket: a run of ones between two zeros.
        high[(chunk >> low_bits) + index + 1] = True
        if low_bits:
            low_values, (word_idx, shift) = (chunk & (1 << low_bits) - 1).astype(
                np.uint64
            ), _place(index, low_bits)
            np.add.at(low, word_idx, low_values << shift)
            np.add.at(low[1:], word_idx, low_values >> 64 - shift)
    header = np.array([count, low_bits], np.uint64)
    return np.concatenate(
        [header, low, np.packbits(high, bitorder="little").view("<u8")]
    )


class EliasFano:
    """Vectorized random access and successor search over an encoded sequence."""

    def __init__(self, encoded: np.ndarray) -> None:
        self.count = int(encoded[0])
        self.low_bits = int(encoded[1])
        self.low, high = np.split(
            encoded[2:], [_count_low_words(self.count, self.low_bits)]
        )
        self.ones = _BitSelectIndex(high)
        self.zeros = _BitSelectIndex(~high)
        self.buckets = 64 * len(high) - self.count - 1

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self._value(index, self.ones.select(index))

    def values(self) -> np.ndarray:
        """Decode all values in order, in a single scan."""
        bit_positions = np.flatnonzero(
            np.unpackbits(self.ones.words.view(np.uint8), bitorder="little").view(bool)
        )
        index = np.arange(self.count, dtype=np.int32)
        return apply_in_chunks(
            lambda idx, pos: self._value(idx.astype(np.int64), pos),
            index,
            bit_positions,
        )

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the first index of each value, or ``MISSING`` if absent, by binary search within its bucket."""
        return apply_in_chunks(self._find, values)

    def _find(self, values: np.ndarray) -> np.ndarray:
        result = np.full(len(values), MISSING)
        query_idx = np.flatnonzero(values >> self.low_bits < self.buckets)
        bucket = values[query_idx] >> self.low_bits
        target_low = values[query_idx] & (1 << self.low_bits) - 1
        start_bit, end_bit = self.zeros.select_with_next(bucket)
        start = start_bit - bucket
        end = end_bit - bucket - 1
        while len(active := np.flatnonzero(start < end)):
            query_idx = query_idx[active]
            target_low = target_low[active]
            start = start[active]
            end = end[active]
            mid = (start + end - 1) >> 1
            mid_low = self._low_part(mid)
            match_idx = np.flatnonzero(mid_low == target_low)
            is_below = mid_low < target_low
            result[query_idx[match_idx]] = mid[match_idx]
            start = np.where(is_below, mid + 1, start)
            end = np.where(is_below, end, mid)
        return result

    def _value(self, index: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``index``, given the positions of their set bits in the high part."""
        high = bit_positions - index - 1
        return high << self.low_bits | self._low_part(index) if self.low_bits else high

    def _low_part(self, index: np.ndarray) -> np.ndarray:
        word_idx, shift = _place(index, self.low_bits)
        return (
            (self.low[word_idx] >> shift | self.low[1:][word_idx] << 64 - shift)
            & (1 << self.low_bits) - 1
        ).view(np.int64)


class _BitSelectIndex:
    """Select index that finds set bits by rank, using the cumulative popcount before each word."""

    def __init__(self, words: np.ndarray) -> None:
        popcounts = np.bitwise_count(words)
        self.words = words
        self.before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self.before, ranks, side="right") - 1
        word = self.words[word_idx]
        rank = (ranks - self.before[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(word & (1 << width) - 1)
            in_upper_half = (rank >= lower_popcount).view(np.uint8)
            rank -= lower_popcount * in_upper_half
            word >>= width * in_upper_half
            bit_offset += width * in_upper_half
        return (
            64 * word_idx
            + bit_offset
            + _SET_BIT_POSITIONS.ravel()[(word.view(np.int64) & 255) * 8 + rank]
        )

    def select_with_next(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit positions for ``ranks`` and ``ranks + 1``, which are usually in the same word."""
        positions = self.select(ranks)
        upper_bits = self.words[positions >> 6] >> (positions & 63).view(np.uint64) >> 1
        next_positions = positions + np.bitwise_count(upper_bits ^ upper_bits - 1)
        cross_word_idx = np.flatnonzero(upper_bits == 0)
        next_positions[cross_word_idx] = self.select(ranks[cross_word_idx] + 1)
        return positions, next_positions


def _place(index: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the bit offset in that word at which each value's low part starts."""
    bit_positions = np.multiply(index, low_bits, dtype=np.int64)
    return bit_positions >> 6, (bit_positions & 63).view(np.uint64)


def _count_low_words(count: int, low_bits: int) -> int:
    return count * low_bits // 64 + 2
