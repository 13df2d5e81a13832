"""NumPy helpers for processing Arrow batches of text inside tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take tens of bytes per byte of text, so this bounds task memory. A single text is never split.
SLICE_BYTES = 2 << 20

# Intermediate arrays of this length fit in the CPU cache, and their memory is reused.
CHUNK_ROWS = 1 << 14

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in their ``text`` column."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total weight exceeds ``limit`` by at most their last item."""
    boundaries = run_starts(offsets_from_counts(weights) // limit).tolist()
    return [slice(start, end) for start, end in pairwise([*boundaries, len(weights)])]


def apply_in_chunks(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply a vectorized element-wise function to the columns, ``CHUNK_ROWS`` rows at a time."""
    first_chunk = func(*(column[:CHUNK_ROWS] for column in columns))
    result = np.empty(len(columns[0]), first_chunk.dtype)
    result[:CHUNK_ROWS] = first_chunk
    for start in range(CHUNK_ROWS, len(result), CHUNK_ROWS):
        result[start : start + CHUNK_ROWS] = func(
            *(column[start : start + CHUNK_ROWS] for column in columns)
        )
    return result


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(counts, dtype=np.int64) - counts


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - offsets_from_counts(counts)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts`` in a sequence of ``total`` items."""
    return np.diff(starts, append=total)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, using a much faster plain sort if value and index pack into an int64."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    packed = np.left_shift(values, index_bits, dtype=np.int64)
    packed |= np.arange(len(values))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def dense_rank_rows(
    order: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank rows in the given sort order. Return the first row index of each rank and the rank of each row."""
    is_first = np.zeros(len(order), bool)
    is_first[:1] = True
    for column in columns:
        sorted_column = column[order]
        is_first[1:] |= sorted_column[1:] != sorted_column[:-1]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), ranks


def sum_by_group(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of the counts in each group. Group IDs are zero-based."""
    sums = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    for start in range(0, len(group_ids), CHUNK_ROWS):
        np.add.at(
            sums,
            group_ids[start : start + CHUNK_ROWS],
            counts[start : start + CHUNK_ROWS].astype(np.int64),
        )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of ``data`` between consecutive offsets as an Arrow binary array, without copying."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text."""
    space = pa.scalar(" ", texts.type)
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(space, texts.fill_null(""), space, space)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    byte_masks = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

    def hash_blocks(
        block_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = uint64_view[block_starts] & byte_masks[np.minimum(remaining_bytes, 8)]
        return mix64(blocks + remaining_bytes.astype(np.uint64) * HASH_MULTIPLIER)

    hashes = apply_in_chunks(hash_blocks, starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    run_ids, block_idx = expand_runs((lengths[long_words] - 1) // 8)
    word_idx = long_words[run_ids]
    block_offsets = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash for each window of ``hashes``. The cost is independent of window width."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (HASH_MULTIPLIER, pow(HASH_MULTIPLIER, -1, 2**64))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
