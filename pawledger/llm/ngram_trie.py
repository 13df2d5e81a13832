"""A language model shard: Elias-Fano encoded trie levels, stored as flat files and memory-mapped by tasks.

The layout follows Pibiri and Venturini (2017). For a trigram u v w, the first level holds the context v, the
second its successors w, and the third the preceding words u, so one traversal finds the longest known history of w.
A word's id is its rank among the 63-bit hashes of the shard's words, so ids are dense.

Probabilities are smoothed with hierarchical Dirichlet priors (MacKay and Peto, 1995):

    P(w | v)    = (c(v w)   + m(v)    * P(w))     / (c(v)   + m(v))
    P(w | u, v) = (c(u v w) + m(u, v) * P(w | v)) / (c(u v) + m(u, v))

For an unseen bigram v w, the first reduces to ``P(w) * backoff(v)``, which comes from the unigram shards. The second
equals ``(P(w | v) + c(u v w) / m(u, v)) * backoff(u v)``. For each v w and u v w, a shard stores the lift: the factor
by which that n-gram raises ``P(w) * backoff(v)``. The backoff of u v is stored with that bigram, which the previous
token already looks up. Scoring a token therefore needs only one trigram shard, the one that holds its bigram v w.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from pawledger.llm.batches import (
    HASH_MULTIPLIER,
    apply_in_chunks,
    dense_rank_rows,
    run_lengths,
    run_starts,
    stable_argsort,
    sum_by_group,
)
from pawledger.llm.elias_fano import MISSING, EliasFano, encode_elias_fano

# Boundary token that marks both the start and the end of a text.
END_TOKEN = 0

# A trigram's context, successor and preceding word hashes, packed into one array element.
TRIGRAM_DTYPE = np.dtype("V24")

# The rate of new successors for a context seen c times decays as a power of c, as in Heaps' law.
PRIOR_SCALE = 10.0
PRIOR_POWER = 0.75


def word_backoff(counts: np.ndarray) -> np.ndarray:
    """Return backoff(v), the weight of the unigram distribution after context words with the given counts."""
    prior = _prior(counts)
    return prior / (counts + prior)


def pack_trigram_keys(
    preceding: np.ndarray, context: np.ndarray, successor: np.ndarray
) -> np.ndarray:
    """Pack word hashes into trigram keys of type ``TRIGRAM_DTYPE``."""
    return np.column_stack([context, successor, preceding]).ravel().view(TRIGRAM_DTYPE)


def unpack_trigram_keys(keys: np.ndarray) -> np.ndarray:
    """Unpack trigram keys into context, successor and preceding word hashes."""
    return keys.view(np.int64).reshape(-1, 3).T


def distinct_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word hashes in ascending order, and the index of each input hash among them."""
    # Use the system allocator, since Arrow's default pool cannot reuse memory freed by NumPy.
    pool = pa.system_memory_pool()
    encoded = pc.dictionary_encode(pa.array(words), memory_pool=pool)
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty(len(distinct), np.int32)
    ranks[order] = np.arange(len(distinct), dtype=np.int32)
    return (
        distinct[order],
        pc.take(pa.array(ranks), encoded.indices, memory_pool=pool).to_numpy(),
    )


def merged_trigrams(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated trigram keys, and the index of each input key among them.

    Keys are sorted by a truncated hash and then compared in full. A collision can leave a duplicate in the output,
    but never merges distinct trigrams.
    """
    context, successor, preceding = unpack_trigram_keys(keys).view(np.uint64)
    hashes = (
        (context * HASH_MULTIPLIER + successor) * HASH_MULTIPLIER + preceding
    ) * HASH_MULTIPLIER
    short_hashes = (hashes >> len(keys).bit_length() + 1).view(np.int64)
    unique_indices, inverse = dense_rank_rows(
        stable_argsort(short_hashes), context, successor, preceding
    )
    return keys.take(unique_indices), inverse


def build_trie_sections(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Build the arrays of a ``TrigramTrie`` from a shard's trigram keys and counts, summing counts of duplicates."""
    words, (context, successor, preceding), inverse = _sort_in_trie_order(keys)
    bigram_starts = run_starts(context * np.int64(len(words)) + successor)
    return [
        encode_elias_fano(words),
        *_encode_level(
            np.searchsorted(context[bigram_starts], np.arange(len(words))),
            successor[bigram_starts],
        ),
        *_encode_level(bigram_starts, preceding),
        encode_elias_fano(np.append(0, np.cumsum(sum_by_group(inverse, counts)))),
    ]


class TrigramTrie:
    """A trigram trie that is queried directly on the encoded arrays from ``build_trie_sections``."""

    def __init__(self, sections: Sequence[np.ndarray]) -> None:
        self.words = EliasFano(sections[0])
        self.running_counts = EliasFano(sections[5])
        self.successors = _TrieLevel(*sections[1:3])
        self.earlier_words = _TrieLevel(*sections[3:5])

    def weight_sections(
        self, counts: np.ndarray, probabilities: np.ndarray, total_tokens: int
    ) -> list[np.ndarray]:
        """Compute quantised n-gram lifts and backoffs from the corpus-wide counts and probabilities of ``words``."""
        (context, successor), (bigram_ids, preceding) = (
            self.successors.edges(),
            self.earlier_words.edges(),
        )
        trigram_counts = np.diff(self.running_counts.values())
        is_end = self.words.values() == END_TOKEN
        bigram_counts = np.bincount(bigram_ids, trigram_counts)

        def bigram_prior(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            """Return m(u, v) from the expected count under independence, as the true count is in another shard."""
            return _prior(counts[first] / max(total_tokens, 1) * counts[second])

        priors = _prior(counts)
        backoffs = word_backoff(counts)

        def bigram_lift(
            v: np.ndarray, w: np.ndarray, ngram_counts: np.ndarray
        ) -> np.ndarray:
            return 1 + ngram_counts / (priors[v] * probabilities[w])

        def inverse_backoff(
            v: np.ndarray, w: np.ndarray, ngram_counts: np.ndarray
        ) -> np.ndarray:
            return np.where(is_end[w], 1, 1 + ngram_counts / bigram_prior(v, w))

        def trigram_lift(
            u: np.ndarray, parent_ids: np.ndarray, ngram_counts: np.ndarray
        ) -> np.ndarray:
            v, w = context[parent_ids], successor[parent_ids]
            trigram_term = np.where(is_end[v], 0, ngram_counts / bigram_prior(u, v))
            return bigram_lift(v, w, bigram_counts[parent_ids]) + trigram_term / (
                probabilities[w] * backoffs[v]
            )

        return [
            *_quantise(apply_in_chunks(bigram_lift, context, successor, bigram_counts)),
            *_quantise(
                apply_in_chunks(inverse_backoff, context, successor, bigram_counts)
            ),
            *_quantise(
                apply_in_chunks(trigram_lift, preceding, bigram_ids, trigram_counts)
            ),
        ]

    def log_lifts(self, keys: np.ndarray, weights: Sequence[np.ndarray]) -> np.ndarray:
        """Return each trigram's contribution to a text's log10 probability, excluding the unigram terms."""
        words, (context, successor, preceding), inverse = _sort_in_trie_order(keys)
        word_ids = self.words.find(words)
        bigram_starts = run_starts(context * np.int64(len(words)) + successor)
        bigram_ids = apply_in_chunks(
            self.successors.child,
            word_ids[context[bigram_starts]],
            word_ids[successor[bigram_starts]],
        )

        found = np.flatnonzero(bigram_ids != MISSING)
        lift = np.zeros(len(bigram_ids))
        backoff = np.zeros(len(bigram_ids))
        lift[found], backoff[found] = _dequantise_log(
            *weights[0:2], bigram_ids[found]
        ), -_dequantise_log(*weights[2:4], bigram_ids[found])

        repeats = run_lengths(bigram_starts, len(preceding))
        trigram_ids = apply_in_chunks(
            self.earlier_words.child,
            np.repeat(bigram_ids, repeats),
            word_ids[preceding],
        )
        lift = np.repeat(lift, repeats)
        found = np.flatnonzero(trigram_ids != MISSING)
        lift[found] = _dequantise_log(*weights[4:6], trigram_ids[found])
        return (lift + np.repeat(backoff, repeats))[inverse]


def build_unigram_sections(words: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Encode a shard's unigram level: distinct word hashes in ascending order, and their cumulative counts."""
    return [
        encode_elias_fano(words),
        encode_elias_fano(np.append(0, np.cumsum(counts))),
    ]


def lookup_word_counts(sections: Sequence[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Look up each word's exact training count in the arrays from ``build_unigram_sections``."""
    index = EliasFano(sections[0]).find(words)
    cumulative_counts = EliasFano(sections[1])
    return cumulative_counts[index + 1] - cumulative_counts[np.maximum(index, 0)]


def write_sections(location: str, sections: Sequence[np.ndarray]) -> None:
    """Write arrays to a single file of 64-bit words. The file is published atomically, so task retries are safe."""
    padded = [
        np.append(array.view(np.uint8), np.zeros(-array.nbytes % 8, np.uint8))
        for array in sections
    ]
    header = np.array([len(padded), *(len(array) // 8 for array in padded)], np.uint64)
    file_system, path = _resolve_file_system(location)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path) as stream:
        for array in (header, *padded):
            stream.write(array)
    file_system.move(temp_path, path)


def load_sections(location: str) -> list[np.ndarray]:
    """Load a file's arrays as 64-bit words. Local or mounted files are memory-mapped; others are read into memory."""
    file_system, path = _resolve_file_system(location)
    with file_system.open_input_file(path) as file:
        words = np.frombuffer(file.read_buffer(), np.uint64)
    sizes, body = np.split(words[1:], [int(words[0])])
    return np.split(body, np.cumsum(sizes[:-1], dtype=np.int64))


class _TrieLevel:
    """One trie level, holding the children of every node in the parent level. Pointers delimit each node's children.

    Each label is offset by the last value of the previous range, so the stored labels form one increasing sequence.
    """

    def __init__(self, pointers: np.ndarray, labels: np.ndarray) -> None:
        self.pointers = EliasFano(pointers)
        self.labels = EliasFano(labels)

    def child(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        valid_indices = np.flatnonzero((parents != MISSING) & (labels != MISSING))
        starts = run_starts(parents[valid_indices])
        run_parents = parents[valid_indices[starts]]
        repeats = run_lengths(starts, len(valid_indices))
        base = np.repeat(self.labels[self.pointers[run_parents]], repeats)
        positions = self.labels.find(base + labels[valid_indices] + 1)
        is_child = (positions != MISSING) & (
            positions <= np.repeat(self.pointers[run_parents + 1], repeats)
        )
        children = np.full(len(parents), MISSING)
        children[valid_indices[is_child]] = positions[is_child] - 1
        return children

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent and label of every child, in storage order."""
        pointers = self.pointers.values()
        cumulative_labels = self.labels.values()
        parents = np.repeat(np.arange(len(pointers) - 1), np.diff(pointers))
        return parents, cumulative_labels[1:] - cumulative_labels[pointers[parents]] - 1


def _encode_level(
    starts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pointers = np.append(starts, len(labels))
    first_children = starts[starts < len(labels)]
    deltas = np.diff(labels, prepend=0)
    deltas[first_children] = labels[first_children] + 1
    return encode_elias_fano(pointers), encode_elias_fano(
        np.append(0, np.cumsum(deltas))
    )


def _sort_in_trie_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, the sorted distinct trigrams as word indices, and each key's trigram index."""
    words, word_ids = distinct_words(keys.view(np.int64))
    trigrams = word_ids.reshape(-1, 3)
    context, successor, preceding = trigrams.T
    bigram_keys = context * np.int64(len(words)) + successor
    preceding_order = stable_argsort(preceding)
    unique_indices, inverse = dense_rank_rows(
        preceding_order[stable_argsort(bigram_keys[preceding_order])],
        bigram_keys,
        preceding,
    )
    return words, trigrams.take(unique_indices, axis=0).T, inverse


def _prior(counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * (1 + counts) ** PRIOR_POWER


def _quantise(factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise factors >= 1 to a step size and 8-bit codes. The sqrt(log10) scale gives the best precision near 1."""
    sqrt_logs = apply_in_chunks(lambda chunk: np.sqrt(np.log10(chunk)), factors)
    step = sqrt_logs.max(initial=1.0) / 255
    return np.array([step]), apply_in_chunks(
        lambda chunk: np.rint(chunk / step).astype(np.uint8), sqrt_logs
    )


def _dequantise_log(
    step: np.ndarray, codes: np.ndarray, index: np.ndarray
) -> np.ndarray:
    return (codes.view(np.uint8)[index] * step.view(np.float64)) ** 2


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return (
        fs.LocalFileSystem(use_mmap=True)
        if file_system.type_name == "local"
        else file_system
    ), path
