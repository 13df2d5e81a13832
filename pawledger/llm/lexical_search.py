"""Ranked lexical search without an inverted index of the documents.

The terms of all query items are compiled into one broadcast Aho-Corasick automaton (Aho and Corasick, 1975). Each
term is padded with spaces and every separator in a text is normalized to a space, so only whole terms match. A first
scan computes each term's document frequency. A second scan scores the documents with BM25, and each task emits only
its top-k documents per item. Document texts and posting lists are never shuffled.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain
from typing import Iterator, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger import storage
from pawledger.llm.batches import (
    expand_runs,
    offsets_from_counts,
    split_by_weight,
    slice_text_batches,
    get_utf8_buffers,
)
from pawledger.llm.text import text_or_empty

SPACE_BYTE = 0x20
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
).lower()

# Items are processed in blocks of this many bytes to bound the broadcast size. An item is never split across blocks.
ITEM_BYTES_PER_BLOCK = 2 << 20
ITEMS_PER_BLOCK = 10_000
SCORES_AT_ONCE = 1 << 20

HITS_SCHEMA = "item_id long, doc_id long, score long"
ANY_TERM = -1
SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores do not depend on summation order.

    Attributes:
        k1_tenths: Term frequency saturation parameter k1, in tenths. Higher values saturate more slowly.
        b_percent: Document length normalization parameter b, in percent. Higher values penalize length more.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: int, documents: int) -> int:
        """Return the inverse document frequency, in thousandths, of a term found in ``doc_freq`` documents."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def length_factor(self, doc_length: int, documents: int, terms: int) -> int:
        """Return the length normalization factor: 100 for an average-length document, and more for a longer one."""
        return 100 - self.b_percent + self.b_percent * doc_length * documents // terms

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths, by which the term weights are multiplied."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


class TermCounts(NamedTuple):
    """Scan result: the text ``lengths`` in terms, and the ``occurrences`` of each matched (``text``, ``term``) pair."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray


def ranked_search(
    docs: DataFrame, items: DataFrame, top: int = 50, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` has an integer ``item_id`` and a query ``text``, whose terms are deduplicated. Rows with the same item
    id, including null, are merged into one item with the union of their terms. Ties are broken by ascending
    ``doc_id``, nulls last.

    A null or empty text has no terms: such an item has no hits, and such a document is excluded from the results and
    the corpus statistics. Texts are never truncated. Each row of ``docs`` is a separate document, so duplicate rows
    can occupy several ranks. Other columns are ignored. Returns no rows if either input is empty.
    """
    if top < 1:
        raise ValueError("A search must ask for at least one document.")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    folders = [
        _search_block(texts, block, top, scoring) for block in _iter_item_blocks(items)
    ]
    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return (
        storage.read_parquet_folders(spark, folders, StructType.fromDDL(HITS_SCHEMA))
        .select(
            "item_id", F.row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .filter(F.col("rank") <= top)
    )


def build_term_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes that matches whole terms and reports their index in ``terms``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_index, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", term_index)
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, texts: pa.Array) -> TermCounts:
    """Count the term matches in each text with a single automaton pass. Results are sorted by text index."""
    space = pa.scalar(" ", texts.type)
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(space, texts, space, pa.scalar("", texts.type))
    )
    normalized = data.tobytes().translate(NORMALIZATION_TABLE)
    is_term_byte = np.frombuffer(normalized, np.uint8) != SPACE_BYTE
    lengths = np.diff(
        np.searchsorted(np.flatnonzero(is_term_byte[1:] > is_term_byte[:-1]), offsets)
    )

    match_ends, term_indices = (
        np.fromiter(
            chain.from_iterable(automaton.iter(normalized.decode("latin-1"))), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    text_indices, _ = expand_runs(np.diff(np.searchsorted(match_ends, offsets)))
    pair_keys, term_freqs = np.unique(
        text_indices * len(automaton) + term_indices, return_counts=True
    )
    return TermCounts(lengths, *np.divmod(pair_keys, len(automaton)), term_freqs)


def _iter_item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Yield the items in size-bounded blocks, skipping items without terms."""
    merged_items_df = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.collect_set(text_or_empty()), " ").alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    block, block_bytes = [], 0
    for item in merged_items_df.repartition(
        total_bytes // ITEM_BYTES_PER_BLOCK + 1
    ).toLocalIterator():
        terms = set(item.text.encode().translate(NORMALIZATION_TABLE).split())
        item_bytes = sum(map(len, terms))
        if block and (
            block_bytes + item_bytes > ITEM_BYTES_PER_BLOCK
            or len(block) == ITEMS_PER_BLOCK
        ):
            yield block
            block, block_bytes = [], 0
        if terms:
            block.append(Row(item_id=item.item_id, terms=terms))
            block_bytes += item_bytes
    if block:
        yield block


def _search_block(texts: DataFrame, block: list[Row], top: int, scoring: Bm25) -> str:
    """Write each task's top-k documents for a block of items to a scratch folder, and return its path."""
    items_by_term = defaultdict(list)
    for item_index, item in enumerate(block):
        for term in item.terms:
            items_by_term[term].append(item_index)
    sc = texts.sparkSession.sparkContext
    automaton_bc = sc.broadcast(build_term_automaton(list(items_by_term)))
    num_docs, total_terms, doc_freqs = _compute_corpus_statistics(texts, automaton_bc)
    query_index_bc = sc.broadcast(
        (
            np.array(
                [
                    scoring.weight(doc_freqs.get(term, 0), num_docs)
                    for term in range(len(items_by_term))
                ],
                np.int64,
            ),
            np.array([len(item_indices) for item_indices in items_by_term.values()]),
            np.fromiter(chain.from_iterable(items_by_term.values()), np.int64),
            pa.array([item.item_id for item in block], pa.int64()),
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, item_counts, item_postings, item_ids = query_index_bc.value
        top_k = _TopKAccumulator(len(item_ids), top)
        for batch in slice_text_batches(batches):
            matches = count_terms(automaton_bc.value, batch["text"])
            length_factors = np.array(
                [
                    scoring.length_factor(n, num_docs, max(total_terms, 1))
                    for n in matches.lengths.tolist()
                ]
            )
            term_scores = weights[matches.term] * scoring.saturation(
                matches.occurrences, length_factors[matches.text]
            )
            for text_slice, scores in _iter_item_scores(
                matches, term_scores, item_counts, item_postings, len(item_ids)
            ):
                top_k.admit(batch["doc_id"][text_slice], scores)
        yield top_k.as_batch(item_ids)

    folder = storage.new_scratch_path(texts.sparkSession, "hits")
    texts.mapInArrow(search_partition, HITS_SCHEMA).write.parquet(folder)
    automaton_bc.destroy()
    query_index_bc.destroy()
    return folder


def _compute_corpus_statistics(
    texts: DataFrame, automaton_bc: Broadcast
) -> tuple[int, int, dict[int, int]]:
    """Return the number of documents with terms, their total term count, and the query terms' document frequencies."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(automaton_bc.value), np.int64)
        num_docs = 0
        total_terms = 0
        for batch in slice_text_batches(batches):
            matches = count_terms(automaton_bc.value, batch["text"])
            doc_freqs += np.bincount(matches.term, minlength=len(doc_freqs))
            num_docs += np.count_nonzero(matches.lengths)
            total_terms += matches.lengths.sum()
        matched_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {
                "term": matched_terms,
                "documents": doc_freqs[matched_terms],
                "terms": np.zeros_like(matched_terms),
            }
        )
        yield pa.record_batch(
            {"term": [ANY_TERM], "documents": [num_docs], "terms": [total_terms]}
        )

    partition_stats_df = texts.select("text").mapInArrow(
        compute_partition_stats, "term long, documents long, terms long"
    )
    totals = {
        term: counts
        for term, *counts in partition_stats_df.groupBy("term")
        .sum("documents", "terms")
        .collect()
    }
    num_docs, total_terms = totals.pop(ANY_TERM, (0, 0))
    return (
        num_docs,
        total_terms,
        {term: doc_freq for term, (doc_freq, _) in totals.items()},
    )


def _iter_item_scores(
    found: TermCounts,
    term_scores: np.ndarray,
    item_counts: np.ndarray,
    item_postings: np.ndarray,
    num_items: int,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Add each term's score to the items containing it. Yields slices of texts with their text-by-item score matrix."""
    fan_out = item_counts[found.term]
    posting_offsets = offsets_from_counts(item_counts)[found.term]
    cost_per_text = num_items + np.bincount(
        found.text, fan_out, len(found.lengths)
    ).astype(np.int64)
    for text_slice in split_by_weight(cost_per_text, SCORES_AT_ONCE):
        match_slice = slice(
            *np.searchsorted(found.text, [text_slice.start, text_slice.stop])
        )
        match_indices, positions = expand_runs(fan_out[match_slice])
        flat_indices = ((found.text[match_slice] - text_slice.start) * num_items)[
            match_indices
        ] + item_postings[posting_offsets[match_slice][match_indices] + positions]
        scores = np.zeros((text_slice.stop - text_slice.start) * num_items, np.int64)
        np.add.at(scores, flat_indices, term_scores[match_slice][match_indices])
        yield text_slice, scores.reshape(-1, num_items)


class _TopKAccumulator:
    """Tracks one task's top-k documents for each item, and the minimum score a new candidate needs."""

    def __init__(self, num_items: int, top: int) -> None:
        self.top = top
        self.to_reach = np.ones(num_items, np.int64)
        self.hits = np.empty((4, 0), np.int64)

    def admit(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        text_indices, item_indices = np.nonzero(scores >= self.to_reach)
        ids = doc_ids.fill_null(SENTINEL_ID).to_numpy()
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        hits = np.hstack(
            [
                self.hits,
                np.stack(
                    [
                        is_null_id[text_indices],
                        ids[text_indices],
                        -scores[text_indices, item_indices],
                        item_indices,
                    ]
                ),
            ]
        )
        hits = hits[:, np.lexsort(hits)]
        item_indices, ranks = expand_runs(np.bincount(hits[3]))
        is_kth = ranks == self.top - 1
        self.to_reach[item_indices[is_kth]] = -hits[2, is_kth]
        self.hits = hits[:, ranks < self.top]

    def as_batch(self, item_ids: pa.Array) -> pa.RecordBatch:
        is_null_id, doc_ids, negated_scores, item_indices = np.ascontiguousarray(
            self.hits
        )
        return pa.record_batch(
            {
                "item_id": item_ids.take(item_indices),
                "doc_id": pa.array(doc_ids, mask=is_null_id == 1),
                "score": -negated_scores,
            }
        )
