"""Train and score with a distributed trigram language model that is too large for a single machine.

The model stores every word and n-gram of the training corpus, and the number of shards scales with the corpus size.
Training shuffles counts to their shards, and scoring shuffles each token to its shard for lookup. Words are
identified by 63-bit hashes, both alone and within n-grams. Accidental collisions are very unlikely, but colliding
words can be crafted. No process ever holds the whole vocabulary. The counts of a bounded number of common words are
copied to a small lookup table, which tasks read directly instead of querying the word shards.

A text is tokenized into its ASCII-lowercased words, followed by one end token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pawledger import storage
from pawledger.llm import ngram_trie
from pawledger.llm.batches import (
    SLICE_BYTES,
    apply_in_chunks,
    offsets_from_counts,
    run_starts,
    split_by_weight,
    mix64,
    sum_by_group,
    slice_text_batches,
    hash_words,
)
from pawledger.llm.elias_fano import MISSING
from pawledger.llm.ngram_trie import (
    END_TOKEN,
    TRIGRAM_DTYPE,
    TrigramTrie,
    load_sections,
    write_sections,
)
from pawledger.llm.sharding import Sharding, iter_chunks, row_key, unpack_field
from pawledger.llm.text import text_or_empty
from pawledger.operators.groups import stack
from pawledger.operators.skew import hot_key_join

SMOOTHING_ALPHA = 0.5
METADATA_FILE = "model.json"
COMMON_WORDS_FILE = "common-words"
SHARDS_PER_FOLDER = 4096

# A corpus has far fewer distinct words than n-grams.
TRIGRAM_SHARDS_PER_WORD_SHARD = 8

# Caps the common-word table at 4 MB, regardless of corpus size. Does not affect scores.
MAX_COMMON_WORDS = 250_000

# Trigram keys are three times as wide as word keys, so they are shuffled in passes, each freeing its shuffle files.
TRIGRAM_PASSES = 2

# Minimum number of counts a shard buffers before merging them into its running totals.
COUNTS_PER_MERGE = 2_000_000

# Looks up keys, which may contain duplicates, in a loaded shard and returns the results by column name.
_LookupFn = Callable[[np.ndarray], dict[str, np.ndarray]]

# Batches of tokens, paired with the row key of each token.
_TokenBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NgramModel:
    """Metadata of a trained model: its location, total and distinct token counts, and sharding."""

    folder: str
    tokens: int
    distinct_tokens: int
    words: Sharding
    trigrams: Sharding
    common_words: int = 0

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given training counts."""
        return (counts + SMOOTHING_ALPHA) / (
            self.tokens + SMOOTHING_ALPHA * (self.distinct_tokens + 1)
        )


def train_model(docs: DataFrame, folder: str, min_shards: int = 48) -> NgramModel:
    """Count all words, bigrams and trigrams, and write the model to a new folder on storage shared by the executors.

    Counts are pre-aggregated before the shuffle, and a frequent word's n-grams are spread across all shards. A null
    text is treated as empty and contributes its end token. Duplicate rows are each counted. Empty input produces a
    model with an empty vocabulary.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    if storage.find(spark, f"{folder}/*"):
        raise FileExistsError(
            f"{folder} is not empty; a model is never written over other files."
        )
    storage.claim_output_folder(spark, folder)
    folder = storage.qualify_path(spark, folder)
    trigram_sharding = Sharding.for_texts(texts, min_shards)
    word_sharding = Sharding(
        math.ceil(trigram_sharding.shards / TRIGRAM_SHARDS_PER_WORD_SHARD)
    )

    word_stats_df = _build_unigram_shards(texts, word_sharding, folder)
    total_tokens, distinct_tokens = word_stats_df.agg(
        F.sum("load"), F.sum("words")
    ).first()
    trigram_stats_df = _build_trigram_shards(texts, trigram_sharding, folder)
    model = NgramModel(
        folder,
        total_tokens,
        distinct_tokens,
        word_sharding.salted(word_stats_df, trigram_sharding.shards),
        trigram_sharding.salted(trigram_stats_df, trigram_sharding.shards),
        _write_common_words(word_stats_df, folder),
    )
    _write_trigram_weights(spark, model)
    storage.leave_marker(spark, f"{folder}/{METADATA_FILE}", json.dumps(asdict(model)))
    return model


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by a completed ``train_model`` run."""
    metadata = json.loads(spark.read.text(f"{folder}/{METADATA_FILE}").first()[0])
    shardings = (
        Sharding(metadata[name]["shards"], tuple(map(tuple, metadata[name]["hot"])))
        for name in ("words", "trigrams")
    )
    totals = (metadata["tokens"], metadata["distinct_tokens"])
    return NgramModel(
        storage.qualify_path(spark, folder),
        *totals,
        *shardings,
        metadata.get("common_words", 0),
    )


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the whole text for each input row.

    ``unigram_score`` uses add-0.5 smoothing over the vocabulary plus one unknown token. ``score`` uses the full
    trigram model. Shards that were hot in training are salted across several tasks.

    A null or empty text consists of just its end token. Rows may be duplicated or have a null id; each is scored on
    its own text. Other columns are ignored. Empty input returns no rows.
    """
    keyed_df = docs.select("doc_id", row_key(docs), text_or_empty().alias("text"))
    lift_sums_df = _compute_lift_sums(keyed_df.drop("doc_id"), model)
    # Materialize after the large shuffles to avoid adding to their peak disk usage.
    rows_df = storage.materialize(
        _with_common_word_sums(keyed_df, model), "common-sums"
    )
    unigram_sums_df = storage.checkpoint_and_clean_shuffle(
        _unigram_sums(rows_df.select("row_key", "rare_tokens"), model)
    )
    sums_df = unigram_sums_df.join(lift_sums_df, "row_key")

    # Duplicate rows share a key, so divide their sums by the number of copies, which equals the end token count.
    rows_df = hot_key_join(
        rows_df.drop("rare_tokens"),
        sums_df,
        ["row_key"],
        sizes=unigram_sums_df.select("row_key", "texts"),
    )
    score = F.expr(
        "common_unigram + common_backoff + (unigram + backoff + lift) / texts"
    )
    return rows_df.select(
        "doc_id",
        F.expr("common_tokens + tokens div texts").alias("n_tokens"),
        F.expr("common_tokens + known div texts").alias("n_known"),
        F.expr("common_unigram + unigram / texts").alias("unigram_score"),
        F.least(score, F.lit(0.0)).alias("score"),
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts as 63-bit hashes, and the token count of each text."""
    hashes, counts = hash_words(pc.ascii_lower(texts))
    return (
        np.insert((hashes >> 1).view(np.int64), np.cumsum(counts), END_TOKEN),
        counts + 1,
    )


def _build_trigram_keys(tokens: np.ndarray) -> np.ndarray:
    """Return the key of the trigram ending at each token. A text's end token is also the next text's start token."""
    context = np.roll(tokens, 1)
    return ngram_trie.pack_trigram_keys(
        np.where(context == END_TOKEN, END_TOKEN, np.roll(context, 1)), context, tokens
    )


def _hash_trailing_bigrams(trigrams: np.ndarray) -> np.ndarray:
    context, successor, _ = ngram_trie.unpack_trigram_keys(trigrams)
    return apply_in_chunks(
        lambda first, second: mix64(mix64(first).view(np.int64) ^ second),
        context,
        successor,
    )


class _ShardingStrategy(NamedTuple):
    """Defines how tokens map to keys, how keys are hashed to shards, and how keys are deduplicated."""

    key_type: np.dtype
    count_type: type
    keys_of: Callable[[np.ndarray], np.ndarray]
    hashes_of: Callable[[np.ndarray], np.ndarray]
    merged: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


_WORD_SHARDING = _ShardingStrategy(
    np.dtype(np.int64),
    np.int64,
    lambda tokens: tokens,
    lambda words: words,
    ngram_trie.distinct_words,
)

# Shuffled trigram counts cover a single text slice, so they fit in 32 bits. Their totals use 64 bits.
_TRIGRAM_SHARDING = _ShardingStrategy(
    TRIGRAM_DTYPE,
    np.uint32,
    _build_trigram_keys,
    _hash_trailing_bigrams,
    ngram_trie.merged_trigrams,
)


def _build_unigram_shards(
    texts: DataFrame, sharding: Sharding, folder: str
) -> DataFrame:
    """Write the word shards and return each shard's total and distinct token counts and common-word candidates.

    The end token is excluded from the common words, so that every text sends at least one token to the shards.
    """
    candidates_per_shard = math.ceil(MAX_COMMON_WORDS / sharding.shards)

    def build_shard(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words, counts = _sum_counts_by_key(
            _WORD_SHARDING, *_merge_count_batches(batches, _WORD_SHARDING)
        )
        write_sections(
            _shard_path(folder, "words", group_key[0].as_py()),
            ngram_trie.build_unigram_sections(words, counts),
        )
        top_indices = np.argsort(-counts, kind="stable")[:candidates_per_shard]
        top_indices = top_indices[words[top_indices] != END_TOKEN]
        totals = {
            "shard": [group_key[0]],
            "load": [int(counts.sum())],
            "words": [len(words)],
        }
        yield pa.record_batch(
            {
                **totals,
                "common_word": [words[top_indices]],
                "common_count": [counts[top_indices]],
            }
        )

    grouped_counts = _count_keys_by_shard(
        texts, sharding, _WORD_SHARDING, range(sharding.shards)
    )
    schema = "shard long, load long, words long, common_word array<long>, common_count array<long>"
    return storage.checkpoint_and_clean_shuffle(
        grouped_counts.applyInArrow(build_shard, schema)
    )


def _write_common_words(word_stats_df: DataFrame, folder: str) -> int:
    """Write the common words and their counts, if there are any, and return the number of words written."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            words, counts = (
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            )
            write_sections(f"{folder}/{COMMON_WORDS_FILE}", [words, counts])
            yield pa.record_batch({"words": [len(words)]})

    candidates_df = word_stats_df.select(
        F.inline(F.arrays_zip("common_word", "common_count"))
    )
    common_words_df = (
        candidates_df.orderBy(F.desc("common_count"), "common_word")
        .limit(MAX_COMMON_WORDS)
        .coalesce(1)
    )
    return sum(
        row.words
        for row in common_words_df.mapInArrow(write_partition, "words long").collect()
    )


def _load_common_word_lookup(model: NgramModel) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps common words to their training counts and all other tokens to 0."""
    if not model.common_words:
        return np.zeros_like
    words, counts = (
        section.view(np.int64)
        for section in load_sections(f"{model.folder}/{COMMON_WORDS_FILE}")
    )

    def lookup_common_counts(tokens: np.ndarray) -> np.ndarray:
        nullable_indices = pc.index_in(
            tokens, pa.array(words), memory_pool=pa.system_memory_pool()
        )
        indices = nullable_indices.fill_null(MISSING).to_numpy()
        return np.where(indices == MISSING, 0, counts[indices])

    return lookup_common_counts


def _build_trigram_shards(
    texts: DataFrame, sharding: Sharding, folder: str
) -> DataFrame:
    def build_shard(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_count_batches(batches, _TRIGRAM_SHARDING)
        write_sections(
            _shard_path(folder, "trigrams", group_key[0].as_py()),
            ngram_trie.build_trie_sections(keys, counts),
        )
        yield pa.record_batch({"shard": [group_key[0]], "load": [int(counts.sum())]})

    def run_pass(pass_index: int) -> DataFrame:
        shard_ids = range(
            sharding.shards * pass_index // TRIGRAM_PASSES,
            sharding.shards * (pass_index + 1) // TRIGRAM_PASSES,
        )
        grouped_counts = _count_keys_by_shard(
            texts, sharding, _TRIGRAM_SHARDING, shard_ids
        )
        return grouped_counts.applyInArrow(build_shard, "shard long, load long")

    return _run_in_passes(run_pass)


def _write_trigram_weights(spark: SparkSession, model: NgramModel) -> None:
    """Look up each trigram shard's rare-word counts in the word shards, then compute and write its weights."""
    word_sharding = Sharding(model.words.shards)
    trigram_sharding = Sharding(model.trigrams.shards)

    def build_requests(
        group_key: tuple, _: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = _load_trie(model, group_key[0].as_py()).words.values()
        rare_words = words[_load_common_word_lookup(model)(words) == 0]
        yield word_sharding.parcels(
            rare_words,
            key=rare_words,
            asker=np.full(len(rare_words), group_key[0].as_py()),
        )

    def lookup_counts(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sections = load_sections(
            _shard_path(model.folder, "words", group_key[0].as_py())
        )
        for chunk in iter_chunks(batches):
            words = unpack_field(chunk, "key", np.int64)
            source_shards = unpack_field(chunk, "asker", np.int64)
            yield trigram_sharding.parcels(
                source_shards,
                key=words,
                count=ngram_trie.lookup_word_counts(sections, words),
            )

    def write_weights(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trie = _load_trie(model, group_key[0].as_py())
        counts = _load_common_word_lookup(model)(trie.words.values())
        # The merged responses and the trie's words are both sorted by hash, so they align by position.
        counts[counts == 0] = _sum_counts_by_key(
            _WORD_SHARDING, *_merge_count_batches(batches, _WORD_SHARDING)
        )[1]
        weights = trie.weight_sections(counts, model.unigram(counts), model.tokens)
        write_sections(
            _shard_path(model.folder, "weights", group_key[0].as_py()), weights
        )
        yield pa.record_batch({"shard": [group_key[0]]})

    requests_df = (
        spark.range(trigram_sharding.shards)
        .groupBy("id")
        .applyInArrow(build_requests, word_sharding.schema("key", "asker"))
    )
    grouped_requests = word_sharding.grouped(
        word_sharding.delivered(requests_df), "shard"
    )
    responses_df = grouped_requests.applyInArrow(
        lookup_counts, trigram_sharding.schema("key", "count")
    )
    grouped_responses = _group_by_all_shards(
        responses_df, trigram_sharding, range(trigram_sharding.shards)
    )
    storage.checkpoint_and_clean_shuffle(
        grouped_responses.applyInArrow(write_weights, "shard long")
    )


def _shard_path(folder: str, kind: str, shard: int) -> str:
    return f"{folder}/{kind}/{shard // SHARDS_PER_FOLDER}/{shard}"


def _load_trie(model: NgramModel, shard: int) -> TrigramTrie:
    return TrigramTrie(load_sections(_shard_path(model.folder, "trigrams", shard)))


def _run_in_passes(run_pass: Callable[[int], DataFrame]) -> DataFrame:
    return stack(
        *(
            storage.checkpoint_and_clean_shuffle(run_pass(pass_index))
            for pass_index in range(TRIGRAM_PASSES)
        )
    )


def _count_keys_by_shard(
    texts: DataFrame, sharding: Sharding, strategy: _ShardingStrategy, shard_ids: range
) -> GroupedData:
    """Count the keys that belong to the given shards, and return the packed partial counts grouped by shard."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            keys = strategy.keys_of(tokenize(batch["text"])[0])
            shard = strategy.hashes_of(keys) % sharding.shards
            keys, inverse = strategy.merged(
                keys.compress((shard_ids.start <= shard) & (shard < shard_ids.stop))
            )
            counts = np.bincount(inverse).astype(strategy.count_type)
            yield sharding.parcels(strategy.hashes_of(keys), key=keys, count=counts)

    return _group_by_all_shards(
        texts.mapInArrow(count_keys, sharding.schema("key", "count")),
        sharding,
        shard_ids,
    )


def _group_by_all_shards(
    counts_df: DataFrame, sharding: Sharding, shard_ids: range
) -> GroupedData:
    """Group packed counts by shard, adding an empty placeholder row per shard so that every shard file is written."""
    placeholders_df = counts_df.sparkSession.range(
        shard_ids.start, shard_ids.stop
    ).select("id", F.lit(0), F.lit(b""), F.lit(b""))
    return sharding.grouped(
        sharding.delivered(counts_df).union(placeholders_df), "shard"
    )


def _merge_count_batches(
    batches: Iterator[pa.RecordBatch], strategy: _ShardingStrategy
) -> tuple[np.ndarray, np.ndarray]:
    """Partially aggregate a shard's keys and counts, so duplicates may remain. Memory scales with distinct keys only."""
    parts = [(np.empty(0, strategy.key_type), np.empty(0, strategy.count_type))]
    for chunk in iter_chunks(batches):
        merged_size, *pending_sizes = (len(keys) for keys, _ in parts)
        if sum(pending_sizes) >= max(merged_size, COUNTS_PER_MERGE):
            parts = [_sum_counts_by_key(strategy, *map(np.concatenate, zip(*parts)))]
        parts.append(
            (
                unpack_field(chunk, "key", strategy.key_type),
                unpack_field(chunk, "count", strategy.count_type),
            )
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _sum_counts_by_key(
    strategy: _ShardingStrategy, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = strategy.merged(keys)
    return keys, sum_by_group(inverse, counts)


def _with_common_word_sums(keyed_df: DataFrame, model: NgramModel) -> DataFrame:
    """Replace each row's text with its common-word count and score sums and its ``rare_tokens``, without a shuffle."""

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_common_counts = _load_common_word_lookup(model)
        for batch in slice_text_batches(batches):
            tokens, lengths = tokenize(batch["text"])
            counts, starts = lookup_common_counts(tokens), offsets_from_counts(lengths)
            terms = {
                "common_tokens": 1,
                "common_unigram": np.log10(model.unigram(counts)),
                "common_backoff": np.log10(ngram_trie.word_backoff(counts)),
            }
            sums = {
                name: np.add.reduceat(np.where(counts > 0, term, 0), starts)
                for name, term in terms.items()
            }
            offsets = np.append(0, np.cumsum(lengths - sums["common_tokens"]))
            rare_tokens = pa.ListArray.from_arrays(offsets, tokens[counts == 0])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    **sums,
                    "rare_tokens": rare_tokens,
                }
            )

    added_columns_ddl = "common_tokens long, common_unigram double, common_backoff double, rare_tokens array<long>"
    return keyed_df.mapInArrow(
        sum_common_words, f"{keyed_df.drop('text').schema.toDDL()}, {added_columns_ddl}"
    )


def _iter_all_tokens(batches: Iterator[pa.RecordBatch]) -> _TokenBatches:
    for batch in slice_text_batches(batches):
        tokens, counts = tokenize(batch["text"])
        yield tokens, np.repeat(batch["row_key"].to_numpy(), counts)


def _iter_rare_tokens(batches: Iterator[pa.RecordBatch]) -> _TokenBatches:
    for batch in batches:
        counts = pc.list_value_length(batch["rare_tokens"]).to_numpy()
        row_keys = batch["row_key"].to_numpy()
        for row_slice in split_by_weight(
            counts, SLICE_BYTES // _WORD_SHARDING.key_type.itemsize
        ):
            yield batch["rare_tokens"][row_slice].flatten().to_numpy(), np.repeat(
                row_keys[row_slice], counts[row_slice]
            )


def _unigram_sums(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Sum the token counts and the unigram and backoff scores of the rare tokens per row key.

    Each token is a backoff context exactly once, because a text's end token also represents its start.
    """

    def load_shard(shard: int) -> _LookupFn:
        return partial(lookup, load_sections(_shard_path(model.folder, "words", shard)))

    def lookup(sections: list[np.ndarray], tokens: np.ndarray) -> dict[str, np.ndarray]:
        words, inverse = ngram_trie.distinct_words(tokens)
        counts = ngram_trie.lookup_word_counts(sections, words)
        return {
            "texts": tokens == END_TOKEN,
            "tokens": np.ones(len(tokens), bool),
            "known": (counts > 0)[inverse],
            "unigram": np.log10(model.unigram(counts))[inverse],
            "backoff": np.log10(ngram_trie.word_backoff(counts))[inverse],
        }

    columns = ("texts", "tokens", "known", "unigram", "backoff")
    sums_df = _lookup_and_sum_per_text(
        texts, _iter_rare_tokens, model.words, _WORD_SHARDING, load_shard, columns
    )
    return sums_df.withColumns(
        {name: F.col(name).cast("long") for name in ("texts", "tokens", "known")}
    )


def _compute_lift_sums(texts: DataFrame, model: NgramModel) -> DataFrame:
    def load_shard(shard: int) -> _LookupFn:
        trie = _load_trie(model, shard)
        weights = load_sections(_shard_path(model.folder, "weights", shard))
        return lambda keys: {"lift": trie.log_lifts(keys, weights)}

    def run_pass(pass_index: int) -> DataFrame:
        pass_df = texts.filter(
            F.pmod(F.xxhash64("row_key"), F.lit(TRIGRAM_PASSES)) == pass_index
        )
        return _lookup_and_sum_per_text(
            pass_df,
            _iter_all_tokens,
            model.trigrams,
            _TRIGRAM_SHARDING,
            load_shard,
            ("lift",),
        )

    return _run_in_passes(run_pass)


def _lookup_and_sum_per_text(
    texts: DataFrame,
    iter_tokens: Callable[[Iterator[pa.RecordBatch]], _TokenBatches],
    sharding: Sharding,
    strategy: _ShardingStrategy,
    load_shard: Callable[[int], _LookupFn],
    columns: Sequence[str],
) -> DataFrame:
    """Shuffle each token's key to its shard, look up the distinct keys there, and sum the results per row key."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, row_keys in iter_tokens(batches):
            keys = strategy.keys_of(tokens)
            yield sharding.parcels(strategy.hashes_of(keys), key=keys, row_key=row_keys)

    def lookup_and_sum(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lookup = load_shard(group_key[0].as_py())
        for chunk in iter_chunks(batches):
            results = lookup(unpack_field(chunk, "key", strategy.key_type))
            row_keys = unpack_field(chunk, "row_key", np.int64)
            starts = run_starts(row_keys)
            sums = {
                name: np.add.reduceat(results[name], starts, dtype=float)
                for name in columns
            }
            yield pa.record_batch({"row_key": row_keys[starts], **sums})

    requests_df = sharding.delivered(
        texts.mapInArrow(build_requests, sharding.schema("key", "row_key"))
    )
    return (
        sharding.grouped(requests_df, "shard", "salt")
        .applyInArrow(
            lookup_and_sum,
            ", ".join(["row_key long", *(f"{name} double" for name in columns)]),
        )
        .groupBy("row_key")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )
