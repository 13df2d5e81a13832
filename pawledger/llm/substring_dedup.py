"""Exact substring deduplication by compacting the de Bruijn graph of the corpus.

1. Every word k-mer becomes an edge. Sharding the edges by node identifies the junctions where repeated paths begin
   and end (as in Minkin, Pham and Medvedev, 2017).
2. Locate the positions where each text visits a junction. Joining each path start to the next junction compacts a
   nonbranching path of any length into one row, with its offsets in the text.
3. The graph is built from hashes, which can collide, so the words at those offsets are read back and compared. In
   the rare case that a path's occurrences differ, it is verified window by window.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.llm import de_bruijn
from pawledger.llm.batches import slice_text_batches
from pawledger.llm.sharding import Sharding, row_key, unpack_field
from pawledger.llm.text import WHITESPACE_CHARS, text_or_empty, split_words
from pawledger.operators.skew import hot_key_join, measured_join
from pawledger.storage import checkpoint_and_clean_shuffle

SPANS_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 35,
    min_shards: int = 24,
    labels: int = de_bruijn.MAX_LABELS,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans, as
    0-based word positions with exclusive ends) and ``kept_text``, in which each remaining word keeps its trailing
    whitespace. All occurrences are removed, including the first. ``labels`` is the size of the graph's alphabet; a
    smaller value increases verification work but does not change the result.

    Null text is treated as empty. Texts shorter than the window are unchanged, and long texts are not truncated.
    Duplicate rows count as repeats of each other. Ids may be duplicated or null. Other columns are ignored. Empty
    input returns no rows.
    """
    if window < 2 or not 1 <= labels <= de_bruijn.MAX_LABELS:
        raise ValueError(
            f"The window needs two words or more, and the graph 1 to {de_bruijn.MAX_LABELS} labels."
        )
    keyed_df = docs_df.select("doc_id", row_key(docs_df), text_or_empty().alias("text"))
    texts_df = keyed_df.drop("doc_id")
    sharding = Sharding.for_texts(texts_df, min_shards)

    junctions_df = checkpoint_and_clean_shuffle(
        _find_junctions(texts_df, sharding, window, labels)
    )
    visits_df = _find_junction_visits(
        texts_df,
        junctions_df,
        sharding.salted(junctions_df, sharding.shards),
        window,
        labels,
    )
    return _remove_spans(
        keyed_df, _verify_spans(texts_df, _compact_paths(visits_df, window), window)
    )


def _find_junctions(
    texts_df: DataFrame, sharding: Sharding, window: int, labels: int
) -> DataFrame:
    """Return one row per shard, with its junction traversals and its ``load`` (total traversal count)."""

    def preaggregate_traversals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            traversals = de_bruijn.extract_traversals(batch["text"], window, labels)
            selected = de_bruijn.select_first_two_occurrences(traversals)
            hashes = traversals.shard_hashes[selected]
            codes = traversals.codes[selected]
            # Store each shard's full traversal count on just one of its selected records.
            shards, shard_loads = np.unique(
                traversals.shard_hashes % sharding.shards, return_counts=True
            )
            representative_idx = np.empty(len(shards), np.int64)
            record_loads = np.zeros(len(hashes), np.uint32)
            representative_idx[np.searchsorted(shards, hashes % sharding.shards)] = (
                np.arange(len(hashes))
            )
            record_loads[representative_idx] = shard_loads
            yield sharding.parcels(hashes, code=codes, load=record_loads)

    def find_shard_junctions(group_key: tuple, packed_table: pa.Table) -> pa.Table:
        junctions = de_bruijn.find_junction_traversals(
            unpack_field(packed_table, "code", np.uint64)
        )
        packed_fields = {
            name: [values.tobytes()]
            for name, values in zip(("code", "opens", "closes"), junctions)
        }
        return pa.table(
            {
                "shard": [group_key[0]],
                "load": [int(unpack_field(packed_table, "load", np.uint32).sum())],
                **packed_fields,
            }
        )

    packed_df = sharding.delivered(
        texts_df.select("text").mapInArrow(
            preaggregate_traversals, sharding.schema("code", "load")
        )
    )
    by_shard = sharding.grouped(packed_df, "shard")
    return by_shard.applyInArrow(
        find_shard_junctions,
        "shard long, load long, code binary, opens binary, closes binary",
    )


def _find_junction_visits(
    texts_df: DataFrame,
    junctions_df: DataFrame,
    sharding: Sharding,
    window: int,
    labels: int,
) -> DataFrame:
    """Return each ``position`` where a text ends a repeated path (``closes``) or starts one (with id ``path``)."""

    def pack_traversals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            codes, shard_hashes, text_idx, positions = de_bruijn.extract_traversals(
                batch["text"], window, labels
            )
            row_keys = batch["row_key"].to_numpy()[text_idx]
            yield sharding.parcels(
                shard_hashes,
                code=codes,
                row_key=row_keys,
                position=positions.astype(np.int32),
            )

    def match_junctions(
        group_key: tuple, packed_table: pa.Table, shard_junctions: pa.Table
    ) -> pa.Table:
        codes = unpack_field(packed_table, "code", np.uint64)
        junction_codes = unpack_field(shard_junctions, "code", np.uint64)
        junction_idx = np.searchsorted(junction_codes, codes)
        match_idx = np.flatnonzero(junction_idx < len(junction_codes))
        match_idx = match_idx[
            junction_codes[junction_idx[match_idx]] == codes[match_idx]
        ]
        opens, closes = (
            unpack_field(shard_junctions, name, bool)[junction_idx[match_idx]]
            for name in ("opens", "closes")
        )
        return pa.table(
            {
                "row_key": unpack_field(packed_table, "row_key", np.int64)[match_idx],
                "position": unpack_field(packed_table, "position", np.int32)[match_idx],
                "path": pa.array(
                    de_bruijn.get_outgoing_edge_ids(
                        codes[match_idx], group_key[0].as_py()
                    ),
                    mask=~opens,
                ),
                "closes": closes,
            }
        )

    salt_counts = F.create_map(
        *(F.lit(value).cast("long") for entry in sharding.hot for value in entry)
    )
    num_salts = F.coalesce(salt_counts.cast("map<long,long>")[F.col("shard")], F.lit(1))
    salted_junctions_df = junctions_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    packed_df = sharding.delivered(
        texts_df.mapInArrow(
            pack_traversals, sharding.schema("code", "row_key", "position")
        )
    )
    return (
        sharding.grouped(packed_df, "shard", "salt")
        .cogroup(salted_junctions_df.groupBy("shard", "salt"))
        .applyInArrow(
            match_junctions, "row_key long, position int, path long, closes boolean"
        )
    )


def _compact_paths(visits_df: DataFrame, window: int) -> DataFrame:
    """Return one row per occurrence of a repeated nonbranching ``path``, with the word span it covers."""
    window_spec = Window.partitionBy("row_key").orderBy("position")
    numbered_df = checkpoint_and_clean_shuffle(
        visits_df.distinct().withColumn("visit", F.row_number().over(window_spec))
    )
    starts_df = numbered_df.filter("path IS NOT NULL").select(
        "row_key", "visit", "path", F.col("position").alias("start")
    )
    ends_df = numbered_df.filter("closes").select(
        "row_key",
        (F.col("visit") - 1).alias("visit"),
        (F.col("position") + window - 1).alias("end"),
    )
    return starts_df.join(ends_df, ["row_key", "visit"]).drop("visit")


def _verify_spans(texts_df: DataFrame, paths_df: DataFrame, window: int) -> DataFrame:
    """Return the confirmed duplicate spans: whole paths, plus individual windows of paths with hash collisions."""
    path_digests_df = checkpoint_and_clean_shuffle(
        _with_span_digests(
            hot_key_join(
                texts_df, _collect_spans_per_text(paths_df, "path"), ["row_key"]
            )
        )
    )
    digest_counts_df = path_digests_df.groupBy("path", "digest").count()
    path_stats_df = digest_counts_df.groupBy("path").agg(
        F.count("*").alias("wordings"), F.sum("count").alias("occurrences")
    )
    collisions_df = path_stats_df.filter("wordings > 1 OR occurrences = 1")
    flagged_df = measured_join(
        path_digests_df.drop("digest"),
        collisions_df,
        ["path"],
        "left",
        size="occurrences",
    )

    starts = F.explode(F.sequence("start", F.col("end") - window)).alias("start")
    windows_df = (
        flagged_df.filter("wordings IS NOT NULL")
        .select("row_key", starts)
        .withColumn("end", F.col("start") + window)
    )
    window_digests_df = checkpoint_and_clean_shuffle(
        _with_span_digests(
            measured_join(
                texts_df, _collect_spans_per_text(windows_df.distinct()), ["row_key"]
            )
        )
    )
    duplicates_df = window_digests_df.groupBy("digest").count().filter("count > 1")
    verified_windows_df = hot_key_join(
        window_digests_df, duplicates_df, ["digest"], "left_semi", sizes=duplicates_df
    )
    return (
        flagged_df.filter("wordings IS NULL")
        .select("row_key", "start", "end")
        .unionByName(verified_windows_df.drop("digest"))
    )


def _collect_spans_per_text(spans_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each text's spans into one row, so that joins do not copy the text once per span."""
    return spans_df.groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", *extra_cols))).alias(
            "spans"
        )
    )


def _with_span_digests(texts_df: DataFrame) -> DataFrame:
    """Return one row per span, with the SHA-256 digest of its words."""
    span_text = F.array_join(
        F.slice("words", F.col("start") + 1, F.col("end") - F.col("start")), " "
    )
    return (
        texts_df.select("row_key", split_words(F.col("text")).alias("words"), "spans")
        .select("row_key", "words", F.inline("spans"))
        .withColumn("digest", F.unhex(F.sha2(span_text, 256)))
        .drop("words")
    )


def _remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    removals_df = _collect_spans_per_text(spans_df).select(
        "row_key", _merge_spans(F.col("spans")).alias("removed_spans")
    )
    removed_spans = F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))

    def drop_removed_words(spaced_words: Column) -> Column:
        # The first element is the leading whitespace, so word i is at 1-based position i + 2.
        starts = F.array_prepend(removed_spans["end"], -1)
        ends = F.array_append(removed_spans["start"], F.size(spaced_words))
        return F.flatten(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.slice(spaced_words, start + 2, end - start),
            )
        )

    spaced_words = F.regexp_extract_all(
        F.concat(F.lit(" "), "text"),
        F.lit(f"^[{WHITESPACE_CHARS}]+|[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"),
        0,
    )
    deduplicated_text = F.substr(
        F.array_join(drop_removed_words(F.col("spaced_words")), ""), F.lit(2)
    )
    return (
        hot_key_join(docs_df, removals_df, ["row_key"], "left")
        .withColumn(
            "spaced_words", F.when(F.col("removed_spans").isNotNull(), spaced_words)
        )
        .select(
            "doc_id",
            F.size(split_words(F.col("text"))).cast("long").alias("n_words"),
            F.aggregate(
                removed_spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ).alias("n_removed"),
            removed_spans.alias("removed_spans"),
            F.when(F.col("spaced_words").isNull(), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("kept_text"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They are sorted, and none is nested because no two share a graph edge."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.arrays_zip(first_spans["start"], last_spans["end"]).cast(SPANS_TYPE)
