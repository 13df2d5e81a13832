"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Each distinct text is a graph node, assigned to one bucket per probe of its signature. Every pair within the maximum
signature distance shares a bucket. Candidate pairs are verified in two passes, with no cap on bucket size:

1. Compare every node with the pivot (minimum node id) of each of its buckets. This takes linear time and already
   connects most of a near-duplicate cluster, even a very large one.
2. In buckets that still contain multiple components, compare all cross-component pairs, tile by tile.

Pages generated from the same template land in the same buckets without being near duplicates. Shingles exclusive to
one component give a strict upper bound on their similarity, which prunes whole second-pass tiles before they are built.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.llm.batches import to_binary_array, slice_text_batches, get_utf8_buffers
from pawledger.llm.hamming_join import BOTH, LEFT, RIGHT, confirmed_links
from pawledger.llm.minhash import MinHashScheme
from pawledger.llm.sharding import Sharding, unpack_field
from pawledger.llm.text import pack_rows, text_or_empty, unpack_rows
from pawledger.operators.bloom import BloomFilter
from pawledger.operators.graph import connected_components
from pawledger.operators.skew import hot_key_join, measured_join
from pawledger.storage import checkpoint_and_clean_shuffle, materialize

# Buckets are split into blocks of roughly this weight: the text size in bytes plus a fixed overhead per text.
BLOCK_WEIGHT = 1 << 20
NODE_WEIGHT = 2048

# Each signature expands to over a hundred index entries.
SIGNATURE_BATCH_SIZE = 2000
SIGNATURES_PER_TASK = 10_000

# With more nodes than this outside a bucket's largest component, counting shingles is cheaper than comparing pairs.
LARGE_BUCKET_THRESHOLD = 32

# Exclusion bit flags for a node in a bucket. Two nodes that share a flag do not need to be compared.
IN_CORE, ALOOF = 1, 2
MAX_NODE_GROUPS = 4


def find_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two texts are linked if their full shingle sets are similar according to ``scheme``. ``component_id`` is the
    smallest id in the connected component, and the row with that id is marked ``kept``.

    Null texts and texts without words have no shingles and no links. A row with a null id is linked like any other,
    but is kept only if all ids in its component are null. Rows that share an id are evaluated on their own texts, so
    identical rows get the same result. Texts are never truncated for comparison. Other columns are ignored. Empty
    input returns no rows.
    """
    return _label_duplicates(docs, scheme).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    duplicates = (
        _label_duplicates(docs, scheme)
        .filter("NOT kept")
        .groupBy("doc_id", "text_key")
        .count()
    )
    rows = pack_rows(docs).select(
        "row", "row.doc_id", _text_key(text_or_empty("row.text"))
    )
    return unpack_rows(
        measured_join(
            rows, duplicates, ["doc_id", "text_key"], "left_anti", size="count"
        )
    )


def _label_duplicates(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _text_key(text_or_empty()),
        text_or_empty().alias("text"),
    )
    signatures = materialize(_compute_signatures(texts, scheme), "signatures")
    grouped_by_text = signatures.filter("n_shingles > 0").groupBy(
        "text_key", "signature", "n_shingles"
    )
    nodes = materialize(
        grouped_by_text.agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
        ).withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    components = _find_components(nodes, texts, scheme)

    members = nodes.join(components, "node")
    min_ids = members.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("size")
    )
    node_labels = measured_join(components, min_ids, ["component"], size="size").select(
        "node", "component_id"
    )
    text_labels = nodes.join(node_labels, "node", "left").select(
        "text_key", F.coalesce("component_id", "least_id").alias("least")
    )
    component_id = F.coalesce("least", "doc_id")
    rows = hot_key_join(
        signatures.drop("signature"),
        text_labels,
        ["text_key"],
        "left",
        nodes.select("text_key", "copies"),
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_key",
    )


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("text_key")


def _compute_signatures(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets, sizes = scheme.hashed_sets(batch["text"])
            signatures = to_binary_array(
                scheme.signatures(shingle_sets).ravel(),
                np.arange(len(shingle_sets) + 1) * scheme.symbols,
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield with_counts.append_column("signature", signatures)

    return texts.mapInArrow(
        add_signatures,
        "doc_id long, text_key binary, n_shingles long, signature binary",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that shares a bucket with another node."""
    buckets = checkpoint_and_clean_shuffle(_find_shared_buckets(nodes, scheme))
    candidates = _with_texts(
        nodes.join(buckets.select("node").distinct(), "node"), texts
    )

    pivot_links = confirmed_links(_assign_pivot_tiles(buckets), candidates, scheme)
    components = _merge_components(
        candidates.select("node", "weight", F.col("node").alias("component")),
        pivot_links,
    )
    unresolved = _with_exclusion_tags(
        buckets.join(components, "node"), candidates, scheme
    )
    cross_component_links = confirmed_links(
        _assign_cross_component_tiles(unresolved), candidates, scheme
    )
    return _merge_components(components, cross_component_links)


def _find_shared_buckets(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``bucket``, ``probe``, ``node`` and ``pivot`` (minimum node id) for each member of a multi-node bucket."""

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), SIGNATURE_BATCH_SIZE):
                chunk = batch.slice(offset, SIGNATURE_BATCH_SIZE)
                keys = scheme.probe_keys(
                    get_utf8_buffers(chunk["signature"])[0].reshape(len(chunk), -1)
                )
                probe_ids = np.repeat(np.arange(len(keys), dtype=np.int32), len(chunk))
                node_ids = np.tile(chunk["node"].to_numpy(), len(keys))
                yield pa.record_batch(
                    {
                        "bucket": keys.ravel().view(np.int64),
                        "probe": probe_ids,
                        "node": node_ids,
                    }
                )

    signatures = nodes.select("node", "signature").repartition(
        nodes.count() // SIGNATURES_PER_TASK + 1
    )
    entries = signatures.mapInArrow(
        build_index_entries, "bucket long, probe int, node long"
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    shared_buckets = checkpoint_and_clean_shuffle(bucket_stats.filter("size > 1"))
    return hot_key_join(
        entries,
        shared_buckets.drop("size"),
        ["bucket"],
        sizes=shared_buckets.drop("pivot"),
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    nodes = materialize(
        nodes.select("text_key", "node", "signature", "n_shingles"), "bucketed-nodes"
    )
    filtered_texts, _ = BloomFilter.of(nodes.select("text_key")).split(texts)
    distinct_texts = filtered_texts.groupBy("text_key").agg(
        F.first("text").alias("text")
    )
    weight = (F.octet_length("text").cast("long") + NODE_WEIGHT).alias("weight")
    return materialize(
        distinct_texts.join(nodes, "text_key").select("*", weight).drop("text_key"),
        "candidates",
    )


def _assign_pivot_tiles(buckets: DataFrame) -> DataFrame:
    """Build one tile per node that pairs it with its pivots. A node has at most one pivot per probe."""
    pivots = (
        buckets.filter("node != pivot")
        .groupBy(F.col("node").alias("tile"))
        .agg(F.collect_set("pivot").alias("nodes"))
    )
    tile_members = pivots.select(
        "tile", F.explode(F.array_append("nodes", F.col("tile"))).alias("node")
    )
    side = F.when(F.col("node") == F.col("tile"), LEFT).otherwise(RIGHT)
    return tile_members.withColumns(
        {"side": side, "component": F.col("node"), "probe": F.lit(0)}
    )


def _with_exclusion_tags(
    members: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the members of multi-component buckets, with their exclusion flags in ``kind``.

    ``IN_CORE`` marks a bucket's largest component. In large buckets, nodes that cannot link to another component are
    pruned.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    mixed_buckets = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("core"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.sum("count").alias("size"),
    )
    mixed_buckets = checkpoint_and_clean_shuffle(mixed_buckets.filter("outsiders > 0"))
    members = checkpoint_and_clean_shuffle(
        hot_key_join(
            members,
            mixed_buckets,
            ["bucket"],
            sizes=mixed_buckets.select("bucket", "size"),
        ).select(
            *members.columns,
            F.when(F.col("component") == F.col("core"), IN_CORE)
            .otherwise(0)
            .alias("kind"),
            (F.col("outsiders") > LARGE_BUCKET_THRESHOLD).alias("is_crowded"),
        )
    )
    large_bucket_members = members.filter("is_crowded")
    if large_bucket_members.isEmpty():
        return members
    linkable_nodes = _filter_cross_component_candidates(
        large_bucket_members.select("node", "component")
        .distinct()
        .join(candidates, "node"),
        scheme,
    )
    kind = F.col("kind") + F.when(F.col("is_aloof"), ALOOF).otherwise(0)
    large_bucket_members = checkpoint_and_clean_shuffle(
        large_bucket_members.join(linkable_nodes, "node")
        .withColumn("kind", kind)
        .drop("is_aloof")
    )
    return members.filter("NOT is_crowded").unionByName(large_bucket_members)


def _filter_cross_component_candidates(
    nodes: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the nodes that may be similar to a node in another component, with an ``is_aloof`` flag.

    Suppose at least u of a text's shingles are exclusive to its component, leaving s others. Its similarity to a text
    with v exclusive shingles is at most s / (s + u + v). ``is_aloof`` is set if this bound is below the threshold for
    v = u. Two flagged texts are never similar, since v >= u holds for one of them. Only exclusive shingles that occur
    in every node of the component count towards u.
    """
    nodes = materialize(
        nodes.select("node", "component", "n_shingles", "text"), "crowd"
    )
    component_sizes = nodes.groupBy("component").agg(F.count("*").alias("holders"))
    exclusive_counts = _count_exclusive_shingles(nodes, scheme).join(
        component_sizes, ["component", "holders"]
    )
    size = F.col("n_shingles")
    n_exclusive = F.coalesce("own", F.lit(0))
    return (
        measured_join(nodes.drop("text"), exclusive_counts, ["component"], "left")
        .filter(100 * (size - n_exclusive) >= scheme.min_percent * size)
        .select(
            "node",
            (
                100 * (size - n_exclusive) < scheme.min_percent * (size + n_exclusive)
            ).alias("is_aloof"),
        )
    )


def _count_exclusive_shingles(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Count the shingles exclusive to each component (``own``), grouped by how many nodes contain them (``holders``).

    Hash collisions can only lower the count.
    """
    sharding = Sharding.for_texts(nodes, at_least=1)
    aggregations = {"least": "min", "greatest": "max", "holders": "sum"}

    def aggregate_by_shingle(records: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        aggregated = (
            pa.table(records)
            .group_by("shingle", use_threads=False)
            .aggregate(list(aggregations.items()))
        )
        return {
            name.partition("_")[0]: aggregated[name].to_numpy()
            for name in aggregated.column_names
        }

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets, _ = scheme.hashed_sets(batch["text"])
            component_ids = np.repeat(
                batch["component"].to_numpy(),
                [len(shingles) for shingles in shingle_sets],
            )
            initial_stats = {
                "least": component_ids,
                "greatest": component_ids,
                "holders": np.ones_like(component_ids),
            }
            records = aggregate_by_shingle(
                {"shingle": np.concatenate(shingle_sets), **initial_stats}
            )
            yield sharding.parcels(records["shingle"], **records)

    def count_exclusive(packed_records: pa.Table) -> pa.Table:
        records = aggregate_by_shingle(
            {
                name: unpack_field(packed_records, name, np.int64)
                for name in ("shingle", *aggregations)
            }
        )
        shingle_stats = pa.table(
            {"component": records["least"], "holders": records["holders"]}
        )
        exclusive_groups = shingle_stats.filter(
            records["least"] == records["greatest"]
        ).group_by(shingle_stats.column_names, use_threads=False)
        return exclusive_groups.aggregate([([], "count_all")])

    packed_records = sharding.delivered(
        nodes.mapInArrow(emit_shingles, sharding.schema("shingle", *aggregations))
    )
    counts = sharding.grouped(packed_records, "shard").applyInArrow(
        count_exclusive, "component long, holders long, count_all long"
    )
    return counts.groupBy("component", "holders").agg(F.sum("count_all").alias("own"))


def _assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes in a bucket that share no exclusion flag.

    The nodes of each ``kind`` are hash-partitioned into separate blocks, and each tile is a pair of blocks.
    """
    kind = F.col("kind")
    other_kind = F.col("other_kind")
    block_counts = (
        F.ceil(F.sum(F.when(kind == group, F.col("weight"))) / BLOCK_WEIGHT)
        for group in range(MAX_NODE_GROUPS)
    )
    layouts = members.groupBy("bucket").agg(
        F.array(*block_counts).alias("blocks"), F.count("*").alias("size")
    )
    layouts = checkpoint_and_clean_shuffle(layouts.filter("size > 1"))
    block_id = (
        MAX_NODE_GROUPS * F.pmod(F.xxhash64("node"), F.col("blocks")[kind]) + kind
    )
    other_block_id = MAX_NODE_GROUPS * F.col("other_block") + other_kind
    return checkpoint_and_clean_shuffle(
        hot_key_join(
            members, layouts, ["bucket"], sizes=layouts.select("bucket", "size")
        )
        .select("*", F.posexplode("blocks").alias("other_kind", "other_blocks"))
        .filter(kind.bitwiseAND(other_kind) == 0)
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select(
            F.xxhash64(
                "bucket",
                F.least(block_id, other_block_id),
                F.greatest(block_id, other_block_id),
            ).alias("tile"),
            F.when(block_id == other_block_id, BOTH)
            .when(block_id < other_block_id, LEFT)
            .otherwise(RIGHT)
            .alias("side"),
            "node",
            "component",
            "probe",
        )
    )


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel each ``component`` with the smallest component id reachable through ``links``."""
    if links.isEmpty():
        return components
    label_mapping = connected_components(links).select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined = hot_key_join(components, label_mapping, ["component"], "left")
    return checkpoint_and_clean_shuffle(
        joined.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    )
