"""Verify candidate pairs: filter by the Hamming distance of their signatures, then compare the full sets.

Candidates arrive as entries in tiles of bounded size, and pairs are generated only inside tasks. Tasks emit one
row per entry with its candidate partners, and finally just enough edges to connect the matching components.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.llm.batches import (
    expand_runs,
    offsets_from_counts,
    split_by_weight,
    get_utf8_buffers,
)
from pawledger.llm.minhash import MinHashScheme
from pawledger.operators.skew import hot_key_join
from pawledger.storage import checkpoint_and_clean_shuffle

# Within a tile, LEFT entries are paired with RIGHT entries, and BOTH entries are paired with each other.
LEFT, BOTH, RIGHT = 0, 1, 2

ENTRIES_PER_BATCH = 10_000
PAIRS_PER_BATCH = 100_000
TEXT_BYTES_PER_GROUP = 2 << 20


def confirmed_links(
    entries_df: DataFrame, nodes_df: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all components with a similar pair in some tile.

    Each entry has a ``tile``, ``side``, ``node``, the node's current ``component`` and the ``probe`` that assigned it
    to the tile. A pair that matches on an earlier probe is handled in that probe's tile. ``nodes_df`` has the
    ``signature``, ``text`` and ``weight`` (text size in bytes) of each ``node``.
    """
    entry_struct = F.struct("side", "node", "component", "probe", "weight", "signature")
    tiles_df = (
        hot_key_join(entries_df, nodes_df.drop("text"), ["node"])
        .groupBy("tile")
        .agg(F.collect_list(entry_struct).alias("seats"))
    )

    def generate_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_slice in split_by_weight(
                batch["seats"].value_lengths().to_numpy(), ENTRIES_PER_BATCH
            ):
                yield _find_candidate_pairs(batch[tile_slice], scheme)

    candidates_df = checkpoint_and_clean_shuffle(
        tiles_df.mapInArrow(
            generate_candidate_pairs,
            "tile long, node long, component long, weight long, partners array<long>",
        )
    )
    num_groups = math.ceil(
        (candidates_df.agg(F.sum("weight")).first()[0] or 1) / TEXT_BYTES_PER_GROUP
    )
    members_df = candidates_df.groupBy(
        F.pmod(F.xxhash64("tile"), F.lit(num_groups)).alias("group"),
        "node",
        "component",
    ).agg(F.flatten(F.collect_list("partners")).alias("partners"))
    return checkpoint_and_clean_shuffle(
        hot_key_join(
            members_df,
            nodes_df.select("node", "text"),
            ["node"],
            sizes=candidates_df.groupBy("node").count(),
        )
        .groupBy("group")
        .applyInArrow(
            lambda members: _find_spanning_edges(members, scheme),
            "one long, other long",
        )
    )


def _find_candidate_pairs(
    tiles: pa.RecordBatch, scheme: MinHashScheme
) -> pa.RecordBatch:
    """Return the entries in pairs within the Hamming threshold. The first of a pair lists the second in ``partners``."""
    tile_sizes, entries = (
        tiles["seats"].value_lengths().to_numpy(),
        tiles["seats"].flatten(),
    )
    tile_idx, _ = expand_runs(tile_sizes)
    entries = entries.take(np.lexsort((entries.field("side").to_numpy(), tile_idx)))
    side, node, component, probe = (
        entries.field(name).to_numpy()
        for name in ("side", "node", "component", "probe")
    )
    signatures = get_utf8_buffers(entries.field("signature"))[0].reshape(
        len(entries), scheme.symbols
    )
    probe_keys = scheme.probe_keys(signatures)
    max_distance = scheme.max_distance

    left_ends = offsets_from_counts(tile_sizes) + np.bincount(
        tile_idx[side == LEFT], minlength=len(tile_sizes)
    )
    first_partner = np.where(
        side == LEFT, left_ends[tile_idx], np.arange(len(entries)) + 1
    )
    partner_counts = np.where(
        side == RIGHT, 0, np.cumsum(tile_sizes)[tile_idx] - first_partner
    )

    pair_chunks = []
    for entry_slice in split_by_weight(partner_counts, PAIRS_PER_BATCH):
        local_idx, partner_offsets = expand_runs(partner_counts[entry_slice])
        src = local_idx + entry_slice.start
        pairs = np.stack([src, first_partner[src] + partner_offsets])
        pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
        pairs = pairs[
            :,
            np.count_nonzero(signatures[pairs[0]] != signatures[pairs[1]], axis=1)
            <= max_distance,
        ]
        for earlier_probe in range(probe.max()):
            pairs = pairs[
                :,
                (
                    probe_keys[earlier_probe, pairs[0]]
                    != probe_keys[earlier_probe, pairs[1]]
                )
                | (probe[pairs[0]] <= earlier_probe),
            ]
        pair_chunks.append(pairs)

    src, dst = np.concatenate(pair_chunks, axis=1)
    paired_idx = np.union1d(src, dst)
    return pa.record_batch(
        {
            "tile": tiles["tile"].take(tile_idx[paired_idx]),
            **{
                name: entries.field(name).take(paired_idx)
                for name in ("node", "component", "weight")
            },
            "partners": pa.ListArray.from_arrays(
                np.append(np.searchsorted(src, paired_idx), len(src)), node[dst]
            ),
        }
    )


def _find_spanning_edges(members: pa.Table, scheme: MinHashScheme) -> pa.Table:
    """Verify candidate pairs on their exact sets and return spanning edges, skipping pairs already connected."""
    members = members.sort_by("node")
    node = members["node"].to_numpy()
    component = members["component"].to_numpy()
    sets = scheme.exact_sets(members["text"].cast(pa.large_string()).combine_chunks())
    labels, edges = component.copy(), []
    for member, partner_nodes in enumerate(members["partners"].to_numpy()):
        partners = np.searchsorted(node, partner_nodes)
        partners = partners[labels[partners] != labels[member]]
        if not len(partners):
            continue
        for partner in partners[
            scheme.are_similar(sets[member], [sets[partner] for partner in partners])
        ]:
            if labels[partner] != labels[member]:
                labels[labels == labels[partner]] = labels[member]
                edges.append((component[member], component[partner]))
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})
