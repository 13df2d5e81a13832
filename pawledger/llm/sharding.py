"""Shuffle one small record per token without the overhead of one Spark row per token.

Each task packs all records in a slice that belong to the same shard into a single row, with one binary column per
field. Spark shuffles these packed rows and groups them by ``shard`` and ``salt``.

With a very large number of shards, each packed row would hold only one record. In that case the shuffle runs in
stages: records are first routed to a range of shards, merged with those from other tasks, and repacked for
narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pawledger.llm.batches import (
    to_binary_array,
    run_starts,
    split_by_weight,
    mix64,
    get_utf8_buffers,
)
from pawledger.operators.skew import MAX_HOT_KEYS

# About two million tokens, which a task can sort in well under a second using tens of megabytes of memory.
TEXT_BYTES_PER_SHARD = 12 << 20
MAX_CHUNK_BYTES = 8 << 20

# Maximum number of shards, or shard ranges, that one shuffle stage distributes records across.
FAN_OUT = 1024
SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Sharding:
    """A sharding scheme: the shard count and, for each hot shard, the number of salts to spread its records across."""

    shards: int
    hot: tuple[tuple[int, int], ...] = ()

    @classmethod
    def for_texts(cls, docs_df: DataFrame, at_least: int) -> Sharding:
        """Scale the shard count with the corpus size so that each shard stays small."""
        text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(max(at_least, math.ceil(text_bytes / TEXT_BYTES_PER_SHARD)))

    def salted(self, loads_df: DataFrame, num_groups: int) -> Sharding:
        """Return a copy that salts the shards whose ``load`` is well above the mean over ``num_groups`` groups."""
        mean_load = (loads_df.agg(F.sum("load")).first()[0] or 0) / num_groups
        hot_shards_df = (
            loads_df.filter(F.col("load") > 1.5 * mean_load)
            .orderBy(F.desc("load"), "shard")
            .select("shard", "load")
        )
        return replace(
            self,
            hot=tuple(
                (shard, round(load / mean_load))
                for shard, load in hot_shards_df.take(MAX_HOT_KEYS)
            ),
        )

    def parcels(self, hashes: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Hash-partition records into packed rows, preserving order. The ``row_key`` field determines the salt."""
        routes = (hashes % self.shards).astype(np.int64)
        if self.hot:
            hot_shards, salt_counts = np.array(sorted(self.hot)).T
            hot_idx = np.searchsorted(hot_shards[:-1], routes)
            is_hot = hot_shards[hot_idx] == routes
            salt_hashes = mix64(fields["row_key"][is_hot]).view(np.int64)
            routes[is_hot] += self.shards * (salt_hashes % salt_counts[hot_idx[is_hot]])
        return self._packed(routes, fields, self._spans()[0])

    def schema(self, *fields: str) -> str:
        """Return the DDL schema of the batches that ``parcels`` produces for the given fields."""
        return _schema(fields, self._spans()[0])

    def delivered(self, packed_df: DataFrame) -> DataFrame:
        """Run any remaining shuffle stages, so that each record ends up in a packed row for its own shard and salt."""
        fields = [
            name for name in packed_df.columns if name not in ("shard", "salt", "route")
        ]
        for range_size in self._spans()[1:]:
            shuffled_df = packed_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            packed_df = shuffled_df.mapInArrow(
                partial(self._relayed, fields, range_size), _schema(fields, range_size)
            )
        return packed_df

    def grouped(self, packed_df: DataFrame, *keys: str) -> GroupedData:
        """Group the output of ``delivered``, repartitioning if the session has too few shuffle partitions."""
        num_partitions = math.ceil(self.shards / SHARDS_PER_TASK)
        if num_partitions > int(
            packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            packed_df = packed_df.repartition(num_partitions, *keys)
        return packed_df.groupBy(*keys)

    def _spans(self) -> list[int]:
        """Return the number of shards that share a packed row at each shuffle stage."""
        range_sizes = [1]
        while range_sizes[0] * FAN_OUT < self.shards:
            range_sizes.insert(0, range_sizes[0] * FAN_OUT)
        return range_sizes

    def _packed(
        self, routes: np.ndarray, fields: dict[str, np.ndarray], range_size: int
    ) -> pa.RecordBatch:
        """Pack records for one stage. A route encodes a record's shard and salt and is kept until the last stage."""
        group_ids = routes if range_size == 1 else routes % self.shards // range_size
        fields = fields if range_size == 1 else {**fields, "route": routes}
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))),
            kind="stable",
        )
        starts = run_starts(group_ids[order])
        salt, shard = np.divmod(group_ids[order[starts]], self.shards)
        offsets = np.append(starts, len(order))
        packed_fields = {
            name: to_binary_array(values.take(order), offsets)
            for name, values in fields.items()
        }
        return pa.record_batch({"shard": shard, "salt": salt, **packed_fields})

    def _relayed(
        self, field_names: list[str], range_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            routes, buffers = unpack_field(chunk, "route", np.int64), (
                unpack_field(chunk, name, np.uint8) for name in field_names
            )
            fields = {
                name: data.view(f"V{len(data) // len(routes)}")
                for name, data in zip(field_names, buffers)
            }
            yield self._packed(routes, fields, range_size)


def unpack_field(packed_table: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Return one field of all records in a table of packed rows as a flat array."""
    chunks = [
        get_utf8_buffers(chunk)[0] for chunk in packed_table[field].chunks if len(chunk)
    ]
    return np.concatenate([np.empty(0, np.uint8), *chunks]).view(dtype)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a group's packed rows in chunks of bounded size, regardless of the group's size."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(column).to_numpy()
            for column in batch.drop_columns(["shard", "salt"]).columns
        )
        for row_slice in split_by_weight(row_sizes, MAX_CHUNK_BYTES):
            yield pa.Table.from_batches([batch[row_slice]])


def row_key(docs_df: DataFrame) -> Column:
    """Return a join key from records to their source row: the id, or a hash of id and text if ids repeat or are null."""
    ambiguous_ids_df = (
        docs_df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    return (
        F.col("doc_id").cast("long")
        if ambiguous_ids_df.isEmpty()
        else F.xxhash64("doc_id", "text")
    ).alias("row_key")


def _schema(fields: Iterable[str], range_size: int) -> str:
    names = fields if range_size == 1 else [*fields, "route"]
    return ", ".join(["shard long", "salt long", *(f"{name} binary" for name in names)])
