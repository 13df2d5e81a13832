"""Plain Parquet tables that are updated incrementally by numbered batches.

A table is partitioned by month or by id block. A batch reads only the affected partitions and writes only the changed
rows, to its own folder. It then commits by writing a marker with a manifest of each partition's files. Readers use
the latest marker, and committed batches are skipped, so a job that fails at any point can replay its batches without
losing or duplicating rows.

Small partitions share a file, so a small batch writes a single file however widely its keys are spread. Files are
sorted and reads push key ranges down to Parquet, so most of a large partition is skipped as well.

A partition that many batches have modified is compacted individually. Files that no recent marker lists are never
read again, and are left for the storage retention policy to remove.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from pawledger import storage
from pawledger.functions.columns import ColumnOrName, as_column
from pawledger.functions.dates import month_number
from pawledger.operators.bloom import BloomFilter
from pawledger.operators.groups import last_per_group, stack
from pawledger.operators.skew import hot_key_join

DONE_MARKER = "_done"
CHANGES = "changes"
COMPACTED = "compacted"

# Ids increase over time, so a batch mostly affects the latest few blocks. Blocks map to partitions round-robin.
ID_BLOCK_BITS = 12
PARTITIONS = 4096

# Parquet skips data at page granularity, and checks each page against every pushed-down range.
ROWS_PER_PAGE = 2000
MAX_RANGES = 32

# Above MAX_RANGES, neighboring ranges are merged, gaps included. From this count on, too little is left to skip.
DENSE_RANGES = 4 * MAX_RANGES

# Maps each partition to its data files, oldest first, each as ``<folder>/<name>``.
PartitionManifest = dict[int, list[str]]


@dataclass(frozen=True)
class RowSelection:
    """The stored rows in the partitions affected by ``changes``, optionally filtered by ``narrow``.

    ``narrow`` must keep only rows whose partition column value also occurs in ``changes``.
    """

    changes: DataFrame
    narrow: Callable[[DataFrame], DataFrame] | None = None


def select_matching(changes_df: DataFrame, *columns: str) -> RowSelection:
    """Select the rows that match ``changes_df`` on ``columns``, which must include the partition column."""
    return RowSelection(
        changes_df,
        lambda df: hot_key_join(
            df, changes_df.select(*columns).distinct(), columns, "left_semi"
        ),
    )


def select_by_time_bound(
    changes_df: DataFrame, key: str, time_col: str, until: ColumnOrName
) -> RowSelection:
    """Select the rows of changed keys whose ``until`` is null or at or after the key's earliest ``time_col``.

    This avoids reprocessing the full history of a key that changes in every batch. For a large table, rows that end
    before all changes, and most rows of other keys, are filtered out before the shuffle.
    """

    def ends_at_or_after(since: Column) -> Column:
        return F.coalesce(as_column(until) >= since, F.lit(True))

    def filter_rows(df: DataFrame) -> DataFrame:
        earliest_df = changes_df.groupBy(key).agg(F.min(time_col).alias("_earliest"))
        if not storage.all_inputs_fit_broadcast(df):
            earliest_df = storage.materialize(earliest_df, "earliest")
            # A key whose earliest change time is null matches all of its rows, so no global lower bound applies.
            global_earliest = earliest_df.agg(
                F.when(F.count("_earliest") == F.count("*"), F.min("_earliest"))
            ).scalar()
            df, _ = BloomFilter.of(earliest_df.select(key)).split(
                df.filter(ends_at_or_after(global_earliest))
            )
        return (
            hot_key_join(df, earliest_df, [key])
            .filter(ends_at_or_after(F.col("_earliest")))
            .drop("_earliest")
        )

    return RowSelection(changes_df, filter_rows)


@dataclass(frozen=True)
class StoredTable:
    """A table that is append-only or, if it has keys, updated by upsert.

    Attributes:
        spark: The session used to read the table.
        folder: The table's root folder.
        columns: The schema as a DDL string, such as ``"animal_id bigint, stage string"``.
        partitioned_by: A date, id or code column. Rows with the same key must have the same value in it.
        keys: The primary key columns. The latest batch to write a key wins.
        compact_after: A partition spread over more folders than this is compacted into one.
    """

    spark: SparkSession
    folder: str
    columns: str
    partitioned_by: str
    keys: Sequence[str] = ()
    compact_after: int = 20

    def read(
        self, selection: RowSelection | None = None, through: int | None = None
    ) -> DataFrame:
        """Read the table, or a ``selection`` of it, at its latest version or as of batch ``through``.

        The selection is applied before row versions are deduplicated, so excluded rows are never shuffled. It may
        filter on the keys, or on any column if the table has no keys or every batch passes ``replacing``.
        """
        manifest = self._partitions(self._last_batch(through))
        if not (manifest and selection):
            return self._rows(manifest)
        partition_col = F.col(self.partitioned_by)
        partition_bounds = (
            selection.changes.groupBy(self._partition())
            .agg(F.min(partition_col), F.max(partition_col))
            .collect()
        )
        manifest = {
            partition_id: manifest[partition_id]
            for partition_id, *_ in partition_bounds
            if partition_id in manifest
        }
        range_filter = partition_col.isNull() | _build_range_filter(
            partition_col,
            (bounds for _, *bounds in partition_bounds if None not in bounds),
        )
        return self._rows(
            manifest,
            selection.narrow and (lambda df: selection.narrow(df.filter(range_filter))),
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """``apply`` a batch to a table without keys, and return its rows as stored."""
        self.apply(batch_id, df)
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self.spark.read.schema(self._schema).parquet(
            f"{self.folder}/{_batch_folder_name(CHANGES, batch_id)}"
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return storage.exists(self.spark, self._marker(batch_id))

    def apply(
        self,
        batch_id: int,
        df: DataFrame,
        replacing: DataFrame | None = None,
        delete_if: Column | bool = False,
    ) -> None:
        """Append or upsert ``df``, unless this batch is already committed. Batch ids must increase.

        ``replacing`` holds the stored rows that ``df`` supersedes. Those whose key is absent from ``df`` are
        deleted, and unchanged rows are not rewritten. Without ``replacing``, a row that matches ``delete_if``
        deletes its key.
        """
        if self.has(batch_id):
            return
        last_batch_id = self._last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"Batch {batch_id} cannot be applied to {self.folder} after batch {last_batch_id}."
            )
        column_names = self._schema.names
        manifest = self._partitions(last_batch_id)
        changes_df = df.select(*column_names, (~F.lit(delete_if)).alias("_present"))
        # Skip the diff on the initial load, which is by far the largest and has nothing to compare against.
        if replacing is not None and manifest:
            changes_df = (
                stack(
                    replacing.select(*column_names, F.lit(False).alias("_present")),
                    changes_df,
                )
                .groupBy(*column_names)
                .agg(
                    F.bool_or("_present").alias("_present"),
                    F.count("*").alias("_sides"),
                )
                .filter(F.col("_sides") == 1)
            )
        for partition_id, files in self._write(
            _batch_folder_name(CHANGES, batch_id), changes_df
        ).items():
            manifest.setdefault(partition_id, []).extend(files)
        partitions_by_file = _invert_index(self._compacted(manifest, batch_id))
        with storage.staging(self.spark, self.folder) as staging_dir:
            storage.leave_marker(
                self.spark,
                f"{staging_dir}/{_batch_folder_name(CHANGES, batch_id)}",
                json.dumps(partitions_by_file),
            )
            storage.promote_staged_folder(
                self.spark,
                f"{staging_dir}/{_batch_folder_name(CHANGES, batch_id)}",
                self._marker(batch_id),
                self.folder,
            )

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _partition(self) -> Column:
        """Derive the partition id from the month of a date, or from the block of the number in an id or code."""
        partition_col = F.col(self.partitioned_by)
        if self._schema[self.partitioned_by].dataType == DateType():
            return F.pmod(
                F.coalesce(month_number(partition_col), F.lit(0)), F.lit(PARTITIONS)
            )
        numeric_id = F.coalesce(
            partition_col.try_cast("bigint"),
            F.regexp_substr(partition_col.cast("string"), F.lit(r"\d+")).try_cast(
                "bigint"
            ),
        )
        return F.pmod(
            F.coalesce(
                F.shiftright(numeric_id, ID_BLOCK_BITS), F.xxhash64(partition_col)
            ),
            F.lit(PARTITIONS),
        ).cast("int")

    def _rows(
        self,
        manifest: PartitionManifest,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        paths = [f"{self.folder}/{file}" for file in _invert_index(manifest)]
        schema = (
            StructType([*self._schema])
            .add("_part", "integer")
            .add("_version", "long")
            .add("_present", "boolean")
        )
        df = storage.read_parquet_folders(self.spark, paths, schema)
        if paths:
            # A file may also contain other partitions, and stale rows of partitions that have since been compacted.
            is_in_manifest = F.col("_version") >= _oldest_file_version(
                manifest, F.col("_part")
            )
            df = df.filter(
                _build_range_filter(F.col("_part"), _consecutive_ranges(manifest))
                & is_in_manifest
            )
            df = row_filter(df) if row_filter else df
        if self.keys and any(len(files) > 1 for files in manifest.values()):
            df = last_per_group(df, self.keys, ["_version", "_present"])
        return df.filter("_present").select(*self._schema.names)

    def _write(self, folder: str, df: DataFrame) -> PartitionManifest:
        """Write ``df`` as sorted, rebalanced files and return their partition manifest."""
        typed_columns = (
            F.col(field.name).cast(field.dataType) for field in self._schema
        )
        target_path = f"{self.folder}/{folder}"
        versioned_df = df.select(
            *typed_columns,
            F.lit(_version(folder)).cast("bigint").alias("_version"),
            "_present",
        )
        rebalanced_df = versioned_df.withColumn("_part", self._partition()).hint(
            "rebalance", "_part"
        )
        writer = rebalanced_df.sortWithinPartitions(
            "_part", self.partitioned_by
        ).write.mode("overwrite")
        writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            target_path
        )
        grouped_by_file = (
            self.spark.read.schema("_part int")
            .parquet(target_path)
            .groupBy("_metadata.file_name")
        )
        return _invert_index(
            {
                f"{folder}/{name}": partition_ids
                for name, partition_ids in grouped_by_file.agg(
                    F.collect_set("_part")
                ).collect()
            }
        )

    def _compacted(
        self, manifest: PartitionManifest, batch_id: int
    ) -> PartitionManifest:
        """Compact the partitions spread over too many folders and return the updated manifest."""
        fragmented = {
            partition_id: files
            for partition_id, files in manifest.items()
            if len(set(map(_version, files))) > self.compact_after
        }
        if not fragmented:
            return manifest
        unchanged = {
            partition_id: files
            for partition_id, files in manifest.items()
            if partition_id not in fragmented
        }
        return unchanged | self._write(
            _batch_folder_name(COMPACTED, batch_id),
            self._rows(fragmented).withColumn("_present", F.lit(True)),
        )

    def _partitions(self, batch_id: int) -> PartitionManifest:
        """Load the partition manifest as of a batch."""
        partitions_by_file = (
            json.loads(storage.read_marker(self.spark, self._marker(batch_id)))
            if batch_id >= 0
            else {}
        )
        return {
            partition_id: sorted(files, key=_version)
            for partition_id, files in _invert_index(partitions_by_file).items()
        }

    def _last_batch(self, through: int | None = None) -> int:
        """Return the last committed batch id, or -1. Markers are grouped 1,000 per folder to avoid listing them all."""
        for marker_dir in sorted(
            storage.find(self.spark, f"{self.folder}/{DONE_MARKER}/*"), reverse=True
        ):
            batch_ids = (
                int(marker.rpartition("-")[2])
                for marker in storage.find(self.spark, f"{marker_dir}/{CHANGES}-*")
            )
            if eligible_ids := [
                batch_id
                for batch_id in batch_ids
                if through is None or batch_id <= through
            ]:
                return max(eligible_ids)
        return -1

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/{DONE_MARKER}/{batch_id // 1000:016}/{_batch_folder_name(CHANGES, batch_id)}"


def _batch_folder_name(kind: str, batch_id: int) -> str:
    return f"{kind}-{batch_id:08}"


def _version(file: str) -> int:
    """Return the write version of a file or its folder. A batch's compaction is ordered after its changes."""
    kind, _, batch_id = file.partition("/")[0].partition("-")
    return 2 * int(batch_id) + (kind == COMPACTED)


def _oldest_file_version(manifest: PartitionManifest, partition_id: Column) -> Column:
    """Return the version of a partition's oldest file, or null if the partition is not in ``manifest``."""
    versions = [
        _version(manifest[n][0]) if n in manifest else None
        for n in range(max(manifest) + 1)
    ]
    return F.get(F.from_json(F.lit(json.dumps(versions)), "array<long>"), partition_id)


def _invert_index(index: dict) -> dict:
    """Invert a dict of lists, mapping each item to the keys whose lists contain it."""
    keys_by_item = {}
    for key, items in index.items():
        for item in items:
            keys_by_item.setdefault(item, []).append(key)
    return keys_by_item


def _consecutive_ranges(numbers: Collection[int]) -> Iterable[tuple[int, int]]:
    """Return the inclusive start and end of each run of consecutive numbers."""
    return zip(
        sorted(n for n in numbers if n - 1 not in numbers),
        sorted(n for n in numbers if n + 1 not in numbers),
    )


def _build_range_filter(column: Column, ranges: Iterable[Sequence]) -> Column:
    """Build a Parquet pushdown predicate that covers the inclusive ``ranges``. It may also match gaps between them."""
    ranges = sorted(ranges)
    group_size = (
        len(ranges)
        if len(ranges) >= DENSE_RANGES
        else max(math.ceil(len(ranges) / MAX_RANGES), 1)
    )
    groups = (
        ranges[start : start + group_size]
        for start in range(0, len(ranges), group_size)
    )
    return reduce(
        or_,
        (column.between(group[0][0], max(end for _, end in group)) for group in groups),
        F.lit(False),
    )
