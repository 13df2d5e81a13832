"""History tables clustered by key and time, so that a lookup on either column reads few files.

Rows are written in Z-order over quantile buckets (bands) of both columns. A zone map stores the min/max key and time
for each file and key bucket. A lookup joins its requests to the zone map by bucket and prunes files that cannot
contain a match. Within the remaining files, predicate pushdown lets Parquet skip row groups and pages.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger import storage
from pawledger.functions.dates import to_ntz_literal
from pawledger.operators.skew import measured_join
from pawledger.operators.zorder import RangeBuckets, interleave_bits

ROWS_PER_FILE = 4_000_000
MIN_FILES = 16
MAX_BAND_BITS = 12

# Up to this many keys are pushed down to Parquet as an IN list; larger sets are pushed down as a min/max range.
MAX_LISTED_KEYS = 100

ZONE_MAP_SCHEMA = (
    "file string, band int, least_key long, greatest_key long, earliest timestamp_ntz, latest timestamp_ntz, "
    "file_rows long"
)
SCAN_STATS_SCHEMA = (
    "files_read long, files_stored long, rows_read long, rows_stored long"
)

Keys = DataFrame | Collection[int]
TimeBound = date | Column | None


@dataclass(frozen=True)
class Reading:
    """Scan statistics for a lookup: the files opened and the rows they contain, alongside the table totals."""

    files_read: int
    files_stored: int
    rows_read: int
    rows_stored: int


@dataclass(frozen=True)
class LookupResult:
    """The matching ``rows`` of a lookup and its scan statistics (``reading``)."""

    rows: DataFrame
    reading: Reading


@dataclass(frozen=True)
class ClusteredHistory:
    """A table in ``folder``, clustered by an integer ``key`` column and a ``timestamp_ntz`` ``time`` column."""

    spark: SparkSession
    folder: str
    key: str = "animal_id"
    time: str = "last_updated"

    def write(
        self, rows: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> ClusteredHistory:
        """Overwrite the table with ``rows``. Existing data is replaced only after the staged write completes."""
        storage.claim_output_folder(self.spark, self.folder)
        row_count = rows.count()
        num_files = max(math.ceil(row_count / rows_per_file), MIN_FILES)
        bits = min(num_files.bit_length() + 2, MAX_BAND_BITS)
        key = F.col(self.key)
        day = F.unix_date(F.to_date(self.time))
        key_buckets, day_buckets = RangeBuckets.of_equal_size(rows, [key, day], bits)
        # The hash lets rows with the same key and time, such as a catch-all record's undated rows, span several files.
        sort_cols = ["_place", self.key, self.time, F.xxhash64(*rows.columns)]
        clustered_df = (
            rows.withColumns(
                {
                    "_key_band": key_buckets.number_of(key),
                    "_day_band": day_buckets.number_of(day),
                }
            )
            .select(
                *rows.columns,
                interleave_bits(["_key_band", "_day_band"], bits).alias("_place"),
            )
            .repartitionByRange(num_files, *sort_cols)
            .sortWithinPartitions(*sort_cols[:-1])
            .drop("_place")
        )
        with storage.staging(self.spark, self.folder) as staging_dir:
            clustered_df.write.parquet(f"{staging_dir}/rows")
            staged_df = self.spark.read.schema(rows.schema).parquet(
                f"{staging_dir}/rows"
            )
            self._zones(staged_df, key_buckets).write.parquet(f"{staging_dir}/zones")
            table_stats = {"files": len(staged_df.inputFiles()), "rows": row_count}
            layout = {
                "columns": rows.schema.toDDL(),
                "key_cuts": key_buckets.cuts,
                **table_stats,
            }
            storage.leave_marker(
                self.spark, f"{staging_dir}/_layout", json.dumps(layout)
            )
            storage.promote_staged_folder(
                self.spark, staging_dir, self._current, self.folder
            )
        return self

    def lookup(
        self, keys: Keys | None = None, start: TimeBound = None, end: TimeBound = None
    ) -> LookupResult:
        """Return the rows for ``keys`` (all keys by default) from ``start`` to ``end``, inclusive.

        An omitted or null bound is unbounded. If ``keys`` is a DataFrame, a bound may be an expression over its
        columns. Multiple ranges for one key are merged into a single covering range. Rows with a null time match only
        if both ends are unbounded. Scan statistics are recorded and available from ``readings``.
        """
        layout = json.loads(storage.read_marker(self.spark, f"{self._current}/_layout"))
        zones_df = self.spark.read.schema(ZONE_MAP_SCHEMA).parquet(
            f"{self._current}/zones"
        )
        start = to_ntz_literal(start)
        end = to_ntz_literal(end)
        if keys is not None:
            requests_df = self._requests(keys, start, end)
            start, end = F.col("_first"), F.col("_last")
            bucketed_df = requests_df.withColumn(
                "band", RangeBuckets(layout["key_cuts"]).number_of(F.col(self.key))
            )
            zones_df = measured_join(bucketed_df, zones_df, ["band"])
            zones_df = zones_df.filter(
                F.col(self.key).between(F.col("least_key"), F.col("greatest_key"))
            )
        matching_zones_df = zones_df.filter(_overlaps("earliest", "latest", start, end))
        file_row_counts = dict(
            matching_zones_df.select("file", "file_rows").distinct().collect()
        )

        paths = [f"{self._current}/rows/{name}" for name in file_row_counts]
        rows = storage.read_parquet_folders(
            self.spark, paths, StructType.fromDDL(layout["columns"])
        )
        if keys is not None:
            rows = measured_join(
                rows.filter(self._bounds_of(requests_df)), requests_df, [self.key]
            )
        stats = Reading(
            len(file_row_counts),
            layout["files"],
            sum(file_row_counts.values()),
            layout["rows"],
        )
        storage.leave_marker(
            self.spark,
            f"{self.folder}/readings/{uuid.uuid4().hex}.json",
            json.dumps(asdict(stats)),
        )
        return LookupResult(
            rows.filter(_overlaps(self.time, self.time, start, end)).drop(
                "_first", "_last"
            ),
            stats,
        )

    def readings(self) -> DataFrame:
        """Return the recorded scan statistics, one row per lookup."""
        if not storage.exists(self.spark, f"{self.folder}/readings"):
            return storage.empty_dataframe(
                self.spark, StructType.fromDDL(SCAN_STATS_SCHEMA)
            )
        return self.spark.read.schema(SCAN_STATS_SCHEMA).json(f"{self.folder}/readings")

    @property
    def _current(self) -> str:
        return f"{self.folder}/current"

    def _zones(self, df: DataFrame, key_buckets: RangeBuckets) -> DataFrame:
        zone = F.struct("band", "least_key", "greatest_key", "earliest", "latest")
        key = F.col(self.key).cast("long")
        return (
            df.withColumns(
                {
                    "file": F.col("_metadata.file_name"),
                    "band": key_buckets.number_of(key),
                }
            )
            .groupBy("file", "band")
            .agg(
                F.min(key).alias("least_key"),
                F.max(key).alias("greatest_key"),
                F.min(self.time).alias("earliest"),
                F.max(self.time).alias("latest"),
                F.count("*").alias("rows"),
            )
            .groupBy("file")
            .agg(F.collect_list(zone).alias("zones"), F.sum("rows").alias("file_rows"))
            .select("file", F.inline("zones"), "file_rows")
        )

    def _requests(self, keys: Keys, start: Column, end: Column) -> DataFrame:
        if not isinstance(keys, DataFrame):
            keys = self.spark.range(1).select(
                F.explode(F.lit(list(keys)).cast("array<long>")).alias(self.key)
            )
        ranges_df = keys.dropna(subset=self.key).select(
            self.key, start.alias("_first"), end.alias("_last")
        )
        return storage.materialize(
            ranges_df.groupBy(self.key).agg(*_range_aggregates()), "requests"
        )

    def _bounds_of(self, requests_df: DataFrame) -> Column:
        """Build a predicate that covers every requested row, using literals so it can be pushed down to Parquet."""
        key = F.col(self.key)
        num_keys, min_key, max_key, start, end = requests_df.agg(
            F.count("*"), F.min(key), F.max(key), *_range_aggregates()
        ).first()
        in_time_range = _overlaps(
            self.time, self.time, to_ntz_literal(start), to_ntz_literal(end)
        )
        if num_keys > MAX_LISTED_KEYS:
            return in_time_range & key.between(min_key, max_key)
        return in_time_range & key.isin(
            [value for (value,) in requests_df.select(key).collect()]
        )


def _range_aggregates() -> list[Column]:
    """Return aggregates for the range that covers all ranges in a group. A null (unbounded) end stays null."""
    bound_aggs = {"_first": F.min, "_last": F.max}
    return [
        F.when(F.every(F.isnotnull(name)), agg_func(name)).alias(name)
        for name, agg_func in bound_aggs.items()
    ]


def _overlaps(
    min_time_col: str, max_time_col: str, start: Column, end: Column
) -> Column:
    return (start.isNull() | (F.col(max_time_col) >= start)) & (
        end.isNull() | (F.col(min_time_col) <= end)
    )
