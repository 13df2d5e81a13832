"""Checksummed archives for verifying a copy and locating the rows that differ.

Alongside its rows, an archive stores a Merkle tree of years, months and days (Merkle, 1987). A day's digest is derived
from the sum of its SHA-256 row hashes. The sum is independent of row order and file layout and can be partially
aggregated before the shuffle, but unlike XOR it does not cancel out duplicate rows. Each parent digest is the hash of
its children. The digests detect accidental corruption, not tampering by someone who can rewrite them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger import storage
from pawledger.functions.columns import first_match
from pawledger.operators.groups import stack
from pawledger.operators.skew import measured_join
from pawledger.sources.schemas import SchemaError

DIGEST_LEVELS = ("year", "month", "day")
UNDATED_PARTITION = "undated"
ROOT_BRANCH = ""
EMPTY_DIGEST = hashlib.sha256().hexdigest()
DIGEST_SCHEMA = "level string, branch string, parent string, rows long, digest string"

# Rows are hashed as JSON, which names each non-null column. These options keep timestamps exact and unambiguous.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Hashes are summed in four chunks of 15 hex digits, cast to decimals wide enough to avoid overflow.
DIGEST_CHUNKS = 4
DIGEST_CHUNK_DIGITS = 15


@dataclass(frozen=True)
class SealedArchive:
    """A table in ``folder``, partitioned by month and sorted by day, stored with its Merkle tree digests."""

    spark: SparkSession
    folder: str

    def write(self, rows: DataFrame, time: str) -> SealedArchive:
        """Archive ``rows`` by the date of their ``time`` column. Digests come from the written files, not ``rows``."""
        storage.claim_output_folder(self.spark, self.folder)
        day = F.coalesce(F.to_date(time).cast("string"), F.lit(UNDATED_PARTITION))
        partitioned_df = rows.withColumns(
            {"archive_month": _parent_branch(day), "archive_day": day}
        ).hint("rebalance", "archive_month")
        with storage.staging(self.spark, self.folder) as staging_dir:
            writer = partitioned_df.sortWithinPartitions(
                "archive_month", "archive_day"
            ).write.partitionBy("archive_month")
            writer.parquet(f"{staging_dir}/rows")
            _compute_digests(
                self.spark.read.schema(partitioned_df.schema).parquet(
                    f"{staging_dir}/rows"
                )
            ).write.parquet(f"{staging_dir}/digests")
            storage.leave_marker(
                self.spark, f"{staging_dir}/_columns", partitioned_df.schema.json()
            )
            storage.promote_staged_folder(
                self.spark, staging_dir, self._current, self.folder
            )
        return self

    def reseal(self) -> SealedArchive:
        """Recompute the digests from the current rows. Required for a copy whose digests were copied with its data."""
        storage.replace_parquet(
            _compute_digests(self._filed()), f"{self._current}/digests", self.folder
        )
        return self

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return the rows with their ``archive_day``. If ``days`` is given, only their month partitions are scanned."""
        return self._filed(days).drop("archive_month")

    def digests(self) -> DataFrame:
        """Return ``parent``, ``rows`` and ``digest`` per ``level`` and ``branch``. Undated rows have their own branch."""
        return self.spark.read.schema(DIGEST_SCHEMA).parquet(f"{self._current}/digests")

    @property
    def _current(self) -> str:
        return f"{self.folder}/current"

    def _filed(self, days: Sequence[str] | None = None) -> DataFrame:
        root = f"{self._current}/rows"
        schema = StructType.fromJson(
            json.loads(storage.read_marker(self.spark, f"{self._current}/_columns"))
        )
        if days is None:
            return storage.read_parquet_folders(self.spark, [root], schema)
        month_paths = {f"{root}/archive_month={day.rsplit('-', 1)[0]}" for day in days}
        existing_paths = [
            path for path in month_paths if storage.exists(self.spark, path)
        ]
        return storage.read_parquet_folders(
            self.spark, existing_paths, schema, basePath=root
        ).filter(F.col("archive_day").isin(*days))


@dataclass(frozen=True)
class VerificationResult:
    """The result of comparing a copy with its archive.

    Attributes:
        damaged_days: The days whose rows differ; empty if the copy matches.
        branches: Every branch from either side, with both row counts, both digests and an ``intact`` flag.
        differences: Each row whose count differs between the sides, with both counts and its ``fault``.
    """

    damaged_days: list[str]
    branches: DataFrame
    differences: DataFrame


def verify(
    archive: SealedArchive, copy: SealedArchive, output_dir: str, key: str | None = None
) -> VerificationResult:
    """Compare the Merkle trees of two archives top-down, reading only the days that differ.

    Differences are written to ``<output_dir>/differences`` and classified as lost, doubled or added. If ``key`` is
    given, a row with the same key but different values is classified as changed, and both versions are listed.
    """
    if archive.read([]).dtypes != copy.read([]).dtypes:
        raise SchemaError(f"{archive.folder} and {copy.folder} have different columns.")
    storage.claim_output_folder(archive.spark, output_dir)
    branches_df = _join_digests(archive.digests(), copy.digests())
    mismatched_branches = [ROOT_BRANCH]
    for level in DIGEST_LEVELS:
        is_candidate = (F.col("level") == level) & F.col("parent").isin(
            mismatched_branches
        )
        mismatched_branches = sorted(
            branch
            for (branch,) in branches_df.filter(is_candidate & ~F.col("intact"))
            .select("branch")
            .collect()
        )
    diff_df = _diff_rows(
        archive.read(mismatched_branches), copy.read(mismatched_branches), key
    )
    return VerificationResult(
        mismatched_branches,
        branches_df,
        storage.replace_parquet(diff_df, f"{output_dir}/differences", output_dir),
    )


def _parent_branch(branch: Column) -> Column:
    """Return the month of a day branch, or the year of a month branch."""
    return F.regexp_replace(branch, r"-\d\d$", "")


def _compute_digests(partitioned_df: DataFrame) -> DataFrame:
    row_struct = F.struct(*partitioned_df.drop("archive_month", "archive_day").columns)
    chunks = (
        F.substring("hash", 1 + index * DIGEST_CHUNK_DIGITS, DIGEST_CHUNK_DIGITS)
        for index in range(DIGEST_CHUNKS)
    )
    chunk_sums = (
        F.sum(F.conv(chunk, 16, 10).cast("decimal(28,0)")) for chunk in chunks
    )
    daily_df = (
        partitioned_df.select(
            F.col("archive_day").alias("branch"),
            F.sha2(F.to_json(row_struct, TIMESTAMP_FORMAT_OPTIONS), 256).alias("hash"),
        )
        .groupBy("branch")
        .agg(
            F.count("*").alias("rows"),
            F.sha2(F.concat_ws(" ", F.count("*"), *chunk_sums), 256).alias("digest"),
        )
    )

    def roll_up(children_df: DataFrame) -> DataFrame:
        sorted_digests = F.sort_array(
            F.collect_list(F.concat_ws(" ", "branch", "digest"))
        )
        return children_df.groupBy(_parent_branch(F.col("branch")).alias("branch")).agg(
            F.sum("rows").alias("rows"),
            F.sha2(F.array_join(sorted_digests, "\n"), 256).alias("digest"),
        )

    daily_df = storage.materialize(daily_df, "day-digests")
    levels = zip(
        DIGEST_LEVELS, (roll_up(roll_up(daily_df)), roll_up(daily_df), daily_df)
    )
    parent = F.when(F.col("level") == DIGEST_LEVELS[0], ROOT_BRANCH).otherwise(
        _parent_branch(F.col("branch"))
    )
    return stack(
        *(rows.withColumn("level", F.lit(level)) for level, rows in levels)
    ).withColumn("parent", parent)


def _join_digests(archive_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    def prefix_columns(digests_df: DataFrame, prefix: str) -> DataFrame:
        return digests_df.withColumnsRenamed(
            {"rows": f"{prefix}_rows", "digest": f"{prefix}_digest"}
        )

    return (
        prefix_columns(archive_df, "archived")
        .join(prefix_columns(copy_df, "copy"), ["level", "branch", "parent"], "full")
        .fillna(0)
        .fillna(EMPTY_DIGEST, ["archived_digest", "copy_digest"])
        .withColumn("intact", F.col("archived_digest") == F.col("copy_digest"))
    )


def _diff_rows(archive_df: DataFrame, copy_df: DataFrame, key: str | None) -> DataFrame:
    archive_count = F.col("in_archive")
    copy_count = F.col("in_copy")
    diff_df = storage.materialize(
        stack(
            archive_df.withColumn("_copied", F.lit(False)),
            copy_df.withColumn("_copied", F.lit(True)),
        )
        .groupBy(*archive_df.columns)
        .agg(
            F.count_if(~F.col("_copied")).alias("in_archive"),
            F.count_if("_copied").alias("in_copy"),
        )
        .filter(archive_count != copy_count),
        "unequal-rows",
    )
    fault = first_match(
        [(copy_count < archive_count, "lost"), (archive_count > 0, "doubled")], "added"
    )
    if key is None:
        return diff_df.withColumn("fault", fault)
    has_lost_and_added = F.bool_or(fault == "lost") & F.bool_or(fault == "added")
    flagged_df = measured_join(
        diff_df, diff_df.groupBy(key).agg(has_lost_and_added.alias("_changed")), [key]
    )
    is_changed = F.col("_changed") & F.isnotnull(key) & (fault != "doubled")
    return flagged_df.withColumn(
        "fault", F.when(is_changed, "changed").otherwise(fault)
    ).drop("_changed")
