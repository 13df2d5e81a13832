"""Skew-tolerant joins to a lookup table with one row per key, where a hot key may dominate the other side."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.operators.bloom import BloomFilter
from pawledger.storage import fits_broadcast, materialize, all_inputs_fit_broadcast

ROWS_PER_SALT = 1000
MAX_SALTS = 4096

# Limits the broadcast size. Any key outside the top 1,000 holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# An ID takes a few bytes on disk, but about 100 bytes in a broadcast.
MAX_BROADCAST_MEMBERS = 1_000_000


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a salted join, salting each hot key in proportion to its row count and replicating its lookup row.

    ``sizes`` holds the key columns followed by a row count; if omitted, ``rows`` is scanned again to compute it.
    Estimates are fine, as they only affect partition balance. The join is null-safe. ``how`` is inner,
    left, left_semi or left_anti. Salting is skipped when the input files of ``rows`` are small.
    """
    if all_inputs_fit_broadcast(rows):
        return null_safe_join(rows, lookup, keys, how)
    hot_keys_df = _find_hot_keys(
        rows.groupBy(*keys).count() if sizes is None else sizes, keys
    )
    return null_safe_join(
        _add_salt(rows, hot_keys_df, keys),
        _copied(lookup, hot_keys_df, keys),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def left_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, "left")`` using ``hot_key_join``. Null keys never match."""
    if all_inputs_fit_broadcast(rows):
        return rows.join(lookup, list(keys), "left")
    joined_df = hot_key_join(rows, lookup.dropna(subset=list(keys)), keys, "left")
    return joined_df.select(*keys, *joined_df.drop(*keys).columns)


def build_hot_id_predicate(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate matching only rows with a hot ID, or None if there are none. Counts rows eagerly."""
    hot_ids = [
        row[key] for row in _find_hot_keys(rows.groupBy(key).count(), [key]).collect()
    ]
    if not hot_ids:
        return None
    is_hot_id = F.col(key).isin([value for value in hot_ids if value is not None])
    return (
        F.col(key).isNull() | is_hot_id
        if None in hot_ids
        else F.col(key).isNotNull() & is_hot_id
    )


class PrepartitionedTable:
    """The large side of repeated ``hot_key_join`` calls, shuffled once and cached. Its key must not be null."""

    def __init__(self, rows: DataFrame, key: str, num_partitions: int) -> None:
        self.key = key
        self.hot = materialize(
            _find_hot_keys(rows.groupBy(key).count(), [key]), "hot-keys"
        )
        salted_df = _add_salt(rows, self.hot, [key]).repartition(
            num_partitions, key, "_salt"
        )
        self.rows = salted_df.sortWithinPartitions(key, "_salt").persist()
        # The planner only uses a cached table's partitioning once the cache is materialized.
        self.rows.count()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join with ``lookup``, shuffling only the lookup side."""
        return self.rows.join(
            _copied(lookup, self.hot, [self.key]), [self.key, "_salt"]
        ).drop("_salt")


def measured_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Materialize the lookup, then use a broadcast join if its files are small and ``hot_key_join`` otherwise.

    ``size`` optionally names a lookup column that holds the row count of each key.
    """
    lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return hot_key_join(
        rows, lookup, keys, how, lookup.select(*keys, size) if size else None
    )


@dataclass(frozen=True)
class CohortFilter:
    """A null-safe filter that matches much larger tables against the distinct ``keys`` of a cohort.

    The keys are broadcast if both their count and file size are small. Otherwise a bounded-size Bloom filter
    (``sieve``) is broadcast, and only the rows that pass it are shuffled for the exact join.
    """

    keys: DataFrame
    sieve: BloomFilter | None

    @classmethod
    def of(cls, cohort: DataFrame, *columns: str) -> CohortFilter:
        """Build a filter from the distinct values of ``columns`` in ``cohort``."""
        keys_df = cohort.select(*columns).distinct()
        if fits_broadcast(keys_df) and cohort.count() <= MAX_BROADCAST_MEMBERS:
            return cls(keys_df, None)
        keys_df = materialize(keys_df, "members")
        can_broadcast = (
            fits_broadcast(keys_df) and keys_df.count() <= MAX_BROADCAST_MEMBERS
        )
        return cls(keys_df, None if can_broadcast else BloomFilter.of(keys_df))

    def select_from(self, rows: DataFrame, exact: bool = True) -> DataFrame:
        """Return the rows whose key is in the cohort (semi-join).

        Use ``exact=False`` if the result is joined to the cohort again later. A few false-positive keys may then
        keep all their rows, but ``rows`` is scanned only once and is not shuffled.
        """
        if self.sieve is None:
            return null_safe_join(
                rows, F.broadcast(self.keys), self.keys.columns, "left_semi"
            )
        candidates_df, _ = self.sieve.split(rows)
        # Use an inner join, because the optimizer may push a semi-join below the Bloom filter.
        return (
            hot_key_join(candidates_df, self.keys, self.keys.columns)
            if exact
            else candidates_df
        )

    def remove_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the cohort (anti-join)."""
        if self.sieve is None:
            return null_safe_join(
                rows, F.broadcast(self.keys), self.keys.columns, "left_anti"
            )
        candidates_df, unmatched_df = self.sieve.split(rows)
        flagged_df = hot_key_join(
            candidates_df,
            self.keys.withColumn("_member", F.lit(True)),
            self.keys.columns,
            "left",
        )
        return unmatched_df.unionByName(
            flagged_df.filter(F.isnull("_member")).drop("_member")
        )


def filter_by_cohort(
    rows: DataFrame, cohort: DataFrame, *columns: str, exact: bool = True
) -> DataFrame:
    """Return the rows that match ``cohort`` on ``columns``; see ``CohortFilter``."""
    return CohortFilter.of(cohort, *columns).select_from(rows, exact)


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns from ``rows``."""
    right_keys = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(right_df.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    large_keys_df = sizes.toDF(*keys, "_rows").filter(F.col("_rows") > ROWS_PER_SALT)
    num_salts = F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast(
        "int"
    )
    return (
        large_keys_df.orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("_salts"))
    )


def _add_salt(rows: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Hashing the partition ID spreads out duplicate rows. Unlike row position, it is stable across task retries.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.coalesce(
        F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.col("_salts")),
        F.lit(0),
    )
    return (
        null_safe_join(rows, F.broadcast(hot), keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )


def _copied(lookup: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce(F.col("_salts") - 1, F.lit(0)))
    return (
        null_safe_join(lookup, F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(salts))
        .drop("_salts")
    )
