"""Sessionization and overlap joins for time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName
from pawledger.functions.dates import to_interval
from pawledger.operators.groups import Combiner, stack
from pawledger.operators.skew import hot_key_join
from pawledger.operators.timeline import RunningAggregate, Timeline

POSITIONS_PER_ROW = 4096


@dataclass(frozen=True)
class Sessionizer:
    """Merges each key's intervals into sessions (the ``chain`` column) when they are at most ``gap`` apart.

    Intervals that start on the same day always share a session, so they are pre-aggregated to one row, and the
    number of days bounds the rows sorted per key. For point events, ``start`` and ``end`` are the same column.
    Session aggregates are specified as ``(F.sum | F.min | F.max, value)``.
    """

    keys: Sequence[str]
    start: str
    end: str
    gap: timedelta

    def __post_init__(self) -> None:
        if self.gap < timedelta(days=1):
            raise ValueError("The gap that a chain bridges must be at least one day.")

    def merged(
        self, df: DataFrame, **aggregates: tuple[Combiner, ColumnOrName]
    ) -> DataFrame:
        """Return one row per key and ``chain`` (numbered from 1) with ``chain_start``, ``chain_end`` and aggregates."""
        aggregates = self._with_ends(aggregates)
        session_aggs = (
            agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
        )
        return (
            self._days(df, aggregates).groupBy(*self.keys, "chain").agg(*session_aggs)
        )

    def labelled(
        self, df: DataFrame, **aggregates: tuple[Combiner, ColumnOrName]
    ) -> DataFrame:
        """Add the session columns described in ``merged`` to every row. Rows with a null key are dropped."""
        aggregates = self._with_ends(aggregates)
        session_window = Window.partitionBy(*self.keys, "chain")
        session_aggs = {
            name: agg_func(name).over(session_window)
            for name, (agg_func, _) in aggregates.items()
        }
        daily_df = self._days(df, aggregates).withColumns(session_aggs)
        return (
            df.withColumn("_day", F.to_date(self.start))
            .join(daily_df, [*self.keys, "_day"])
            .drop("_day")
        )

    def _with_ends(self, aggregates: dict) -> dict:
        return {
            "chain_start": (F.min, self.start),
            "chain_end": (F.max, self.end),
            **aggregates,
        }

    def _days(self, df: DataFrame, aggregates: dict) -> DataFrame:
        day_window = Window.partitionBy(*self.keys).orderBy("_day")
        previous_max_end = F.max("chain_end").over(
            day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = F.col("chain_start") - previous_max_end <= to_interval(
            self.gap
        )
        return (
            df.filter(F.col(self.start).isNotNull())
            .groupBy(*self.keys, F.to_date(self.start).alias("_day"))
            .agg(
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in aggregates.items()
                )
            )
            .withColumn("_opens", F.when(continues_session, 0).otherwise(1))
            .withColumn("chain", F.sum("_opens").over(day_window).cast("int"))
            .drop("_opens")
        )


def overlaps(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], bucket_days: int = 7
) -> DataFrame:
    """Join two interval DataFrames on ``keys`` and return the intersections of their intervals.

    Input and output intervals are half-open: [``start_time``, ``end_time``). Intervals are joined only within
    the date buckets that they both cover, and skewed buckets are also salted.
    """
    first_bucket, last_bucket = (
        F.floor(F.unix_date(F.to_date(time_col)) / bucket_days)
        for time_col in ("start_time", "end_time")
    )

    def explode_to_buckets(intervals_df: DataFrame) -> DataFrame:
        return (
            intervals_df.filter(F.col("start_time") < F.col("end_time"))
            .withColumn("_bucket", F.explode(F.sequence(first_bucket, last_bucket)))
            .withColumn("_starts_here", F.col("_bucket") == first_bucket)
        )

    right_renames = {
        "start_time": "_other_start",
        "end_time": "_other_end",
        "_starts_here": "_other_starts_here",
    }
    intersection = {
        "start_time": F.greatest("start_time", "_other_start"),
        "end_time": F.least("end_time", "_other_end"),
    }
    return (
        hot_key_join(
            explode_to_buckets(large_df),
            explode_to_buckets(small_df).withColumnsRenamed(right_renames),
            [*keys, "_bucket"],
        )
        # Deduplicate pairs: two intervals may share several buckets, but only one of those contains either start.
        .filter(F.col("_starts_here") | F.col("_other_starts_here"))
        .withColumns(intersection)
        .filter(F.col("start_time") < F.col("end_time"))
        .drop("_bucket", "_starts_here", *right_renames.values())
    )


def with_start_ranks(
    intervals_df: DataFrame, key_col: str, member_col: str
) -> DataFrame:
    """Assign each interval a ``rank`` within its key, ordered by start time.

    An interval overlaps a later one if and only if the later one's rank is at most its ``last_rank``. Intervals
    with the same ``member_col`` value must have distinct start times.
    """

    def make_endpoint(time_col: str, is_start: int) -> Column:
        return F.struct(F.col(time_col).alias("time"), F.lit(is_start).alias("opens"))

    endpoints_df = intervals_df.filter(F.col("start_time") < F.col("end_time")).select(
        key_col,
        member_col,
        "start_time",
        F.inline(F.array(make_endpoint("start_time", 1), make_endpoint("end_time", 0))),
    )
    return (
        Timeline.by_day([key_col], "time", "opens", member_col)
        .running(endpoints_df, started=RunningAggregate.total("opens"))
        .groupBy(key_col, member_col, "start_time")
        .agg(F.min("started").alias("rank"), F.max("started").alias("last_rank"))
        .drop("start_time")
    )


def build_overlap_hubs(
    ranked_df: DataFrame, key_col: str, member_col: str
) -> DataFrame:
    """Encode which intervals from ``with_start_ranks`` overlap, without enumerating the pairs.

    The range of ranks that an interval overlaps is split into aligned power-of-two blocks, as in a segment
    tree. Each block is a ``hub``, with the intervals that span it on one ``side`` and those ranked inside it
    on the other. Two intervals overlap if and only if they are on opposite sides of some hub. For n mutually
    overlapping intervals, this needs n log n rows instead of n^2.
    """
    spanning_df = (
        ranked_df.filter(F.col("last_rank") > F.col("rank"))
        .withColumn(
            "level",
            F.explode(
                F.sequence(F.lit(0), F.ceil(F.log2(F.col("last_rank") - F.col("rank"))))
            ),
        )
        .withColumn("block", F.explode(_blocks_at_level()))
        .filter(F.col("block").isNotNull())
    )
    block_start = F.expr("shiftleft(block, level)")
    block_end = F.expr("shiftleft(block + 1, level) - 1")
    contained_df = (
        spanning_df.select(key_col, "level", "block")
        .distinct()
        .withColumn(
            "stretch",
            F.explode(F.sequence(block_start, block_end, F.lit(POSITIONS_PER_ROW))),
        )
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    "stretch",
                    F.least(F.col("stretch") + POSITIONS_PER_ROW - 1, block_end),
                )
            ),
        )
        .join(ranked_df, [key_col, "rank"])
    )
    hub_members_df = stack(
        spanning_df.withColumn("side", F.lit(True)),
        contained_df.withColumn("side", F.lit(False)),
    )
    return hub_members_df.select(
        member_col, F.struct(key_col, "level", "block").alias("hub"), "side"
    )


def _blocks_at_level() -> Column:
    """Return the first and last full blocks of a level in an interval's rank range, unless a parent block covers them."""
    first_block = F.expr("shiftright(rank, level) + 1")
    end_block_exclusive = F.expr("shiftright(last_rank + 1, level)")
    has_blocks = first_block < end_block_exclusive
    return F.array(
        F.when(has_blocks & (first_block.bitwiseAND(1) == 1), first_block),
        F.when(
            has_blocks & (end_block_exclusive.bitwiseAND(1) == 1),
            end_block_exclusive - 1,
        ),
    )
