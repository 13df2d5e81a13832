"""Range lookups that aggregate a key's events over a window of calendar days around a given date.

This replaces an inequality join followed by an aggregation. Events are pre-aggregated to one row per key
and day, so the number of event rows in each window partition is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName, as_column
from pawledger.operators.groups import Combiner, stack
from pawledger.operators.skew import left_join_lookup


@dataclass(frozen=True)
class RangeAggregate:
    """``F.min``, ``F.max`` or ``F.sum`` of a value over the events in a range of days around the probe date.

    ``first`` and ``last`` are inclusive day offsets from the probe date; earlier days are negative.
    """

    combine: Combiner
    value: ColumnOrName
    first: int = Window.unboundedPreceding
    last: int = 0


@dataclass(frozen=True)
class RangeLookup:
    """An event table that can be aggregated over a range of days around each probe row.

    Attributes:
        events: The event rows. Rows with a null time are ignored.
        keys: The join keys between probes and events.
        time: The date or timestamp column of the events.
    """

    events: DataFrame
    keys: Sequence[str]
    time: str

    def join(
        self,
        probe_df: DataFrame,
        probe_time: ColumnOrName,
        **aggregates: RangeAggregate,
    ) -> DataFrame:
        """Add the range aggregates to every row of ``probe_df``. They are null where no event is in range."""
        dated_df = probe_df.withColumn("_date", F.to_date(probe_time))
        aggregated_df = self.for_distinct(
            dated_df.select(*self.keys, "_date"), "_date", **aggregates
        )
        return left_join_lookup(dated_df, aggregated_df, [*self.keys, "_date"]).drop(
            "_date"
        )

    def for_distinct(
        self,
        probe_df: DataFrame,
        probe_time: ColumnOrName,
        **aggregates: RangeAggregate,
    ) -> DataFrame:
        """Return the distinct probes with a non-null time and their aggregates, skipping the final step of ``join``.

        Each key must have few distinct probes per day, so probes must not include a row ID or a time of day.
        """
        flagged_probe_df = probe_df.withColumns(
            {"_day": F.unix_date(F.to_date(probe_time)), "_is_probe": F.lit(True)}
        )
        event_values_df = self.events.select(
            *self.keys,
            F.unix_date(F.to_date(self.time)).alias("_day"),
            *(as_column(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        daily_df = (
            stack(flagged_probe_df, event_values_df)
            .filter(F.col("_day").isNotNull())
            .groupBy(*flagged_probe_df.columns)
            .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        )
        day_window = Window.partitionBy(*self.keys).orderBy("_day")
        range_cols = {
            name: agg.combine(name).over(day_window.rangeBetween(agg.first, agg.last))
            for name, agg in aggregates.items()
        }
        return (
            daily_df.withColumns(range_cols)
            .filter("_is_probe")
            .drop("_day", "_is_probe")
        )
