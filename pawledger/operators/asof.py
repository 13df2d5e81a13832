"""As-of joins: find the latest event for a key at a given timestamp.

Probe rows and events are unioned into one timeline and the values are forward-filled, which avoids joining
each probe to every earlier event for its key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.columns import named
from pawledger.operators.groups import stack
from pawledger.operators.skew import left_join_lookup
from pawledger.operators.timeline import RunningAggregate, Timeline


@dataclass(frozen=True)
class AsOfLookup:
    """An event table that supports point-in-time lookups.

    Attributes:
        events: The events to search. Rows with a null timestamp never match.
        keys: The join keys shared by probes and events.
        time: The timestamp column of the events.
        strict: Whether an event must occur strictly before the probe.

    Each requested value is an aggregate expression that breaks ties between events with the same timestamp,
    such as ``F.max("location_id")``. Timestamps where it is null are skipped, so a union of several event
    types can be looked up in one pass.
    """

    events: DataFrame
    keys: Sequence[str]
    time: str
    strict: bool = False

    def join(
        self, probes_df: DataFrame, probe_time_col: str, **aggregates: Column
    ) -> DataFrame:
        """Return every row of ``probes_df`` with the values as of its timestamp, or null if there are none."""
        join_keys = [*self.keys, probe_time_col]
        return left_join_lookup(
            probes_df,
            self.for_distinct(
                probes_df.select(*join_keys), probe_time_col, **aggregates
            ),
            join_keys,
        )

    def for_distinct(
        self, probes_df: DataFrame, probe_time_col: str, **aggregates: Column
    ) -> DataFrame:
        """Return the distinct probes with a non-null timestamp and their values, skipping the final step of ``join``."""
        timeline_df = (
            stack(
                probes_df.withColumn("_is_probe", F.lit(True)),
                self.events.withColumns(
                    {probe_time_col: F.col(self.time), "_is_probe": F.lit(False)}
                ),
            )
            .filter(F.col(probe_time_col).isNotNull())
            .groupBy(*probes_df.columns, "_is_probe")
            .agg(*named(aggregates))
        )
        tiebreaker = F.desc("_is_probe") if self.strict else F.asc("_is_probe")
        return (
            Timeline.by_day(self.keys, probe_time_col, tiebreaker)
            .running(
                timeline_df,
                F.col("_is_probe"),
                **{name: RunningAggregate.latest(name) for name in aggregates},
            )
            .drop("_is_probe")
        )
