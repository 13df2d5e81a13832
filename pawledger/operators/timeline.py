"""Skew-tolerant window operations that avoid processing all rows of a key in one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which can take hours for a catch-all hot key.
A ``Timeline`` splits each key's rows into sections and works in two passes. The first windows each section
independently. The second brings together only the boundary rows of a key's sections to propagate values between
them, while interior rows stay partitioned by section. The result is identical to that of a single window.

Section boundaries follow Spark's range partitioning, so no section is larger than a partition, regardless of how
timestamps and IDs are distributed. Range partitioning is skipped when the input files are small.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName, as_column, differs, named
from pawledger.operators.skew import build_hot_id_predicate
from pawledger.storage import all_inputs_fit_broadcast


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate, with a function that merges in the partial result from preceding sections."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    include_current: bool = True

    @classmethod
    def total(cls, value: ColumnOrName) -> RunningAggregate:
        """Build a running sum. ``value`` must not be null."""
        return cls(
            as_column(value),
            F.sum,
            lambda section_sum, carry: section_sum + F.coalesce(carry, F.lit(0)),
        )

    @classmethod
    def latest(
        cls, value: ColumnOrName, include_current: bool = True
    ) -> RunningAggregate:
        """Build a forward fill that returns the latest non-null value."""
        return cls(
            as_column(value),
            lambda v: F.last(v, ignorenulls=True),
            F.coalesce,
            include_current,
        )


@dataclass(frozen=True)
class Timeline:
    """The partitioning and ordering for skew-tolerant window operations.

    Attributes:
        keys: The partition key columns.
        order: Sort keys that uniquely order the rows of each key.
        stretch: Expressions that are constant over contiguous ranges of the sort order and subdivide sections.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    stretch: Sequence[Column] = ()

    @classmethod
    def by_day(
        cls, keys: Sequence[str], time_col: str, *tiebreakers: ColumnOrName
    ) -> Timeline:
        """Build a timeline ordered by ``time_col``, with sections of at most one day."""
        return cls(keys, [time_col, *tiebreakers], [F.to_date(time_col)])

    def neighbours(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` and ``next_<column>`` for each of ``columns``.

        Rows where a column is null are skipped, and get null previous and next values for that column.
        """

        def build_lag_lead_cols(window: WindowSpec) -> dict[str, Column]:
            return {
                f"{prefix}_{name}": F.when(
                    F.col(name).isNotNull(),
                    F.expr(f"{function}(`{name}`) IGNORE NULLS").over(window),
                )
                for name in columns
                for prefix, function in (("previous", "lag"), ("next", "lead"))
            }

        def is_boundary_row(name: str) -> Column:
            return F.col(name).isNotNull() & (
                F.isnull(f"previous_{name}") | F.isnull(f"next_{name}")
            )

        sectioned_df = self._sectioned(rows).withColumns(
            build_lag_lead_cols(self._inside())
        )
        flagged_df = self._with_lane(
            sectioned_df, reduce(operator.or_, map(is_boundary_row, columns))
        )
        merged_cols = {
            name: F.coalesce(name, fallback)
            for name, fallback in build_lag_lead_cols(self._across()).items()
        }
        return flagged_df.select(*rows.columns, *named(merged_cols))

    def runs(self, rows: DataFrame, state_cols: Sequence[str]) -> DataFrame:
        """Return the rows where ``state_cols`` change, each with the next such row as the struct ``next_run``."""
        state = F.struct(*state_cols)
        row_struct = F.struct(*rows.columns)
        section_window = self._inside()
        boundary_window = self._across()
        run_starts_df = (
            self._sectioned(rows)
            .withColumn("_changed", differs(state, F.lag(state).over(section_window)))
            .filter("_changed")
            .withColumns(
                {
                    "next_run": F.lead(row_struct).over(section_window),
                    "_nth": F.row_number().over(section_window),
                }
            )
        )
        # A section's first row may continue a run from the previous section. Its second row then ends that run,
        # so it is also treated as a boundary row.
        return (
            self._with_lane(run_starts_df, (F.col("_nth") <= 2) | F.isnull("next_run"))
            .withColumn(
                "_changed",
                (F.col("_nth") > 1)
                | differs(state, F.lag(state).over(boundary_window)),
            )
            .filter("_changed")
            .select(
                *rows.columns,
                F.coalesce("next_run", F.lead(row_struct).over(boundary_window)).alias(
                    "next_run"
                ),
            )
        )

    def short_runs(self, rows: DataFrame, state_cols: Sequence[str]) -> DataFrame:
        """Compute ``runs`` with a single window and no sections, for keys whose rows are known to fit in one task."""
        state = F.struct(*state_cols)
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        run_starts_df = rows.withColumn(
            "_changed", differs(state, F.lag(state).over(key_window))
        ).filter("_changed")
        return run_starts_df.select(
            *rows.columns,
            F.lead(F.struct(*rows.columns)).over(key_window).alias("next_run"),
        )

    def running(
        self,
        rows: DataFrame,
        output_filter: Column | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates computed over all rows, returning only the rows that match ``output_filter``."""
        section_window = self._inside()
        boundary_window = self._across()
        full_section_window = Window.partitionBy(*self.keys, "_section")
        partial_cols, carry_cols, merged_cols = {}, {}, {}
        for name, agg in aggregates.items():
            inclusive_col = f"_through_{name}"
            exclusive_col = f"_before_{name}"
            carry_col = f"_earlier_{name}"
            partial_cols[inclusive_col] = agg.aggregate(agg.value).over(
                _cumulative_frame(section_window, 0)
            )
            partial_cols[exclusive_col] = agg.aggregate(agg.value).over(
                _cumulative_frame(section_window, -1)
            )
            preceding_sections_agg = agg.aggregate(F.col(inclusive_col)).over(
                _cumulative_frame(boundary_window, -1)
            )
            carry_cols[carry_col] = F.when(F.col("_closes"), preceding_sections_agg)
            merged_cols[name] = agg.merge(
                F.col(inclusive_col if agg.include_current else exclusive_col),
                F.first(carry_col, ignorenulls=True).over(full_section_window),
            )
        flag_cols = {
            "_closes": F.lead(F.lit(False), default=True).over(section_window),
            "_wanted": F.lit(True) if output_filter is None else output_filter,
        }
        partial_df = (
            self._sectioned(rows)
            .withColumns(partial_cols | flag_cols)
            .filter(F.col("_wanted") | F.col("_closes"))
        )
        return (
            self._with_lane(partial_df, F.col("_closes"))
            .withColumns(carry_cols)
            .withColumns(merged_cols)
            .filter("_wanted")
            .drop("_section", "_lane", *flag_cols, *partial_cols, *carry_cols)
        )

    def running_distinct(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Compute ``running`` over deduplicated rows. Requires a single key column and counts rows per key eagerly.

        Only hot keys are split into sections. All other rows are shuffled and sorted once, and duplicates
        are detected as ties in the sort order.
        """
        (key,) = self.keys
        hot_predicate = (
            None
            if all_inputs_fit_broadcast(rows)
            else build_hot_id_predicate(rows, key)
        )
        is_hot = F.lit(False) if hot_predicate is None else hot_predicate
        key_window = Window.partitionBy(key).orderBy(*self.order)
        running_cols = {
            name: agg.aggregate(agg.value).over(
                _cumulative_frame(key_window, 0 if agg.include_current else -1)
            )
            for name, agg in aggregates.items()
        }
        non_hot_df = (
            rows.filter(~is_hot)
            .withColumn(
                "_is_new", F.row_number().over(key_window) == F.rank().over(key_window)
            )
            .filter("_is_new")
            .drop("_is_new")
            .withColumns(running_cols)
        )
        return non_hot_df.unionByName(
            self.running(rows.filter(is_hot).distinct(), **aggregates)
        )

    def _sectioned(self, rows: DataFrame) -> DataFrame:
        if self.keys and all_inputs_fit_broadcast(rows):
            return rows.withColumn("_section", F.struct(F.lit(0), *self.stretch))
        partitioned_df = rows.repartitionByRange(*self.keys, *self.order)
        return partitioned_df.withColumn(
            "_section", F.struct(F.spark_partition_id(), *self.stretch)
        )

    @staticmethod
    def _with_lane(rows: DataFrame, is_boundary: Column) -> DataFrame:
        """Add the ``_lane`` partition key: null for boundary rows, to group them per key, and the section otherwise."""
        return rows.withColumn("_lane", F.when(~is_boundary, F.col("_section")))

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_section").orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_lane").orderBy(*self.order)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
