"""Per-group row selection, aggregates, ranks and quantiles."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName, named

Combiner = Callable[[ColumnOrName], Column]

GROUP_SALTS = 1024


def stack(*frames: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def first_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **totals: Column,
) -> DataFrame:
    """Return the first row of each group by ``order``, with any additional group aggregates in ``totals``.

    This is an aggregation, so each task shuffles only one row per group, regardless of group size.
    """
    return _select_extreme_row(F.min_by, rows, keys, order, totals)


def last_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **totals: Column,
) -> DataFrame:
    """Like ``first_per_group``, but return the last row by ``order``. Nulls sort first."""
    return _select_extreme_row(F.max_by, rows, keys, order, totals)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
    **totals: tuple[Combiner, ColumnOrName],
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``(F.sum | F.min | F.max, value)``.

    A plain window function would send a whole group to one task. Instead, groups are salted with a hash of
    ``salt_source_col``, the per-salt subtotals are combined, and the result is joined back on the keys and
    salt. Keys must not be null.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_source_col), F.lit(GROUP_SALTS))
    )
    subtotals_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = subtotals_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted_df.join(totals_df, [*keys, "_salt"]).drop("_salt")


def rank_by_count(
    rows: DataFrame, keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank the rows of each group by descending count. Ties share a rank.

    Only the distinct counts are sorted. Counts that sum to n have at most about sqrt(2n) distinct values.
    """
    higher_counts_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = 1 + F.coalesce(F.sum("_tied").over(higher_counts_window), F.lit(0))
    tie_counts_df = rows.groupBy(*keys, count_col).agg(F.count("*").alias("_tied"))
    return rows.join(
        tie_counts_df.select(*keys, count_col, rank.cast("int").alias(rank_col)),
        [*keys, count_col],
    )


def with_exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str,
    **probabilities: Fraction,
) -> DataFrame:
    """Add exact per-group quantiles to every row of a histogram.

    The histogram has one row per group and distinct ``value_col``, with its frequency in ``weight``. The quantile
    for probability p is the value at position ceil(p * n) among the group's n values in ascending order.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "_reached": F.sum(weight).over(group_window.orderBy(value_col)),
            "_total": F.sum(weight).over(group_window),
        }
    )

    def quantile(probability: Fraction) -> Column:
        meets_threshold = (
            F.col("_reached") * probability.denominator
            >= F.col("_total") * probability.numerator
        )
        return F.min(F.when(meets_threshold, F.col(value_col))).over(group_window)

    quantiles = {
        name: quantile(probability) for name, probability in probabilities.items()
    }
    return cumulative_df.withColumns(quantiles).drop("_reached", "_total")


def _select_extreme_row(
    min_or_max_by: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    selected_row = min_or_max_by(F.struct(*value_cols), F.struct(*order)).alias(
        "_picked"
    )
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *named(totals))
        .select(*keys, "_picked.*", *totals)
    )
