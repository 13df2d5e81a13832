"""Gap filling, so that charts show zero for months with no data.

Grids are built by exploding arrays of months and report labels, so their size does not grow with data volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger.functions.ratios import rounded_percent
from pawledger.operators.groups import stack


def expand_dimensions(rows: DataFrame, **dimensions: Column | Iterable) -> DataFrame:
    """Repeat each row for every combination of the dimensions, given as constants or array columns."""
    for name, values in dimensions.items():
        rows = rows.withColumn(
            name,
            F.explode(values if isinstance(values, Column) else F.lit(list(values))),
        )
    return rows


def build_grid(spark: SparkSession, **dimensions: Column | Iterable) -> DataFrame:
    """Return the Cartesian product of the dimensions."""
    return expand_dimensions(spark.range(1, numPartitions=1).drop("id"), **dimensions)


def build_observed_grid(
    rows: DataFrame, dimensions: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the Cartesian product of the observed values of ``dimensions`` within each ``group_cols`` group."""
    distinct_values_df = rows.groupBy(*group_cols).agg(
        *(F.collect_set(name).alias(name) for name in dimensions)
    )
    return expand_dimensions(
        distinct_values_df, **{name: F.col(name) for name in dimensions}
    )


def zero_fill_counts(counts_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Left join ``counts_df`` onto ``grid_df``, filling missing counts with 0."""
    measure_cols = [name for name in counts_df.columns if name not in grid_df.columns]
    return grid_df.join(counts_df, grid_df.columns, "left").fillna(0, measure_cols)


def find_empty_cells(rows: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return the grid cells that have no match in ``rows``."""
    return grid_df.join(
        rows.select(*grid_df.columns).distinct(), grid_df.columns, "left_anti"
    )


def compute_group_percentages(
    rows: DataFrame, group: Sequence[str], kind: str, count: str
) -> DataFrame:
    """Count each ``kind`` within each group and add its ``percentage`` of the group, rounded to one decimal.

    The result has a row for every combination of observed values, with 0 for combinations that do not occur.
    """
    dimensions = [*group, kind]
    counts_df = rows.groupBy(*dimensions).agg(F.count("*").alias(count))
    zeros_df = build_observed_grid(counts_df, dimensions).withColumn(count, F.lit(0))
    dense_df = (
        stack(counts_df, zeros_df).groupBy(*dimensions).agg(F.sum(count).alias(count))
    )
    percentage = rounded_percent(
        count, F.sum(count).over(Window.partitionBy(*group)), decimals=1
    )
    return dense_df.withColumn("percentage", F.coalesce(percentage, F.lit(0.0)))
