"""Pivot tables whose columns are determined by the data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COLUMNS = 500
BLANK_HEADING = "(blank)"

# Column metadata key that stores the original label of a pivoted column. It is preserved in Parquet files.
LABEL_METADATA_KEY = "crosstab_label"


class TooManyColumnsError(ValueError):
    """Raised when a pivot table would exceed the column limit."""


def pivot_table(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Group by ``keys``, pivot on ``label_col`` and sum ``value_col``, filling empty cells with 0.

    Columns are sorted by code point, with the null label first. Column names are case-insensitive, so a label that
    collides with another column gets a numeric suffix, as in ``Adoption (2)``. Raises ``TooManyColumnsError`` if
    there are more than ``max_columns`` distinct labels.
    """
    distinct_labels = [
        label for (label,) in df.select(label_col).distinct().take(max_columns + 1)
    ]
    if len(distinct_labels) > max_columns:
        raise TooManyColumnsError(
            f"The column {label_col} holds more than {max_columns} different values."
        )
    labels = sorted(distinct_labels, key=lambda label: (label is not None, label))
    if not labels:
        return df.select(*keys)
    temp_names = [f"_{i}" for i in range(len(labels))]
    pivoted_df = (
        df.groupBy(*keys)
        .pivot(label_col, labels)
        .sum(value_col)
        .toDF(*keys, *temp_names)
    )
    columns = (
        F.coalesce(temp_name, F.lit(0)).alias(
            column_name, metadata={LABEL_METADATA_KEY: [] if label is None else [label]}
        )
        for temp_name, column_name, label in zip(
            temp_names, _build_column_names(labels, keys), labels
        )
    )
    return pivoted_df.select(*keys, *columns)


def unpivot_table(wide_df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Unpivot the output of ``pivot_table`` to one row per cell, with its original label and its value."""
    names = [
        f"_{i}" if LABEL_METADATA_KEY in field.metadata else field.name
        for i, field in enumerate(wide_df.schema)
    ]
    labels_by_column = {
        name: field.metadata[LABEL_METADATA_KEY]
        for name, field in zip(names, wide_df.schema)
        if LABEL_METADATA_KEY in field.metadata
    }
    if not labels_by_column:
        return wide_df.limit(0).withColumns(
            {label_col: F.lit(None).cast("string"), value_col: F.lit(0).cast("long")}
        )
    label_map = F.create_map(
        *(
            F.lit(item)
            for temp_name, labels in labels_by_column.items()
            for item in (temp_name, *(labels or [None]))
        )
    )
    long_df = wide_df.toDF(*names).unpivot(
        [name for name in names if name not in labels_by_column],
        list(labels_by_column),
        label_col,
        value_col,
    )
    return long_df.withColumn(label_col, label_map[F.col(label_col)].cast("string"))


def _build_column_names(labels: Sequence[str | None], keys: Sequence[str]) -> list[str]:
    used_names = {key.lower() for key in keys}
    column_names = []
    for label in labels:
        base_name = label or BLANK_HEADING
        candidates = chain(
            [base_name], (f"{base_name} ({suffix})" for suffix in count(2))
        )
        column_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(column_names[-1].lower())
    return column_names
