"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def exactly_named(name: str) -> Column:
    """Reference a column by its quoted name, which may contain dots or backticks (e.g. a spreadsheet header)."""
    return F.col(f"`{name.replace('`', '``')}`")


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def first_match(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs, falling back to ``default``."""
    (condition, result), *remaining = branches
    case_expr = F.when(condition, result)
    for condition, result in remaining:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def classify(
    col: ColumnOrName, categories: Mapping[Any, Collection], default: Any = None
) -> Column:
    """Return the label of the first category that contains the value of ``col``, or ``default`` if none does."""
    col = as_column(col)
    return first_match(
        ((col.isin(*members), label) for label, members in categories.items()), default
    )


def translate(
    col: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up the value of ``col`` in a small constant mapping, falling back to ``default``."""
    col = as_column(col)
    return first_match(
        ((col == key, result) for key, result in mapping.items()), default
    )


def differs(col: ColumnOrName, other: Any) -> Column:
    """Test for null-safe inequality (IS DISTINCT FROM), so that filtering against a non-null value keeps null rows."""
    return ~as_column(col).eqNullSafe(other)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
