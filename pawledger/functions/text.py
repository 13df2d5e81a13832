"""Column expressions for matching and normalizing free text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName, as_column


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``text`` contains a regex match. Null returns false, so a negated filter keeps null rows."""
    return F.coalesce(as_column(text).rlike(pattern), F.lit(False))


def folded(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def collation_safe_min_max(
    agg_func: Callable[[Column], Column], text: ColumnOrName
) -> Column:
    """Apply ``F.min`` or ``F.max`` to a string column with any collation.

    Spark 4.1 can store a collated string in an aggregation buffer without copying it, so the next row overwrites it.
    Wrapping the string in a struct forces a copy.
    """
    return agg_func(F.struct(as_column(text).alias("text")))["text"]


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
