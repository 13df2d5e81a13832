"""Column expressions that compute percentages from counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(100.0 * as_column(numerator), as_column(denominator))


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the ratio of two counts as a percentage, rounded half to even.

    Uses decimal division because floating-point error can round an exact half in the wrong direction.
    """
    numerator, denominator = (
        as_column(count).cast("decimal(18,0)") for count in (numerator, denominator)
    )
    return F.bround(F.try_divide(100 * numerator, denominator), decimals).cast("double")
