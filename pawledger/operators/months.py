"""Month ranges for reporting. A job takes a range of months and computes all of them in one query plan."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.columns import ColumnOrName, as_column
from pawledger.functions.dates import month_number


def shift_month(day: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``, each represented by its first day.

    ``None`` leaves that end unbounded. The range is empty if ``last`` is before ``first``.
    """

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        for month in (self.first, self.last):
            if month and month.day != 1:
                raise ValueError(f"A month is given as its first day, not as {month}.")

    @classmethod
    def single(cls, month: date) -> MonthRange:
        """Return a range containing only ``month``."""
        return cls(month, month)

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> MonthRange:
        """Return a range covering full calendar years."""
        return cls(date(first_year, 1, 1), date(last_year, 12, 1))

    @classmethod
    def year_to_date(cls, month: date) -> MonthRange:
        """Return the range from January through ``month``."""
        return cls(month.replace(month=1), month)

    @classmethod
    def trailing(cls, month: date, num_months: int = 12) -> MonthRange:
        """Return the ``num_months`` months preceding ``month``."""
        return cls(shift_month(month, -num_months), shift_month(month, -1))

    @property
    def is_open(self) -> bool:
        """Whether either end of the range is unbounded."""
        return self.first is None or self.last is None

    def due(self, as_of: date, january_rule: bool = False) -> MonthRange:
        """Return the months that have started by ``as_of``.

        With ``january_rule``, a run in January covers the full previous year instead of the new year.
        """
        current_month = as_of.replace(day=1)
        started_months = MonthRange(
            self.first, min(self.last or current_month, current_month)
        )
        if (
            january_rule
            and current_month.month == 1
            and current_month in started_months
        ):
            previous_year = MonthRange.trailing(current_month)
            return MonthRange(
                self.first and min(self.first, previous_year.first), previous_year.last
            )
        return started_months

    def widened(self, before: int | None = 0, after: int | None = 0) -> MonthRange:
        """Extend the range by a number of months at each end; ``None`` makes that end unbounded."""
        return MonthRange(
            (
                shift_month(self.first, -before)
                if self.first and before is not None
                else None
            ),
            shift_month(self.last, after) if self.last and after is not None else None,
        )

    def covers(self, time_col: ColumnOrName) -> Column:
        """Return a pushdown-friendly predicate that checks whether a date or timestamp is in the range."""
        time_col = as_column(time_col)
        in_range = time_col.isNotNull()
        if self.first:
            in_range &= time_col >= F.lit(self.first)
        if self.last:
            in_range &= time_col < F.lit(shift_month(self.last, 1))
        return in_range

    def each_month(
        self,
        df: DataFrame,
        output_col: str,
        first_month: ColumnOrName,
        last_month: ColumnOrName,
    ) -> DataFrame:
        """Explode each row into one row per month from ``first_month`` through ``last_month``, clipped to this range.

        Uses integer month offsets, because a date sequence is evaluated in the session time zone
        and can drop a month at a daylight saving transition.
        """
        first_month = as_column(first_month)
        last_month = as_column(last_month)
        start = (
            F.greatest(first_month, F.lit(self.first)) if self.first else first_month
        )
        end = F.least(last_month, F.lit(self.last)) if self.last else last_month
        max_offset = F.when(
            first_month <= last_month, month_number(end) - month_number(start)
        )
        return (
            df.withColumns({"_start": start, "_further": max_offset})
            .withColumn(
                "_offset",
                F.explode(
                    F.when(F.col("_further") >= 0, F.sequence(F.lit(0), "_further"))
                ),
            )
            .withColumn(output_col, F.add_months("_start", "_offset"))
            .drop("_start", "_further", "_offset")
        )

    def as_array(self) -> Column:
        """Return the months as an array column that can be exploded."""
        month_literals = ", ".join(f"'{month}'" for month in self)
        return F.expr(f"CAST(array({month_literals}) AS ARRAY<DATE>)")

    def __contains__(self, month: date) -> bool:
        return (self.first or month) <= month <= (self.last or month)

    def __iter__(self) -> Iterator[date]:
        if self.is_open:
            raise ValueError(
                "The months of an open range cannot be listed; give a first and a last month."
            )
        month = self.first
        while month <= self.last:
            yield month
            month = shift_month(month, 1)


ALL_MONTHS = MonthRange()
