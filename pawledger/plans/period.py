"""Reporting periods for detail and summary tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pawledger.operators.months import MonthRange


@dataclass(frozen=True)
class ReportPeriod:
    """The month ranges for a report's ``details`` and its optional ``summary``."""

    details: MonthRange
    summary: MonthRange | None = None

    @property
    def span(self) -> MonthRange:
        """The full month range to compute cohorts for, so that details and summary share one computation."""
        if not self.summary:
            return self.details
        return MonthRange(
            min(self.details.first, self.summary.first), self.details.last
        )

    def detail_rows(self, cohort_df: DataFrame) -> DataFrame:
        """Filter a cohort to the months covered by the detail tables."""
        return cohort_df.filter(self.details.covers("report_month"))

    def summary_rows(self, cohort_df: DataFrame) -> DataFrame:
        """Filter a cohort to the months covered by the summary."""
        return cohort_df.filter(self.summary.covers("report_month"))
