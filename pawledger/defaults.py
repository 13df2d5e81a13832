"""Default reporting periods for the built-in queries."""

from datetime import date

from pawledger.operators.months import MonthRange

REPORT_MONTH = date(2025, 9, 1)
RUN_DATE = date(2026, 1, 15)
HISTORY_MONTHS = MonthRange.of_years(2019, 2025)
