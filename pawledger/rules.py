"""Business rules that a shelter can configure. The defaults reproduce the established report figures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pawledger.functions.dates import Cutoff
from pawledger.operators.months import MonthRange
from pawledger.vocabulary import NO_OUTCOME


@dataclass(frozen=True)
class Rules:
    """Flags and thresholds for the monthly reports.

    Attributes:
        whole_last_day: Include the entire last day of the month. By default most cohorts cut off at 00:00 that day.
        inactive_wins: Exclude an animal from the inventory if it is both active and inactive at the same time.
        summary_within_year: Start the twelve-month summaries no earlier than January of the report year.
        dental_gaps_per_animal: Deduplicate dental complications per animal rather than across the whole month.
        count_open_kittens: Count kittens whose visit has no outcome time yet as alive.
        kitten_lookback_months: Lookback window for kitten intakes, in months before month end.
        register_intakes_from: Earliest intake date that a euthanasia register entry can be matched to.
        wait_intakes_from: Earliest intake date that a surgery wait is measured from.
        open_stay_label: The outcome label for animals that are still in care.
    """

    whole_last_day: bool = False
    inactive_wins: bool = False
    summary_within_year: bool = False
    dental_gaps_per_animal: bool = False
    count_open_kittens: bool = False
    kitten_lookback_months: int = 5
    register_intakes_from: date = date(2017, 1, 1)
    wait_intakes_from: date = date(2019, 1, 1)
    open_stay_label: str = NO_OUTCOME

    def cutoff(self, default: Cutoff = Cutoff.LAST_MIDNIGHT) -> Cutoff:
        """Return a cohort's month-end cutoff: ``default``, unless ``whole_last_day`` overrides it."""
        return Cutoff.WHOLE_MONTH if self.whole_last_day else default

    def summary_months(self, report_month: date) -> MonthRange:
        """Return the months that a report's summary covers, which exclude the report month itself."""
        months = MonthRange.trailing(report_month)
        if self.summary_within_year:
            return MonthRange(report_month.replace(month=1), months.last)
        return months


DEFAULT_RULES = Rules()
