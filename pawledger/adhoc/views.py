"""Cohort views available to SQL queries, backed by the same DataFrames as the reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pawledger.cohorts import (
    clinic,
    dental,
    euthanasia,
    infection,
    inventory,
    kittens,
    stays,
    surgery,
    waits,
)
from pawledger.cohorts.surgical_records import SurgicalRecords, build_surgical_records
from pawledger.defaults import HISTORY_MONTHS
from pawledger.operators.months import MonthRange
from pawledger.rules import Rules
from pawledger.sources.shelter import Shelter

Cohort = Callable[[Shelter, MonthRange, Rules], DataFrame]


def _adapt_with_rules(cohort_fn: Callable[..., DataFrame]) -> Cohort:
    return lambda shelter, months, rules: cohort_fn(shelter, months, rules=rules)


def _adapt_with_bounded_months(cohort_fn: Callable[..., DataFrame]) -> Cohort:
    """Adapt an in-care cohort, which requires a bounded month range. Missing bounds default to ``HISTORY_MONTHS``."""
    return lambda shelter, months, rules: cohort_fn(
        shelter,
        MonthRange(
            months.first or HISTORY_MONTHS.first, months.last or HISTORY_MONTHS.last
        ),
        rules=rules,
    )


def _adapt_surgical_cohort(
    cohort_fn: Callable[[SurgicalRecords], DataFrame], dental_only: bool = False
) -> Cohort:
    return lambda shelter, months, rules: cohort_fn(
        build_surgical_records(shelter, months, rules, dental_only)
    )


def _build_clinic_surgeries(
    shelter: Shelter, months: MonthRange, rules: Rules
) -> DataFrame:
    return clinic.surgeries(shelter.table("clinic_invoice"))


def _build_clinic_complications(
    shelter: Shelter, months: MonthRange, rules: Rules
) -> DataFrame:
    return clinic.complications(
        _build_clinic_surgeries(shelter, months, rules), shelter.table("clinic_animal")
    )


COHORTS: dict[str, Cohort] = {
    "infection_cases": _adapt_with_rules(infection.cases),
    "infection_intake_cohort": _adapt_with_rules(infection.intake_cohort),
    "infection_population": _adapt_with_bounded_months(infection.population),
    "month_start_inventory": _adapt_with_bounded_months(inventory.inventory),
    "kitten_deaths": _adapt_with_bounded_months(kittens.deaths),
    "kitten_alive_bands": _adapt_with_bounded_months(kittens.alive_bands),
    "stays_open": _adapt_with_bounded_months(stays.open_stays),
    "stays_outcomed": _adapt_with_bounded_months(stays.outcomed_stays),
    "surgeries_performed": _adapt_surgical_cohort(surgery.performed),
    "surgery_complications": _adapt_surgical_cohort(surgery.complications),
    "dental_surgeries": _adapt_surgical_cohort(dental.surgeries, dental_only=True),
    "dental_complications": _adapt_surgical_cohort(
        dental.complications, dental_only=True
    ),
    "surgery_waits": _adapt_with_rules(waits.waits),
    "delayed_euthanasias": lambda shelter, months, rules: euthanasia.delayed_euthanasias(
        shelter, months
    ),
    "clinic_surgeries": _build_clinic_surgeries,
    "clinic_complications": _build_clinic_complications,
}
