"""Build the output tables of each report.

A report's cohorts are computed once and materialized in shared scratch storage. Its tables are cheap views of them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.cohorts import clinic, dental, infection, kittens, stays, surgery, waits
from pawledger.cohorts.surgical_records import SurgicalRecords, build_surgical_records
from pawledger.plans.period import ReportPeriod
from pawledger.rules import Rules
from pawledger.session import run_concurrently
from pawledger.sinks.reports import Tables
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize, materialize_all

# Detail tables are written on every run of a report; summary tables only when a summary is requested.
DETAIL_TABLES = {
    **{
        disease.name: ("numerator", "denominator", "chart")
        for disease in vocab.DISEASES
    },
    "surgery": ("numerator", "denominator", "dashboard"),
    "dental": ("numerator", "denominator", "dashboard"),
    "kitten": ("numerator", "denominator"),
    "stay": ("outcomed", "open"),
    "wait": ("detail",),
    "euthanasia": ("detail",),
    "clinic": ("numerator", "denominator"),
}
SUMMARY_TABLES = {
    "uri": ("summary",),
    "diarrhea": ("summary",),
    "surgery": ("summary",),
    "kitten": ("summary_detail", "summary"),
    "wait": ("extract",),
    "clinic": ("summary",),
}

SURGICAL_REPORTS = ("surgery", "dental")


def group_reports_by_scan(reports: Collection[str]) -> list[list[str]]:
    """Group reports by the source scan they need. Infection reports share one scan, as do surgical reports."""
    if unknown := [report for report in reports if report not in DETAIL_TABLES]:
        raise ValueError(
            f"There is no report called {unknown[0]!r}; choose from {', '.join(DETAIL_TABLES)}."
        )
    infection_reports = [
        disease.name for disease in vocab.DISEASES if disease.name in reports
    ]
    surgical_reports = [report for report in SURGICAL_REPORTS if report in reports]
    other_groups = (
        [report]
        for report in dict.fromkeys(reports)
        if report not in infection_reports + surgical_reports
    )
    groups = [infection_reports, surgical_reports, *other_groups]
    return [group for group in groups if group]


def build(
    reports: Sequence[str], shelter: Shelter, period: ReportPeriod, rules: Rules
) -> dict[str, Tables]:
    """Build the tables of each report in one group returned by ``group_reports_by_scan``."""
    diseases = [disease for disease in vocab.DISEASES if disease.name in reports]
    if diseases:
        return _build_infection_tables(diseases, shelter, period, rules)
    if reports[0] in SURGICAL_REPORTS:
        return _build_surgical_report_tables(reports, shelter, period, rules)
    builders = {
        "kitten": _build_kitten_tables,
        "stay": _build_stay_tables,
        "wait": _build_wait_tables,
        "clinic": _build_clinic_tables,
    }
    return {report: builders[report](shelter, period, rules) for report in reports}


def _build_infection_tables(
    diseases: Sequence[vocab.Disease],
    shelter: Shelter,
    period: ReportPeriod,
    rules: Rules,
) -> dict[str, Tables]:
    """Cases, population at risk, chart rows and incidence. The parvovirus chart has no gap rows."""
    all_cases_df, all_at_risk_df = materialize_all(
        cases=infection.cases(shelter, period.span, diseases, rules),
        population=infection.population(
            shelter, period.span, diseases, rules, compact=True
        ),
    )

    def build_disease_tables(disease: vocab.Disease) -> Tables:
        cases_df = all_cases_df.filter(F.col("disease") == disease.name)
        at_risk_df = infection.expand_at_risk_population(all_at_risk_df, [disease])
        chart_df = infection.build_chart_rows(cases_df, at_risk_df)
        tables = {
            "numerator": period.detail_rows(cases_df),
            "denominator": period.detail_rows(at_risk_df),
            "chart": period.detail_rows(chart_df),
        }
        if disease != vocab.PARVO:
            tables["chart"] = infection.fill_chart_gaps(tables["chart"], period.details)
        if period.summary and disease.name in SUMMARY_TABLES:
            tables["summary"] = infection.summarize_incidence(chart_df, period.summary)
        return tables

    return {disease.name: build_disease_tables(disease) for disease in diseases}


def _build_surgical_report_tables(
    reports: Sequence[str], shelter: Shelter, period: ReportPeriod, rules: Rules
) -> dict[str, Tables]:
    records = build_surgical_records(
        shelter, period.span, rules, dental_only="surgery" not in reports, shared=True
    )
    builders = {"surgery": _build_surgery_tables, "dental": _build_dental_tables}
    return dict(
        zip(
            reports,
            run_concurrently(
                shelter.spark, lambda report: builders[report](records, period), reports
            ),
        )
    )


def _build_surgery_tables(records: SurgicalRecords, period: ReportPeriod) -> Tables:
    """Build the surgery, complication and dashboard tables, and the summary of spay/neuter complication shares."""
    surgeries_df, complications_df = materialize_all(
        surgeries=surgery.performed(records),
        complications=records.with_occurrence(surgery.complications(records)),
    )
    dashboard_df = surgery.build_dashboard_rows(surgeries_df, complications_df)
    tables = {
        "numerator": period.detail_rows(complications_df),
        "denominator": period.detail_rows(surgeries_df),
        "dashboard": period.detail_rows(dashboard_df),
    }
    if period.summary:
        tables["summary"] = surgery.complication_shares(
            period.summary_rows(dashboard_df)
        )
    return tables


def _build_dental_tables(records: SurgicalRecords, period: ReportPeriod) -> Tables:
    """Build the dental surgery and complication tables, and a dashboard table with one row per animal and month."""
    surgeries_df, complications_df = materialize_all(
        surgeries=period.detail_rows(dental.surgeries(records)),
        complications=period.detail_rows(
            records.with_occurrence(dental.complications(records))
        ),
    )
    dashboard_df = surgery.build_dashboard_rows(surgeries_df, complications_df).drop(
        "surgery_category", "performed_by"
    )
    return {
        "numerator": complications_df,
        "denominator": surgeries_df,
        "dashboard": dashboard_df,
    }


def _build_kitten_tables(
    shelter: Shelter, period: ReportPeriod, rules: Rules
) -> Tables:
    """Build the kitten outcome tables by age band, and the mortality summary with its detail rows."""
    mortality_df = materialize(
        kittens.mortality_rows(shelter, period.span, rules), "kittens"
    )
    all_kittens_df = kittens.fill_age_band_gaps(mortality_df, period.details)
    tables = {
        "numerator": all_kittens_df.filter(F.col("outcome") != vocab.ALIVE),
        "denominator": all_kittens_df,
    }
    if period.summary:
        tables["summary_detail"] = kittens.fill_age_band_gaps(
            mortality_df, period.summary
        )
        tables["summary"] = kittens.summarize_mortality(mortality_df, period.summary)
    return tables


def _build_stay_tables(shelter: Shelter, period: ReportPeriod, rules: Rules) -> Tables:
    """Build two length-of-stay tables with the same schema: animals with an outcome and animals still in care."""
    stays_df = materialize(stays.all_stays(shelter, period.details, rules), "stays")
    has_outcome = F.col("cohort") == stays.OUTCOMED
    return {
        "outcomed": stays_df.filter(has_outcome),
        "open": stays_df.filter(~has_outcome),
    }


def _build_wait_tables(shelter: Shelter, period: ReportPeriod, rules: Rules) -> Tables:
    """Build the gap-filled surgery wait table with goals and bands. The summary extract has the same schema."""
    waits_df = waits.add_wait_bands(
        materialize(waits.waits(shelter, period.span, rules), "waits")
    )
    tables = {
        "detail": waits.fill_month_gaps(period.detail_rows(waits_df), period.details)
    }
    if period.summary:
        tables["extract"] = waits.fill_month_gaps(
            period.summary_rows(waits_df), period.summary
        )
    return tables


def _build_clinic_tables(
    shelter: Shelter, period: ReportPeriod, rules: Rules
) -> Tables:
    """Build tables of all surgeries in the clinic's exports, those with problems, and spay/neuter complication shares."""
    surgeries_df = clinic.surgeries(shelter.table("clinic_invoice"))
    surgery_problems_df = materialize(
        clinic.complications(surgeries_df, shelter.table("clinic_animal")), "clinic"
    )
    tables = {
        "numerator": surgery_problems_df.filter(
            F.col("master_problems") != clinic.NO_PROBLEMS
        ),
        "denominator": surgery_problems_df,
    }
    if period.summary:
        tables["summary"] = clinic.compute_complication_shares(
            surgery_problems_df, period.summary
        )
    return tables
