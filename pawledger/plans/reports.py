"""Run and publish the monthly reports.

The reports are uri, ringworm, parvo, diarrhea, surgery, dental, kitten, stay, wait, euthanasia and clinic.
Each writes its tables to ``<output_dir>/<report>/current`` and archives them under the report month. Detail
tables cover January through that month; summaries cover the twelve months before it. Rerunning a report
overwrites only that month's archive.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.cohorts import euthanasia
from pawledger.functions.dates import MONTH_NAMES, format_month
from pawledger.operators.months import MonthRange
from pawledger.plans import tables
from pawledger.plans.period import ReportPeriod
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.session import run_concurrently
from pawledger.sinks.reports import ReportFolder, Tables
from pawledger.sources.shelter import Shelter

EUTHANASIA_REPORT_NAME = "euthanasia"
EUTHANASIA_TITLE = "Records for "
EUTHANASIA_NOTE = f"Intake to Euthanasia: {euthanasia.MIN_STAY_DAYS}-{euthanasia.MAX_STAY_DAYS} days inclusive"


def run_report(
    report: str,
    shelter: Shelter,
    output_dir: str,
    year: int,
    month: int,
    with_summary: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> Tables:
    """Write and archive one report for a month, and return the written tables."""
    return run_reports([report], shelter, output_dir, year, month, with_summary, rules)[
        report
    ]


def run_reports(
    reports: Collection[str],
    shelter: Shelter,
    output_dir: str,
    year: int,
    month: int,
    with_summary: bool = True,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, Tables]:
    """Like ``run_report``, but run several reports concurrently. If one fails, the others still finish."""
    report_month = date(year, month, 1)
    groups = tables.group_reports_by_scan(reports)
    folders = {
        report: ReportFolder(shelter.spark, output_dir, report).claimed()
        for report in reports
    }

    def run_group(group: list[str]) -> dict[str, Tables]:
        if group == [EUTHANASIA_REPORT_NAME]:
            return {
                EUTHANASIA_REPORT_NAME: {
                    "detail": run_euthanasia_report(
                        shelter, output_dir, MonthRange.single(report_month)
                    )
                }
            }
        has_summary = with_summary and any(
            report in tables.SUMMARY_TABLES for report in group
        )
        summary_months = rules.summary_months(report_month) if has_summary else None
        tables_by_report = tables.build(
            group,
            shelter,
            ReportPeriod(MonthRange.year_to_date(report_month), summary_months),
            rules,
        )
        published = run_concurrently(
            shelter.spark,
            lambda name: folders[name].publish(report_month, tables_by_report[name]),
            group,
        )
        return dict(zip(group, published))

    group_results = run_concurrently(shelter.spark, run_group, groups)
    return {
        report: published
        for result in group_results
        for report, published in result.items()
    }


def run_euthanasia_report(
    shelter: Shelter, output_dir: str, months: MonthRange
) -> DataFrame:
    """Archive one titled list of delayed euthanasias per month in ``months``, and return the written rows.

    Each list covers a single month, so this report has only an archive and no current table. The title and note
    are stored on every row and in the snapshot's marker file, so they are available even when a list is empty.
    """
    archive = (
        ReportFolder(shelter.spark, output_dir, EUTHANASIA_REPORT_NAME)
        .claimed()
        .archive("detail")
    )
    cases_df = build_euthanasia_lists(shelter, months)
    archive.write_months(cases_df, months, caption=euthanasia_caption)
    return archive.read_months(months, cases_df.schema).drop("archive_month")


def build_euthanasia_lists(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Return the delayed euthanasias with title, note and ``archive_month`` columns added."""
    return euthanasia.delayed_euthanasias(shelter, months).withColumns(
        {
            "report_title": F.concat(
                F.lit(EUTHANASIA_TITLE), format_month("report_month", "MMM-yyyy")
            ),
            "report_note": F.lit(EUTHANASIA_NOTE),
            "archive_month": F.col("report_month"),
        }
    )


def euthanasia_caption(month: date) -> str:
    """Return the title and note for a month's list as two lines of text."""
    return f"{EUTHANASIA_TITLE}{MONTH_NAMES[month.month - 1]:.3}-{month.year}\n{EUTHANASIA_NOTE}\n"
