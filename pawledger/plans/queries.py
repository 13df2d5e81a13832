"""Query entry points that run the reports on a directory of Parquet tables.

Each query runs a full report, writes it to a new directory in shared scratch storage and returns its main
table. To choose the month and output directory, call ``reports.run_report`` or use the CLI.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.defaults import HISTORY_MONTHS, REPORT_MONTH, RUN_DATE
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.plans import (
    backfill,
    case_lists,
    handouts,
    monthly_run,
    reports,
    snapshots,
)
from pawledger.sinks.reports import Tables
from pawledger.sources.shelter import Shelter
from pawledger.storage import new_scratch_path

ARCHIVED_MONTHS = MonthRange.of_years(2024, 2025)
REISSUED_MONTHS = MonthRange(date(2025, 7, 1), date(2025, 12, 1))


def uri_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upper respiratory infection report and return its twelve-month incidence summary."""
    return _issue("uri", spark, data_dir)["summary"]


def diarrhea_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the diarrhea report and return its twelve-month incidence summary."""
    return _issue("diarrhea", spark, data_dir)["summary"]


def ringworm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ringworm report and return its gap-filled chart rows."""
    return _issue("ringworm", spark, data_dir)["chart"]


def parvo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parvovirus report and return its chart rows."""
    return _issue("parvo", spark, data_dir)["chart"]


def surgery_complication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the surgery report and return the spay/neuter complication shares."""
    return _issue("surgery", spark, data_dir)["summary"]


def dental_complication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dental report and return its dashboard rows."""
    return _issue("dental", spark, data_dir)["dashboard"]


def kitten_mortality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the kitten report and return its twelve-month mortality percentages."""
    return _issue("kitten", spark, data_dir)["summary"]


def length_of_stay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the length-of-stay report and return the union of its two cohorts."""
    tables = _issue("stay", spark, data_dir)
    return tables["outcomed"].unionByName(tables["open"])


def surgery_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the surgery wait report and return its year-to-date table."""
    return _issue("wait", spark, data_dir)["detail"]


def delayed_euthanasia_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delayed euthanasia report for all months and return the combined case lists."""
    cases_df = reports.run_euthanasia_report(
        *_prepare_input_and_output(spark, data_dir), ALL_MONTHS
    )
    return cases_df.drop("report_title", "report_note")


def clinic_complication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the public clinic report and return the spay/neuter complication shares."""
    clinic = Shelter.from_folder(spark, data_dir, check_schemas=True)
    output_dir = new_scratch_path(spark, "reports")
    return reports.run_report(
        "clinic", clinic, output_dir, REPORT_MONTH.year, REPORT_MONTH.month
    )["summary"]


def length_of_stay_handout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the length-of-stay dashboard data as two sorted CSV datasets and return their rows and positions."""
    return handouts.export_length_of_stay(
        *_prepare_input_and_output(spark, data_dir),
        REPORT_MONTH.year,
        REPORT_MONTH.month,
    )


def complication_detail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three case lists for veterinary review, covering all months, and return their rows."""
    return case_lists.write_case_lists(*_prepare_input_and_output(spark, data_dir))


def complication_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surgeries and complications that late-arriving records add, remove or change in published months."""
    return case_lists.find_restatements(Shelter.from_folder(spark, data_dir))


def monthly_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten shelter reports for the month before the run date and return their output sizes."""
    return monthly_run.run_all(*_prepare_input_and_output(spark, data_dir), RUN_DATE)


def surgery_wait_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill seven years of monthly surgery wait snapshots and return the totals for each."""
    shelter, output_dir = _prepare_input_and_output(spark, data_dir)
    backfill.backfill(["wait"], shelter, output_dir, HISTORY_MONTHS, RUN_DATE)
    return backfill.read_archived_wait_totals(
        spark, output_dir, HISTORY_MONTHS.due(RUN_DATE)
    )


def report_archive_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive two years of diagnosis snapshots, rewrite the last six with late-arriving records, and list them all."""
    shelter, output_dir = _prepare_input_and_output(spark, data_dir)
    snapshots.archive_diagnoses(shelter, output_dir, ARCHIVED_MONTHS)
    archive = snapshots.reissue_diagnoses(shelter, output_dir, REISSUED_MONTHS)
    return snapshots.describe_snapshots(archive, ARCHIVED_MONTHS)


def _prepare_input_and_output(
    spark: SparkSession, data_dir: str
) -> tuple[Shelter, str]:
    return Shelter.from_folder(spark, data_dir), new_scratch_path(spark, "reports")


def _issue(report: str, spark: SparkSession, data_dir: str) -> Tables:
    return reports.run_report(
        report,
        *_prepare_input_and_output(spark, data_dir),
        REPORT_MONTH.year,
        REPORT_MONTH.month,
    )
