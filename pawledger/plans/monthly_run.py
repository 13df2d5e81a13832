"""Scheduled job that runs all ten shelter reports for the previous month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.densify import build_grid
from pawledger.operators.groups import stack
from pawledger.operators.months import shift_month
from pawledger.plans.reports import run_reports
from pawledger.plans.tables import DETAIL_TABLES, SUMMARY_TABLES
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sinks.reports import ReportFolder
from pawledger.sources.schemas import ID, build_schema
from pawledger.sources.shelter import Shelter

# The clinic report is excluded because it depends on manually delivered exports.
SCHEDULED_REPORTS = tuple(report for report in DETAIL_TABLES if report != "clinic")

# Tables counted in the run summary; all other tables are derived from them.
COUNTED_TABLES = ("numerator", "denominator", "outcomed", "open", "detail")


def run_all(
    shelter: Shelter, output_dir: str, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the reports for the month before ``run_date``, and return their row and distinct animal counts.

    Reports that are fully archived for that month are skipped, so a restart only runs the remaining ones.
    """
    month = shift_month(run_date, -1)

    def is_pending(report: str) -> bool:
        tables = DETAIL_TABLES[report] + SUMMARY_TABLES.get(report, ())
        return month not in ReportFolder(
            shelter.spark, output_dir, report
        ).archived_months(tables)

    pending_reports = list(filter(is_pending, SCHEDULED_REPORTS))
    run_reports(
        pending_reports, shelter, output_dir, month.year, month.month, rules=rules
    )
    return _count_archived_rows(shelter.spark, output_dir, month)


def _count_archived_rows(
    spark: SparkSession, output_dir: str, month: date
) -> DataFrame:
    """Count archived rows and distinct animals per dataset. Gap-fill rows have no ``animal_id`` and are not counted."""
    datasets = [
        (report, table)
        for report in SCHEDULED_REPORTS
        for table in DETAIL_TABLES[report]
        if table in COUNTED_TABLES
    ]
    labels = [
        F.struct(F.lit(report).alias("report"), F.lit(table).alias("dataset"))
        for report, table in datasets
    ]
    archived_dfs = (
        ReportFolder(spark, output_dir, report)
        .archive(table)
        .read_months([month], build_schema(animal_id=ID))
        for report, table in datasets
    )
    placeholder_df = build_grid(spark, label=F.array(*labels))
    return (
        stack(
            *(df.withColumn("label", label) for df, label in zip(archived_dfs, labels)),
            placeholder_df,
        )
        .groupBy("label.report", "label.dataset", F.lit(month).alias("report_month"))
        .agg(
            F.count("animal_id").alias("row_count"),
            F.count_distinct("animal_id").alias("animals"),
        )
    )
