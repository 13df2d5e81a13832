"""Backfill the report archives for past months."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger import vocabulary as vocab
from pawledger.cohorts import waits
from pawledger.operators.densify import build_grid, zero_fill_counts
from pawledger.operators.months import MonthRange
from pawledger.plans import tables
from pawledger.plans.period import ReportPeriod
from pawledger.plans.reports import (
    EUTHANASIA_REPORT_NAME,
    euthanasia_caption,
    build_euthanasia_lists,
)
from pawledger.plans.snapshots import expand_to_year_to_date_snapshots
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.session import run_concurrently
from pawledger.sinks.reports import ReportFolder, Tables
from pawledger.sources.shelter import Shelter


def backfill(
    reports: Collection[str],
    shelter: Shelter,
    output_dir: str,
    months: MonthRange,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Archive the detail tables of the given shelter reports for each of ``months`` that has started by ``run_date``.

    The output matches running the reports month by month, but the cohorts are computed once for all months.
    Months that are already archived are skipped, so a restart only processes the remaining ones.
    """
    due_months = list(months.due(run_date))
    folders = {
        report: ReportFolder(shelter.spark, output_dir, report).claimed()
        for report in reports
    }
    missing_months = {
        report: sorted(
            set(due_months) - folder.archived_months(tables.DETAIL_TABLES[report])
        )
        for report, folder in folders.items()
    }

    def backfill_group(report_group: list[str]) -> None:
        target_months = [
            month for report in report_group for month in missing_months[report]
        ]
        month_range = MonthRange(
            min(target_months).replace(month=1), max(target_months)
        )
        if report_group == [EUTHANASIA_REPORT_NAME]:
            euthanasia_df = build_euthanasia_lists(shelter, month_range).filter(
                F.col("archive_month").isin(target_months)
            )
            folders[EUTHANASIA_REPORT_NAME].archive("detail").write_months(
                euthanasia_df, target_months, caption=euthanasia_caption
            )
            return
        for report, report_tables in tables.build(
            report_group, shelter, ReportPeriod(month_range), rules
        ).items():
            _archive_by_year(folders[report], report_tables, missing_months[report])

    run_concurrently(
        shelter.spark,
        backfill_group,
        tables.group_reports_by_scan(
            [report for report in reports if missing_months[report]]
        ),
    )


def read_archived_wait_totals(
    spark: SparkSession, output_dir: str, months: MonthRange
) -> DataFrame:
    """Return the surgery count, total wait days and long-wait count per category for each archived wait report."""
    archive = ReportFolder(spark, output_dir, "wait").archive("detail")
    schema = StructType.fromDDL(
        "archive_month date, surgery_category string, wait_days int, gt_20 int"
    )
    totals_df = (
        archive.read_months(months, schema)
        .groupBy("archive_month", "surgery_category")
        .agg(
            F.count("wait_days").alias("surgeries"),
            F.sum("wait_days").alias("total_wait_days"),
            F.sum("gt_20").alias("over_20_days"),
        )
    )
    return zero_fill_counts(
        totals_df,
        build_grid(
            spark,
            archive_month=months.as_array(),
            surgery_category=vocab.WAIT_SURGERIES,
        ),
    )


def _archive_by_year(
    folder: ReportFolder, report_tables: Tables, months: list[date]
) -> None:
    """Write snapshots in one job per table and year, so that an interruption only loses the years in progress."""
    months_by_year = [
        list(year_months)
        for _, year_months in groupby(months, key=lambda month: month.year)
    ]

    def archive_year(job: tuple[str, list[date]]) -> None:
        table, year_months = job
        folder.archive(table).write_months(
            _build_snapshots(folder.report, report_tables[table], year_months),
            year_months,
        )

    run_concurrently(
        folder.spark,
        archive_year,
        [
            (table, year_months)
            for year_months in months_by_year
            for table in report_tables
        ],
    )


def _build_snapshots(report: str, df: DataFrame, months: list[date]) -> DataFrame:
    month_col = "report_date" if report == "stay" else "report_month"
    snapshots_df = expand_to_year_to_date_snapshots(
        df, month_col, MonthRange(months[0], months[-1])
    )
    snapshots_df = snapshots_df.filter(F.col("archive_month").isin(months))
    if report != "wait":
        return snapshots_df
    # The wait report's gap-fill rows depend on the year-to-date data, so rebuild them for each snapshot.
    observed_df = snapshots_df.dropna(subset="animal_id")
    filled_df = waits.fill_month_gaps(
        observed_df, MonthRange.year_to_date(months[-1]), within=["archive_month"]
    )
    return filled_df.filter(F.col("report_month") <= F.col("archive_month"))
