"""Predefined audit queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.audits import (
    attrition,
    chart_review,
    entries,
    integrity,
    mistyped,
    periods,
    text_comparison,
)
from pawledger.defaults import HISTORY_MONTHS, RUN_DATE
from pawledger.operators.months import MonthRange
from pawledger.sources.shelter import Shelter
from pawledger.storage import new_scratch_path

AUDIT_YEARS = MonthRange.of_years(2025, 2026)
AUDIT_RUN_DATES = (date(2025, 9, 15), RUN_DATE)


def source_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned IDs per foreign key, and write the orphaned rows to shared scratch storage."""
    return integrity.audit_foreign_keys(
        Shelter.from_folder(spark, data_dir), new_scratch_path(spark, "orphans")
    )


def report_month_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intakes in the report months due for a September run and a January run."""
    return periods.count_intakes_by_due_month(
        Shelter.from_folder(spark, data_dir), AUDIT_YEARS, AUDIT_RUN_DATES
    )


def surgery_period_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month, year-to-date and full-year surgery counts for each month."""
    return periods.count_surgeries_by_period(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )


def month_end_cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many rows the reports' month-end cutoffs exclude from each month."""
    return periods.compute_month_end_losses(Shelter.from_folder(spark, data_dir))


def same_day_repeat_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate intakes for the same animal on the same day."""
    return entries.repeat_intakes(Shelter.from_folder(spark, data_dir))


def euthanasia_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visit outcomes with the euthanasia register."""
    return entries.reconcile_euthanasia(Shelter.from_folder(spark, data_dir))


def label_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or surrounding whitespace."""
    return entries.find_label_variants(Shelter.from_folder(spark, data_dir))


def approx_catch_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all records that are referenced by enough rows to skew the reports."""
    return entries.find_catch_all_records(Shelter.from_folder(spark, data_dir))


def surgery_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five surgeries per surgeon and year for chart review."""
    return chart_review.draw_review_sample(Shelter.from_folder(spark, data_dir))


def mistyped_surgery_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treatment name not recognized as a surgery, with its row count and nearest surgery name."""
    return mistyped.find_nearest_surgery_names(Shelter.from_folder(spark, data_dir))


def infection_cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits each rule excludes from the intake cohorts, and write those visits to scratch storage."""
    return attrition.audit_attrition(
        Shelter.from_folder(spark, data_dir), new_scratch_path(spark, "attrition")
    )


def text_comparison_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures with text compared exactly, and with case and trailing spaces ignored."""
    return text_comparison.compute_collation_impact(
        Shelter.from_folder(spark, data_dir)
    )
