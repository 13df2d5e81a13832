"""Predefined queries that write source tables to scratch storage in an optimized layout, then query those copies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.operators.months import MonthRange
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize, new_scratch_path
from pawledger.stores import death_review, visit_care, workload
from pawledger.stores.by_animal import AnimalTables

REVIEWED_QUARTER = MonthRange(date(2025, 7, 1), date(2025, 9, 1))


def visit_care_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each visit's diagnoses, treatments and exams using catalog tables bucketed by animal."""
    tables = AnimalTables.store(
        Shelter.from_folder(spark, data_dir), new_scratch_path(spark, "by-animal")
    )
    return visit_care.care_by_visit(tables)


def death_review_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the last five years of each animal that died in ``REVIEWED_QUARTER``, using clustered histories."""
    shelter = Shelter.from_folder(spark, data_dir)
    histories = death_review.Histories.store(
        shelter, new_scratch_path(spark, "histories")
    )
    return death_review.summarize_history_before_death(
        shelter, histories, REVIEWED_QUARTER
    )
