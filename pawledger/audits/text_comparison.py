"""Audit of how string collation affects the monthly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.cohorts import infection
from pawledger.functions.dates import month_of
from pawledger.operators.densify import build_grid
from pawledger.operators.groups import stack
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.sources.shelter import Shelter
from pawledger.sources.spellings import (
    DATABASE_COLLATION,
    EXACT_COLLATION,
    with_collation,
    get_min_spellings,
)

METRIC_KEYS = ("figure", "report_month", "label")


def compute_collation_impact(
    shelter: Shelter,
    months: MonthRange = ALL_MONTHS,
    collation: str = DATABASE_COLLATION,
) -> DataFrame:
    """Return ``compute_monthly_metrics`` under exact matching and under ``collation``, with the difference."""
    exact = compute_monthly_metrics(shelter, months, EXACT_COLLATION).withColumnRenamed(
        "count", "exact_count"
    )
    collated = compute_monthly_metrics(shelter, months, collation).withColumnRenamed(
        "count", "database_count"
    )
    return (
        exact.join(collated, list(METRIC_KEYS), "full")
        .fillna(0)
        .withColumn("difference", F.col("database_count") - F.col("exact_count"))
    )


def compute_monthly_metrics(
    shelter: Shelter, months: MonthRange, collation: str
) -> DataFrame:
    """Count monthly intakes by type, surgeries by name, and infections by condition and by intake type.

    Reuses the reports' transformations. Every filter, join, grouping and max in them uses ``collation``, so it
    also determines a case's maximum intake type. Each ``label`` is returned in its canonical spelling.
    """
    collated_shelter = with_collation(shelter, collation)

    def select_metric_keys(
        df: DataFrame, metric: str, time_col: str, label_col: str
    ) -> DataFrame:
        return (
            df.filter(F.isnotnull(time_col))
            .select(F.lit(metric), month_of(time_col), label_col)
            .toDF(*METRIC_KEYS)
        )

    cases = infection.cases(collated_shelter, months).withColumnsRenamed(
        {"condition": "cases", "intake_type": "case_sources"}
    )
    events = stack(
        select_metric_keys(
            collated_shelter.intakes(months), "intakes", "intake_time", "intake_type"
        ),
        select_metric_keys(
            collated_shelter.surgeries(months),
            "surgeries",
            "status_date_time",
            "medication",
        ),
        cases.unpivot("report_month", ["cases", "case_sources"], "figure", "label"),
    )
    spellings = get_min_spellings(
        _build_expected_labels(shelter), "label", collation, within=["figure"]
    )
    return (
        events.groupBy(*METRIC_KEYS)
        .count()
        .join(spellings, ["figure", "label"])
        .select("figure", "report_month", F.col("spelling").alias("label"), "count")
    )


def _build_expected_labels(shelter: Shelter) -> DataFrame:
    conditions = [
        condition for disease in vocab.DISEASES for condition in disease.conditions
    ]
    return stack(
        build_grid(
            shelter.spark,
            figure=["intakes", "case_sources"],
            label=vocab.SHELTER_INTAKES,
        ),
        build_grid(shelter.spark, figure=["cases"], label=conditions),
        shelter.surgery_names().withColumn("figure", F.lit("surgeries")),
    )
