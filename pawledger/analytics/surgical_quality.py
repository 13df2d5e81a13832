"""Surgical complication follow-up across month boundaries, and complication rates by surgeon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import days_between, month_of
from pawledger.functions.ratios import percent
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.sources.shelter import Shelter

FOLLOW_UP_DAYS = 30


def add_follow_up_complications(surgeries: DataFrame, shelter: Shelter) -> DataFrame:
    """Add the 30-day ``complications`` count and the ``first`` complication to rows from ``Shelter.surgeries``."""
    complication_struct = F.struct(
        F.col("date_time_diagnosed").alias("time"), "exam_condition_id", "condition"
    )
    joined_df = RangeLookup(
        shelter.diagnoses(vocab.ALL_COMPLICATIONS), ["animal_id"], "date_time_diagnosed"
    ).join(
        surgeries,
        "status_date_time",
        complications=RangeAggregate(F.sum, F.lit(1), 0, FOLLOW_UP_DAYS),
        first=RangeAggregate(F.min, complication_struct, 0, FOLLOW_UP_DAYS),
    )
    return joined_df.fillna({"complications": 0})


def follow_up(shelter: Shelter) -> DataFrame:
    """Return each surgery with its complications within 30 days, including those that fall in a later month."""
    return add_follow_up_complications(shelter.surgeries(), shelter).select(
        "exam_treatment_id",
        "animal_id",
        F.col("medication").alias("surgery_type"),
        F.to_date("status_date_time").alias("surgery_date"),
        "complications",
        F.col("first.condition").alias("first_complication"),
        days_between("status_date_time", "first.time").alias("days_to_first"),
        (month_of("first.time") > month_of("status_date_time")).alias("in_later_month"),
    )


def compute_surgeon_complication_rates(dashboard_df: DataFrame) -> DataFrame:
    """Compute observed and expected complications by surgeon and year, adjusted for surgery category mix.

    ``dashboard_df`` holds the surgery report's dashboard rows. Rows with a null surgeon still count toward the
    per-category baseline rates.
    """
    surgeon_year_keys = ("surgery_year", "surgeon_id", "surgeon_name")
    category_window = Window.partitionBy("surgery_year", "surgery_category")
    category_rate = F.sum("complications").over(category_window) / F.sum(
        "surgeries"
    ).over(category_window)
    return (
        dashboard_df.withColumns(
            {
                "surgery_year": F.year("report_month"),
                "surgeon_id": F.col("performed_by"),
            }
        )
        .groupBy(*surgeon_year_keys, "surgery_category")
        .agg(
            F.count("*").alias("surgeries"),
            F.count_if(F.col("comp_type") == vocab.COMP).alias("complications"),
        )
        .withColumn("expected", F.col("surgeries") * category_rate)
        .filter(F.col("surgeon_id").isNotNull())
        .groupBy(*surgeon_year_keys)
        .agg(
            F.sum("surgeries").alias("surgeries"),
            F.sum("complications").alias("complications"),
            percent(F.sum("complications"), F.sum("surgeries")).alias(
                "complication_percent"
            ),
            F.sum("expected").alias("expected"),
        )
        .withColumn("observed_to_expected", F.try_divide("complications", "expected"))
    )
