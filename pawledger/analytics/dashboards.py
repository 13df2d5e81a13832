"""Metrics for the length-of-stay and surgery wait dashboards."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.functions.ratios import percent
from pawledger.operators.groups import with_exact_quantiles

STAY_QUANTILES = {
    "median_shelter_days": Fraction(1, 2),
    "p90_shelter_days": Fraction(9, 10),
}


def summarize_stays(stays: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile length of stay by month, cohort and species."""
    group_keys = ("report_date", "cohort", "species")
    histogram = stays.groupBy(*group_keys, "shelter_days").agg(
        F.count("*").alias("stays"),
        F.count_if(F.col("foster_days") > 0).alias("fostered"),
        F.sum("total_days").alias("total_days"),
    )
    stay_count = F.sum("stays")
    return (
        with_exact_quantiles(
            histogram, group_keys, "shelter_days", "stays", **STAY_QUANTILES
        )
        .groupBy(*group_keys)
        .agg(
            stay_count.alias("stays"),
            F.sum("fostered").alias("fostered"),
            (F.sum("total_days") / stay_count).alias("mean_total_days"),
            (F.sum(F.col("shelter_days") * F.col("stays")) / stay_count).alias(
                "mean_shelter_days"
            ),
            *(F.max(name).alias(name) for name in STAY_QUANTILES),
        )
    )


def compute_wait_goal_attainment(waits: DataFrame) -> DataFrame:
    """Compute mean wait, percent within goal and consecutive months over goal, by month, category and species."""
    series_keys = ("surgery_category", "species")
    missed_goal = F.sum("wait_days") > F.max("goal_days") * F.count("*")
    # Gaps and islands: the month minus its row number among missed months is constant within a streak.
    month_rank = F.row_number().over(
        Window.partitionBy(*series_keys, "missed").orderBy("report_month")
    )
    streak_length = F.row_number().over(
        Window.partitionBy(*series_keys, "missed", "run").orderBy("report_month")
    )
    return (
        waits.groupBy("report_month", *series_keys)
        .agg(
            F.count("*").alias("surgeries"),
            F.max("goal_days").alias("goal_days"),
            F.avg("wait_days").alias("mean_wait_days"),
            percent(
                F.count_if(F.col("wait_days") <= F.col("goal_days")), F.count("*")
            ).alias("within_goal_percent"),
            missed_goal.alias("missed"),
        )
        .withColumn("run", F.add_months("report_month", -month_rank))
        .withColumn(
            "months_missed_in_a_row",
            F.when(F.col("missed"), streak_length).otherwise(0),
        )
        .drop("missed", "run")
    )
